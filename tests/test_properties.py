"""Randomized checks against straightforward Python versions of the parsing rules, and totals
that do not depend on partitioning."""

import random

from pyspark.sql import functions as F

from tallyflow.operators import counters as C
from tallyflow.operators import frequency as freq


def java_split(s, sep):
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int32(tok):
    body = tok[1:] if tok[:1] in "+-" else tok
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(tok)
    return value if -2**31 <= value <= 2**31 - 1 else None


def python_counters(s):
    """(rejected, {key: value}) by the counter rules."""
    if s is None:
        return False, {}
    entries = {}
    rejected = False
    for entry in java_split(s, ";"):
        parts = java_split(entry, ":")
        if len(parts) != 2:
            continue
        value = int32(parts[1])
        if value is None:
            rejected = True
        entries[parts[0].upper()] = value
    return rejected, ({} if rejected else entries)


def _random_strings(rng, n, alphabet, max_len):
    return [None if rng.random() < 0.03 else
            "".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len)))
            for _ in range(n)]


def test_counter_rules_on_random_strings(spark):
    rng = random.Random(11)
    alphabet = ["a", "B", "ß", " ", ":", ":", ";", ";", "1", "7", "0", "+", "-", "x"]
    strings = _random_strings(rng, 400, alphabet, 14)
    df = spark.createDataFrame(list(enumerate(strings)), "counter_id bigint, counters string")
    got_entries = {}
    for r in C.counter_entries(df).collect():
        got_entries.setdefault(r.counter_id, {})[r.key] = r.value
    got_rejected = {r.counter_id for r in C.rejected(df).collect()}
    for i, s in enumerate(strings):
        rejected, entries = python_counters(s)
        assert (i in got_rejected) == rejected, s
        assert got_entries.get(i, {}) == entries, s


def test_integer_lines_on_random_text(spark):
    rng = random.Random(5)
    alphabet = ["1", "2", "0", "9", ",", ",", "-", "+", " ", "x"]
    lines = [s or "" for s in _random_strings(rng, 400, alphabet, 12)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string")
    got = sorted(tuple(r) for r in freq.parse_int_scale(df).collect())
    want = []
    for i, line in enumerate(lines):
        tokens = java_split(line, ",")
        values = [int32(t) for t in tokens]
        if all(v is not None for v in values):
            want.extend((i, pos + 1, 2 * v) for pos, v in enumerate(values))
    assert got == sorted(want)


def test_totals_do_not_depend_on_partitioning(spark, sf001):
    from tallyflow.plans.counters import _strings

    strings = _strings(spark, sf001)
    one = sorted(tuple(r) for r in C.counter_totals(strings.coalesce(1)).collect())
    many = sorted(tuple(r) for r in C.counter_totals(strings.repartition(13, F.rand(3))).collect())
    assert one == many


def python_timed_word(line):
    import datetime as dt
    import re

    fields = java_split(line, ",")
    if len(fields) < 2 or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
                                           fields[0]):
        return None
    try:
        ts = dt.datetime.strptime(fields[0], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return ts, fields[1]


def test_timed_word_rules_on_random_lines(spark):
    from tallyflow.operators import words as W

    rng = random.Random(9)
    times = ["2020-02-29 23:59:59", "2021-02-29 10:00:00", "2020-13-01 00:00:00",
             "2020-01-01 24:00:00", "2020-01-01 7:00:00", "2020-01-01 00:00:00.5", ""]
    tails = ["", ",", ",,", ",w", ", w ", ",w,", ",,x", ",弹幕,x,y", ",a b"]
    lines = [rng.choice(times) + rng.choice(tails) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(lines)), "seq bigint, value string")
    got = {r.seq: (r.ts, r.word) for r in W.timed_words(df).collect()}
    for i, line in enumerate(lines):
        assert got.get(i) == python_timed_word(line), line


def python_csv_fields(line):
    """Fields of a quoted-CSV line (quotes removed, empty as None), or None when malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None  # a quote left open
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            value = "".join(buf)
            i = j
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            value = line[i:j]
            i = j
            if i < n and line[i] == '"':
                return None  # a quote inside an unquoted field
        fields.append(value or None)
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def test_csv_fields_on_random_lines(spark):
    from tallyflow.functions.csvline import csv_fields

    rng = random.Random(21)
    pieces = ['"', '""', ",", "a", "，", " ", "弹幕", '"x,y"', '"q""q"']
    lines = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(lines)), "i bigint, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_csv_fields(line), line
