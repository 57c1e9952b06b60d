"""Small inputs whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import counters as C
from tallyflow.operators import messages as M
from tallyflow.operators import videos as V
from tallyflow.operators import words as W


def at(hour, minute=0, second=0, day=1):
    return dt.datetime(2024, 1, day, hour, minute, second)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def sent(spark):
    return spark.createDataFrame(
        [("p", 0, 1, 0, "2024-01-01 00:00:00", at(0, 0, 1)), ("p", 0, 2, 1, "2024-01-01 00:00:10", at(0, 0, 12)),
         ("p", 0, 3, 0, "2024-01-01 00:01:00", at(0, 1, 3)), ("q", 1, 1, 0, "2024-01-01 00:00:30", at(0, 0, 29)),
         ("q", 1, 2, 1, "yesterday", at(0, 0, 40)), (None, 1, 3, 5, "2024-01-01 00:00:30", at(0, 0, 30))],
        "threadName string, partition int, offset bigint, number int, createTime string, timestamp timestamp_ntz")


def test_delays_use_the_nearest_rank(sent):
    assert rows(M.latency_summary(sent)) == [("p", 3, 2000.0, 3000.0, 3000.0), ("q", 1, -1000.0, -1000.0, -1000.0)]


def test_throughput_and_restarts(sent):
    assert rows(M.throughput_per_minute(sent)) == [(at(0, 0), 4, 2), (at(0, 1), 1, 1)]
    assert rows(M.producer_restarts(sent)) == [("p", 3, 2, 1, 3), ("q", 2, 1, 1, 2)]


def test_repeated_deliveries_and_hours(spark):
    records = spark.createDataFrame(
        [("t", 0, 5, b"abc", at(1, 59)), ("t", 0, 5, b"abc", at(1, 59)), ("t", 0, 6, None, at(2)), ("u", 0, 5, b"", at(2))],
        "topic string, partition int, offset bigint, value binary, timestamp timestamp_ntz")
    assert rows(M.duplicate_deliveries(records)) == [("t", 0, 5, 2)]
    assert rows(M.hourly_summary(records.distinct())) == [
        ("t", 0, at(1), 1, 5, 5, 3), ("t", 0, at(2), 1, 6, 6, 0), ("u", 0, at(2), 1, 5, 5, 0)]


def test_field_types_of_whole_json_objects(spark):
    # Made-up values; some are damaged on purpose.
    values = [b'{"a":1,"A":"1","b":null}', b'{"a":2.5,"a":"x","a":3}', b'{"c":[1],"d":{"a":1},"e":true}', b"{}", None, b"",
              b"null", b'[{"a":1}]', b'{"a":1}],[1', b'{"a":1}}', b'{"a":1} x', b'{"a":1},{"a":2}', b"{'a':1}", b'{"a":NaN}']
    records = spark.createDataFrame([("t", 0, i, v, at(i)) for i, v in enumerate(values)] + [("t", 0, 1, values[1], at(1))],
                                    "topic string, partition int, offset bigint, value binary, timestamp timestamp_ntz")
    assert rows(M.field_types(records)) == sorted([
        ("t", "a", "number", 2, at(0), at(1)), ("t", "A", "string", 1, at(0), at(0)), ("t", "b", "null", 1, at(0), at(0)),
        ("t", "a", "string", 1, at(1), at(1)), ("t", "c", "array", 1, at(2), at(2)),
        ("t", "d", "object", 1, at(2), at(2)), ("t", "e", "boolean", 1, at(2), at(2))], key=str)


def test_lines_in_windows_and_repeats(spark):
    lines = spark.createDataFrame(
        [(1, "2024-01-01 00:00:59,a b"), (4, "2024-01-01 00:01:00,a b"), (6, "2024-01-01 00:00:59,a b"), (7, "x"), (9, "x")],
        "seq bigint, value string")
    found = W.sliding_window_count(W.timed_words(lines), size="60 seconds", slide=None)
    assert rows(found) == [(at(0, 0), at(0, 1), "a b", 2), (at(0, 1), at(0, 2), "a b", 1)]
    assert rows(W.sliding_window_count(W.timed_words(lines.where("seq = 4")))) == [
        (at(0, 0, 55), at(0, 1, 5), "a b", 1), (at(0, 1), at(0, 1, 10), "a b", 1)]
    assert rows(W.repeated_values(lines)) == [("2024-01-01 00:00:59,a b", 2, 1, 6), ("x", 2, 7, 9)]


def test_reports_over_current_videos(spark):
    latest = spark.createDataFrame(
        [("v1", "one", "x", at(9), 30, 5), ("v2", "two", "x", at(23, 59), 10, 5), ("v3", "three", "x", at(1, day=2), None, 9),
         ("v4", "four", None, at(8), 60, 7), ("v5", "five", "y", None, 1, None)],
        "link_href string, title string, type string, uploaded_at timestamp_ntz, views bigint, likes bigint")
    assert rows(V.type_summary(latest)) == [("x", 3, 40, 19), ("y", 1, 1, 0), (None, 1, 60, 7)]
    assert rows(V.top_liked(latest, 2)) == [("x", 1, "v3", "three", 9), ("x", 2, "v1", "one", 5)]
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert rows(V.uploads_per_day(latest)) == [(first, "x", 2), (first, None, 1), (second, "x", 1)]
    assert rows(V.category_share_per_day(latest)) == [(first, "x", 40, 0.4), (first, None, 60, 0.6)]


def test_spellings_of_counter_keys(spark):
    found = C.key_spellings(spark.createDataFrame([("One:1;ONE:2",), ("one:3; one:1",), ("one:x",)], "counters string"))
    assert {tuple(r) for r in found.select(F.concat(F.lit("<"), found.columns[0], F.lit(">"))).distinct().collect()} == {
        ("<ONE>",), ("< ONE>",)}
