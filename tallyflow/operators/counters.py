"""Packed keyed counters: strings like ``ONE:3;two:5;ONE:1``.

A string is split on ';' into entries and each entry on ':', both the ``String.split`` way
(trailing empty parts dropped). An entry counts only when it has exactly two parts; its key is
the first part upper-cased with full Unicode mapping ('ß' becomes 'SS'), untrimmed, and its value
must be a 32-bit integer -- otherwise the whole string is rejected. Inside one string the last
entry of a key wins; across strings values add.

Parsing is a per-row array expression (no shuffle, fine for streams); totals are one
aggregation whose partial step runs before the shuffle, so hot keys cost one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.errors import check_on_error, fail_on
from tallyflow.functions.once import with_computed
from tallyflow.functions.text import parse_int32, split_dropping_trailing

# Keys that every totals table starts with, at zero.
SEED_KEYS = ("ONE", "TWO", "THREE")


def _entries(counters: Column) -> Column:
    """``array<struct<entry, key, raw, value>>`` of the counting (two-part) entries, in order."""
    parsed = F.transform(split_dropping_trailing(counters, ";"),
                         lambda e: F.struct(e.alias("entry"),
                                            split_dropping_trailing(e, ":").alias("parts")))
    counting = F.filter(parsed, lambda p: F.size(p["parts"]) == 2)
    return F.transform(counting, lambda p: F.struct(
        p["entry"].alias("entry"),
        F.upper(p["parts"][0]).alias("key"),
        p["parts"][0].alias("spelling"),
        p["parts"][1].alias("raw"),
        parse_int32(p["parts"][1]).alias("value")))


def counter_parse(df: DataFrame, col: str = "counters") -> DataFrame:
    """Add ``_counter``: ``struct<rejected, bad_entry, entries: array<struct<key, value>>>``.

    ``rejected`` is true when a counting entry's value is no 32-bit integer, and ``bad_entry`` is
    the first such entry as written. ``entries`` keeps the last entry of every key, in order.
    Null and empty strings have no entries.

    The parsed entries are materialized as a column first, so the per-entry checks below read
    them instead of splitting the string again for every entry.
    """
    parsed = with_computed(df, _entries=_entries(F.col(col)))
    parsed = parsed.withColumn("_keys", F.reverse(F.transform("_entries", lambda x: x["key"])))
    entries, keys = F.col("_entries"), F.col("_keys")
    bad = F.filter(entries, lambda x: x["value"].isNull())
    # Keep entry i when the last occurrence of its key (first in the reversed key list) is i.
    last = F.filter(entries, lambda x, i: F.array_position(keys, x["key"]) == F.size(keys) - i)
    kv = F.transform(last, lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value")))
    return with_computed(parsed, _counter=F.struct(
        F.coalesce(F.size(bad) > 0, F.lit(False)).alias("rejected"),
        F.get(bad, 0)["entry"].alias("bad_entry"),
        F.coalesce(kv, F.array().cast("array<struct<key:string,value:bigint>>")).alias("entries"),
    )).drop("_entries", "_keys")


def accepted(df: DataFrame, col: str = "counters") -> DataFrame:
    return counter_parse(df, col).where(~F.col("_counter.rejected"))


def rejected(df: DataFrame, id_col: str = "counter_id", col: str = "counters") -> DataFrame:
    """Rows whose string holds a counting entry with a non-integer value."""
    return (counter_parse(df, col).where(F.col("_counter.rejected"))
            .select(id_col, col, F.col("_counter.bad_entry").alias("bad_entry")))


def _accepted_entries() -> Column:
    """The surviving entries of an accepted string; none for a rejected one."""
    return F.explode(F.when(~F.col("_counter.rejected"), F.col("_counter.entries"))).alias("e")


def _parsed(df: DataFrame, col: str, on_error: str) -> DataFrame:
    check_on_error(on_error)
    parsed = counter_parse(df, col)
    if on_error == "fail":
        parsed = fail_on(parsed, F.col("_counter.rejected"),
                         F.concat(F.lit("counter entry is not an integer: "),
                                  F.col("_counter.bad_entry")))
    return parsed


def counter_entries(df: DataFrame, id_col: str = "counter_id", col: str = "counters",
                    on_error: str = "drop") -> DataFrame:
    """One row per accepted string and surviving key: ``id_col, key, value`` (bigint).

    ``on_error="drop"`` leaves rejected strings out (``rejected`` lists them); ``"fail"`` stops
    the job at the first one.
    """
    return (_parsed(df, col, on_error)
            .select(id_col, _accepted_entries())
            .select(id_col, F.col("e.key").alias("key"), F.col("e.value").cast("bigint").alias("value")))


def key_spellings(df: DataFrame, col: str = "counters") -> DataFrame:
    """Every spelling of each key over accepted strings: ``key, spelling, entries``.

    Counts every counting entry as written, before the last-wins rule, so keys that differ only
    in case or spacing show up side by side.
    """
    parsed = with_computed(df, _entries=_entries(F.col(col)))
    parsed = with_computed(parsed, _rejected=F.exists("_entries", lambda x: x["value"].isNull()))
    entries = parsed.select(F.explode(F.when(~F.col("_rejected"), F.col("_entries"))).alias("e"))
    return (entries.groupBy(F.col("e.key").alias("key"), F.col("e.spelling").alias("spelling"))
            .agg(F.count(F.lit(1)).alias("entries")))


def counter_totals(df: DataFrame, col: str = "counters",
                   seed_keys: Sequence[str] = SEED_KEYS, on_error: str = "drop") -> DataFrame:
    """Per-key totals over accepted strings, seed keys always present: ``key, total``."""
    values = (_parsed(df, col, on_error).select(_accepted_entries())
              .select(F.col("e.key").alias("key"), F.col("e.value").cast("bigint").alias("value")))
    return sum_by_key(values, seed_keys)


def sum_by_key(values: DataFrame, seed_keys: Sequence[str] = (), value_col: str = "value"
               ) -> DataFrame:
    """``key, total``: ``value_col`` summed per key, with ``seed_keys`` added at zero."""
    if seed_keys:
        seeds = values.sparkSession.createDataFrame(
            [(k, 0) for k in seed_keys], f"key string, {value_col} bigint")
        values = values.select("key", value_col).unionByName(seeds)
    return values.groupBy("key").agg(F.sum(value_col).cast("bigint").alias("total"))


def counter_merge(*totals: DataFrame) -> DataFrame:
    """Add partial ``key, total`` tables; a key on one side only keeps its total.

    The merge is associative and commutative, so partial totals can be combined in any grouping.
    """
    merged = totals[0].select("key", "total")
    for t in totals[1:]:
        merged = merged.unionByName(t.select("key", "total"))
    return merged.groupBy("key").agg(F.sum("total").cast("bigint").alias("total"))


def counter_format(df: DataFrame, id_col: str = "counter_id", col: str = "counters") -> DataFrame:
    """Repack accepted strings canonically: ``KEY:value`` sorted by key, joined by ';'."""
    entries = F.array_sort(F.col("_counter.entries"))
    packed = F.array_join(F.transform(entries, lambda e: F.concat(
        e["key"], F.lit(":"), e["value"].cast("string"))), ";")
    return accepted(df, col).select(id_col, packed.alias(col))


def counter_pack(totals: DataFrame, by: str | None = None, key: str = "key",
                 value: str = "total", name: str = "counters") -> DataFrame:
    """Pack each group's totals into one ``KEY:value;KEY:value`` string sorted by key.

    Without ``by`` the whole table becomes one string. A group's entries are gathered into one
    row, which is what packing means; groups are the keys of one counter, so they stay small.
    """
    entry = F.struct(F.col(key).alias("k"), F.col(value).alias("v"))
    packed = F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: F.concat(
        e["k"], F.lit(":"), e["v"].cast("string"))), ";").alias(name)
    return totals.groupBy(by).agg(packed) if by else totals.agg(packed)


def _matches(part: Column, key: str) -> Column:
    """Case-insensitive equality, character by character (no length-changing mappings)."""
    k = F.lit(key)
    return (F.length(part) == F.length(k)) & ((F.upper(part) == F.upper(k))
                                              | (F.lower(part) == F.lower(k)))


def counter_get(df: DataFrame, key: str, id_col: str = "counter_id", col: str = "counters",
                name: str = "value") -> DataFrame:
    """The value of ``key`` in every string: the first matching entry's second part when it is a
    32-bit integer, else null (also when no entry matches or the string is null)."""
    entries = F.transform(split_dropping_trailing(col, ";"),
                          lambda e: split_dropping_trailing(e, ":"))
    first = F.get(F.filter(entries, lambda p: _matches(F.get(p, 0), key)), 0)
    return df.select(id_col, parse_int32(F.get(first, 1)).cast("int").alias(name))


def counter_set(df: DataFrame, key: str, value: int, id_col: str = "counter_id",
                col: str = "counters") -> DataFrame:
    """Rewrite every entry of ``key`` as ``<its own key spelling>:value``; others stay as written.

    Trailing empty entries are dropped, nothing is inserted, and a null string stays null.
    """
    entries = split_dropping_trailing(col, ";")
    rewritten = F.transform(entries, lambda e: F.when(
        _matches(F.get(split_dropping_trailing(e, ":"), 0), key),
        F.concat(F.get(split_dropping_trailing(e, ":"), 0), F.lit(f":{value}"))).otherwise(e))
    return df.select(id_col, F.array_join(rewritten, ";").alias(col))


def tag_with_digit(df: DataFrame, col: str = "label", digit: Column | str | None = None,
                   seed: int | None = None, id_col: str = "label_id") -> DataFrame:
    """``id_col, key, tagged``: the label and ``label:digit``, with no escaping.

    Without a digit column the digit is drawn from ``floor(rand(seed) * 10)``.
    """
    if digit is None:
        d = F.floor(F.rand(seed) * 10).cast("int")
    else:
        d = F.col(digit) if isinstance(digit, str) else digit
    return df.select(id_col, F.col(col).alias("key"),
                     F.concat(F.col(col), F.lit(":"), d.cast("string")).alias("tagged"))
