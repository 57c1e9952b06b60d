"""Jobs over ``counter_strings`` (packed ``key:value;...`` counters) and ``counter_labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import counters as C
from tallyflow.operators import sketches
from tallyflow.session import run_dir
from tallyflow.sources.streams import stream_table
from tallyflow.sources.tables import read_table
from tallyflow.streaming.sinks import SnapshotTable, run_to_end, sink_append, sink_snapshot_table

GET_KEY = "ONE"
SET_KEY, SET_VALUE = "ONE", 9


def _strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_strings").select("counter_id", "counters")


def counter_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted counter string and surviving key."""
    return C.counter_entries(_strings(spark, data_dir))


def counter_string_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per upper-cased key with ONE, TWO, THREE always present; rejects set aside."""
    strings = _strings(spark, data_dir)
    C.rejected(strings).write.parquet(f"{run_dir(spark, 'counter_string_totals')}/rejects")
    return C.counter_totals(strings)


def counter_string_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings the totals job cannot accept, with the first bad entry."""
    return C.rejected(_strings(spark, data_dir))


def counter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial totals of odd and even counter ids, merged."""
    strings = _strings(spark, data_dir)
    odd = C.counter_totals(strings.where(F.col("counter_id") % 2 == 1), seed_keys=())
    even = C.counter_totals(strings.where(F.col("counter_id") % 2 == 0), seed_keys=())
    return C.counter_merge(odd, even)


def counter_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted string repacked canonically, sorted by key."""
    return C.counter_format(_strings(spark, data_dir))


def counter_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of key ONE (any case) in every counter string."""
    return C.counter_get(_strings(spark, data_dir), GET_KEY)


def counter_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counter string with key ONE (any case) set to 9."""
    return C.counter_set(_strings(spark, data_dir), SET_KEY, SET_VALUE)


def counter_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter totals kept current while strings arrive; rejected strings set aside."""
    stream = stream_table(spark, data_dir, "counter_strings").select("counter_id", "counters")
    return counter_totals_job(stream, run_dir(spark, "counter_totals_stream"))


def counter_totals_job(stream: DataFrame, out: str) -> DataFrame:
    """Keep totals of a stream of strings; a later call with the same folder resumes."""
    spark = stream.sparkSession
    rejects = sink_append(C.rejected(stream), f"{out}/rejects", f"{out}/_checkpoints/rejects")
    totals = C.counter_totals(stream, seed_keys=())
    table = sink_snapshot_table(totals, f"{out}/totals", f"{out}/_checkpoints/totals",
                                prepare=lambda batch: C.sum_by_key(batch, C.SEED_KEYS, "total"))
    run_to_end(rejects, table)
    seeded = C.sum_by_key(spark.createDataFrame([], "key string, total bigint"), C.SEED_KEYS,
                          "total")
    current = SnapshotTable(f"{out}/totals").read(spark, schema=totals.schema)
    return C.sum_by_key(current.unionByName(seeded), (), "total")


def counter_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upper-cased key with every spelling it was written in and how often."""
    return C.key_spellings(_strings(spark, data_dir))


def distinct_counter_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct keys over accepted strings."""
    return sketches.approx_distinct(C.counter_entries(_strings(spark, data_dir)), "key")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_labels").select("label_id", "label", "digit")


def tagged_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label tagged with its digit as ``label:digit``."""
    return C.tag_with_digit(_labels(spark, data_dir), digit="digit")


def label_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digits totalled per upper-cased label, read back through the counter-string rules."""
    tagged = C.tag_with_digit(_labels(spark, data_dir), digit="digit")
    return C.counter_totals(tagged, col="tagged")


# DuckDB statements over the tables registered as views under their own names. DuckDB maps
# 'ß' to 'ẞ' and leaves 'ﬁ' alone where Spark applies the full mapping ('SS', 'FI'), so the
# oracle replaces those two letters after upper-casing.
def _entries_cte(source: str) -> str:
    return f"""
WITH base AS (
  SELECT id, s,
         CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN ['']
              WHEN rtrim(s, ';') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(s, ';'), ';') END AS entries
  FROM ({source})
), ent AS (
  SELECT id, unnest(entries) AS entry, unnest(generate_series(1, len(entries))) AS pos FROM base
), parts AS (
  SELECT id, entry, pos,
         CASE WHEN entry = '' THEN [''] WHEN rtrim(entry, ':') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(entry, ':'), ':') END AS p
  FROM ent
), counting AS (
  SELECT id, entry, pos, replace(replace(upper(p[1]), 'ẞ', 'SS'), 'ﬁ', 'FI') AS key,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS HUGEINT) END AS v
  FROM parts WHERE len(p) = 2
), checked AS (
  SELECT *, v IS NOT NULL AND v BETWEEN -2147483648 AND 2147483647 AS ok FROM counting
), rejected AS (
  SELECT id, arg_min(entry, pos) FILTER (WHERE NOT ok) AS bad_entry
  FROM checked GROUP BY id HAVING bool_or(NOT ok)
), entries AS (
  SELECT id, key, arg_max(v, pos)::BIGINT AS value FROM checked
  WHERE id NOT IN (SELECT id FROM rejected) GROUP BY id, key
), spelled AS (
  SELECT key, p[1] AS spelling FROM checked c JOIN parts USING (id, pos)
  WHERE id NOT IN (SELECT id FROM rejected)
), seeded AS (
  SELECT key, value FROM entries
  UNION ALL SELECT unnest(['ONE', 'TWO', 'THREE']), 0
)
"""


_STRINGS = "SELECT counter_id AS id, counters AS s FROM counter_strings"
_LABELS = "SELECT label_id AS id, concat(label, ':', digit) AS s FROM counter_labels"

COUNTER_ENTRIES_SQL = _entries_cte(_STRINGS) + """
SELECT id AS counter_id, key, value FROM entries"""
COUNTER_STRING_TOTALS_SQL = _entries_cte(_STRINGS) + """
SELECT key, sum(value)::BIGINT AS total FROM seeded GROUP BY key"""
COUNTER_TOTALS_STREAM_SQL = COUNTER_STRING_TOTALS_SQL
COUNTER_STRING_REJECTS_SQL = _entries_cte(_STRINGS) + """
SELECT r.id AS counter_id, c.counters, r.bad_entry
FROM rejected r JOIN counter_strings c ON c.counter_id = r.id"""
COUNTER_MERGE_SQL = _entries_cte(_STRINGS) + """
SELECT key, sum(value)::BIGINT AS total FROM entries GROUP BY key"""
COUNTER_FORMAT_SQL = _entries_cte(_STRINGS) + """
SELECT b.id AS counter_id,
       coalesce(string_agg(e.key || ':' || e.value, ';' ORDER BY e.key COLLATE "C"), '') AS counters
FROM base b LEFT JOIN entries e ON e.id = b.id
WHERE b.id NOT IN (SELECT id FROM rejected)
GROUP BY b.id"""
LABEL_COUNTER_TOTALS_SQL = _entries_cte(_LABELS) + """
SELECT key, sum(value)::BIGINT AS total FROM seeded GROUP BY key"""
TAGGED_LABELS_SQL = """
SELECT label_id, label AS key, concat(label, ':', digit) AS tagged FROM counter_labels"""
COUNTER_GET_SQL = """
WITH base AS (
  SELECT counter_id,
         CASE WHEN counters IS NULL THEN NULL WHEN counters = '' THEN ['']
              WHEN rtrim(counters, ';') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(counters, ';'), ';') END AS entries
  FROM counter_strings
), ent AS (
  SELECT counter_id, unnest(entries) AS entry, unnest(generate_series(1, len(entries))) AS pos
  FROM base
), parts AS (
  SELECT counter_id, pos,
         CASE WHEN entry = '' THEN [''] WHEN rtrim(entry, ':') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(entry, ':'), ':') END AS p
  FROM ent
), firsts AS (
  SELECT counter_id, arg_min(p[2], pos) AS raw FROM parts
  WHERE length(p[1]) = 3 AND upper(p[1]) = 'ONE' GROUP BY counter_id
)
SELECT c.counter_id,
       CASE WHEN regexp_full_match(f.raw, '[+-]?[0-9]+')
                 AND TRY_CAST(f.raw AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN TRY_CAST(f.raw AS INTEGER) END AS value
FROM counter_strings c LEFT JOIN firsts f USING (counter_id)"""
COUNTER_SET_SQL = """
WITH base AS (
  SELECT counter_id, counters,
         CASE WHEN counters IS NULL THEN NULL WHEN counters = '' THEN ['']
              WHEN rtrim(counters, ';') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(counters, ';'), ';') END AS entries
  FROM counter_strings
)
SELECT counter_id,
       array_to_string(list_transform(entries, lambda e: CASE
         WHEN e <> '' AND rtrim(e, ':') <> ''
              AND length(string_split(rtrim(e, ':'), ':')[1]) = 3
              AND upper(string_split(rtrim(e, ':'), ':')[1]) = 'ONE'
         THEN string_split(rtrim(e, ':'), ':')[1] || ':9' ELSE e END), ';') AS counters
FROM base"""
COUNTER_KEY_SPELLINGS_SQL = _entries_cte(_STRINGS) + """
SELECT key, spelling, count(*) AS entries FROM spelled GROUP BY key, spelling"""
