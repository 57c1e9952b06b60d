"""Jobs over ``number_lines``: lines of comma-separated integers.

Each valid line's integers are doubled and counted. A line is valid only when every token is a
32-bit integer (optional sign, ASCII digits); invalid lines are set aside with their line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import frequency as freq
from tallyflow.operators import sketches
from tallyflow.session import run_dir
from tallyflow.sources.streams import stream_table
from tallyflow.sources.tables import read_table, scan_text_lines
from tallyflow.streaming.sinks import SnapshotTable, run_to_end, sink_append, sink_snapshot_table

FACTOR = 2


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_lines").select("line_no", "value")


def run_frequency_job(lines: DataFrame, out_dir: str, factor: int = FACTOR) -> dict:
    """The complete batch job: count scaled values, quarantine bad lines, report the top value.

    Writes ``counts``, ``rejects`` and ``most_frequent`` parquet tables under ``out_dir`` and returns the written
    counts, the rejects and the most frequent value as DataFrames over those tables.
    """
    spark = lines.sparkSession
    freq.invalid_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    counts = freq.count_by_value(freq.scaled_values(lines, factor))
    counts.write.mode("errorifexists").parquet(f"{out_dir}/counts")
    written = spark.read.parquet(f"{out_dir}/counts")
    freq.most_frequent(written).write.mode("errorifexists").parquet(f"{out_dir}/most_frequent")
    return {
        "counts": written,
        "rejects": spark.read.parquet(f"{out_dir}/rejects"),
        "most_frequent": spark.read.parquet(f"{out_dir}/most_frequent"),
    }


def number_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line, valid or not, with its 1-based position."""
    return freq.split_explode(_lines(spark, data_dir))


def doubled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each integer of the valid lines times two; invalid lines go to a quarantine table."""
    lines = _lines(spark, data_dir)
    freq.invalid_lines(lines).write.parquet(f"{run_dir(spark, 'doubled_values')}/rejects")
    return freq.parse_int_scale(lines, FACTOR)


def number_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the frequency job cannot parse, with their first bad token."""
    return freq.invalid_lines(_lines(spark, data_dir))


def doubled_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each doubled value occurs, as written by the full frequency job."""
    return run_frequency_job(_lines(spark, data_dir), run_dir(spark, "frequency"))["counts"]


def most_frequent_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent doubled value and its count (smallest value wins a tie)."""
    lines = _lines(spark, data_dir)
    return freq.most_frequent(freq.count_by_value(freq.scaled_values(lines, FACTOR)))


def doubled_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All doubled values by descending count with a gap-free rank."""
    lines = _lines(spark, data_dir)
    return freq.rank_by_count(freq.count_by_value(freq.scaled_values(lines, FACTOR)))


def frequency_stream_job(lines: DataFrame, out_dir: str, factor: int = FACTOR,
                         trigger: str | None = None) -> DataFrame:
    """The frequency job on a stream of lines: running counts plus a quarantine of bad lines.

    ``<out>/counts`` always holds the latest complete counts; ``<out>/rejects`` receives each
    invalid line once. Both queries checkpoint under ``<out>/_checkpoints``, so a restart counts
    no line twice. Returns the counts table.
    """
    rejects = sink_append(freq.invalid_lines(lines), f"{out_dir}/rejects",
                          f"{out_dir}/_checkpoints/rejects", trigger=trigger)
    counts = freq.count_by_value(freq.scaled_values(lines, factor))
    table = sink_snapshot_table(counts, f"{out_dir}/counts", f"{out_dir}/_checkpoints/counts",
                                trigger=trigger)
    run_to_end(rejects, table)
    return SnapshotTable(f"{out_dir}/counts").read(lines.sparkSession, schema=counts.schema)


def doubled_value_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency job over lines arriving as a stream, with a complete running count."""
    lines = stream_table(spark, data_dir, "number_lines").select("line_no", "value")
    return frequency_stream_job(lines, run_dir(spark, "doubled_value_counts_stream"))


def distinct_doubled_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct doubled values (HyperLogLog++, about 1% standard error)."""
    values = freq.scaled_values(_lines(spark, data_dir), FACTOR)
    return sketches.approx_distinct(values, "n")


def doubled_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the doubled values."""
    values = freq.scaled_values(_lines(spark, data_dir), FACTOR)
    return sketches.approx_quantiles(values, "n", [0.5, 0.9, 0.99], value_name="value")


def doubled_value_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubled values holding at least 1% of all tokens, found with a bounded-size summary."""
    values = freq.scaled_values(_lines(spark, data_dir), FACTOR)
    return sketches.heavy_hitters(values, "n", threshold=0.01)


def text_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """How often each doubled integer occurs in the text files at ``path``."""
    return freq.count_by_value(freq.scaled_values(scan_text_lines(spark, path), FACTOR))


def frequent_number_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers that share at least a hundredth of all valid lines, and how far that exceeds chance."""
    return freq.frequent_pairs(_lines(spark, data_dir))


# DuckDB statements over the tables registered as views under their own names.
TOKENS_CTE = """
WITH lines AS (
  SELECT line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS tokens
  FROM number_lines
), toks AS (
  SELECT line_no, value, unnest(tokens) AS token, unnest(generate_series(1, len(tokens))) AS pos
  FROM lines
), parsed AS (
  SELECT line_no, value, token, pos,
         CASE WHEN regexp_full_match(token, '[+-]?[0-9]+')
              THEN TRY_CAST(token AS HUGEINT) END AS t
  FROM toks
), checked AS (
  SELECT *, t IS NOT NULL AND t BETWEEN -2147483648 AND 2147483647 AS ok FROM parsed
), bad_lines AS (
  SELECT line_no, arg_min(token, pos) FILTER (WHERE NOT ok) AS bad_token
  FROM checked GROUP BY line_no HAVING bool_or(NOT ok)
), doubled AS (
  SELECT line_no, pos, (t * 2)::BIGINT AS n FROM checked
  WHERE line_no NOT IN (SELECT line_no FROM bad_lines)
)
"""

NUMBER_TOKENS_SQL = TOKENS_CTE + "SELECT line_no, pos::INTEGER AS pos, token FROM toks"
DOUBLED_VALUES_SQL = TOKENS_CTE + "SELECT line_no, pos::INTEGER AS pos, n FROM doubled"
NUMBER_LINE_REJECTS_SQL = TOKENS_CTE + """
SELECT b.line_no, l.value, b.bad_token FROM bad_lines b JOIN number_lines l USING (line_no)"""
DOUBLED_VALUE_COUNTS_SQL = TOKENS_CTE + "SELECT n, count(*) AS cnt FROM doubled GROUP BY n"
MOST_FREQUENT_DOUBLED_SQL = TOKENS_CTE + """
SELECT n, count(*) AS cnt FROM doubled GROUP BY n ORDER BY cnt DESC, n LIMIT 1"""
DOUBLED_VALUE_RANKING_SQL = TOKENS_CTE + """
SELECT row_number() OVER (ORDER BY cnt DESC, n) AS rank, n, cnt
FROM (SELECT n, count(*) AS cnt FROM doubled GROUP BY n) ORDER BY rank"""
DOUBLED_VALUE_COUNTS_STREAM_SQL = DOUBLED_VALUE_COUNTS_SQL


FREQUENT_NUMBER_PAIRS_SQL = TOKENS_CTE + '''
, good AS (SELECT line_no FROM lines WHERE line_no NOT IN (SELECT line_no FROM bad_lines)),
held AS (SELECT DISTINCT line_no, n // 2 AS n FROM doubled),
single AS (SELECT n, count(*) AS cnt FROM held GROUP BY n)
SELECT p.a, p.b, p.cnt, s.cnt AS a_cnt, t.cnt AS b_cnt,
       p.cnt * (SELECT count(*) FROM good) / (s.cnt * t.cnt)::DOUBLE AS lift
FROM (SELECT x.n AS a, y.n AS b, count(*) AS cnt FROM held x JOIN held y USING (line_no)
      WHERE x.n < y.n GROUP BY ALL) p
JOIN single s ON s.n = p.a JOIN single t ON t.n = p.b
WHERE 100 * p.cnt >= (SELECT count(*) FROM good)'''
