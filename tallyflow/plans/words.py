"""Jobs over ``word_lines``: a stream of ``yyyy-MM-dd HH:mm:ss,word`` lines in arrival order.

The windowed jobs read the table as a stream and keep their results in tables under the
session's shared folder, with a checkpoint per query so a restart repeats and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import sketches
from tallyflow.operators import words as W
from tallyflow.session import run_dir
from tallyflow.sources.files import open_store
from tallyflow.sources.streams import stream_table, stream_text_lines
from tallyflow.sources.tables import read_table
from tallyflow.streaming.sinks import SnapshotTable, _file_system, run_to_end, sink_append, \
    sink_foreach_writer, sink_snapshot_table

TABLE = "word_lines"
LATE_AFTER_SECONDS = 60


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).select("seq", "value")


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.timed_words(_lines(spark, data_dir))


def windowed_count_job(lines: DataFrame, out_dir: str, size: str, slide: str | None,
                       trigger: str | None = None) -> DataFrame:
    """Stream ``lines`` into a complete table of window counts plus a quarantine of bad lines.

    Two queries share the source: one appends unparsable lines to ``<out>/rejects``, the other
    keeps ``<out>/counts`` equal to the complete result. Returns the counts table.
    """
    rejects = sink_append(W.rejected_lines(lines), f"{out_dir}/rejects",
                          f"{out_dir}/_checkpoints/rejects", trigger=trigger)
    counts = W.sliding_window_count(W.timed_words(lines), size=size, slide=slide)
    table = sink_snapshot_table(counts, f"{out_dir}/counts", f"{out_dir}/_checkpoints/counts",
                                trigger=trigger)
    run_to_end(rejects, table)
    spark = lines.sparkSession
    return SnapshotTable(f"{out_dir}/counts").read(spark, schema=counts.schema)


def timed_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as ``seq, ts, word``; unparsable lines go to a quarantine table."""
    lines = _lines(spark, data_dir)
    W.rejected_lines(lines).write.parquet(f"{run_dir(spark, 'timed_word_rows')}/rejects")
    return W.timed_words(lines)


def word_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the windowed job cannot parse, unchanged."""
    return W.rejected_lines(_lines(spark, data_dir))


def sliding_window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 10 s windows sliding by 5 s, streamed into a complete result table."""
    stream = stream_table(spark, data_dir, TABLE).select("seq", "value")
    return windowed_count_job(stream, run_dir(spark, "sliding_window_word_counts"),
                              "10 seconds", "5 seconds")


def tumbling_window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in fixed one-minute windows, streamed into a complete result table."""
    stream = stream_table(spark, data_dir, TABLE).select("seq", "value")
    return windowed_count_job(stream, run_dir(spark, "tumbling_window_word_counts"),
                              "60 seconds", None)


def late_word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines more than a minute behind the latest time seen before them."""
    marked = W.mark_late(_words(spark, data_dir), allowed_seconds=LATE_AFTER_SECONDS)
    return marked.where("is_late").select("seq", "ts", "word", "lateness_seconds")


def watermarked_window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding window counts that drop lines over a minute late and emit each window once."""
    stream = stream_table(spark, data_dir, TABLE).select("seq", "value")
    return finished_windows_job(stream, run_dir(spark, "watermarked_window_word_counts"))


def finished_windows_job(lines: DataFrame, out_dir: str,
                         late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Append every finished window of a stream of lines once; a later call resumes.

    Lateness is decided line by line against the greatest time that arrived before, and batches
    bring lines in order of ``seq``, so results don't depend on where batches begin. Between batches
    a small table keeps the greatest time (the row without a word) and the counts of windows
    that may still grow. A repeated batch starts from the table of the batch before it and
    replaces its own windows.
    """
    state = SnapshotTable(f"{out_dir}/open")
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, word string, cnt bigint"

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = state.read(spark, schema, before=batch_id)
        seen = before.where(F.col("word").isNull()).select("window_end").first()
        seen = F.lit(seen[0] if seen else None).cast("timestamp_ntz")
        marked = W.mark_late(W.timed_words(batch), allowed_seconds=late_after, seen=seen).checkpoint()
        latest = F.lit(marked.agg(F.greatest(F.max("ts"), seen)).first()[0]).cast("timestamp_ntz")
        counts = (before.where(F.col("word").isNotNull())
                  .unionByName(W.sliding_window_count(marked.where(~F.col("is_late"))))
                  .groupBy("window_start", "window_end", "word").agg(F.sum("cnt").alias("cnt"))
                  .checkpoint())
        finished = F.coalesce(F.col("window_end") <= latest - F.expr(f"INTERVAL {late_after} SECONDS"),
                              F.lit(False))
        counts.where(finished).write.mode("overwrite").parquet(f"{out_dir}/windows/batch={batch_id}")
        newest = spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("window_start"),
                                       latest.alias("window_end"), F.lit(None).cast("string").alias("word"),
                                       F.lit(0).cast("bigint").alias("cnt"))
        state.write(counts.where(~finished).unionByName(newest), batch_id)

    run_to_end(lines.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/windows")
               .trigger(availableNow=True).foreachBatch(advance).start())
    return lines.sparkSession.read.schema(schema).parquet(f"{out_dir}/windows/batch=*")


def late_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished windows whose emitted count misses late lines, with the corrected count.

    The table of all finished windows stays in the shared folder.
    """
    marked = W.mark_late(_words(spark, data_dir), allowed_seconds=LATE_AFTER_SECONDS)
    table = f"{run_dir(spark, 'late_count_corrections')}/windows"
    W.corrected_window_counts(marked, LATE_AFTER_SECONDS).write.parquet(table)
    return spark.read.parquet(table).where("late_cnt > 0")


def word_burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which a word occurs at least five times as often as in the hour before."""
    return W.word_bursts(_words(spark, data_dir))


def top_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent words of every event-time hour."""
    return W.top_k_per_window(_words(spark, data_dir), size="1 hour", k=5)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the whole stream."""
    return _words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def duplicate_word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines received more than once, with their first and last arrival."""
    return W.repeated_values(_lines(spark, data_dir))


def distinct_words_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words in each event-time hour."""
    hourly = _words(spark, data_dir).withColumn("window_start", F.window("ts", "1 hour").start)
    return sketches.approx_distinct(hourly, "word", by=["window_start"])


def heavy_hitter_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least 1% of all valid lines, from a bounded-size summary."""
    return sketches.heavy_hitters(_words(spark, data_dir), "word", threshold=0.01)


def text_window_counts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Sliding window counts of the text files that arrive in ``folder``; a later call resumes."""
    counts = W.sliding_window_count(W.timed_words(stream_text_lines(spark, path=folder), key_col="value"))
    run_to_end(sink_snapshot_table(counts, f"{out}/counts", f"{out}/_checkpoints/counts"))
    return SnapshotTable(f"{out}/counts").read(spark, schema=counts.schema)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that lead at the end of each hour when older lines count less and less."""
    return W.trending(_words(spark, data_dir))


def likely_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words one edit away from a word that occurs at least ten times as often."""
    return W.misspellings(_words(spark, data_dir))


def rolling_distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words of the 24 hours up to each hour, from stored hourly summaries."""
    table = f"{run_dir(spark, 'rolling_distinct_words_approx')}/hours"
    sketches.hourly_summaries(_words(spark, data_dir), "word").write.parquet(table)
    stored = spark.read.parquet(table)
    days = stored.select((F.col("hour") - F.expr("INTERVAL 23 HOURS")).alias("window_start"),
                         (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"))
    return sketches.distinct_in_ranges(stored, days)


class JsonLinesWriter:
    """A per-partition writer: each (partition, batch) becomes one JSON-lines file.

    ``open`` runs once per partition and micro-batch and opens the file, ``process`` takes one
    row (written in blocks of ``FLUSH_ROWS``), ``close`` flushes and releases the file. The file name
    is fixed by partition and batch id, so a replayed batch overwrites its own file instead of
    adding a copy. ``out_dir`` is a path or URI that ``open_store`` accepts.
    """

    FLUSH_ROWS = 5000

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def open(self, partition_id, epoch_id):
        import json

        filesystem, root = open_store(self.out_dir)
        filesystem.create_dir(root, recursive=True)
        self.batch_id = epoch_id
        self.pending = []
        self.encode = json.JSONEncoder(ensure_ascii=False, default=lambda value: value.isoformat()).encode
        self.stream = filesystem.open_output_stream(
            f"{root}/batch{epoch_id:09d}-part{partition_id:06d}.json")
        return True

    def process(self, row):
        self.pending.append(self.encode({**row.asDict(), "batch_id": self.batch_id}))
        if len(self.pending) >= self.FLUSH_ROWS:
            self._flush()

    def _flush(self):
        if self.pending:
            self.stream.write(("\n".join(self.pending) + "\n").encode("utf-8"))
            self.pending = []

    def close(self, error):
        if error is None:
            self._flush()
        self.stream.close()


def window_counts_foreach_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding window counts delivered to a user writer (open, process, close per partition)."""
    out = run_dir(spark, "window_counts_foreach_writer")
    stream = stream_table(spark, data_dir, TABLE).select("seq", "value")
    counts = W.sliding_window_count(W.timed_words(stream))
    q = sink_foreach_writer(counts, JsonLinesWriter(f"{out}/delivered"), f"{out}/_checkpoint")
    run_to_end(q)
    # Complete mode re-delivers the whole result every batch; the last batch's files are the result.
    files, folder = _file_system(spark, f"{out}/delivered")
    last = max(entry.getPath().getName().partition("-")[0] for entry in files.listStatus(folder))
    return spark.read.schema(counts.schema).json(f"{out}/delivered/{last}-*.json")


# DuckDB statements over the tables registered as views under their own names.
WORDS_CTE = """
WITH fields AS (
  SELECT seq, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM word_lines
), parsed AS (
  SELECT seq, value,
         CASE WHEN regexp_full_match(f[1],
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN TRY_CAST(f[1] AS TIMESTAMP) END AS ts,
         f[2] AS word
  FROM fields
), valid AS (
  SELECT seq, ts, word FROM parsed WHERE ts IS NOT NULL AND word IS NOT NULL
), marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM valid
)
"""

TIMED_WORD_ROWS_SQL = WORDS_CTE + "SELECT seq, ts, word FROM valid"
WORD_LINE_REJECTS_SQL = WORDS_CTE + """
SELECT seq, value FROM parsed WHERE ts IS NULL OR word IS NULL"""
SLIDING_WINDOW_WORD_COUNTS_SQL = WORDS_CTE + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS cnt
FROM (SELECT time_bucket(INTERVAL 5 SECOND, ts) - i * INTERVAL 5 SECOND AS window_start, word
      FROM valid, (VALUES (0), (1)) AS o(i))
GROUP BY window_start, word"""
TUMBLING_WINDOW_WORD_COUNTS_SQL = WORDS_CTE + """
SELECT time_bucket(INTERVAL 60 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 60 SECOND, ts) + INTERVAL 60 SECOND AS window_end, word,
       count(*) AS cnt
FROM valid GROUP BY ALL"""
LATE_WORD_LINES_SQL = WORDS_CTE + """
SELECT seq, ts, word, date_diff('second', ts, m) AS lateness_seconds FROM marked
WHERE m - ts > INTERVAL 60 SECOND"""
WATERMARKED_WINDOW_WORD_COUNTS_SQL = WORDS_CTE + """
, kept AS (SELECT * FROM marked WHERE m IS NULL OR m - ts <= INTERVAL 60 SECOND)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS cnt
FROM (SELECT time_bucket(INTERVAL 5 SECOND, ts) - i * INTERVAL 5 SECOND AS window_start, word
      FROM kept, (VALUES (0), (1)) AS o(i))
WHERE window_start + INTERVAL 10 SECOND <= (SELECT max(ts) FROM valid) - INTERVAL 60 SECOND
GROUP BY window_start, word"""
TOP_WORDS_PER_HOUR_SQL = WORDS_CTE + """
SELECT window_start, rank::INTEGER AS rank, word, cnt FROM (
  SELECT window_start, word, cnt,
         row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS rank
  FROM (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, word, count(*) AS cnt
        FROM valid GROUP BY ALL))
WHERE rank <= 5"""
WORD_TOTALS_SQL = WORDS_CTE + "SELECT word, count(*) AS cnt FROM valid GROUP BY word"
DUPLICATE_WORD_LINES_SQL = """
SELECT value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM word_lines GROUP BY value HAVING count(*) >= 2"""
WINDOW_COUNTS_FOREACH_WRITER_SQL = SLIDING_WINDOW_WORD_COUNTS_SQL
LATE_COUNT_CORRECTIONS_SQL = WORDS_CTE + """
, counted AS (
  SELECT window_start, word, count(*) FILTER (WHERE NOT late) AS emitted_cnt,
         count(*) FILTER (WHERE late) AS late_cnt, count(*) AS cnt
  FROM (SELECT time_bucket(INTERVAL 5 SECOND, ts) - i * INTERVAL 5 SECOND AS window_start, word,
               coalesce(m - ts > INTERVAL 60 SECOND, false) AS late
        FROM marked, (VALUES (0), (1)) AS o(i))
  GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, emitted_cnt, late_cnt, cnt
FROM counted WHERE late_cnt > 0
  AND window_start + INTERVAL 10 SECOND <= (SELECT max(ts) FROM valid) - INTERVAL 60 SECOND"""
WORD_BURST_WINDOWS_SQL = WORDS_CTE + """
, minutes AS (
  SELECT time_bucket(INTERVAL 60 SECOND, ts) AS window_start, word, count(*) AS cnt
  FROM valid GROUP BY ALL
), counted AS (
  SELECT *, coalesce(sum(cnt) OVER (PARTITION BY word ORDER BY window_start
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0)::BIGINT AS hour_cnt
  FROM minutes
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, word, cnt, hour_cnt
FROM counted WHERE cnt >= 3 AND 60 * cnt >= 5 * hour_cnt
  AND window_start >= (SELECT arg_min(ts, seq) FROM valid) + INTERVAL 1 HOUR"""


TRENDING_WORDS_SQL = WORDS_CTE.replace("WITH", "WITH RECURSIVE", 1) + '''
, hourly AS (
  SELECT time_bucket(INTERVAL 1 HOUR, ts) AS h, word, count(*) AS cnt FROM valid GROUP BY ALL
), scores AS (
  SELECT min(h) - INTERVAL 1 HOUR AS h, word, 0::BIGINT AS score, 0::BIGINT AS cnt
  FROM (SELECT word, min(h) OVER () AS h FROM hourly) GROUP BY word
  UNION ALL
  SELECT s.h + INTERVAL 1 HOUR, s.word, s.score // 2 + 1000 * coalesce(n.cnt, 0), coalesce(n.cnt, 0)
  FROM scores s LEFT JOIN hourly n ON n.h = s.h + INTERVAL 1 HOUR AND n.word = s.word
  WHERE s.h < (SELECT max(h) FROM hourly)
)
SELECT h AS window_start, rank::INTEGER AS rank, word, score, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY score DESC, word) AS rank
  FROM scores WHERE score > 0 AND h IN (SELECT h FROM hourly))
WHERE rank <= 10'''
LIKELY_MISSPELLINGS_SQL = WORDS_CTE + '''
, counts AS (
  SELECT word, count(*) AS cnt, length(word) AS n FROM valid GROUP BY word HAVING length(word) >= 4
), near AS (
  SELECT a.word, b.word AS correction, a.cnt, b.cnt AS correction_cnt,
         greatest(a.n, b.n) AS longer, a.n AS an, b.n AS bn
  FROM counts a JOIN counts b ON b.cnt >= 10 * a.cnt AND abs(a.n - b.n) <= 1
)
SELECT word, correction, cnt, correction_cnt FROM near
WHERE len(list_filter(range(0, longer), lambda i: word[:i] = correction[:i]
  AND word[i + 1 + (an >= bn)::INTEGER:] = correction[i + 1 + (bn >= an)::INTEGER:])) > 0'''
