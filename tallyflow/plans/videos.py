"""Jobs over ``video_files``: lines of video statistics CSV files as they arrive in a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators import sketches
from tallyflow.operators import videos as V
from tallyflow.operators.sql import stream_sql_projection
from tallyflow.session import run_dir
from tallyflow.sources.streams import stream_csv_directory, stream_table
from tallyflow.sources.tables import read_table
from tallyflow.streaming.sinks import BatchTable, SnapshotTable, run_to_end, sink_append, sink_snapshot_table
from tallyflow.streaming.upsert import KeyedTable, UpsertTable, sink_keyed_table, sink_upsert_table

LINE_COLUMNS = ["file_name", "line_no", "line", "arrived_at"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_files").select(*LINE_COLUMNS)


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "video_files").select(*LINE_COLUMNS)


def _latest(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return V.latest_stats(V.video_metrics(_lines(spark, data_dir)), columns or V.LATEST_COLUMNS)


def video_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and like of every record, from files read once each as they arrive."""
    return csv_ingest_job(_stream(spark, data_dir), run_dir(spark, "video_csv_ingest"))


def csv_ingest_job(lines: DataFrame, out: str) -> DataFrame:
    """Append title and like of a stream of CSV lines; a later call with the same folder resumes."""
    spark = lines.sparkSession
    rows = V.video_rows(lines)
    view = f"video_records_{uuid.uuid4().hex}"
    projected = stream_sql_projection(rows, view,
                                      f"SELECT file_name, line_no, title, `like` FROM {view}")
    records = sink_append(projected, f"{out}/records", f"{out}/_checkpoints/records")
    rejects = sink_append(V.rejected_rows(lines), f"{out}/rejects", f"{out}/_checkpoints/rejects")
    run_to_end(records, rejects)
    return spark.read.schema(projected.schema).parquet(f"{out}/records")


def csv_folder_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """``file, title, like`` of every record of the CSV files that arrive in ``folder``.

    Files are read once each, with the ten declared columns. Records that don't have these are kept in
    ``<out>/rejects``. A later call with the same ``out`` resumes.
    """
    files = stream_csv_directory(spark, folder, T.StructType([*V.VIDEO_SCHEMA, T.StructField("malformed", T.StringType())]),
                                 escape='"', columnNameOfCorruptRecord="malformed")
    files = files.withColumn("file", F.col("_metadata.file_path"))
    records, rejects = BatchTable(f"{out}/records"), BatchTable(f"{out}/rejects")

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where("malformed is null").select("file", *[F.nullif(c, F.lit("")).alias(c) for c in ("title", "like")])
        # Many small files make many tasks; their rows are gathered, or each task would write a file of its own.
        records.write(good.hint("rebalance"), batch_id)
        rejects.write(batch.where("malformed is not null").select("file", "malformed").hint("rebalance"), batch_id)
        batch.unpersist()

    run_to_end(files.writeStream.option("checkpointLocation", f"{out}/_checkpoints/files")
               .trigger(availableNow=True).foreachBatch(add).start())
    return records.read(spark, "file string, title string, `like` string")


def video_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten declared fields of every accepted record; malformed lines go to quarantine."""
    lines = _lines(spark, data_dir)
    V.rejected_rows(lines).write.parquet(f"{run_dir(spark, 'video_rows')}/rejects")
    return V.video_rows(lines)


def video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed counts and upload time of every accepted record."""
    return V.video_metrics(_lines(spark, data_dir))


def video_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per video, merged file by file into a table keyed by link_href."""
    out = run_dir(spark, "video_latest_stats")
    metrics = V.video_metrics(_stream(spark, data_dir))
    keyed = (metrics.where(F.col("link_href").isNotNull())
             .select(*V.LATEST_COLUMNS, "line_no"))
    table = UpsertTable(f"{out}/latest", "link_href", V.RECENCY)
    run_to_end(sink_upsert_table(keyed, table, f"{out}/_checkpoints/latest"))
    return table.read(spark, schema=keyed.schema).select(*V.LATEST_COLUMNS)


def video_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos, views and likes per category over current statistics."""
    return V.type_summary(_latest(spark, data_dir, "type", "views", "likes"))


def top_liked_videos_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most liked videos of each category."""
    return V.top_liked(_latest(spark, data_dir, "link_href", "title", "type", "likes"), 5)


def video_uploads_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct videos per upload day and category."""
    return V.uploads_per_day(_latest(spark, data_dir, "type", "uploaded_at"))


def video_category_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of the current views of videos uploaded on the same day."""
    return V.category_share_per_day(_latest(spark, data_dir, "type", "uploaded_at", "views"))


def video_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like growth between each video's first and latest record."""
    return V.like_growth(V.video_metrics(_lines(spark, data_dir)))


def video_daily_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's views at the end of every day, and their gain since its previous day."""
    return V.daily_view_gain(V.video_metrics(_lines(spark, data_dir)))


def video_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts of record, rejected and repeated lines."""
    return V.file_audit(_lines(spark, data_dir))


def video_view_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current views per category."""
    latest = _latest(spark, data_dir, "type", "views").where(F.col("type").isNotNull() & F.col("views").isNotNull())
    return sketches.approx_quantiles(latest, "views", [0.5, 0.9], by=["type"], value_name="views")


def video_type_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record count per category while files arrive, as a complete result table."""
    return type_counts_job(_stream(spark, data_dir), run_dir(spark, "video_type_counts_stream"))


def type_counts_job(lines: DataFrame, out: str) -> DataFrame:
    """Count a stream's records per category; a later call with the same folder resumes."""
    spark = lines.sparkSession
    counts = V.video_rows(lines).groupBy("type").agg(
        F.count(F.lit(1)).alias("records"))
    run_to_end(sink_snapshot_table(counts, f"{out}/counts", f"{out}/_checkpoints/counts"))
    return SnapshotTable(f"{out}/counts").read(spark, schema=counts.schema)


def video_views_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current videos and views by category and upload month, with all totals."""
    return V.views_cube(_latest(spark, data_dir, "type", "uploaded_at", "views"))


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title and category each video had from when until when, merged file by file."""
    return title_history_job(_stream(spark, data_dir), run_dir(spark, "video_title_history"))


def title_history_job(lines: DataFrame, out: str) -> DataFrame:
    """Keep what a stream of CSV lines tells about titles; a later call with the same folder resumes.

    The stored table holds each video's title and category at every time of arrival. A batch rewrites only
    the parts with its videos, so a late file finds its own place in time.
    """
    seen = V.video_metrics(lines).select(*V.SIGHTING)
    table = KeyedTable(f"{out}/seen", "link_href", V.sightings)
    run_to_end(sink_keyed_table(seen, table, f"{out}/_checkpoints/seen"))
    return V.title_versions(table.read(lines.sparkSession, schema=seen.schema))


# DuckDB statements over the tables registered as views under their own names.
RECORDS_CTE = r"""
WITH recs AS (
  SELECT file_name, line_no, arrived_at, line,
         regexp_full_match(line, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*') AS wf,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
           lambda f: CASE WHEN f = '' OR f = '""' THEN NULL
                          WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fs
  FROM video_files WHERE line_no > 1
), ok AS (
  SELECT file_name, line_no, arrived_at, fs[1] AS link, fs[2] AS link_href, fs[3] AS title,
         fs[4] AS type, fs[5] AS date, fs[6] AS view, fs[7] AS dm_count, fs[8] AS "like",
         fs[9] AS coin, fs[10] AS "collect"
  FROM recs WHERE wf AND len(fs) = 10
), metrics AS (
  SELECT file_name, line_no, arrived_at, link_href, title, type,
         CASE WHEN regexp_full_match(date,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN TRY_CAST(date AS TIMESTAMP) END AS uploaded_at,
         CASE WHEN regexp_full_match(view, '[0-9]+播放 ·')
                THEN TRY_CAST(regexp_extract(view, '^([0-9]+)', 1) AS BIGINT)
              WHEN regexp_full_match(view, '[0-9]+(\.[0-9]+)?万播放 ·')
                THEN (TRY_CAST(regexp_extract(view, '^([0-9.]+)', 1) AS DECIMAL(24,4)) * 10000)::BIGINT
         END AS views,
         CASE WHEN regexp_full_match(dm_count, '[0-9]+弹幕')
              THEN TRY_CAST(regexp_extract(dm_count, '^([0-9]+)', 1) AS BIGINT) END AS danmaku,
         CASE WHEN regexp_full_match("like", '[0-9]+') THEN TRY_CAST("like" AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(coin, '[0-9]+') THEN TRY_CAST(coin AS BIGINT) END AS coins,
         CASE WHEN regexp_full_match("collect", '[0-9]+') THEN TRY_CAST("collect" AS BIGINT) END
           AS collects
  FROM ok
), latest AS (
  SELECT DISTINCT ON (link_href) * FROM metrics WHERE link_href IS NOT NULL
  ORDER BY link_href, arrived_at DESC, file_name DESC, line_no DESC
)
"""

VIDEO_ROWS_SQL = RECORDS_CTE + "SELECT * EXCLUDE (arrived_at) FROM ok"
VIDEO_CSV_INGEST_SQL = RECORDS_CTE + 'SELECT file_name, line_no, title, "like" FROM ok'
VIDEO_METRICS_SQL = RECORDS_CTE + "SELECT * FROM metrics"
VIDEO_LATEST_STATS_SQL = RECORDS_CTE + """
SELECT link_href, title, type, uploaded_at, views, danmaku, likes, coins, collects, file_name,
       arrived_at FROM latest"""
VIDEO_TYPE_SUMMARY_SQL = RECORDS_CTE + """
SELECT type, count(*) AS videos, coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(likes), 0)::BIGINT AS total_likes FROM latest GROUP BY type"""
TOP_LIKED_VIDEOS_PER_TYPE_SQL = RECORDS_CTE + """
SELECT type, rank::INTEGER AS rank, link_href, title, likes FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY likes DESC, link_href) AS rank
  FROM latest WHERE type IS NOT NULL AND likes IS NOT NULL)
WHERE rank <= 5"""
VIDEO_UPLOADS_PER_DAY_SQL = RECORDS_CTE + """
SELECT uploaded_at::DATE AS upload_date, type, count(DISTINCT link_href) AS videos
FROM latest WHERE uploaded_at IS NOT NULL GROUP BY ALL"""
VIDEO_LIKE_GROWTH_SQL = RECORDS_CTE + """
SELECT link_href, count(*) AS records,
       arg_min(likes, (arrived_at, file_name, line_no)) AS first_likes,
       arg_max(likes, (arrived_at, file_name, line_no)) AS latest_likes,
       arg_max(likes, (arrived_at, file_name, line_no))
         - arg_min(likes, (arrived_at, file_name, line_no)) AS growth
FROM metrics WHERE link_href IS NOT NULL AND likes IS NOT NULL
GROUP BY link_href HAVING count(*) >= 2"""
VIDEO_TYPE_COUNTS_STREAM_SQL = RECORDS_CTE + "SELECT type, count(*) AS records FROM ok GROUP BY type"
VIDEO_FILE_AUDIT_SQL = RECORDS_CTE + """
, per_line AS (
  SELECT v.file_name, v.line_no, v.arrived_at, v.line,
         v.line_no > 1 AND NOT coalesce(r.wf AND len(r.fs) = 10, false) AS bad,
         v.line_no > 1 AND EXISTS (SELECT 1 FROM video_files e WHERE e.file_name = v.file_name
                                   AND e.line = v.line AND e.line_no < v.line_no) AS repeated
  FROM video_files v LEFT JOIN recs r USING (file_name, line_no)
)
SELECT file_name, max(arrived_at) AS arrived_at, count(*) FILTER (WHERE line_no > 1) AS record_lines,
       count(*) FILTER (WHERE bad) AS rejected_lines, count(*) FILTER (WHERE repeated)
         AS repeated_lines,
       count(*) FILTER (WHERE line_no > 1) = 0 AS header_only
FROM per_line GROUP BY file_name"""
VIDEO_CATEGORY_SHARE_PER_DAY_SQL = RECORDS_CTE + """
, per_type AS (
  SELECT uploaded_at::DATE AS upload_date, type, sum(views)::BIGINT AS views
  FROM latest WHERE uploaded_at IS NOT NULL AND views IS NOT NULL GROUP BY ALL
)
SELECT upload_date, type, views,
       CASE WHEN sum(views) OVER (PARTITION BY upload_date) > 0
            THEN views / sum(views) OVER (PARTITION BY upload_date) END AS share
FROM per_type"""
VIDEO_DAILY_VIEW_GAIN_SQL = RECORDS_CTE + """
, closing AS (
  SELECT link_href, arrived_at::DATE AS day,
         arg_max(views, (arrived_at, file_name, line_no)) AS views
  FROM metrics WHERE link_href IS NOT NULL AND views IS NOT NULL GROUP BY ALL
)
SELECT *, views - lag(views) OVER (PARTITION BY link_href ORDER BY day) AS gain FROM closing"""


VIDEO_VIEWS_CUBE_SQL = RECORDS_CTE + '''
SELECT grouping(type) = 1 AS all_types, grouping(upload_month) = 1 AS all_months, type, upload_month,
       count(*) AS videos, coalesce(sum(views), 0)::BIGINT AS total_views
FROM (SELECT type, date_trunc('month', uploaded_at)::DATE AS upload_month, views FROM latest)
GROUP BY CUBE (type, upload_month) HAVING count(*) > 0'''
VIDEO_TITLE_HISTORY_SQL = RECORDS_CTE + '''
, seen AS (
  SELECT DISTINCT ON (link_href, arrived_at) link_href, arrived_at, title, type FROM metrics
  WHERE link_href IS NOT NULL ORDER BY link_href, arrived_at, file_name DESC, line_no DESC
), changes AS (
  SELECT *, row_number() OVER w = 1 OR lag(title) OVER w IS DISTINCT FROM title
            OR lag(type) OVER w IS DISTINCT FROM type AS changed
  FROM seen WINDOW w AS (PARTITION BY link_href ORDER BY arrived_at)
)
SELECT link_href, title, type, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY link_href ORDER BY arrived_at) AS valid_to
FROM changes WHERE changed'''
