"""Video statistics CSV files: records, typed metrics and the current state of every video.

Input rows are the files' lines (``file_name, line_no, line, arrived_at``); line 1 of a file is
its header. Per-line parsing is a column expression, so the same functions serve a stream of
arriving files. "Current" statistics are each video's record from the newest file, found with a
``max_by`` aggregate: a video that recurs in half of all files is reduced inside each task before
the shuffle instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.csvline import csv_fields
from tallyflow.functions.once import with_computed
from tallyflow.functions.text import parse_timestamp_text
from tallyflow.operators.messages import latest_per_key
from tallyflow.operators.sequence import previous_in_key

# The declared columns of a statistics file, in order.
VIDEO_COLUMNS = ("link", "link-href", "title", "type", "date", "view", "dm-count", "like",
                 "coin", "collect")
VIDEO_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in VIDEO_COLUMNS])
# Field names used in output tables (no hyphens).
OUTPUT_NAMES = tuple(c.replace("-", "_") for c in VIDEO_COLUMNS)
RECENCY = ["arrived_at", "file_name", "line_no"]

# Unit forms of the count fields: '<n>播放 ·' plays, '<x.y>万播放 ·' ten-thousands of plays,
# '<n>弹幕' on-screen comments.
PLAYS = r"^([0-9]+)播放 ·\z"
PLAYS_WAN = r"^([0-9]+(?:\.[0-9]+)?)万播放 ·\z"
DANMAKU = r"^([0-9]+)弹幕\z"


def record_lines(lines: DataFrame) -> DataFrame:
    """Record lines (every line after line 1) with ``_fields`` and ``_ok`` (ten fields)."""
    return (with_computed(lines.where(F.col("line_no") > 1), _fields=csv_fields("line"))
            .withColumn("_ok", F.coalesce(F.size("_fields") == len(VIDEO_COLUMNS), F.lit(False))))


def video_rows(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Accepted records as ``*keep`` plus the ten declared string fields (hyphens as '_')."""
    recs = record_lines(lines).where("_ok")
    return recs.select(*keep, *[F.col("_fields")[i].alias(name)
                                for i, name in enumerate(OUTPUT_NAMES)])


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Record lines without exactly ten well-formed fields: ``file_name, line_no, line``."""
    return record_lines(lines).where(~F.col("_ok")).select("file_name", "line_no", "line")


def _digits(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def _views(c: Column) -> Column:
    wan = F.regexp_extract(c, PLAYS_WAN, 1)
    return (F.when(c.rlike(PLAYS), F.regexp_extract(c, PLAYS, 1).try_cast("bigint"))
            .when(c.rlike(PLAYS_WAN),
                  (wan.try_cast("decimal(24,4)") * 10000).cast("bigint")))


def video_metrics(lines: DataFrame) -> DataFrame:
    """Typed records: counts without unit suffixes, placeholder words as null, upload time."""
    rows = video_rows(lines, keep=("file_name", "line_no", "arrived_at"))
    return rows.select(
        "file_name", "line_no", "arrived_at", "link_href", "title", "type",
        parse_timestamp_text("date").alias("uploaded_at"),
        _views(F.col("view")).alias("views"),
        F.when(F.col("dm_count").rlike(DANMAKU),
               F.regexp_extract("dm_count", DANMAKU, 1).try_cast("bigint")).alias("danmaku"),
        _digits(F.col("like")).alias("likes"),
        _digits(F.col("coin")).alias("coins"),
        _digits(F.col("collect")).alias("collects"))


LATEST_COLUMNS = ["link_href", "title", "type", "uploaded_at", "views", "danmaku", "likes",
                  "coins", "collects", "file_name", "arrived_at"]


def latest_stats(metrics: DataFrame, columns=tuple(LATEST_COLUMNS)) -> DataFrame:
    """One row per video: ``columns`` of its record from the newest (arrived_at, file_name, line_no).

    Only these columns and the ones that order records are shuffled.
    """
    carried = dict.fromkeys(["link_href", *columns, *RECENCY])
    keyed = metrics.where(F.col("link_href").isNotNull()).select(*carried)
    return latest_per_key(keyed, "link_href", RECENCY).select(*columns)


def type_summary(latest: DataFrame) -> DataFrame:
    """Per type (null is a group): videos, total views and total likes (0 when none)."""
    return latest.groupBy("type").agg(
        F.count(F.lit(1)).alias("videos"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("total_likes"))


def top_liked(latest: DataFrame, k: int = 5) -> DataFrame:
    """The k most liked videos per type (ties by link_href): ``type, rank, link_href, title, likes``.

    ``rank <= k`` is planned as a window group limit, so at most k rows per type and task reach
    the final ranking.
    """
    usable = latest.where(F.col("type").isNotNull() & F.col("likes").isNotNull())
    w = Window.partitionBy("type").orderBy(F.desc("likes"), F.asc("link_href"))
    return (usable.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("type", F.col("rank").cast("int"), "link_href", "title", "likes"))


def uploads_per_day(latest: DataFrame) -> DataFrame:
    """Distinct videos per upload date and type (current records, known upload time)."""
    return (latest.where(F.col("uploaded_at").isNotNull())
            .groupBy(F.to_date("uploaded_at").alias("upload_date"), "type")
            .agg(F.count(F.lit(1)).alias("videos")))


def like_growth(metrics: DataFrame) -> DataFrame:
    """Per video with two or more liked records: first and latest likes and their difference."""
    usable = metrics.where(F.col("link_href").isNotNull() & F.col("likes").isNotNull())
    order = F.struct(*RECENCY)
    grown = usable.groupBy("link_href").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by("likes", order).alias("first_likes"),
        F.max_by("likes", order).alias("latest_likes"))
    return (grown.where(F.col("records") >= 2)
            .withColumn("growth", F.col("latest_likes") - F.col("first_likes")))


def daily_view_gain(metrics: DataFrame) -> DataFrame:
    """Per video and day of arrival: ``link_href, day, views, gain``.

    ``views`` are those of the day's newest record and ``gain`` what they added to the video's closest
    earlier day (null on its first). The window sees one row per video and day.
    """
    usable = metrics.where(F.col("link_href").isNotNull() & F.col("views").isNotNull())
    closing = usable.groupBy("link_href", F.to_date("arrived_at").alias("day")).agg(
        F.max_by("views", F.struct(*RECENCY)).alias("views"))
    before = F.lag("views").over(Window.partitionBy("link_href").orderBy("day"))
    return closing.withColumn("gain", F.col("views") - before)


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: arrival, record lines, rejected lines, lines repeating an earlier line, and
    whether the file holds only its header.

    A line repeats an earlier one when the same text occurs on a smaller line number, so each
    distinct text of a file contributes (occurrences - 1) repeats; that is two small aggregations.
    """
    recs = lines.select("file_name", "line_no", "arrived_at", "line",
                        F.when(F.col("line_no") > 1,
                               F.coalesce(F.size(csv_fields("line")) == len(VIDEO_COLUMNS),
                                          F.lit(False))).alias("_ok"))
    by_text = (recs.groupBy("file_name", "line")
               .agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("_records"),
                    F.count(F.lit(1)).alias("_copies"),
                    F.count(F.when(F.col("line_no") > 1, F.when(~F.col("_ok"), 1))).alias("_bad"),
                    F.max("arrived_at").alias("arrived_at")))
    per_file = by_text.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.sum("_records").cast("bigint").alias("record_lines"),
        F.sum("_bad").cast("bigint").alias("rejected_lines"),
        F.sum(F.least(F.col("_copies") - 1, F.col("_records"))).cast("bigint")
        .alias("repeated_lines"))
    return per_file.withColumn("header_only", F.col("record_lines") == 0)


def category_share_per_day(latest: DataFrame) -> DataFrame:
    """Per upload day and type: current views and their share of the day's views.

    ``upload_date, type, views, share``; videos without upload time or views are left out, and a
    day whose views are all zero has a null share. The per-day total is a window over the already
    aggregated (day, type) rows, a few dozen per day.
    """
    per_type = (latest.where(F.col("uploaded_at").isNotNull() & F.col("views").isNotNull())
                .groupBy(F.to_date("uploaded_at").alias("upload_date"), "type")
                .agg(F.sum("views").cast("bigint").alias("views")))
    day_total = F.sum("views").over(Window.partitionBy("upload_date"))
    return per_type.withColumn("share", F.when(day_total > 0, F.col("views") / day_total))


def views_cube(latest: DataFrame) -> DataFrame:
    """Videos and views by type and upload month, with subtotals for each and the grand total.

    ``all_types, all_months, type, upload_month, videos, total_views``: the flags tell a total from a group
    of videos without a type or upload time. No video gives no rows.
    """
    month = F.trunc(F.to_date("uploaded_at"), "month").alias("upload_month")
    return (latest.select("type", month, "views").cube("type", "upload_month")
            .agg(F.grouping("type").cast("boolean").alias("all_types"),
                 F.grouping("upload_month").cast("boolean").alias("all_months"),
                 F.count(F.lit(1)).alias("videos"),
                 F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"))
            .where("videos > 0")
            .select("all_types", "all_months", "type", "upload_month", "videos", "total_views"))


SIGHTING = ["link_href", "arrived_at", "file_name", "line_no", "title", "type"]


def sightings(metrics: DataFrame) -> DataFrame:
    """One row per video and time of arrival, from the last record of that time."""
    others = [c for c in SIGHTING if c not in ("link_href", "arrived_at")]
    last = F.max_by(F.struct(*others), F.struct("file_name", "line_no")).alias("last")
    return (metrics.where(F.col("link_href").isNotNull()).groupBy("link_href", "arrived_at").agg(last)
            .select("link_href", "arrived_at", "last.*"))


def title_versions(seen: DataFrame) -> DataFrame:
    """``link_href, title, type, valid_from, valid_to`` from ``sightings``.

    Sightings in a row with the same title and type are one version. It is valid from the first of them
    until the next version, whose start is null for the current one. A video that is in most files is
    spread over tasks; only its versions come together.
    """
    rows = previous_in_key(seen, "link_href", ["arrived_at"], ["arrived_at", "title", "type"])
    same = F.col("title").eqNullSafe(F.col("prev_title")) & F.col("type").eqNullSafe(F.col("prev_type"))
    changes = rows.where(F.col("prev_arrived_at").isNull() | ~same)
    following = F.lead("arrived_at").over(Window.partitionBy("link_href").orderBy("arrived_at"))
    return changes.select("link_href", "title", "type", F.col("arrived_at").alias("valid_from"),
                          following.alias("valid_to"))
