"""Topic records and the messages inside them: decode, dedupe, sequence checks, delays, publish.

Records carry a message connector's columns (``key, value, topic, partition, offset,
timestamp``). Per-record work is column expressions, so the same transforms run on a topic
stream. Order-dependent checks (gaps between a producer's numbers, exact delay percentiles) use
the range-block operators, which keep a producer that sends a large share of the traffic from
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.messages import decode_message, encode_message, \
    json_field_types, json_text_field, parse_message_fields
from tallyflow.functions.errors import check_on_error, fail_on
from tallyflow.functions.once import with_computed
from tallyflow.functions.text import parse_timestamp_text
from tallyflow.functions.timecols import micros_since_epoch, start_of, wall_clock_to_instant
from tallyflow.operators.sequence import number_within_key, prefix_max_in_key, previous_in_key, \
    rows_at_ranks

MESSAGE_TOPIC = "demo-messages"
HEARTBEAT_TOPIC = "heartbeats"
SESSION_GAP_SECONDS = 300


def of_topic(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Records of one topic (the filter reaches the parquet scan or the subscription)."""
    return records.where(F.col("topic") == topic)


def with_decoded(records: DataFrame) -> DataFrame:
    parsed = with_computed(records, _fields=parse_message_fields("value"))
    return with_computed(parsed, _msg=decode_message("value", "_fields")).drop("_fields")


def json_decode_messages(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                         on_error: str = "drop") -> DataFrame:
    """Accepted records as ``*keep, threadName, number, createTime``; the record key is unused.

    ``on_error="drop"`` leaves undecodable records out (``decode_rejects`` lists them);
    ``"fail"`` stops the job at the first one.
    """
    check_on_error(on_error)
    decoded = with_decoded(records)
    if on_error == "fail":
        decoded = fail_on(decoded, ~F.col("_msg.ok"),
                          F.concat(F.lit("not a message: "),
                                   F.coalesce(F.col("value").cast("string"), F.lit(""))))
    return (decoded.where(F.col("_msg.ok"))
            .select(*keep, "_msg.threadName", "_msg.number", "_msg.createTime"))


def decode_rejects(records: DataFrame) -> DataFrame:
    """Records whose value is no message: ``partition, offset, key, value`` as UTF-8 text."""
    return (with_decoded(records).where(~F.col("_msg.ok"))
            .select("partition", "offset", F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value")))


def deliveries_once(records: DataFrame, within: str | None = None, ts: str = "timestamp"
                    ) -> DataFrame:
    """One record per (partition, offset): a record delivered again is the same row.

    On a stream, plain ``dropDuplicates`` remembers every position ever seen (exact, but the state
    grows with the topic). With ``within`` (for example ``"1 hour"``) a position is remembered
    only until the record-time watermark passes it by that much, which bounds the state; a copy
    arriving later than that would be kept again.
    """
    if within is None:
        return records.dropDuplicates(["partition", "offset"])
    event = F.col(ts)
    if isinstance(records.schema[ts].dataType, T.TimestampNTZType):
        event = wall_clock_to_instant(ts)
    return (records.withColumn("_event", event).withWatermark("_event", within)
            .dropDuplicatesWithinWatermark(["partition", "offset"]).drop("_event"))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Topic positions present on two or more rows: ``topic, partition, offset, copies``."""
    return (records.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def sequence_gaps(messages: DataFrame) -> DataFrame:
    """Numbers skipped between a producer's consecutive messages in (partition, offset) order.

    ``threadName, after_offset, missing_from, missing_to, missing``; a drop to a smaller number
    is a restart, not a gap.
    """
    usable = messages.where(F.col("threadName").isNotNull() & F.col("number").isNotNull())
    paired = previous_in_key(usable.select("threadName", "partition", "offset", "number"),
                             "threadName", ["partition", "offset"], ["number", "offset"])
    # Numbers may reach the ends of 32 bits, where the next one needs more.
    paired = (paired.withColumn("number", F.col("number").cast("bigint"))
              .withColumn("prev_number", F.col("prev_number").cast("bigint")))
    gaps = paired.where(F.col("number") > F.col("prev_number") + 1)
    return gaps.select(
        "threadName",
        F.col("prev_offset").alias("after_offset"),
        (F.col("prev_number") + 1).cast("int").alias("missing_from"),
        (F.col("number") - 1).cast("int").alias("missing_to"),
        (F.col("number") - F.col("prev_number") - 1).cast("bigint").alias("missing"))


def producer_restarts(messages: DataFrame) -> DataFrame:
    """Per producer: messages, runs (messages numbered 0), first and last offset."""
    return (messages.where(F.col("threadName").isNotNull())
            .groupBy("threadName")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("number") == 0, 1)).alias("runs"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def latency_summary(messages: DataFrame, percents: tuple[int, ...] = (50, 95)) -> DataFrame:
    """Per producer: messages, nearest-rank delay percentiles and the maximum delay, in ms.

    The delay is the record timestamp minus the message's stated creation time. Percentiles are
    exact: the ceil(p * n)-th smallest delay is found from per-block counts of each producer's
    sorted delays, so only a handful of rows per producer is ever joined or gathered.
    """
    created = parse_timestamp_text("createTime")
    delays = (messages.where(F.col("threadName").isNotNull() & created.isNotNull())
              .select("threadName", "partition", "offset",
                      (micros_since_epoch("timestamp") - micros_since_epoch(created))
                      .alias("delay_us")))
    labels = [f"p{p}" for p in percents] + ["max"]
    # ceil(n * p / 100) in integer arithmetic; the n-th smallest is the maximum.
    ranks = F.array(*[F.expr(f"(rows * {int(p)} + 99) div 100") for p in percents], F.col("rows"))
    picked = rows_at_ranks(delays, "threadName", ["delay_us", "partition", "offset"], ranks, labels)
    ms = 1000.0
    return (picked.groupBy("threadName")
            .agg(F.max("rows").alias("messages"),
                 *[(F.max(F.when(F.col("label") == name, F.col("delay_us"))) / ms)
                   .alias(f"{name}_ms") for name in labels]))


def latest_per_key(records: DataFrame, key: str, order: list[str], name: str = "_latest"
                   ) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, as ``key`` plus the row's other columns.

    ``max_by`` is an aggregate, so a hot key is reduced inside each task before the shuffle.
    """
    others = [c for c in records.columns if c != key]
    latest = records.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias(name))
    return latest.select(key, *[F.col(f"{name}.{c}").alias(c) for c in others])


def sequence_per_key(outbox: DataFrame, key: str = "producer",
                     order: tuple[str, ...] = ("created_at", "outbox_id")) -> DataFrame:
    """Number each producer's rows from 0 in ``order`` (skew-safe keyed row number).

    Message numbers are 32-bit integers, as in the message format.
    """
    numbered = number_within_key(outbox, key, list(order), name="number", start=0)
    return numbered.withColumn("number", F.col("number").cast("int"))


def json_encode_messages(numbered: DataFrame, key: str = "producer",
                         created: str = "created_at", id_col: str = "outbox_id",
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col, key, value, *keep``: the producer as key and the JSON message as value (text)."""
    return numbered.select(id_col, F.col(key).alias("key"),
                           encode_message(key, "number", created).alias("value"), *keep)


def throughput_per_minute(messages: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Per minute of record time: ``minute_start, messages, producers`` (distinct names)."""
    minute = F.window(ts, "1 minute").start.alias("minute_start")
    return (messages.where(F.col("threadName").isNotNull())
            .groupBy(minute)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("threadName").alias("producers")))


def activity_spans(messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``threadName, stretch, first_at, last_at, messages`` per producer and stretch of the gap's length.

    Messages of one stretch are never further apart than the gap, so they share a session, and
    sessions can be found from these few rows instead of from every message.
    """
    return (messages.where(F.col("threadName").isNotNull())
            .groupBy("threadName", F.window("timestamp", f"{gap_seconds} seconds").start.alias("stretch"))
            .agg(F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"),
                 F.count(F.lit(1)).alias("messages")))


def merged_spans(spans: DataFrame) -> DataFrame:
    """One row per producer and stretch for spans that were found in different batches."""
    return spans.groupBy("threadName", "stretch").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("messages").alias("messages"))


def sessions(spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``threadName, session_start, session_end, messages`` from ``activity_spans``.

    A session ends where a producer's next message is more than ``gap_seconds`` away.
    """
    order = Window.partitionBy("threadName").orderBy("stretch")
    silent_from = F.lag("last_at").over(order) + F.expr(f"INTERVAL {gap_seconds} SECONDS")
    opens = F.when(F.col("first_at") <= silent_from, 0).otherwise(1)
    return (spans.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
            .groupBy("threadName", "session")
            .agg(F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"),
                 F.sum("messages").alias("messages"))
            .drop("session"))


def with_hosts(messages: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """``partition, offset, threadName, number, host, heartbeat_at``: who sent each message.

    The host is the one that the producer's latest heartbeat at or before the message's record time
    names; of equal times the greatest (partition, offset) counts. Both are put in one order per
    producer, where the latest heartbeat is a running maximum, so a busy producer is spread over
    tasks and nothing is joined pair by pair.
    """
    beat = F.struct("timestamp", "partition", "offset", F.col("host").alias("host"))
    named = (heartbeats.withColumn("host", json_text_field("value", "host"))
             .where(F.col("key").isNotNull() & F.col("host").isNotNull())
             .select(F.col("key").cast("string").alias("threadName"), "timestamp", "partition", "offset",
                     F.lit(None).cast("int").alias("number"), beat.alias("beat"),
                     F.lit(0).alias("is_message")))
    rows = named.unionByName(messages.select(
        "threadName", "timestamp", "partition", "offset", "number",
        F.lit(None).cast(named.schema["beat"].dataType).alias("beat"), F.lit(1).alias("is_message")))
    found = prefix_max_in_key(rows, "threadName", ["timestamp", "is_message", "partition", "offset"],
                              "beat", "latest")
    return found.where("is_message = 1").select(
        "partition", "offset", "threadName", "number", "latest.host",
        F.col("latest.timestamp").alias("heartbeat_at"))


def hourly_summary(records: DataFrame) -> DataFrame:
    """What each hour of record time holds, per topic and partition.

    ``topic, partition, hour_start, records, first_offset, last_offset, value_bytes``
    """
    return (records.groupBy("topic", "partition", F.window("timestamp", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")).alias("value_bytes")))


def silences(found: DataFrame, clock: Column, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``threadName, last_seen, alert_at, resumed_at``: the silences after ``sessions``.

    A producer is silent when its next message is more than ``gap_seconds`` away. The last silence, with
    a null ``resumed_at``, counts once the ``clock`` is past ``alert_at``.
    """
    resumed = F.lead("session_start").over(Window.partitionBy("threadName").orderBy("session_start"))
    alert = F.col("session_end") + F.expr(f"INTERVAL {gap_seconds} SECONDS")
    return (found.select("threadName", F.col("session_end").alias("last_seen"), alert.alias("alert_at"),
                         resumed.alias("resumed_at"))
            .where(F.col("resumed_at").isNotNull() | (F.col("alert_at") < clock)))


UNSEEN = ("threadName string, minute timestamp_ntz, first_beat timestamp_ntz, last_beat timestamp_ntz, "
          "partition int, offset bigint, number int, sent_at timestamp_ntz")


def beats_and_messages(records: DataFrame) -> DataFrame:
    """Heartbeats and messages of a stream of all topics as rows of one table (columns ``UNSEEN``).

    A heartbeat row stands for a producer's heartbeats of one minute, a message row for one message.
    """
    def row(frame: DataFrame, **values: Column | str) -> DataFrame:
        fields = [field.split() for field in UNSEEN.split(", ")]
        return frame.select(*[(F.col(values[name]) if name in values else F.lit(None)).cast(kind).alias(name)
                              for name, kind in fields])

    beats = (of_topic(records, HEARTBEAT_TOPIC).where(F.col("key").isNotNull())
             .select(F.col("key").cast("string").alias("of"), start_of("timestamp", "minute").alias("minute"), "timestamp"))
    sent = (json_decode_messages(of_topic(records), keep=("partition", "offset", "timestamp"))
            .where(F.col("threadName").isNotNull()).withColumn("minute", start_of("timestamp", "minute")))
    return row(beats, threadName="of", minute="minute", first_beat="timestamp", last_beat="timestamp").unionByName(
        row(sent, threadName="threadName", minute="minute", partition="partition", offset="offset", number="number",
            sent_at="timestamp"))


def without_heartbeat(rows: DataFrame) -> DataFrame:
    """Rows of ``beats_and_messages`` without messages that have a heartbeat within a minute.

    The first and the last heartbeat of each minute are enough to tell, so a message is compared with
    three rows at most.
    """
    beats = (rows.where("sent_at is null").groupBy("threadName", "minute")
             .agg(F.min("first_beat").alias("first_beat"), F.max("last_beat").alias("last_beat")))
    near = beats.select(F.col("threadName").alias("of"), "first_beat", "last_beat", F.explode(F.array(*[
        F.col("minute") + F.expr(f"INTERVAL {n} MINUTES") for n in (-1, 0, 1)])).alias("around"))
    minute = F.expr("INTERVAL 1 MINUTE")
    close = [near[c].between(F.col("sent_at") - minute, F.col("sent_at") + minute) for c in ("first_beat", "last_beat")]
    sent = (rows.where("sent_at is not null").dropDuplicates(["partition", "offset"]).drop("first_beat", "last_beat")
            .join(near, (F.col("threadName") == F.col("of")) & (F.col("minute") == F.col("around"))
                  & (close[0] | close[1]), "left_anti"))
    return beats.unionByName(sent, allowMissingColumns=True).select(*rows.columns)


def peak_active(sessions: DataFrame) -> DataFrame:
    """``hour_start, peak, peak_at``: how many sessions ran at once at most in each hour, and since when.

    Both ends of a session belong to it, and a session counts in every hour it touches. Starts and ends
    are counted per instant, then swept minute by minute: a minute begins with what the earlier
    ones of its hour left running. So a busy hour is spread over up to sixty tasks.
    """
    hours = sessions.select("session_start", "session_end", F.explode(F.sequence(
        start_of("session_start", "hour"), start_of("session_end", "hour"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    ends = F.when(F.col("session_end") < F.col("hour_start") + F.expr("INTERVAL 1 HOUR"), F.col("session_end"))
    events = hours.select("hour_start", F.inline(F.array(
        F.struct(F.greatest("session_start", "hour_start").alias("at"), F.lit(1).alias("begin"), F.lit(0).alias("end")),
        F.struct(ends.alias("at"), F.lit(0).alias("begin"), F.lit(1).alias("end"))))).where("at is not null")
    moments = (events.groupBy("hour_start", "at").agg(F.sum("begin").alias("begin"), F.sum("end").alias("end"))
               .withColumn("minute", start_of("at", "minute")))
    earlier = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("hour_start", "minute").agg(F.sum(F.col("begin") - F.col("end")).alias("change"))
               .select("minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("running")))
    so_far = Window.partitionBy("minute").orderBy("at")
    # Sessions that end at an instant are still active in it.
    active = F.col("running") + F.sum(F.col("begin") - F.col("end")).over(so_far) + F.col("end")
    return (moments.join(carried, "minute").withColumn("less", -active).groupBy("hour_start")
            .agg(F.min(F.struct("less", "at")).alias("best"))
            .select("hour_start", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("peak_at")))


def field_types(records: DataFrame) -> DataFrame:
    """``topic, field, json_type, records, first_at, last_at``: what the JSON objects of each topic hold.

    Every record counts once, however often it was delivered. Values that are no JSON object are left out.
    Values are parsed before records are compared, so only names and types move.
    """
    once = (records.select("topic", "partition", "offset", "timestamp", json_field_types("value").alias("fields"))
            .dropDuplicates(["topic", "partition", "offset"]))
    return (once.select("topic", "timestamp", F.inline("fields")).groupBy("topic", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at")))
