"""Jobs over ``topic_records`` (a message topic's records) and ``outbox`` (messages to publish).

Stream jobs read the topic as a stream from a folder holding the connector's columns (with a
message broker, ``stream_topic_records(..., source_format="kafka")`` reads the same columns) and
keep a checkpoint, so a restart resumes after the last processed offset.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import parse_timestamp_text
from tallyflow.operators import messages as M
from tallyflow.operators.words import sliding_window_count
from tallyflow.session import run_dir
from tallyflow.sources.streams import stream_table, stream_topic_records
from tallyflow.sources.tables import read_table
from tallyflow.streaming.sinks import BatchTable, SnapshotTable, run_to_end, sink_append, \
    sink_snapshot_table, sink_topic_records
from tallyflow.streaming.upsert import KeyedTable, UpsertTable, sink_keyed_table, sink_upsert_table

TOPIC = M.MESSAGE_TOPIC
SPANS = ("threadName string, stretch timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, "
         "messages bigint")
DECODED = ["partition", "offset", "threadName", "number", "createTime"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.of_topic(read_table(spark, data_dir, "topic_records"))


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.of_topic(stream_table(spark, data_dir, "topic_records"))


def consume_job(records: DataFrame, out_dir: str, exactly_once: bool = False,
                trigger: str | None = None, dedupe_within: str | None = None) -> DataFrame:
    """Decode a topic stream into ``<out>/messages``; undecodable records go to ``<out>/rejects``.

    With ``exactly_once`` a record delivered again at the same (partition, offset) is dropped;
    the positions seen are kept in the query's state, so this holds across restarts too.
    ``dedupe_within`` bounds that state by record time (see ``deliveries_once``).
    """
    source = M.deliveries_once(records, dedupe_within) if exactly_once else records
    decoded = M.json_decode_messages(source, keep=("partition", "offset"))
    messages = sink_append(decoded, f"{out_dir}/messages", f"{out_dir}/_checkpoints/messages",
                           trigger=trigger)
    rejects = sink_append(M.decode_rejects(records), f"{out_dir}/rejects",
                          f"{out_dir}/_checkpoints/rejects", trigger=trigger)
    run_to_end(messages, rejects)
    return records.sparkSession.read.schema(decoded.schema).parquet(f"{out_dir}/messages")


def message_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable message of the topic, repeated deliveries included."""
    return consume_job(_stream(spark, data_dir), run_dir(spark, "message_consume"))


def message_consume_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with repeated deliveries removed, one per topic position."""
    return consume_job(_stream(spark, data_dir), run_dir(spark, "message_consume_exactly_once"),
                       exactly_once=True)


def message_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the message topic whose value cannot be decoded."""
    return M.decode_rejects(_records(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic positions delivered more than once, over all topics."""
    return M.duplicate_deliveries(read_table(spark, data_dir, "topic_records")
                                  .select("topic", "partition", "offset"))


def topic_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON fields and types each topic carries and since when, to notice changes by producers."""
    return M.field_types(read_table(spark, data_dir, "topic_records"))


def _messages_once(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    records = _records(spark, data_dir).select("partition", "offset", "value", *extra)
    return M.json_decode_messages(M.deliveries_once(records), keep=("partition", "offset", *extra))


def message_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers lost between a producer's consecutive messages."""
    return M.sequence_gaps(_messages_once(spark, data_dir))


def producer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and numbering restarts per producer."""
    return M.producer_restarts(_messages_once(spark, data_dir))


def message_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer delay percentiles between creation time and record time."""
    return M.latency_summary(_messages_once(spark, data_dir, extra=("timestamp",)))


def producer_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct producers per minute of record time (deliveries counted once)."""
    return M.throughput_per_minute(_messages_once(spark, data_dir, extra=("timestamp",)))


def message_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per producer in 10 s windows sliding by 5 s, kept as a complete stream result."""
    return window_counts_job(_stream(spark, data_dir), run_dir(spark, "message_window_counts"))


def window_counts_job(records: DataFrame, out: str) -> DataFrame:
    """Count a topic stream's messages per window; a later call with the same folder resumes."""
    messages = M.json_decode_messages(records, keep=())
    timed = (messages.where(F.col("threadName").isNotNull())
             .withColumn("ts", parse_timestamp_text("createTime"))
             .where(F.col("ts").isNotNull()))
    counts = sliding_window_count(timed, "ts", "threadName")
    q = sink_snapshot_table(counts, f"{out}/counts", f"{out}/_checkpoints/counts")
    run_to_end(q)
    return SnapshotTable(f"{out}/counts").read(records.sparkSession, schema=counts.schema)


def sessions_job(records: DataFrame, out: str) -> DataFrame:
    """Every producer's sessions from a topic stream; a later call resumes.

    Repeated deliveries are dropped by the query's state. Each batch is merged into a small table of
    activity spans, of which only the parts with the batch's producers are rewritten. Sessions follow
    from the spans, so late messages can join them.
    """
    once = M.json_decode_messages(M.deliveries_once(records), keep=("timestamp",))
    spans = KeyedTable(f"{out}/spans", "threadName", M.merged_spans)
    run_to_end(sink_keyed_table(once, spans, f"{out}/_checkpoints/sessions", M.activity_spans))
    return M.sessions(spans.read(records.sparkSession, SPANS))


def producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each producer was sending: stretches without more than five minutes of silence."""
    return sessions_job(_stream(spark, data_dir), run_dir(spark, "producer_sessions"))


def _move_on(clock: SnapshotTable, batch: DataFrame, batch_id: int) -> None:
    """Set the clock to the greatest record time so far."""
    times = batch.select(F.col("timestamp").alias("now")).unionByName(
        clock.read(batch.sparkSession, "now timestamp_ntz", before=batch_id))
    clock.write(times.agg(F.max("now").alias("now")), batch_id)


def _now(clock: SnapshotTable, spark: SparkSession) -> Column:
    return F.lit(clock.read(spark, "now timestamp_ntz").agg(F.max("now")).first()[0]).cast("timestamp_ntz")


def lone_messages_job(records: DataFrame, out: str) -> DataFrame:
    """Messages without a heartbeat of their producer within a minute, from a stream of all topics.

    A table keeps messages that have none so far, and one row for each producer's minute with heartbeats.
    A batch rewrites only the parts with its producers. Once the clock, which any record moves on, is more
    than a minute past a message, it is appended to ``<out>/reported``, a single time. The returned table
    tells what is known now, without messages whose heartbeat arrived late. A later call resumes.
    """
    spark = records.sparkSession
    open_rows = KeyedTable(f"{out}/open", "threadName", M.without_heartbeat)
    clock, reported = SnapshotTable(f"{out}/clock"), BatchTable(f"{out}/reported")
    columns = ["partition", "offset", "threadName", "number", "sent_at"]

    def known() -> DataFrame:
        return open_rows.read(spark, M.UNSEEN).select(*columns).where(
            F.col("sent_at") + F.expr("INTERVAL 1 MINUTE") < _now(clock, spark))

    def watch(batch: DataFrame, batch_id: int) -> None:
        open_rows.merge(M.beats_and_messages(batch), batch_id)
        _move_on(clock, batch, batch_id)
        before = reported.read(batch.sparkSession, "partition int, offset bigint", before=batch_id)
        reported.write(known().join(before, ["partition", "offset"], "left_anti"), batch_id)

    run_to_end(records.writeStream.option("checkpointLocation", f"{out}/_checkpoints/open")
               .trigger(availableNow=True).foreachBatch(watch).start())
    return known()


def messages_without_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose producer sent no heartbeat within a minute of them."""
    return lone_messages_job(stream_table(spark, data_dir, "topic_records"),
                             run_dir(spark, "messages_without_heartbeat"))


def silence_job(records: DataFrame, out: str) -> DataFrame:
    """Alerts for producers that fell silent, from a stream of all topics; a later call resumes.

    Each batch updates the activity spans of its producers and the clock, which any record moves on.
    Silences that this opens are appended to ``<out>/raised`` at once, each a single time. The returned table
    tells what is known now: when producers sent again, and no silence that a late message filled.
    """
    spark = records.sparkSession
    spans, clock = KeyedTable(f"{out}/spans", "threadName", M.merged_spans), SnapshotTable(f"{out}/clock")
    raised = BatchTable(f"{out}/raised")
    alert = "threadName string, last_seen timestamp_ntz, alert_at timestamp_ntz"

    def known() -> DataFrame:
        found = M.sessions(spans.read(spark, SPANS))
        return M.silences(found, _now(clock, spark))

    def watch(batch: DataFrame, batch_id: int) -> None:
        messages = M.json_decode_messages(M.of_topic(batch), keep=("timestamp",))
        spans.merge(M.activity_spans(messages), batch_id)
        _move_on(clock, batch, batch_id)
        opened = known().where("resumed_at is null").select("threadName", "last_seen", "alert_at")
        before = raised.read(batch.sparkSession, alert, before=batch_id)
        raised.write(opened.join(before, ["threadName", "last_seen"], "left_anti"), batch_id)

    run_to_end(records.writeStream.option("checkpointLocation", f"{out}/_checkpoints/silence")
               .trigger(availableNow=True).foreachBatch(watch).start())
    return known()


def producer_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each producer fell silent for more than five minutes, and when it sent again."""
    return silence_job(stream_table(spark, data_dir, "topic_records"), run_dir(spark, "producer_silence_alerts"))


def peak_active_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of producers that were sending at the same time, hour by hour."""
    spans = M.activity_spans(_messages_once(spark, data_dir, extra=("timestamp",)))
    return M.peak_active(M.sessions(spans))


def message_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host that sent each message, from its producer's latest heartbeat."""
    beats = M.of_topic(read_table(spark, data_dir, "topic_records"), M.HEARTBEAT_TOPIC)
    return M.with_hosts(_messages_once(spark, data_dir, extra=("timestamp",)), beats)


def archive_job(records: DataFrame, out: str) -> DataFrame:
    """Archive a stream of records in folders by topic and hour, each once; a later call resumes.

    Returns the archived records with their own columns. Folder names are separate columns, so
    reading them back can't change a topic's name. A batch adds one file to an hour for each partition of
    the topic, so hours have few files, and a very full one is still written by several tasks.
    """
    once = records.dropDuplicates(["topic", "partition", "offset"])
    hour = F.replace(F.substring(F.col("timestamp").cast("string"), 1, 13), F.lit(" "), F.lit("T"))
    filed = once.withColumns({"of_topic": F.col("topic"), "of_hour": hour}).repartition("of_topic", "of_hour", "partition")
    run_to_end(sink_append(filed,
                           f"{out}/archive", f"{out}/_checkpoints/archive",
                           partition_by=("of_topic", "of_hour")))
    return records.sparkSession.read.schema(records.schema).parquet(f"{out}/archive").select(*records.columns)


def topic_archive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics' records archived by hour, and what every hour of the archive holds."""
    return M.hourly_summary(archive_job(stream_table(spark, data_dir, "topic_records"),
                                        run_dir(spark, "topic_archive_hourly")))


def latest_message_per_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic compacted to its latest record per producer, kept as an upserted table."""
    out = run_dir(spark, "latest_message_per_producer")
    stream = (_stream(spark, data_dir).where(F.col("key").isNotNull())
              .select(F.col("key").cast("string").alias("producer"), "partition", "offset",
                      "value"))
    table = UpsertTable(f"{out}/latest", "producer", ["partition", "offset"], tombstone="value")
    run_to_end(sink_upsert_table(stream, table, f"{out}/_checkpoints/latest"))
    latest = M.with_decoded(table.read(spark, schema=stream.schema))
    ok = F.col("_msg.ok")
    return latest.select("producer", "partition", "offset",
                         *[F.when(ok, F.col(f"_msg.{f}")).alias(f) for f in
                           ("threadName", "number", "createTime")])


def publish_job(outbox: DataFrame, topic_path: str, ledger_path: str, topic: str = TOPIC,
                fmt: str = "parquet", options=None) -> DataFrame:
    """Number, encode and publish outbox rows; rows without producer go to ``<ledger>_rejects``.

    Rows that the ledger doesn't hold yet become its next batch. They are numbered in order of creation,
    from the number after the producer's last published one, so a row that turns up late gets a
    number of its own. The batch is written to a folder of the topic and then marked as sent. A rerun
    repeats a batch that was not marked, with the saved rows and over the same folder, so a stop at any
    moment neither loses nor doubles a message. A broker can't take back records: there a batch cut off
    midway is sent again. Returns the ledger.
    """
    spark = outbox.sparkSession
    _append_new(outbox.where(F.col("producer").isNull()), ledger_path + "_rejects")
    ledger, sent = BatchTable(ledger_path), SnapshotTable(f"{ledger_path}_sent")
    columns = ["outbox_id", "key", "value"]

    def send(number: int) -> None:
        pairs = (spark.read.parquet(ledger.batches(spark)[number])
                 .select(*[F.col(c).cast("binary").alias(c) for c in ("key", "value")]))
        if fmt == "kafka":
            sink_topic_records(pairs, topic, options)
        else:
            (pairs.withColumn("topic", F.lit(topic)).write.mode("overwrite").format(fmt)
             .save(f"{topic_path}/batch={number}"))
        sent.write(spark.createDataFrame([(number,)], "batch int"), number)

    last = max(ledger.batches(spark), default=-1)
    if last >= 0 and sent.read(spark, "batch int").where(F.col("batch") == last).isEmpty():
        send(last)
    known = ledger.read(spark, "outbox_id bigint, key string, value string, number int")
    fresh = outbox.where(F.col("producer").isNotNull()).join(known.select("outbox_id"), "outbox_id", "left_anti")
    following = known.groupBy(F.col("key").alias("of")).agg((F.max("number") + 1).alias("following"))
    numbered = (M.sequence_per_key(fresh).join(following, F.col("producer") == F.col("of"), "left")
                .withColumn("number", F.col("number") + F.coalesce("following", F.lit(0))))
    ledger.write(M.json_encode_messages(numbered, keep=("number",)), last + 1)
    send(last + 1)
    return ledger.read(spark).select(*columns)


def _append_new(rows: DataFrame, table_path: str, key: str = "outbox_id") -> None:
    """Append the rows whose key is not in the table at ``table_path`` yet."""
    try:
        done = rows.sparkSession.read.schema(rows.schema).parquet(table_path)
        rows = rows.join(done.select(key), key, "left_anti")
    except AnalysisException:  # the first run: the table does not exist yet
        pass
    rows.write.mode("append").parquet(table_path)


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox numbered per producer, encoded as JSON and written to the topic."""
    out = run_dir(spark, "message_publish")
    outbox = read_table(spark, data_dir, "outbox").select("outbox_id", "producer", "created_at")
    return publish_job(outbox, f"{out}/topic", f"{out}/published")


def message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a fresh topic folder and consume it back as a stream."""
    out = run_dir(spark, "message_round_trip")
    outbox = read_table(spark, data_dir, "outbox").select("outbox_id", "producer", "created_at")
    publish_job(outbox, f"{out}/topic", f"{out}/published")
    records = stream_topic_records(spark, TOPIC, source_format="parquet", path=f"{out}/topic")
    consumed = consume_job(records, f"{out}/consumed")
    return consumed.select("threadName", "number", "createTime")


# DuckDB statements over the tables registered as views under their own names.
DECODE_CTE = """
WITH recs AS (
  SELECT *, decode(value) AS t FROM topic_records WHERE topic = 'demo-messages'
), judged AS (
  SELECT *,
    CASE WHEN t IS NULL OR t = 'null' THEN true
         WHEN NOT json_valid(t) THEN false
         WHEN json_type(t) <> 'OBJECT' THEN false
         ELSE coalesce(json_type(t, '$.threadName') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(t, '$.createTime') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(t, '$.number') = 'NULL'
                           OR (json_type(t, '$.number') IN ('BIGINT', 'UBIGINT')
                               AND TRY_CAST(json_extract(t, '$.number') AS INTEGER) IS NOT NULL),
                           true) END AS ok
  FROM recs
), decoded AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN t <> 'null' THEN json_extract_string(t, '$.threadName') END AS threadName,
         CASE WHEN t <> 'null' THEN TRY_CAST(json_extract(t, '$.number') AS INTEGER) END AS number,
         CASE WHEN t <> 'null' THEN json_extract_string(t, '$.createTime') END AS createTime
  FROM judged WHERE ok
), once AS (
  SELECT DISTINCT ON (partition, "offset") * FROM decoded
)
"""

MESSAGE_CONSUME_SQL = DECODE_CTE + """
SELECT partition, "offset", threadName, number, createTime FROM decoded"""
MESSAGE_CONSUME_EXACTLY_ONCE_SQL = DECODE_CTE + """
SELECT partition, "offset", threadName, number, createTime FROM once"""
MESSAGE_DECODE_REJECTS_SQL = DECODE_CTE + """
SELECT partition, "offset", decode(key) AS key, t AS value FROM judged WHERE NOT ok"""
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, partition, "offset", count(*) AS copies FROM topic_records
GROUP BY ALL HAVING count(*) >= 2"""
MESSAGE_SEQUENCE_GAPS_SQL = DECODE_CTE + """
, paired AS (
  SELECT threadName, number, "offset",
         lag(number) OVER w AS prev_number, lag("offset") OVER w AS prev_offset
  FROM once WHERE threadName IS NOT NULL AND number IS NOT NULL
  WINDOW w AS (PARTITION BY threadName ORDER BY partition, "offset")
)
SELECT threadName, prev_offset AS after_offset, (prev_number + 1)::INTEGER AS missing_from,
       (number - 1)::INTEGER AS missing_to, (number - prev_number - 1)::BIGINT AS missing
FROM paired WHERE number > prev_number + 1"""
PRODUCER_RESTARTS_SQL = DECODE_CTE + """
SELECT threadName, count(*) AS messages, count(*) FILTER (WHERE number = 0) AS runs,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM once WHERE threadName IS NOT NULL GROUP BY threadName"""
MESSAGE_LATENCY_SUMMARY_SQL = DECODE_CTE + """
, delays AS (
  SELECT threadName,
         (epoch_us("timestamp") - epoch_us(TRY_CAST(createTime AS TIMESTAMP))) AS d
  FROM once
  WHERE threadName IS NOT NULL
    AND regexp_full_match(createTime,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND TRY_CAST(createTime AS TIMESTAMP) IS NOT NULL
), ranked AS (
  SELECT threadName, d, row_number() OVER (PARTITION BY threadName ORDER BY d) AS r,
         count(*) OVER (PARTITION BY threadName) AS n
  FROM delays
)
SELECT threadName, max(n) AS messages,
       max(d) FILTER (WHERE r = (n * 50 + 99) // 100) / 1000.0 AS p50_ms,
       max(d) FILTER (WHERE r = (n * 95 + 99) // 100) / 1000.0 AS p95_ms,
       max(d) / 1000.0 AS max_ms
FROM ranked GROUP BY threadName"""
LATEST_MESSAGE_PER_PRODUCER_SQL = """
WITH recs AS (
  SELECT decode(key) AS producer, partition, "offset", decode(value) AS t FROM topic_records
  WHERE topic = 'demo-messages' AND key IS NOT NULL
), latest AS (
  SELECT DISTINCT ON (producer) * FROM recs ORDER BY producer, partition DESC, "offset" DESC
), judged AS (
  SELECT *,
    CASE WHEN t IS NULL OR t = 'null' THEN true
         WHEN NOT json_valid(t) THEN false
         WHEN json_type(t) <> 'OBJECT' THEN false
         ELSE coalesce(json_type(t, '$.threadName') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(t, '$.createTime') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(t, '$.number') = 'NULL'
                           OR (json_type(t, '$.number') IN ('BIGINT', 'UBIGINT')
                               AND TRY_CAST(json_extract(t, '$.number') AS INTEGER) IS NOT NULL),
                           true) END AS ok
  FROM latest WHERE t IS NOT NULL
)
SELECT producer, partition, "offset",
       CASE WHEN ok AND t <> 'null' THEN json_extract_string(t, '$.threadName') END AS threadName,
       CASE WHEN ok AND t <> 'null' THEN TRY_CAST(json_extract(t, '$.number') AS INTEGER) END
         AS number,
       CASE WHEN ok AND t <> 'null' THEN json_extract_string(t, '$.createTime') END AS createTime
FROM judged"""
MESSAGE_WINDOW_COUNTS_SQL = DECODE_CTE + """
, timed AS (
  SELECT threadName, TRY_CAST(createTime AS TIMESTAMP) AS ts FROM decoded
  WHERE threadName IS NOT NULL
    AND regexp_full_match(createTime,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, threadName,
       count(*) AS cnt
FROM (SELECT time_bucket(INTERVAL 5 SECOND, ts) - i * INTERVAL 5 SECOND AS window_start,
             threadName
      FROM timed, (VALUES (0), (1)) AS o(i) WHERE ts IS NOT NULL)
GROUP BY window_start, threadName"""
OUTBOX_CTE = """
WITH numbered AS (
  SELECT outbox_id, producer, created_at,
         row_number() OVER (PARTITION BY producer ORDER BY created_at, outbox_id) - 1 AS number
  FROM outbox WHERE producer IS NOT NULL
)
"""
MESSAGE_PUBLISH_SQL = OUTBOX_CTE + """
SELECT outbox_id, producer AS key,
       '{"createTime":"' || strftime(created_at, '%Y-%m-%d %H:%M:%S') || '","number":'
       || number || ',"threadName":' || to_json(producer) || '}' AS value
FROM numbered"""
MESSAGE_ROUND_TRIP_SQL = OUTBOX_CTE + """
SELECT producer AS threadName, number::INTEGER AS number,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS createTime
FROM numbered"""
PRODUCER_THROUGHPUT_PER_MINUTE_SQL = DECODE_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute_start, count(*) AS messages,
       count(DISTINCT threadName) AS producers
FROM once WHERE threadName IS NOT NULL GROUP BY ALL"""
PRODUCER_SESSIONS_SQL = DECODE_CTE + """
, opened AS (
  SELECT threadName, "timestamp" AS seen_at, coalesce("timestamp" - lag("timestamp") OVER w
         > INTERVAL 5 MINUTE, true) AS opens
  FROM once WHERE threadName IS NOT NULL WINDOW w AS (PARTITION BY threadName ORDER BY "timestamp")
), numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY threadName ORDER BY seen_at
                                      ROWS UNBOUNDED PRECEDING) AS session
  FROM opened
)
SELECT threadName, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS messages
FROM numbered GROUP BY threadName, session"""
MESSAGE_HOSTS_SQL = DECODE_CTE + """
, beats AS (
  SELECT decode(key) AS producer, "timestamp" AS seen_at, partition AS p, "offset" AS o,
         CASE WHEN json_valid(decode(value)) THEN
           CASE WHEN json_type(decode(value), '$.host') = 'VARCHAR'
                THEN json_extract_string(decode(value), '$.host') END END AS host
  FROM topic_records WHERE topic = 'heartbeats' AND key IS NOT NULL
), latest AS (
  SELECT producer, seen_at, arg_max(host, (p, o)) AS host FROM beats WHERE host IS NOT NULL GROUP BY ALL
)
SELECT partition, "offset", threadName, number, host, seen_at AS heartbeat_at
FROM once ASOF LEFT JOIN latest ON threadName = producer AND "timestamp" >= seen_at"""
TOPIC_ARCHIVE_HOURLY_SQL = """
SELECT topic, partition, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records) GROUP BY ALL"""


PEAK_ACTIVE_PRODUCERS_SQL = '''
WITH sessions AS (''' + PRODUCER_SESSIONS_SQL + '''),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', session_start), date_trunc('hour', session_end),
                                INTERVAL 1 HOUR)) AS h, session_start AS s, session_end AS e
  FROM sessions
), moments AS (SELECT DISTINCT h, greatest(h, s) AS t FROM hours),
active AS (
  SELECT m.h, m.t, count(*) AS n FROM moments m JOIN hours x ON x.h = m.h AND x.s <= m.t AND x.e >= m.t
  GROUP BY ALL
)
SELECT h AS hour_start, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at FROM active GROUP BY h'''
PRODUCER_SILENCE_ALERTS_SQL = '''
WITH sessions AS (''' + PRODUCER_SESSIONS_SQL + '''),
paired AS (
  SELECT threadName, session_end AS last_seen, session_end + INTERVAL 5 MINUTE AS alert_at,
         lead(session_start) OVER (PARTITION BY threadName ORDER BY session_start) AS resumed_at
  FROM sessions
)
SELECT * FROM paired WHERE resumed_at IS NOT NULL OR alert_at < (SELECT max("timestamp") FROM topic_records)'''
MESSAGES_WITHOUT_HEARTBEAT_SQL = DECODE_CTE + '''
, beats AS (
  SELECT decode(key) AS producer, "timestamp" AS seen_at FROM topic_records
  WHERE topic = 'heartbeats' AND key IS NOT NULL
)
SELECT partition, "offset", threadName, number, "timestamp" AS sent_at FROM once
WHERE threadName IS NOT NULL
  AND "timestamp" + INTERVAL 1 MINUTE < (SELECT max("timestamp") FROM topic_records)
  AND NOT EXISTS (SELECT 1 FROM beats WHERE producer = threadName
    AND seen_at BETWEEN "timestamp" - INTERVAL 1 MINUTE AND "timestamp" + INTERVAL 1 MINUTE)'''


TOPIC_FIELD_TYPES_SQL = """
WITH objects AS MATERIALIZED (
  SELECT topic, "timestamp" AS sent_at, decode(value)::JSON AS object
  FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records)
  WHERE CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END
), fields AS (
  SELECT topic, sent_at, key AS field, CASE WHEN type IN ('NULL', 'OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(type)
         WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type
  FROM objects, json_each(object)
)
SELECT topic, field, json_type, count(*) AS records, min(sent_at) AS first_at, max(sent_at) AS last_at
FROM fields GROUP BY ALL"""
