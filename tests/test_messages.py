"""Message encoding, strict decoding and order checks on small hand-built records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import messages as M

# The records below are made up for the test.


def _records(spark, values, topic="demo-messages"):
    rows = [(b"k", None if v is None else v.encode("utf-8"), topic, 0, i, dt.datetime(2024, 1, 1))
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp_ntz")


@pytest.mark.parametrize("value,decoded", [
    ('{"createTime":"2024-01-01 00:00:05","number":1,"threadName":"producer-1"}',
     ("producer-1", 1, "2024-01-01 00:00:05")),
    ('{"number":3}', (None, 3, None)),
    ('{"number":3,"extra":{"deep":[1,2]}}', (None, 3, None)),
    ('{"threadName":null,"number":null}', (None, None, None)),
    ("null", (None, None, None)),
    (None, (None, None, None)),
])
def test_accepted(spark, value, decoded):
    rows = M.json_decode_messages(_records(spark, [value]), keep=()).collect()
    assert [tuple(r) for r in rows] == [decoded]


@pytest.mark.parametrize("value", ['{"number":"7"}', '{"number":1.5}', '{"number":5000000000}',
                                   '{"threadName":5}', '{"createTime":"x"', "[1]", "oops", ""])
def test_rejected(spark, value):
    records = _records(spark, [value])
    assert M.json_decode_messages(records).collect() == []
    assert [r.value for r in M.decode_rejects(records).collect()] == [value]


def test_encode_then_decode_is_identity(spark):
    outbox = spark.createDataFrame(
        [(1, 'p"1\\', dt.datetime(2024, 1, 1, 0, 0, 5, 123456)), (2, "生产者", dt.datetime(2024, 1, 1)),
         (3, 'p"1\\', dt.datetime(2024, 1, 1, 0, 0, 1))],
        "outbox_id bigint, producer string, created_at timestamp_ntz")
    encoded = M.json_encode_messages(M.sequence_per_key(outbox))
    values = {r.outbox_id: r.value for r in encoded.collect()}
    assert values[2] == '{"createTime":"2024-01-01 00:00:00","number":0,"threadName":"生产者"}'
    assert json.loads(values[1]) == {"createTime": "2024-01-01 00:00:05", "number": 1,
                                     "threadName": 'p"1\\'}
    records = encoded.select(F.col("value").cast("binary").alias("value"),
                             F.lit(0).alias("partition"), F.col("outbox_id").alias("offset"))
    back = sorted(tuple(r) for r in M.json_decode_messages(records, keep=("offset",)).collect())
    assert back == [(1, 'p"1\\', 1, "2024-01-01 00:00:05"), (2, "生产者", 0, "2024-01-01 00:00:00"),
                    (3, 'p"1\\', 0, "2024-01-01 00:00:01")]


def test_gaps_and_restarts_of_a_hot_producer(spark):
    numbers = [0, 1, 2, 5, 6, 0, 1, 4]
    rows = [("hot", 0, 10 * i, n) for i, n in enumerate(numbers)] + [("cold", 1, 3, 0), ("cold", 1, 9, 2)]
    messages = spark.createDataFrame(rows, "threadName string, partition int, offset bigint, number int")
    gaps = sorted(tuple(r) for r in M.sequence_gaps(messages).collect())
    assert gaps == [("cold", 3, 1, 1, 1), ("hot", 20, 3, 4, 2), ("hot", 60, 2, 3, 2)]
    restarts = {r.threadName: (r.messages, r.runs) for r in M.producer_restarts(messages).collect()}
    assert restarts == {"hot": (8, 2), "cold": (2, 1)}


def test_numbering_per_producer(spark):
    outbox = spark.createDataFrame(
        [(i, "hot" if i % 4 else "cold", dt.datetime(2024, 1, 1) + dt.timedelta(seconds=100 - i))
         for i in range(1, 41)], "outbox_id bigint, producer string, created_at timestamp_ntz")
    numbered = M.sequence_per_key(outbox)
    got = {(r.producer, r.number): r.outbox_id for r in numbered.collect()}
    hot = sorted((i for i in range(1, 41) if i % 4), reverse=True)
    assert [got[("hot", n)] for n in range(len(hot))] == hot


def test_publishing_twice_sends_each_message_once(spark, tmp_path):
    from tallyflow.plans.messages import publish_job

    outbox = spark.createDataFrame(
        [(1, "p", dt.datetime(2024, 1, 1)), (2, "p", dt.datetime(2024, 1, 2)),
         (3, None, dt.datetime(2024, 1, 3))],
        "outbox_id bigint, producer string, created_at timestamp_ntz")
    topic, ledger = str(tmp_path / "topic"), str(tmp_path / "ledger")
    publish_job(outbox, topic, ledger)
    published = publish_job(outbox, topic, ledger)
    assert sorted(r.outbox_id for r in published.collect()) == [1, 2]
    assert spark.read.parquet(topic).count() == 2
    assert spark.read.parquet(ledger + "_rejects").count() == 1


def test_a_publish_that_stops_before_it_is_marked_sends_the_same_rows_again(spark, tmp_path):
    import datetime as dt
    import shutil

    from tallyflow.plans.messages import publish_job

    outbox = spark.createDataFrame([(1, "p", dt.datetime(2024, 1, 1)), (2, "p", dt.datetime(2024, 1, 2))],
                                   "outbox_id bigint, producer string, created_at timestamp_ntz")
    topic, ledger = str(tmp_path / "topic"), str(tmp_path / "ledger")
    publish_job(outbox, topic, ledger)
    shutil.rmtree(f"{ledger}_sent")  # as if the run had stopped right after writing the topic
    published = publish_job(outbox, topic, ledger)
    assert spark.read.parquet(topic).count() == published.count() == 2


def test_a_late_outbox_row_gets_an_unused_number_in_a_batch_of_its_own(spark, tmp_path):
    from tallyflow.plans.messages import publish_job

    schema = "outbox_id bigint, producer string, created_at timestamp_ntz"
    rows = [(1, "p", dt.datetime(2024, 1, 1)), (2, "p", dt.datetime(2024, 1, 3)), (3, "q", dt.datetime(2024, 1, 1))]
    topic, ledger = str(tmp_path / "topic"), str(tmp_path / "ledger")
    publish_job(spark.createDataFrame(rows, schema), topic, ledger)
    first = {path: path.stat().st_mtime_ns for path in (tmp_path / "ledger").rglob("*.parquet")}
    late = [(4, "p", dt.datetime(2024, 1, 2)), (5, "r", dt.datetime(2024, 1, 2))]
    published = publish_job(spark.createDataFrame(rows + late, schema), topic, ledger)
    numbers = {r.outbox_id: json.loads(r.value)["number"] for r in published.collect()}
    assert numbers == {1: 0, 2: 1, 3: 0, 4: 2, 5: 0}
    assert all(path.stat().st_mtime_ns == written for path, written in first.items())
    assert spark.read.parquet(f"{topic}/batch=1").count() == 2


def test_gaps_at_the_end_of_32_bits(spark):
    rows = spark.createDataFrame([("p", 0, 0, 2147483645), ("p", 0, 1, 2147483647), ("p", 0, 2, 0)],
                                 "threadName string, partition int, offset bigint, number int")
    assert [(r.missing_from, r.missing) for r in M.sequence_gaps(rows).collect()] == [(2147483646, 1)]


def test_text_behind_the_object_is_malformed(spark):
    good = '{"threadName":"a","number":1}'
    values = [good, good + "}", good + " more", good + "," + good, good + " ",
              good + "],[1", good + ",null", good + "]}", '{"number":1,"extra":["]",[1]]}', "[1],[2"]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    from tallyflow.functions.messages import decode_message
    assert [r.ok for r in rows.select(decode_message("value").ok.alias("ok")).collect()] == [
        True, False, False, False, True, False, False, False, True, False]


def test_a_session_goes_on_at_exactly_the_gap(spark):
    start = dt.datetime(2024, 1, 1, 0, 4)
    at = [start + dt.timedelta(seconds=s) for s in (0, 300, 600, 901, 901)]
    rows = spark.createDataFrame([("p", t) for t in at] + [(None, start)],
                                 "threadName string, timestamp timestamp_ntz")
    found = sorted(tuple(r) for r in M.sessions(M.activity_spans(rows)).collect())
    assert found == [("p", at[0], at[2], 3), ("p", at[3], at[3], 2)]


def test_the_latest_heartbeat_names_the_host(spark):
    def at(second):
        return dt.datetime(2024, 1, 1, 0, 0, second)

    beats = spark.createDataFrame(
        [(b"p", b'{"host":"a"}', 0, 9, at(1)), (b"p", b'{"host":"b"}', 1, 2, at(5)),
         (b"p", b'{"host":"c"}', 1, 1, at(5)), (b"p", b'{"host":7}', 0, 10, at(6)), (b"p", b"cut", 0, 11, at(6)),
         (b"p", b'{"host":"d"}}', 0, 14, at(7)), (b"p", b'{"host":"d"} junk', 0, 15, at(7)),
         (None, b'{"host":"x"}', 0, 12, at(0)), (b"q", b'{"host":"q"}', 0, 13, at(0))],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp_ntz")
    messages = spark.createDataFrame(
        [("p", 0, 1, 0, at(0)), ("p", 0, 2, 1, at(4)), ("p", 0, 3, 2, at(5)), ("p", 0, 4, 3, at(9)),
         (None, 0, 5, 4, at(9))],
        "threadName string, partition int, offset bigint, number int, timestamp timestamp_ntz")
    found = {r.offset: (r.host, r.heartbeat_at) for r in M.with_hosts(messages, beats).collect()}
    assert found == {1: (None, None), 2: ("a", at(1)), 3: ("b", at(5)), 4: ("b", at(5)), 5: (None, None)}


def test_peak_counts_sessions_that_touch_or_cross_an_hour(spark):
    def at(hour, minute, second=0):
        return dt.datetime(2024, 1, 1, hour, minute, second)

    sessions = [("a", at(0, 10), at(0, 20)), ("b", at(0, 20), at(0, 30)), ("c", at(0, 50), at(2, 5)),
                ("d", at(1, 0), at(1, 0)), ("e", at(4, 59, 59), at(5, 0))]
    found = M.peak_active(spark.createDataFrame(
        sessions, "threadName string, session_start timestamp_ntz, session_end timestamp_ntz")).collect()
    assert sorted(map(tuple, found)) == [(at(0, 0), 2, at(0, 20)), (at(1, 0), 2, at(1, 0)), (at(2, 0), 1, at(2, 0)),
                                         (at(4, 0), 1, at(4, 59, 59)), (at(5, 0), 1, at(5, 0))]
