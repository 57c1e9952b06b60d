"""Stream jobs give the batch answer however input files fall into batches, and a restart
from the checkpoint neither repeats nor loses rows."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyflow.operators import counters as C
from tallyflow.operators import frequency as freq
from tallyflow.operators import messages as M
from tallyflow.operators import words as W
from tallyflow.plans import counters as counter_plans
from tallyflow.plans import frequency as frequency_plans
from tallyflow.plans import messages as message_plans
from tallyflow.plans import words as word_plans
from tallyflow.sources.streams import stream_table


def _split(src_dir, name, dest, parts, order):
    """Write table ``name`` as ``parts`` files in ``order``; return the file paths in order."""
    keys = [order] if isinstance(order, str) else order
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(
        [(k, "ascending") for k in keys])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        fname = f"{name}.parquet" if i == 0 else f"{name}-{i:04d}.parquet"
        paths.append(os.path.join(dest, fname))
        pq.write_table(table.slice(i * size, size), paths[-1])
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_window_counts_any_batches_and_restart(spark, sf001, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    paths = _split(sf001, "word_lines", str(src), 6, "seq")
    held = [p + ".held" for p in paths[3:]]
    for p, h in zip(paths[3:], held):
        os.rename(p, h)
    out = str(tmp_path / "out")

    def run():
        stream = stream_table(spark, str(src), "word_lines", max_files_per_trigger=1)
        return word_plans.windowed_count_job(stream.select("seq", "value"), out,
                                             "10 seconds", "5 seconds")

    run()
    for p, h in zip(paths[3:], held):
        os.rename(h, p)
    result = run()
    lines = word_plans._lines(spark, sf001)
    assert _rows(result) == _rows(W.sliding_window_count(W.timed_words(lines)))
    rejects = spark.read.parquet(f"{out}/rejects")
    assert _rows(rejects) == _rows(W.rejected_lines(lines))


def _table_in_parts(spark, folder):
    """``word_lines`` as one file in ``<folder>/one`` and as a folder of part files in ``<folder>/parts``."""
    lines = [(i, f"2024-05-01 08:{i // 6:02d}:{i % 6 * 10:02d},w{i % 4}") for i in range(60)]
    table = pa.table({"seq": [n for n, _ in lines], "value": [line for _, line in lines]})
    os.makedirs(f"{folder}/one")
    pq.write_table(table, f"{folder}/one/word_lines.parquet")
    spark.createDataFrame(lines, "seq bigint, value string").repartition(3).write.parquet(
        f"{folder}/parts/word_lines.parquet")


@pytest.mark.parametrize("job", [word_plans.watermarked_window_word_counts, word_plans.sliding_window_word_counts,
                                 word_plans.window_counts_foreach_writer])
def test_a_table_in_part_files_streams_like_one_in_a_single_file(spark, tmp_path, job):
    _table_in_parts(spark, tmp_path)
    found = _rows(job(spark, f"{tmp_path}/parts"))
    assert found and found == _rows(job(spark, f"{tmp_path}/one"))


def test_frequency_stream_matches_batch(spark, sf001, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    _split(sf001, "number_lines", str(src), 4, "line_no")
    stream = stream_table(spark, str(src), "number_lines", max_files_per_trigger=1)
    result = frequency_plans.frequency_stream_job(stream.select("line_no", "value"),
                                                  str(tmp_path / "out"))
    lines = frequency_plans._lines(spark, sf001)
    assert _rows(result) == _rows(freq.count_by_value(freq.scaled_values(lines)))


def test_counter_totals_stream_matches_batch(spark, sf001):
    result = counter_plans.counter_totals_stream(spark, sf001)
    assert _rows(result) == _rows(C.counter_totals(counter_plans._strings(spark, sf001)))


def test_consume_exactly_once_across_restart(spark, sf001, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    paths = _split(sf001, "topic_records", str(src), 4, ["partition", "offset"])
    os.rename(paths[-1], paths[-1] + ".held")
    out = str(tmp_path / "out")

    def run():
        stream = M.of_topic(stream_table(spark, str(src), "topic_records", max_files_per_trigger=1))
        return message_plans.consume_job(stream, out, exactly_once=True)

    run()
    os.rename(paths[-1] + ".held", paths[-1])
    result = run()
    records = message_plans._records(spark, sf001)
    expected = M.json_decode_messages(M.deliveries_once(records))
    assert _rows(result) == _rows(expected)
    assert result.groupBy("partition", "offset").count().where(F.col("count") > 1).count() == 0


def test_upsert_keeps_the_newest_row_and_ignores_late_batches(spark, tmp_path):
    from tallyflow.streaming.upsert import UpsertTable

    table = UpsertTable(str(tmp_path / "t"), "k", ["ts", "n"], tombstone="v")
    schema = "k string, ts int, n int, v string"
    table.merge(spark.createDataFrame([("a", 2, 1, "x"), ("b", 1, 1, "y"), ("a", 1, 5, "old")], schema), 0)
    table.merge(spark.createDataFrame([("a", 1, 9, "late"), ("b", 3, 1, None)], schema), 1)
    table.merge(spark.createDataFrame([("a", 1, 9, "late"), ("b", 3, 1, None)], schema), 1)  # replay
    assert _rows(table.read(spark)) == [("a", 2, 1, "x")]


def test_bounded_dedupe_state_gives_the_same_messages(spark, sf001, tmp_path):
    stream = M.of_topic(stream_table(spark, sf001, "topic_records"))
    result = message_plans.consume_job(stream, str(tmp_path / "out"), exactly_once=True,
                                       dedupe_within="1 hour")
    expected = M.json_decode_messages(M.deliveries_once(message_plans._records(spark, sf001)))
    assert _rows(result) == _rows(expected)


def test_snapshot_table_survives_stops_and_drops_old_versions(spark, tmp_path):
    from tallyflow.streaming.sinks import SnapshotTable

    def rows(n):
        return spark.createDataFrame([(n,)], "n int")

    path = str(tmp_path / "snap")
    table = SnapshotTable(path)
    table.write(rows(0), 0)
    rows(1).write.parquet(f"{path}/batch=000000000001-stopped")  # a stop before the commit
    assert [r.n for r in SnapshotTable(path).read(spark).collect()] == [0]
    reader = table.read(spark)
    table.write(rows(1), 1)
    table.write(rows(1), 1)  # the batch is repeated
    assert [r.n for r in table.read(spark).collect()] == [1]
    assert [r.n for r in table.read(spark, before=1).collect()] == [0]
    assert [r.n for r in reader.collect()] == [0]  # a reader of the old version can finish
    table.keep_seconds = 0
    table.write(rows(2), 2)
    table.write(rows(3), 3)
    kept = [p.name for p in (tmp_path / "snap" / "_commits").iterdir() if not p.name.startswith(".")]
    assert len(kept) == 2 and [r.n for r in table.read(spark).collect()] == [3]


def test_keyed_table_keeps_all_keys_when_a_merge_stops_before_its_commit(spark, tmp_path):
    from tallyflow.streaming.upsert import UpsertTable

    def table():
        return UpsertTable(str(tmp_path / "t"), "k", ["ts"])

    schema = "k string, ts int"
    table().merge(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    stopped = table()
    stopped.table._commit = lambda *_: None
    stopped.merge(spark.createDataFrame([("a", 2)], schema), 1)
    table().merge(spark.createDataFrame([("a", 2)], schema), 1)
    assert _rows(table().read(spark)) == [("a", 2), ("b", 1)]


def test_a_merge_leaves_parts_without_new_keys_alone(spark, tmp_path):
    from tallyflow.streaming.upsert import KeyedTable

    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    table = KeyedTable(str(tmp_path / "t"), "k", total, parts=8, keep_seconds=0)
    table.merge(spark.range(100).selectExpr("id AS k", "1 AS n"), 0)
    before = table.files(spark)
    one = spark.createDataFrame([(7, 5)], "k bigint, n bigint")
    table.merge(one, 1)
    table.merge(one, 1)  # the batch is repeated and counts once
    after = table.files(spark)
    assert len(before) == 8 and sum(before[k] != after[k] for k in before) == 1
    assert _rows(table.read(spark)) == [(k, 6 if k == 7 else 1) for k in range(100)]
    table.merge(one.limit(0), 2)
    assert table.files(spark) == after


def test_finished_windows_do_not_depend_on_batches_or_restarts(spark, sf001, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    paths = _split(sf001, "word_lines", str(src), 4, "seq")
    os.rename(paths[-1], paths[-1] + ".held")
    out = str(tmp_path / "out")

    def run():
        stream = stream_table(spark, str(src), "word_lines", max_files_per_trigger=1)
        return word_plans.finished_windows_job(stream.select("seq", "value"), out)

    run()
    os.rename(paths[-1] + ".held", paths[-1])
    assert _rows(run()) == _rows(word_plans.watermarked_window_word_counts(spark, sf001))


def test_stream_jobs_resume_in_their_folder(spark, sf001, tmp_path):
    from tallyflow.plans import videos as video_plans

    jobs = {"topic_records": (["partition", "offset"], lambda s, o: message_plans.window_counts_job(
                M.of_topic(s), o), message_plans.message_window_counts),
            "counter_strings": ("counter_id", counter_plans.counter_totals_job,
                                counter_plans.counter_totals_stream),
            "video_files": ("line_id", video_plans.csv_ingest_job, video_plans.video_csv_ingest)}
    for name, (order, job, whole) in jobs.items():
        src = tmp_path / name
        src.mkdir()
        paths = _split(sf001, name, str(src), 2, order)
        os.rename(paths[-1], paths[-1] + ".held")
        job(stream_table(spark, str(src), name), f"{tmp_path}/out-{name}")
        os.rename(paths[-1] + ".held", paths[-1])
        resumed = job(stream_table(spark, str(src), name), f"{tmp_path}/out-{name}")
        assert _rows(resumed) == _rows(whole(spark, sf001)), name


def test_video_upserts_ignore_a_late_file_in_a_later_batch(spark, tmp_path):
    import datetime as dt

    from tallyflow.operators import videos as V
    from tallyflow.streaming.sinks import run_to_end
    from tallyflow.streaming.upsert import UpsertTable, sink_upsert_table

    header = "﻿link,link-href,title,type,date,view,dm-count,like,coin,collect"

    def record(like):
        # Invented statistics line.
        return f'"t","h1","t","教程","2020-01-05 08:00:00","12播放 ·","3弹幕","{like}","1","2"'

    schema = "file_name string, line_no int, line string, arrived_at timestamp_ntz"
    folder = tmp_path / "lines"
    folder.mkdir()
    newer = [("b.csv", 1, header, dt.datetime(2024, 1, 2)), ("b.csv", 2, record(9), dt.datetime(2024, 1, 2))]
    older = [("a.csv", 1, header, dt.datetime(2024, 1, 1)), ("a.csv", 2, record(1), dt.datetime(2024, 1, 1))]
    out = str(tmp_path / "out")

    def run():
        stream = spark.readStream.schema(schema).parquet(str(folder))
        keyed = (V.video_metrics(stream).where(F.col("link_href").isNotNull())
                 .select(*V.LATEST_COLUMNS, "line_no"))
        table = UpsertTable(f"{out}/latest", "link_href", V.RECENCY)
        run_to_end(sink_upsert_table(keyed, table, f"{out}/_checkpoint"))
        return table.read(spark)

    spark.createDataFrame(newer, schema).coalesce(1).write.mode("append").parquet(str(folder))
    assert [r.likes for r in run().collect()] == [9]
    spark.createDataFrame(older, schema).coalesce(1).write.mode("append").parquet(str(folder))
    assert [(r.likes, r.file_name) for r in run().collect()] == [(9, "b.csv")]


def test_sessions_and_archive_do_not_depend_on_batches_or_restarts(spark, sf001, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    paths = _split(sf001, "topic_records", str(src), 3, ["timestamp"])
    os.rename(paths[0], str(src / "topic_records-9999.parquet.held"))  # the oldest records arrive last

    def run():
        stream = stream_table(spark, str(src), "topic_records", max_files_per_trigger=1)
        archived = message_plans.archive_job(stream, f"{tmp_path}/archive")
        return message_plans.sessions_job(M.of_topic(stream), f"{tmp_path}/sessions"), archived

    os.rename(paths[1], paths[0])
    run()
    os.rename(str(src / "topic_records-9999.parquet.held"), str(src / "topic_records-9999.parquet"))
    found, archived = run()
    assert _rows(found) == _rows(message_plans.producer_sessions(spark, sf001))
    records = spark.read.parquet(f"{sf001}/topic_records.parquet").distinct()
    assert archived.count() == records.count() and archived.exceptAll(records).isEmpty()


def test_silences_and_title_history_do_not_depend_on_batches_or_restarts(spark, sf001, tmp_path):
    from tallyflow.plans import videos as video_plans

    jobs = [("topic_records", ["timestamp"], message_plans.silence_job, message_plans.producer_silence_alerts),
            ("topic_records", ["timestamp"], message_plans.lone_messages_job, message_plans.messages_without_heartbeat),
            ("video_files", ["line_id"], video_plans.title_history_job, video_plans.video_title_history)]
    for name, order, job, whole in jobs:
        src = tmp_path / job.__name__
        src.mkdir()
        first, second, _ = _split(sf001, name, str(src), 3, order)
        last = f"{src}/{name}-9999.parquet"
        os.rename(first, last + ".held")  # the oldest rows arrive last
        os.rename(second, first)
        out = f"{tmp_path}/out-{job.__name__}"
        job(stream_table(spark, str(src), name, max_files_per_trigger=1), out)
        os.rename(last + ".held", last)
        found = job(stream_table(spark, str(src), name, max_files_per_trigger=1), out)
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, whole(spark, sf001).collect())), name
    from tallyflow.streaming.sinks import BatchTable
    for told, key in (("silence_job/raised", ["threadName", "last_seen"]),
                      ("lone_messages_job/reported", ["partition", "offset"])):
        once = BatchTable(f"{tmp_path}/out-{told}").read(spark).select(*key)
        assert 0 < once.count() == once.distinct().count()


def test_csv_folder_sets_malformed_records_aside_and_resumes(spark, tmp_path):
    from tallyflow.plans.videos import csv_folder_job
    from tallyflow.streaming.sinks import BatchTable

    header = "\ufefflink,link-href,title,type,date,view,dm-count,like,coin,collect\n"
    folder, out = tmp_path / "files", str(tmp_path / "out")
    folder.mkdir()

    def rows():
        return sorted(map(tuple, csv_folder_job(spark, str(folder), out).select("title", "like").collect()))

    # Invented records.
    (folder / "a.csv").write_text(header + '"t","h","a ""b"", c","x","","","","7","",""\nonly,three,fields\n')
    assert rows() == [('a "b", c', "7")]
    (folder / "b.csv").write_text(header + "t,h,second,x,,,,,,\n")
    (folder / "c.csv").write_text(header)
    assert rows() == [('a "b", c', "7"), ("second", None)]
    assert [r.malformed for r in BatchTable(f"{out}/rejects").read(spark).collect()] == ["only,three,fields"]
