"""File sources: CSV folders, text line streams and line-numbered text files."""

import datetime as dt
import os

from tallyflow.operators import words as W
from tallyflow.operators.sql import stream_sql_projection
from tallyflow.operators.videos import VIDEO_SCHEMA
from tallyflow.plans.videos import csv_folder_job
from tallyflow.sources.streams import stream_csv_directory, stream_text_lines
from tallyflow.sources.text import read_numbered_lines
from tallyflow.streaming.sinks import SnapshotTable, run_to_end, sink_append, sink_snapshot_table

HEADER = "﻿link,link-href,title,type,date,view,dm-count,like,coin,collect\n"


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_folder_stream_with_sql_projection(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Invented video rows.
    _write(folder / "a.csv", HEADER
           + '"示例，第一集","https://video.example.com/1","示例，第一集","教程","2020-01-05 08:00:00",'
             '"12播放 ·","3弹幕","7","投币","收藏"\n'
           + '"b","https://video.example.com/2","b","教程","2020-01-05 08:00:00","1播放 ·","0弹幕",'
             '"","1","2"\n')
    _write(folder / "b.csv", HEADER)
    stream = stream_csv_directory(spark, str(folder), VIDEO_SCHEMA, max_files_per_trigger=1)
    projected = stream_sql_projection(stream, "videos_under_test", "SELECT title, `like` FROM videos_under_test")
    q = sink_append(projected, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run_to_end(q)
    rows = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert rows == [("b", None), ("示例，第一集", "7")]


def test_records_of_many_small_csv_files_are_gathered_in_few(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    for i in range(100):
        _write(tmp_path / "csv" / f"{i}.csv", HEADER + f"l,h,t{i},y,d,v,m,{i},c,k\nbroken {i}\n")
    found = csv_folder_job(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert sorted((r.title, r.like) for r in found.collect()) == sorted((f"t{i}", str(i)) for i in range(100))
    assert spark.read.parquet(f"{tmp_path}/out/rejects/batch=*").count() == 100
    assert [len(list((tmp_path / "out" / kind).glob("batch=*/*.parquet"))) for kind in ("records", "rejects")] == [1, 1]


def test_text_line_stream_into_window_counts(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    # Two files that arrive one per batch; the last word is out of order.
    _write(folder / "1.txt", "2024-05-01 08:00:03,x\n2024-05-01 08:00:07,y\n")
    _write(folder / "2.txt", "2024-05-01 08:00:12,x\n2024-05-01 08:00:08,x\n")
    lines = stream_text_lines(spark, "text", str(folder), {"maxFilesPerTrigger": "1"})
    counts = W.sliding_window_count(W.timed_words(lines.withColumn("seq", lines.value)))
    out = str(tmp_path / "counts")
    run_to_end(sink_snapshot_table(counts, out, str(tmp_path / "ckpt")))
    got = sorted(tuple(r) for r in SnapshotTable(out).read(spark).collect())
    assert len(got) == 6
    assert (dt.datetime(2024, 5, 1, 8, 0, 5), dt.datetime(2024, 5, 1, 8, 0, 15), "x", 2) in got
    assert sum(r[3] for r in got) == 8


def test_numbered_lines_per_file(spark, tmp_path):
    folder = tmp_path / "num"
    folder.mkdir()
    _write(folder / "x.txt", "1,2\n3\n\n4,5,6\n")
    _write(folder / "y.txt", "7\n")
    rows = sorted((os.path.basename(r.file), r.line_no, r.value)
                  for r in read_numbered_lines(spark, str(folder)).collect())
    assert rows == [("x.txt", 1, "1,2"), ("x.txt", 2, "3"), ("x.txt", 3, ""), ("x.txt", 4, "4,5,6"),
                    ("y.txt", 1, "7")]


def test_topic_options_carry_client_settings():
    from tallyflow.sources.streams import topic_options

    # Made-up broker address for the test.
    opts = topic_options("broker.example:9092", acks="1", retries="0", batch_size=1000,
                         compression_type="gzip")
    assert opts == {"kafka.bootstrap.servers": "broker.example:9092", "kafka.acks": "1",
                    "kafka.retries": "0", "kafka.batch.size": "1000",
                    "kafka.compression.type": "gzip"}
