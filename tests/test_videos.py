"""Video statistics CSV lines: field rules, typed counts and current records."""

import datetime as dt

import pytest

from tallyflow.operators import videos as V

HEADER = "﻿link,link-href,title,type,date,view,dm-count,like,coin,collect"
T = dt.datetime


def _lines(spark, files):
    rows = []
    for name, arrived, records in files:
        for i, line in enumerate([HEADER, *records]):
            rows.append((name, i + 1, line, arrived))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, "
                                       "arrived_at timestamp_ntz")


def _rec(href, title="示例，第一集", kind="教程", view="12播放 ·", like="7", coin="投币"):
    fields = [title, href, title, kind, "2020-01-05 08:00:00", view, "3弹幕", like, coin, "收藏"]
    return ",".join('"' + v.replace('"', '""') + '"' for v in fields)


def test_fields_and_rejects(spark):
    lines = _lines(spark, [("a.csv", T(2024, 1, 1), [
        _rec("h1", title='say "hi", ok'),
        ',"h2",,"教程","","9播放 ·","1弹幕",7,"0","1"',   # empty and unquoted fields
        '"h3","only three","x"',                          # too few fields
        '"open,"h4","t","k","d","v","m","1","2","3"',     # a quote left open
    ]), ("empty.csv", T(2024, 1, 2), [])])
    rows = {r.line_no: r for r in V.video_rows(lines).collect()}
    assert sorted(rows) == [2, 3]
    assert rows[2].title == 'say "hi", ok' and rows[2].like == "7"
    assert rows[3].link is None and rows[3].title is None and rows[3].date is None
    assert rows[3].like == "7"
    assert sorted(r.line_no for r in V.rejected_rows(lines).collect()) == [4, 5]


@pytest.mark.parametrize("view,views", [("12播放 ·", 12), ("2.9万播放 ·", 29000),
                                        ("23.5万播放 ·", 235000), ("3万播放 ·", 30000),
                                        ("12播放", None), ("x播放 ·", None)])
def test_view_counts(spark, view, views):
    lines = _lines(spark, [("a.csv", T(2024, 1, 1), [_rec("h1", view=view)])])
    assert [r.views for r in V.video_metrics(lines).collect()] == [views]


def test_current_record_is_from_the_newest_file(spark):
    lines = _lines(spark, [
        ("b.csv", T(2024, 1, 2), [_rec("h1", like="5"), _rec("h1", like="6")]),
        ("a.csv", T(2024, 1, 2), [_rec("h1", like="9")]),
        ("late.csv", T(2023, 12, 31), [_rec("h1", like="1")]),   # arrives with an older time
    ])
    latest = V.latest_stats(V.video_metrics(lines)).collect()
    assert [(r.link_href, r.likes, r.file_name) for r in latest] == [("h1", 6, "b.csv")]
    growth = V.like_growth(V.video_metrics(lines)).collect()
    assert [(r.records, r.first_likes, r.latest_likes, r.growth) for r in growth] == [(4, 1, 6, 5)]


def test_file_audit(spark):
    lines = _lines(spark, [("a.csv", T(2024, 1, 1), [_rec("h1"), _rec("h1"), '"bad"', _rec("h1")]),
                           ("b.csv", T(2024, 1, 2), [])])
    audit = {r.file_name: (r.record_lines, r.rejected_lines, r.repeated_lines, r.header_only)
             for r in V.file_audit(lines).collect()}
    assert audit == {"a.csv": (4, 1, 2, False), "b.csv": (0, 0, 0, True)}


def test_daily_gain_skips_days_without_records(spark):
    lines = _lines(spark, [("b.csv", T(2024, 1, 1, 9), [_rec("h1", view="10播放 ·")]),
                           ("a.csv", T(2024, 1, 1, 8), [_rec("h1", view="99播放 ·")]),
                           ("c.csv", T(2024, 1, 4), [_rec("h1", view="7播放 ·"), _rec("h1", view="?")])])
    found = V.daily_view_gain(V.video_metrics(lines)).orderBy("day").collect()
    assert [(r.day.day, r.views, r.gain) for r in found] == [(1, 10, None), (4, 7, -3)]


def test_totals_stay_apart_from_missing_categories(spark):
    rows = [("x", "2024-01-31 10:00:00", 5), ("x", "2024-02-01 00:00:00", None), (None, None, 7)]
    latest = spark.createDataFrame(rows, "type string, at string, views bigint").selectExpr(
        "type", "at::timestamp_ntz AS uploaded_at", "views")
    found = {tuple(None if x is None else str(x) for x in r) for r in V.views_cube(latest).collect()}
    assert found == {
        ("False", "False", "x", "2024-01-01", "1", "5"), ("False", "False", "x", "2024-02-01", "1", "0"),
        ("False", "False", None, None, "1", "7"), ("False", "True", "x", None, "2", "5"),
        ("False", "True", None, None, "1", "7"), ("True", "False", None, "2024-01-01", "1", "5"),
        ("True", "False", None, "2024-02-01", "1", "0"), ("True", "False", None, None, "1", "7"),
        ("True", "True", None, None, "3", "12")}
    assert V.views_cube(latest.limit(0)).count() == 0
