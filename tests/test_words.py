"""Timed-word parsing, windows and lateness on small hand-built lines."""

import datetime as dt

from pyspark.sql import functions as F

from tallyflow.operators import words as W

T = dt.datetime


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq bigint, value string")


def test_sliding_windows_by_hand(spark):
    lines = _lines(spark, ["2024-05-01 08:00:03,x", "2024-05-01 08:00:07,y", "2024-05-01 08:00:12,x",
                           "2024-05-01 08:00:08,x"])
    got = sorted((r.window_start.strftime("%M:%S"), r.window_end.strftime("%M:%S"), r.word, r.cnt)
                 for r in W.sliding_window_count(W.timed_words(lines)).collect())
    assert got == [("00:00", "00:10", "x", 2), ("00:00", "00:10", "y", 1), ("00:05", "00:15", "x", 2),
                   ("00:05", "00:15", "y", 1), ("00:10", "00:20", "x", 1), ("59:55", "00:05", "x", 1)]


def test_times_keep_their_clock_when_the_session_zone_skips_an_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = _lines(spark, ["2024-03-10 01:59:00,a", "2024-03-10 02:30:00,b", "2024-03-10 02:10:00,c",
                               "2024-03-10 03:05:00,d"])
        late = W.mark_late(W.timed_words(lines)).where("is_late").collect()
        assert [(r.word, r.lateness_seconds) for r in late] == [("c", 1200)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_trailing_line_break_is_no_part_of_a_time(spark):
    lines = _lines(spark, ["2024-05-01 08:00:03\n,x", "2024-05-01 08:00:03,x\n"])
    assert [r.word for r in W.timed_words(lines).collect()] == ["x\n"]


def test_parse_rules(spark):
    lines = _lines(spark, [
        "2020-02-20 20:10:00,弹幕",            # non-ASCII word kept
        "2020-02-20 20:10:00,two words,extra",  # inner space kept, third field ignored
        "2020-02-20 20:10:00,,later",           # empty word before a later field
        "2020-02-20 20:10:00,Mixed,,",          # trailing empty fields dropped
        "2020-02-20 20:10:00,",                 # no word
        "2020-02-20 20:10:00",                  # no comma
        "2020/02/20 20:10:00,a",                # bad separators
        "2020-02-20 8:10:00,a",                 # unpadded hour
        "2020-02-30 20:10:00,a",                # no such date
        "2020-02-20 20:10:00.5,a",              # fraction
        "",                                     # empty line
    ])
    rows = {r.seq: (r.ts, r.word) for r in W.timed_words(lines).collect()}
    assert rows == {
        1: (T(2020, 2, 20, 20, 10), "弹幕"),
        2: (T(2020, 2, 20, 20, 10), "two words"),
        3: (T(2020, 2, 20, 20, 10), ""),
        4: (T(2020, 2, 20, 20, 10), "Mixed"),
    }
    rejected = sorted(r.seq for r in W.rejected_lines(lines).collect())
    assert rejected == list(range(5, 12))


def test_late_lines_follow_arrival_order(spark):
    lines = _lines(spark, ["2020-01-01 00:10:00,a", "2020-01-01 00:09:30,b", "2020-01-01 00:08:59,c",
                           "bad", "2020-01-01 00:20:00,d", "2020-01-01 00:10:00,e"])
    marked = W.mark_late(W.timed_words(lines), allowed_seconds=60)
    late = {r.seq: r.lateness_seconds for r in marked.where("is_late").collect()}
    assert late == {3: 61, 6: 600}


def test_top_words_per_hour_ties_by_word(spark):
    lines = _lines(spark, ["2020-01-01 00:00:01,b", "2020-01-01 00:00:02,a", "2020-01-01 00:59:59,c",
                           "2020-01-01 00:30:00,c", "2020-01-01 01:00:00,z"])
    top = [tuple(r) for r in W.top_k_per_window(W.timed_words(lines), k=2)
           .orderBy("window_start", "rank").collect()]
    assert top == [(T(2020, 1, 1, 0), 1, "c", 2), (T(2020, 1, 1, 0), 2, "a", 1),
                   (T(2020, 1, 1, 1), 1, "z", 1)]


def test_window_counts_sum_to_twice_the_lines(spark, sf001):
    from tallyflow.plans.words import _lines as table_lines
    valid = W.timed_words(table_lines(spark, sf001))
    total = W.sliding_window_count(valid).agg(F.sum("cnt")).first()[0]
    assert total == 2 * valid.count()


def test_bursts_need_a_full_hour_before_them(spark):
    times = ["08:00:30"] + ["08:30:01"] * 4 + ["09:01:00", "09:01:20", "09:01:59"] + ["09:02:00"] * 3
    lines = _lines(spark, [f"2024-05-01 {t},x" for t in times])
    found = [(r.window_start.strftime("%H:%M"), r.cnt, r.hour_cnt)
             for r in W.word_bursts(W.timed_words(lines)).orderBy("window_start").collect()]
    assert found == [("09:01", 3, 4), ("09:02", 3, 7)]


def test_late_lines_correct_finished_windows(spark):
    lines = _lines(spark, ["2024-05-01 08:00:00,x", "2024-05-01 08:02:00,y", "2024-05-01 08:00:04,x",
                           "2024-05-01 08:01:58,y"])
    found = W.corrected_window_counts(W.mark_late(W.timed_words(lines)))
    assert sorted((r.window_start.strftime("%H:%M:%S"), r.word, r.emitted_cnt, r.late_cnt, r.cnt)
                  for r in found.collect()) == [("07:59:55", "x", 1, 1, 2), ("08:00:00", "x", 1, 1, 2)]


def _lines_of(spark, counts):
    rows = [(f"2026-03-02 {hour:02d}:00:01", word) for (hour, word), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "ts string, word string").selectExpr("ts::timestamp_ntz AS ts", "word")


def test_scores_fade_by_half_each_hour(spark):
    counts = {(0, "a"): 3, (4, "a"): 1, (0, "b"): 1, (14, "c"): 1}
    scores, want = {}, {}
    for hour in range(30):
        for word in "abc":
            cnt = counts.get((hour, word), 0)
            scores[word] = scores.get(word, 0) // 2 + 1000 * cnt
            if scores[word]:
                want[hour, word] = (scores[word], cnt)
    found = W.fading_scores(_lines_of(spark, counts)).collect()
    assert {(r.window_start.day * 24 + r.window_start.hour - 48, r.word): (r.score, r.cnt) for r in found} == want
    ranked = W.trending(_lines_of(spark, counts), 1).collect()
    assert sorted((r.window_start.hour, r.word) for r in ranked) == [(0, "a"), (4, "a"), (14, "c")]


def test_misspellings_are_one_character_away(spark):
    often, rare = "mäuse\U0001f42d", ["mäuse", "mause\U0001f42d", "mäuse\U0001f42d!", "äuse\U0001f42d", "mmäuse\U0001f42d",
                                     "muäse\U0001f42d", "mäusé", "Mäuse\U0001f42d"]
    lines = _lines_of(spark, {(0, often): 10, (0, "cat"): 40, (0, "cut"): 1} | {(1, word): 1 for word in rare})
    found = W.misspellings(lines).collect()
    assert sorted(r.word for r in found) == sorted(set(rare) - {"muäse\U0001f42d", "mäusé"})
    assert {(r.correction, r.cnt, r.correction_cnt) for r in found} == {(often, 1, 10)}
