"""The integer-frequency job on small hand-built lines."""

import pytest

from tallyflow.operators import frequency as freq


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)],
                                 "line_no bigint, value string")


def test_counts_by_hand(spark):
    counts = freq.count_by_value(freq.scaled_values(_lines(spark, ["9,-3,9", "0"])))
    assert sorted(tuple(r) for r in counts.collect()) == [(-6, 1), (0, 1), (18, 2)]
    assert [tuple(r) for r in freq.most_frequent(counts).collect()] == [(18, 2)]


def test_a_text_file_through_the_batch_job(spark, tmp_path):
    from tallyflow.plans.frequency import run_frequency_job
    from tallyflow.sources.text import read_numbered_lines

    (tmp_path / "numbers.txt").write_text("4,4\nx\n-1,4\n")
    job = run_frequency_job(read_numbered_lines(spark, str(tmp_path / "numbers.txt")),
                            str(tmp_path / "out"))
    assert sorted(tuple(r) for r in job["counts"].collect()) == [(-2, 1), (8, 3)]
    assert [tuple(r) for r in job["most_frequent"].collect()] == [(8, 3)]
    assert [r.line_no for r in job["rejects"].collect()] == [2]


def test_a_trailing_line_break_is_no_part_of_an_integer(spark):
    bad = {r.line_no: r.bad_token for r in freq.invalid_lines(_lines(spark, ["12\n", "1,2,\n"])).collect()}
    assert bad == {1: "12\n", 2: "\n"}


@pytest.mark.parametrize("line,tokens", [
    ("1,2,,", ["1", "2"]),
    (",,", []),
    (",5", ["", "5"]),
    ("", [""]),
    ("a,,b", ["a", "", "b"]),
])
def test_split_keeps_leading_and_inner_empty_tokens(spark, line, tokens):
    got = [r.token for r in freq.split_explode(_lines(spark, [line])).orderBy("pos").collect()]
    assert got == tokens


def test_valid_and_invalid_lines(spark):
    lines = _lines(spark, ["+1,-1", "007", "2147483647,-2147483648", "2147483648", "1, 2", "1.5",
                           "1,,2", "", ",,", "x", "１"])
    doubled = sorted((r.line_no, r.pos, r.n) for r in freq.parse_int_scale(lines).collect())
    assert doubled == [(1, 1, 2), (1, 2, -2), (2, 1, 14), (3, 1, 4294967294),
                       (3, 2, -4294967296)]
    bad = {r.line_no: r.bad_token for r in freq.invalid_lines(lines).collect()}
    assert bad == {4: "2147483648", 5: " 2", 6: "1.5", 7: "", 8: "", 10: "x", 11: "１"}


def test_ties_go_to_the_smallest_value_and_empty_input_gives_no_row(spark):
    counts = freq.count_by_value(freq.scaled_values(_lines(spark, ["1,2,,"])))
    assert [tuple(r) for r in freq.most_frequent(counts).collect()] == [(2, 1)]
    empty = freq.count_by_value(freq.scaled_values(_lines(spark, [",,"])))
    assert freq.most_frequent(empty).collect() == []


def test_ranking_is_gap_free_across_blocks(spark):
    values = [",".join(str(v) for v in range(k)) for k in range(1, 40)]
    counts = freq.count_by_value(freq.scaled_values(_lines(spark, values)))
    ranked = [tuple(r) for r in freq.rank_by_count(counts).collect()]
    assert [r[0] for r in ranked] == list(range(1, 40))
    assert ranked[0] == (1, 0, 39) and ranked[-1] == (39, 76, 1)


def test_pairs_that_share_lines(spark):
    lines = ["1,2,2,9", "2,+1,,", "3,1", "x,1,2", ",,", "005,5"]
    found = freq.frequent_pairs(spark.createDataFrame([(v,) for v in lines], "value string"), percent=40).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 3, 2, 2 * 5 / 6)]
    assert freq.frequent_pairs(spark.createDataFrame([], "value string")).count() == 0
