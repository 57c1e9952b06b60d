"""Packed keyed counters on small hand-built strings."""

import pytest

from tallyflow.operators import counters as C


def _strings(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)],
                                 "counter_id bigint, counters string")


def _entries(spark, value):
    return {r.key: r.value for r in C.counter_entries(_strings(spark, [value])).collect()}


@pytest.mark.parametrize("value,entries", [
    ("a:1;b:2;A:3", {"A": 3, "B": 2}),
    ("A;B:;C:1:2;D:4:;:5", {"D": 4, "": 5}),
    ("C:+3;E:0042;D:-2", {"C": 3, "E": 42, "D": -2}),
    ("straße:1;ﬁle:2", {"STRASSE": 1, "FILE": 2}),
    (" two:1;two:2", {" TWO": 1, "TWO": 2}),
    ("", {}),
    (None, {}),
])
def test_entries(spark, value, entries):
    assert _entries(spark, value) == entries


@pytest.mark.parametrize("value,bad", [("A:x", "A:x"), ("a:1;H:1.5;I: 4", "H:1.5"),
                                       ("J:99999999999", "J:99999999999")])
def test_rejected_rows(spark, value, bad):
    strings = _strings(spark, [value])
    assert C.counter_entries(strings).collect() == []
    assert [r.bad_entry for r in C.rejected(strings).collect()] == [bad]


def test_totals_are_seeded(spark):
    totals = {r.key: r.total for r in C.counter_totals(_strings(spark, ["one:1", "ONE:2;four:4"]))
              .collect()}
    assert totals == {"ONE": 3, "FOUR": 4, "TWO": 0, "THREE": 0}
    empty = {r.key: r.total for r in C.counter_totals(_strings(spark, [])).collect()}
    assert empty == {"ONE": 0, "TWO": 0, "THREE": 0}


def test_labels_with_fixed_digits(spark):
    labels = spark.createDataFrame([(1, "ONE", 3), (2, "TWO", 5), (3, "THREE", 0), (4, "ONE", 4)],
                                   "label_id bigint, label string, digit int")
    tagged = C.tag_with_digit(labels, digit="digit")
    packed = C.counter_pack(C.counter_totals(tagged, col="tagged"))
    assert [r.counters for r in packed.collect()] == ["ONE:7;THREE:0;TWO:5"]


def test_merge_is_associative_and_commutative(spark):
    a = spark.createDataFrame([("A", 1), ("B", 2)], "key string, total bigint")
    b = spark.createDataFrame([("B", 3), ("C", 4)], "key string, total bigint")
    c = spark.createDataFrame([("A", 5)], "key string, total bigint")
    want = {"A": 6, "B": 5, "C": 4}
    for merged in (C.counter_merge(a, b, c), C.counter_merge(C.counter_merge(c, b), a)):
        assert {r.key: r.total for r in merged.collect()} == want


@pytest.mark.parametrize("value,got", [("a:1;A:3", 1), ("a:x;A:3", None), ("b:2", None),
                                       (None, None), ("A:1:2", 1), ("::;a:7", 7)])
def test_get(spark, value, got):
    assert [r.value for r in C.counter_get(_strings(spark, [value]), "A").collect()] == [got]


@pytest.mark.parametrize("value,got", [("a:1;b:2;A:3;", "a:9;b:2;A:9"), ("b:2", "b:2"),
                                       (None, None), ("x;;b", "x;;b"), ("a;;b", "a:9;;b"), ("a:1:2", "a:9")])
def test_set(spark, value, got):
    assert [r.counters for r in C.counter_set(_strings(spark, [value]), "A", 9).collect()] == [got]


def test_format_round_trips(spark):
    strings = _strings(spark, ["b:2;A:3;a:+01", "x:1;", "junk"])
    packed = {r.counter_id: r.counters for r in C.counter_format(strings).collect()}
    assert packed == {1: "A:1;B:2", 2: "X:1", 3: ""}
    again = C.counter_entries(C.counter_format(strings))
    assert sorted(tuple(r) for r in again.collect()) == sorted(
        tuple(r) for r in C.counter_entries(strings).collect())
