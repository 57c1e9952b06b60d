"""Folds, shared scalars and per-partition functions on small collections."""

from tallyflow.operators import folds, partitions
from tallyflow.sources.tables import scan_values


def test_count_and_sum_of_pairs(spark):
    pairs = scan_values(spark, [("x", 10), ("y", -4), ("x", 7), ("z", 0), ("y", 1)], 2,
                        schema="key string, value int")
    assert tuple(folds.count_and_sum(pairs).first()) == (5, 14)
    by_key = {r.key: (r.cnt, r.total) for r in folds.count_and_sum_by_key(pairs).collect()}
    assert by_key == {"x": (2, 17), "y": (2, -3), "z": (1, 0)}


def test_empty_input_folds_to_zero(spark):
    empty = spark.createDataFrame([], "key string, value int")
    assert tuple(folds.count_and_sum(empty).first()) == (0, 0)
    assert tuple(folds.sum_total(empty).first()) == (0,)


def test_nulls_and_large_values(spark):
    pairs = spark.createDataFrame([(None, None), ("a", 2147483647), ("a", 2147483647), ("", 1)],
                                  "key string, value int")
    assert tuple(folds.count_and_sum(pairs).first()) == (4, 4294967295)
    by_key = {r.key: (r.cnt, r.total) for r in folds.count_and_sum_by_key(pairs).collect()}
    assert by_key == {None: (1, 0), "a": (2, 4294967294), "": (1, 1)}


def test_sum_of_range(spark):
    assert folds.sum_total(scan_values(spark, start=1, end=10, slices=3), "n").first()[0] == 45


def test_broadcast_scalar_from_number_or_table(spark):
    values = scan_values(spark, start=1, end=6, slices=5)
    assert sorted(r.n for r in folds.broadcast_scalar_add(values, "n", 2).collect()) == [3, 4, 5, 6, 7]
    shared = spark.createDataFrame([(2,)], "s bigint")
    assert sorted(r.n for r in folds.broadcast_scalar_add(values, "n", shared).collect()) == [
        3, 4, 5, 6, 7]


def test_map_partitions_counts_calls_and_rows(spark):
    values = scan_values(spark, start=1, end=11, slices=3)
    mapped = partitions.map_partitions(values, partitions.increment_batches("n", 1), "n bigint")
    observed, observation = partitions.observe_row_count(mapped)
    assert sorted(r.n for r in observed.collect()) == list(range(2, 12))
    assert observation.get["processed_rows"] == 10
    calls = partitions.partition_call_count(values, 3).first()
    assert tuple(calls) == (3, 10)


def test_empty_partitions_still_count_as_calls(spark):
    few = spark.createDataFrame([(1,), (2,)], "n int")
    assert tuple(partitions.partition_call_count(few, 5).first()) == (5, 2)
