"""Range-block operators agree with plain window functions, whatever the block count."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyflow.operators import sequence as S


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}"
        rows.append((key, rng.randint(0, 2), i * 3 + rng.randint(0, 2), rng.randint(-50, 50)))
    return spark.createDataFrame(rows, "key string, part int, pos bigint, v int")


@pytest.mark.parametrize("blocks", [1, 3, 17])
def test_number_within_key(spark, skewed, blocks):
    got = S.number_within_key(skewed, "key", ["part", "pos"], name="num", num_blocks=blocks)
    want = skewed.withColumn("ref", F.row_number().over(
        Window.partitionBy("key").orderBy("part", "pos")) - 1)
    joined = got.join(want, ["key", "part", "pos"])
    assert joined.where(F.col("num") != F.col("ref")).count() == 0
    assert joined.count() == skewed.count()


@pytest.mark.parametrize("blocks", [1, 5])
def test_previous_in_key(spark, skewed, blocks):
    got = S.previous_in_key(skewed, "key", ["part", "pos"], ["v", "pos"], num_blocks=blocks)
    w = Window.partitionBy("key").orderBy("part", "pos")
    want = skewed.select("key", "part", "pos", F.lag("v").over(w).alias("ref_v"),
                         F.lag("pos").over(w).alias("ref_pos"))
    joined = got.join(want, ["key", "part", "pos"])
    bad = joined.where(~F.col("prev_v").eqNullSafe(F.col("ref_v"))
                       | ~F.col("prev_pos").eqNullSafe(F.col("ref_pos")))
    assert bad.count() == 0 and joined.count() == skewed.count()


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_prefix_max_and_global_row_number(spark, skewed, blocks):
    got = S.prefix_max_before(skewed, ["pos"], "v", num_blocks=blocks)
    want = skewed.withColumn("ref", F.max("v").over(
        Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)))
    joined = got.join(want.select("pos", "ref"), "pos")
    assert joined.where(~F.col("max_before").eqNullSafe(F.col("ref"))).count() == 0
    numbered = S.global_row_number(skewed, ["pos"], num_blocks=blocks)
    ref = skewed.withColumn("ref", F.row_number().over(Window.orderBy("pos")))
    assert numbered.join(ref, "pos").where(F.col("row_number") != F.col("ref")).count() == 0


@pytest.mark.parametrize("blocks", [1, 6])
def test_rows_at_ranks(spark, skewed, blocks):
    ranks = F.array(F.lit(1).cast("bigint"), F.expr("(rows * 50 + 99) div 100"), F.col("rows"))
    got = S.rows_at_ranks(skewed, "key", ["v", "pos"], ranks, ["first", "median", "last"],
                          num_blocks=blocks)
    picked = {(r.key, r.label): (r.v, r.pos, r.rows) for r in got.collect()}
    by_key = {}
    for r in skewed.collect():
        by_key.setdefault(r.key, []).append((r.v, r.pos))
    for key, rows in by_key.items():
        rows.sort()
        n = len(rows)
        assert picked[(key, "first")] == (*rows[0], n)
        assert picked[(key, "median")] == (*rows[(n * 50 + 99) // 100 - 1], n)
        assert picked[(key, "last")] == (*rows[-1], n)
