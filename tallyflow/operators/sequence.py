"""Order-dependent operators that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, and a window
without ``partitionBy`` sends the whole table to one task. The operators here instead cut the
ordered rows into *range blocks*: ``repartitionByRange`` samples the sort columns and gives each
partition a contiguous slice of the order, so a hot key is spread over many blocks. Each block is
processed on its own, and a small per-block summary (one row per block, or per key and block)
carries what earlier blocks contribute -- a row count, a running maximum, the last row -- back to
the rows of later blocks.

Range bounds come from a sample, so two evaluations of the same range repartition can cut the
order at different places. The block-tagged rows are therefore written once with ``checkpoint()``
to the session's checkpoint folder; every later step reads the same blocks, and a lost executor
re-reads them instead of re-cutting them.

Orders passed here must be total (end with unique columns) so results do not depend on how ties
fall into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def _range_partition(df: DataFrame, cols: list[Column], num_blocks: int | None) -> DataFrame:
    """Range-partition on ``cols``; without ``num_blocks`` the session's shuffle partition count
    is used and adaptive execution may merge small neighbouring blocks (they stay contiguous)."""
    if num_blocks:
        return df.repartitionByRange(num_blocks, *cols)
    return df.repartitionByRange(*cols)


def _names(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def range_blocks(df: DataFrame, order: Sequence[Column | str],
                 num_blocks: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and tag each row with its block number.

    Block numbers increase along the order: every row of block ``b`` sorts before every row of
    block ``b + 1``.
    """
    ranged = _range_partition(df, _names(order), num_blocks)
    return ranged.withColumn(BLOCK, F.spark_partition_id()).checkpoint(eager=True)


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number",
                      num_blocks: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` without collecting them into one task.

    Rows are sorted inside their range block, where ``monotonically_increasing_id`` (partition
    index in the upper bits, position in the partition in the lower 33 bits) already gives each
    row its block and local position -- no second shuffle. Each block then adds the row count of
    all earlier blocks. That table has one row per block, so it is broadcast by construction.
    """
    order_cols = _names(order)
    ranged = (_range_partition(df, order_cols, num_blocks)
              .sortWithinPartitions(*order_cols)
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = (ranged
             .withColumn(BLOCK, F.shiftright("_id", 33))
             .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
             .drop("_id"))
    sizes = local.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(
        BLOCK,
        F.coalesce(F.sum("_size").over(
            Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_before"))
    return (local.join(F.broadcast(before), BLOCK)
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
            .drop(BLOCK, "_local", "_before"))


def _positioned_blocks(df: DataFrame, key: str, order: Sequence[Column | str],
                       num_blocks: int | None) -> tuple[DataFrame, DataFrame]:
    """Rows with ``_block`` and ``_pos`` (position in the sorted block), and the per-(key, block)
    summary with ``_first`` (position of the key's first row), ``_size`` and ``_before`` (the
    key's rows in earlier blocks)."""
    order_cols = _names(order)
    sort_cols = [F.col(key), *order_cols]
    ranged = (_range_partition(df, sort_cols, num_blocks)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = (ranged
             .withColumn(BLOCK, F.shiftright("_id", 33))
             .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
             .drop("_id"))
    summary = local.groupBy(key, BLOCK).agg(F.min("_pos").alias("_first"),
                                            F.count(F.lit(1)).alias("_size"))
    summary = summary.withColumn("_before", F.coalesce(F.sum("_size").over(
        Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    return local, summary


def _same_key(left: DataFrame, right: DataFrame, key: str) -> Column:
    return left[key].eqNullSafe(right[key]) & (left[BLOCK] == right[BLOCK])


def number_within_key(df: DataFrame, key: str, order: Sequence[Column | str],
                      name: str = "number", start: int = 0,
                      num_blocks: int | None = None) -> DataFrame:
    """Number each key's rows in ``order`` from ``start`` (``row_number`` per key), skew-safe.

    Rows are range-partitioned on ``(key, *order)`` and sorted inside each block, so a row's
    position in its block comes from ``monotonically_increasing_id`` without another shuffle.
    A summary with one row per key and block (at most #keys + #blocks rows) holds the position of
    the key's first row in the block and the number of the key's rows in earlier blocks; one join
    with it turns positions into numbers. Adaptive execution broadcasts the summary when its
    measured size allows.
    """
    local, summary = _positioned_blocks(df, key, order, num_blocks)
    joined = local.join(summary, _same_key(local, summary, key))
    number = F.col("_before") + F.col("_pos") - F.col("_first") + start
    return (joined.select(local["*"], summary["_first"], summary["_before"])
            .withColumn(name, number.cast("bigint"))
            .drop(BLOCK, "_pos", "_first", "_before"))


def rows_at_ranks(df: DataFrame, key: str, order: Sequence[Column | str],
                  ranks: Column | None = None, labels: Sequence[str] = (),
                  num_blocks: int | None = None) -> DataFrame:
    """Pick, per key, the rows at given 1-based ranks of ``order``: ``label, rows, *df``.

    ``ranks`` is an array column of ``labels``-aligned rank expressions over ``rows`` (the key's
    row count), for example ``F.array(((F.col("rows") * 50 + 99) / 100).cast("long"))``. Only the
    per-(key, block) summary is searched for the block holding each rank, so the big side is
    joined with a table of (#keys x #ranks) rows and a hot key never lands in one task.
    """
    local, summary = _positioned_blocks(df, key, order, num_blocks)
    totals = summary.groupBy(F.col(key).alias("_want_key")).agg(F.sum("_size").alias("rows"))
    wanted = totals.select("_want_key", "rows", F.posexplode(ranks).alias("_i", "_rank"))
    wanted = wanted.withColumn("label", F.element_at(F.array(*[F.lit(x) for x in labels]),
                                                     F.col("_i") + 1))
    # Column names differ on both sides of each join, so plain names resolve unambiguously.
    located = (wanted.join(summary, F.col("_want_key").eqNullSafe(F.col(key)))
               .where((F.col("_rank") > F.col("_before"))
                      & (F.col("_rank") <= F.col("_before") + F.col("_size")))
               .select(F.col(key).alias("_at_key"), F.col(BLOCK).alias("_at_block"),
                       (F.col("_first") + F.col("_rank") - F.col("_before") - 1).alias("_at_pos"),
                       "label", "rows"))
    picked = local.join(located, F.col(key).eqNullSafe(F.col("_at_key"))
                        & (F.col(BLOCK) == F.col("_at_block"))
                        & (F.col("_pos") == F.col("_at_pos")))
    return picked.select("label", "rows", *local.columns).drop(BLOCK, "_pos")


def prefix_max_before(df: DataFrame, order: Sequence[Column | str], value: str,
                      name: str = "max_before", num_blocks: int | None = None) -> DataFrame:
    """For every row, the greatest ``value`` among all rows earlier in ``order`` (null for none).

    This is an exclusive running maximum over the whole table. Each range block computes its own
    running maximum; the maximum of all earlier blocks comes from a one-row-per-block table.
    """
    order_cols = _names(order)
    blocks = range_blocks(df, order_cols, num_blocks)
    local = blocks.withColumn(
        "_local_max",
        F.max(value).over(Window.partitionBy(BLOCK).orderBy(*order_cols)
                          .rowsBetween(Window.unboundedPreceding, -1)))
    block_max = blocks.groupBy(BLOCK).agg(F.max(value).alias("_block_max"))
    before = block_max.select(
        BLOCK,
        F.max("_block_max").over(
            Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    return (local.join(F.broadcast(before), BLOCK)
            .withColumn(name, F.greatest("_local_max", "_before"))
            .drop(BLOCK, "_local_max", "_before"))


def prefix_max_in_key(df: DataFrame, key: str, order: Sequence[Column | str], value: str,
                      name: str, num_blocks: int | None = None) -> DataFrame:
    """For every row, the greatest ``value`` among the key's rows up to it in ``order`` (null for none)."""
    order_cols = _names(order)
    blocks = range_blocks(df, [F.col(key), *order_cols], num_blocks)
    so_far = (Window.partitionBy(key, BLOCK).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocks.withColumn("_local_max", F.max(value).over(so_far))
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy(key, BLOCK).agg(F.max(value).alias("_block_max"))
               .select(key, BLOCK, F.max("_block_max").over(earlier).alias("_carry")))
    joined = local.join(carried, _same_key(local, carried, key))
    return (joined.select(local["*"], carried["_carry"])
            .withColumn(name, F.greatest("_local_max", "_carry"))
            .drop(BLOCK, "_local_max", "_carry"))


def previous_in_key(df: DataFrame, key: str, order: Sequence[Column | str],
                    cols: Sequence[str], prefix: str = "prev_",
                    num_blocks: int | None = None) -> DataFrame:
    """Attach ``prev_<col>`` for each of ``cols``: the values of the key's previous row in ``order``.

    The first row of each key gets nulls. Inside a block this is ``lag``; the first row of a block
    takes the last row of the key's closest earlier block, found in a per-(key, block) table.
    """
    order_cols = _names(order)
    blocks = range_blocks(df, [F.col(key), *order_cols], num_blocks)
    w = Window.partitionBy(key, BLOCK).orderBy(*order_cols)
    local = blocks.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    last = blocks.groupBy(key, BLOCK).agg(
        F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("_last"))
    carried = last.select(
        key, BLOCK,
        F.lag("_last").over(Window.partitionBy(key).orderBy(BLOCK)).alias("_carry"))
    joined = local.join(carried,
                        local[key].eqNullSafe(carried[key]) & (local[BLOCK] == carried[BLOCK]))
    out = joined.select(local["*"], carried["_carry"])
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_pos") == 1, F.col("_carry")[c])
                             .otherwise(F.col(prefix + c)))
    return out.drop(BLOCK, "_pos", "_carry")
