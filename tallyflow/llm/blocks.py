"""All pairs of a group, compared without a task that holds the whole group."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, group: str, row_id: str, block: int) -> DataFrame:
    """``rows`` dealt into pairs of blocks of about ``block`` rows of one ``group``.

    Every two rows of a group meet in just one pair, named by ``low`` and ``high``; ``block`` tells
    a row's own block. Groups of one row are left out.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    dealt = (rows.join(sizes, group)
             .withColumn("n_blocks", F.ceil(F.col("n_rows") / block).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("n_blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))))
    return (dealt.withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other"))
            .drop("n_rows", "n_blocks", "other"))


def both_blocks(pair: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    """The two blocks of a pair, and whether they are one and the same."""
    left, right = pair[pair["block"] == pair["low"]], pair[pair["block"] == pair["high"]]
    return left, right, pair["low"].iloc[0] == pair["high"].iloc[0]
