"""Global and keyed folds: counts, sums and shared scalars.

All of them are single aggregations whose partial step runs inside each task, so the shuffle
carries one row per task (global folds) or per key and task (keyed folds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_and_sum(df: DataFrame, col: str = "value") -> DataFrame:
    """One row: ``cnt`` (all rows) and ``total`` (sum of non-null values, 0 when none)."""
    return df.agg(F.count(F.lit(1)).alias("cnt"),
                  F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0)).cast("bigint")
                  .alias("total"))


def sum_total(df: DataFrame, col: str = "value") -> DataFrame:
    """One row: ``total``, the sum of non-null values starting from zero."""
    return df.agg(F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0)).cast("bigint")
                  .alias("total"))


def count_and_sum_by_key(df: DataFrame, key: str = "key", col: str = "value") -> DataFrame:
    """Per key (null keys form one group): ``key, cnt, total``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0)).cast("bigint").alias("total"))


def map_increment(df: DataFrame, col: str = "value", by: int = 1, name: str = "n",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``*keep, col + by`` in 64 bits (null stays null)."""
    return df.select(*keep, (F.col(col).cast("bigint") + F.lit(by).cast("bigint")).alias(name))


def broadcast_scalar_add(df: DataFrame, col: str = "value", scalar: int | DataFrame = 2,
                         name: str = "n", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add one shared read-only number to every value.

    ``scalar`` is a number or a one-row, one-column DataFrame. A table is read as a scalar
    subquery: Spark evaluates it once, fails if it has more than one row, and ships the single
    value to every task -- the size of what is shared is checked, not assumed.
    """
    if isinstance(scalar, DataFrame):
        shared = scalar.select(scalar.columns[0]).scalar()
    else:
        shared = F.lit(scalar)
    return df.select(*keep, (F.col(col).cast("bigint") + shared.cast("bigint")).alias(name))
