"""Batch readers for the jobs' input tables and plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``.

    Callers select the columns they need right away, so the scan's ``ReadSchema`` stays narrow and
    their filters reach the parquet reader.
    """
    return spark.read.parquet(table_path(data_dir, name))


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, as column ``value``."""
    return spark.read.text(path)


def scan_values(spark: SparkSession, values=None, slices: int | None = None, *,
                start: int | None = None, end: int | None = None,
                schema: str | T.StructType = "n bigint") -> DataFrame:
    """A range or a small literal collection as a table with ``slices`` partitions.

    ``scan_values(spark, start=1, end=11, slices=3)`` is ``spark.range`` (generated on the
    executors, nothing shipped from the driver). Passing ``values`` builds the table from a small
    literal collection, which is meant for tests and parameters, not data.
    """
    if values is None:
        if start is None or end is None:
            raise ValueError("give either values or start and end")
        df = spark.range(start, end, 1, slices).withColumnRenamed("id", "n")
        return df
    df = spark.createDataFrame(list(values), schema)
    return df.repartition(slices) if slices else df
