"""SQL over DataFrames and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stream_sql_projection(stream: DataFrame, view: str, sql: str) -> DataFrame:
    """Name a table or stream as a temporary view and query it with SQL.

    The result is a stream when the input is one, so a projection written in SQL runs
    incrementally. An existing view of the same name is replaced.
    """
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(sql)
