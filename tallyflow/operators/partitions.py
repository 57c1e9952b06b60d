"""Per-partition functions and job metrics.

``map_partitions`` runs a Python function once per partition over Arrow record batches (the
fast path for Python code: no per-row serialization). ``partition_call_count`` and
``observe_row_count`` report how a job ran without a second pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

BatchFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_partitions(df: DataFrame, fn: BatchFn, schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` once per partition; it maps an iterator of Arrow batches to output batches.

    Whatever ``fn`` does before its first batch (opening a client, loading a model) happens once
    per partition, not once per row.
    """
    return df.mapInArrow(fn, schema)


def increment_batches(col: str, by: int, keep: tuple[str, ...] = (), name: str = "n") -> BatchFn:
    """A per-partition function adding ``by`` to ``col`` (64-bit, nulls kept)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        increment = pa.scalar(by, pa.int64())  # per-partition setup
        for batch in batches:
            values = pc.add(batch.column(col).cast(pa.int64()), increment)
            columns = [batch.column(k) for k in keep] + [values]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, name])

    return run


def observe_row_count(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Count the rows passing this point as a side result of whatever action runs the job.

    The count is read from ``observation.get`` after the action. Observed metrics are merged from
    successful task attempts, so a retried task is not counted twice.
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("processed_rows")), observation


def partition_call_count(df: DataFrame, slices: int) -> DataFrame:
    """Split ``df`` into exactly ``slices`` partitions and run a function on each one.

    One row: ``partitions`` (calls made, empty partitions included) and ``cnt`` (rows seen).
    Grouping on ``spark_partition_id()`` would miss empty partitions; here every call reports.
    """
    schema = T.StructType([T.StructField("rows", T.LongType())])

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sum(b.num_rows for b in batches)
        yield pa.RecordBatch.from_arrays([pa.array([rows], pa.int64())], names=["rows"])

    calls = df.select(F.lit(1).alias("one")).repartition(slices).mapInArrow(call, schema)
    return calls.agg(F.count(F.lit(1)).cast("bigint").alias("partitions"),
                     F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("cnt"))
