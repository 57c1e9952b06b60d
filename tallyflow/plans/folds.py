"""Jobs over ``keyed_values`` (key/value pairs): folds, shared scalars and per-partition maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import folds
from tallyflow.operators import partitions as parts
from tallyflow.session import run_dir
from tallyflow.sources.tables import read_table

SCALAR = 2
SLICES = 3


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_values").select("pair_id", "key", "value")


def keyed_count_and_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global row count and value sum, ignoring the keys."""
    return folds.count_and_sum(_pairs(spark, data_dir))


def value_sum_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global sum of the values, starting from zero."""
    return folds.sum_total(_pairs(spark, data_dir))


def keyed_count_and_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and value sum per key."""
    return folds.count_and_sum_by_key(_pairs(spark, data_dir))


def incremented_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value plus one."""
    return folds.map_increment(_pairs(spark, data_dir), keep=("pair_id",))


def broadcast_scalar_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value plus one shared number (here read from a one-row table)."""
    shared = spark.createDataFrame([(SCALAR,)], "scalar bigint")
    return folds.broadcast_scalar_add(_pairs(spark, data_dir), scalar=shared, keep=("pair_id",))


def run_map_partitions_increment(pairs: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Add one to every value with a per-partition function and count the rows processed.

    The rows are written to ``<out>/rows`` and the count, observed during that same write, to
    ``<out>/metrics``. Returns the written rows and the count.
    """
    spark = pairs.sparkSession
    mapped = parts.map_partitions(pairs, parts.increment_batches("value", 1, keep=("pair_id",)),
                                  "pair_id bigint, n bigint")
    observed, observation = parts.observe_row_count(mapped, "map_partitions_increment")
    observed.write.parquet(f"{out_dir}/rows")
    processed = int(observation.get["processed_rows"])
    spark.createDataFrame([(processed,)], "processed_rows bigint").write.json(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/rows"), processed


def map_partitions_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value plus one, from a per-partition function; the row count is a job metric."""
    rows, _ = run_map_partitions_increment(_pairs(spark, data_dir),
                                           run_dir(spark, "map_partitions_increment"))
    return rows


def partition_call_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of a per-partition function over three slices, and the rows they saw."""
    return parts.partition_call_count(_pairs(spark, data_dir), SLICES)


# DuckDB statements over the tables registered as views under their own names.
KEYED_COUNT_AND_SUM_SQL = """
SELECT count(*) AS cnt, coalesce(sum(value), 0)::BIGINT AS total FROM keyed_values"""
VALUE_SUM_TOTAL_SQL = "SELECT coalesce(sum(value), 0)::BIGINT AS total FROM keyed_values"
KEYED_COUNT_AND_SUM_BY_KEY_SQL = """
SELECT key, count(*) AS cnt, coalesce(sum(value), 0)::BIGINT AS total FROM keyed_values
GROUP BY key"""
BROADCAST_SCALAR_ADD_SQL = "SELECT pair_id, value::BIGINT + 2 AS n FROM keyed_values"
MAP_PARTITIONS_INCREMENT_SQL = "SELECT pair_id, value::BIGINT + 1 AS n FROM keyed_values"
PARTITION_CALL_COUNT_SQL = "SELECT 3::BIGINT AS partitions, count(*) AS cnt FROM keyed_values"
INCREMENTED_VALUES_SQL = "SELECT pair_id, value::BIGINT + 1 AS n FROM keyed_values"
