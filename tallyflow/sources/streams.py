"""Streaming sources: tables as they grow, CSV folders, line sources and message topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` in ``data_dir`` as they appear.

    The schema is taken from the files present now, and new files are picked up on later
    triggers. Only what is named ``<name>.parquet`` or ``<name>-*.parquet`` belongs to the table;
    each of these is a file or a folder of files.
    """
    current = spark.read.parquet(table_path(data_dir, name))
    return stream_parquet_folder(spark, table_path(data_dir, f"{{{name},{name}-*}}"), current.schema,
                                 max_files_per_trigger=max_files_per_trigger)


def stream_parquet_folder(spark: SparkSession, folder: str, schema: T.StructType,
                          glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream parquet files dropped into ``folder``, oldest first, each read once."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_csv_directory(spark: SparkSession, path: str, schema: T.StructType | str,
                         header: bool = True, max_files_per_trigger: int | None = None,
                         **options: str) -> DataFrame:
    """CSV files as they appear in ``path``, read with a declared schema (no inference).

    A leading byte-order mark is skipped by the CSV reader, and quoted fields may hold commas.
    """
    reader = (spark.readStream.schema(schema)
              .option("header", str(header).lower())
              .option("encoding", "UTF-8"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def stream_text_lines(spark: SparkSession, source_format: str = "text",
                      path: str | None = None, options: Mapping[str, str] | None = None
                      ) -> DataFrame:
    """Unbounded lines as column ``value``: new text files by default, or any line source.

    ``source_format="socket"`` with ``host`` and ``port`` options reads a socket (a test source in
    Spark, not fault tolerant); files or a topic are the production choices.
    """
    reader = spark.readStream.format(source_format)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path) if path else reader.load()
    return df.select(F.col("value").cast("string").alias("value"))


TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
TOPIC_COLUMNS = TOPIC_SCHEMA.fieldNames()


def topic_options(bootstrap_servers: str, **client: str) -> dict[str, str]:
    """Connector options: client settings are passed through with the ``kafka.`` prefix.

    ``topic_options("broker:9092", acks="1", retries="0", compression_type="gzip")`` gives
    ``kafka.bootstrap.servers``, ``kafka.acks``, ``kafka.retries`` and ``kafka.compression.type``.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    for key, value in client.items():
        opts["kafka." + key.replace("_", ".")] = str(value)
    return opts


def stream_topic_records(spark: SparkSession, topic: str, options: Mapping[str, str] | None = None,
                         source_format: str = "kafka", path: str | None = None,
                         starting_offsets: str = "latest") -> DataFrame:
    """Records of one topic with the connector's columns (key and value stay binary).

    With ``source_format="kafka"`` the subscription itself selects the topic and a new
    checkpoint starts at ``starting_offsets``. Any other format reads a folder holding the same
    columns (a topic stand-in), and only rows of ``topic`` are kept.
    """
    if source_format == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*TOPIC_COLUMNS)
    if path is None:
        raise ValueError("a topic stand-in needs a path")
    schema = spark.read.format(source_format).load(path).schema
    reader = spark.readStream.format(source_format).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path).where(F.col("topic") == topic)
    # A stand-in folder may hold only key, value and topic; the other columns are then null.
    for field in TOPIC_SCHEMA.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.select(*TOPIC_COLUMNS)
