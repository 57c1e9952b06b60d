"""Streaming sinks: append folders, complete-result tables, user writers, databases, topics.

Every sink takes a checkpoint location, so a restarted query resumes where it stopped: the
source offsets and the state are recovered from the checkpoint, and each micro-batch id is
written exactly once to the output (file sinks commit through their metadata log; the
table sinks here commit each complete version once it is written).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available-now"`` processes what is there and stops; otherwise a period."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def sink_append(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                trigger: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append each new row once to files at ``path`` (exactly once through the sink's log)."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system the session uses for ``path``, and the path for it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


class SnapshotTable:
    """A table folder that always presents the latest complete result of a stream.

    Every attempt to write a batch fills a folder of its own, ``<path>/batch=<n>-<attempt>``, and is
    then committed by creating one empty file of that name in ``<path>/_commits``. Nothing that a
    reader may use is ever overwritten, so a stop at any moment leaves the last committed version in
    place, and a repeated batch just adds a version. Versions that this writer made are deleted
    ``keep_seconds`` after a newer one replaced them, when their readers have long finished.
    """

    def __init__(self, path: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                 keep_seconds: float = 3600):
        self.path = path.rstrip("/")
        self.prepare = prepare
        self.keep_seconds = keep_seconds
        self._written: list[tuple[float, str]] = []

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.prepare is not None:
            batch = self.prepare(batch)
        version = f"{batch_id:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{self.path}/batch={version}")
        self._commit(batch.sparkSession, version)

    def _commit(self, spark: SparkSession, version: str) -> None:
        files, commit = _file_system(spark, f"{self.path}/_commits/{version}")
        files.create(commit, False).close()
        now = time.monotonic()
        # A version's time is that of its successor: it was current until then.
        while len(self._written) > 1 and now - self._written[1][0] > self.keep_seconds:
            _, old = self._written.pop(0)
            for made in (f"{self.path}/_commits/{old}", f"{self.path}/batch={old}"):
                files.delete(_file_system(spark, made)[1], True)
        self._written.append((now, version))

    def current_version(self, spark: SparkSession, before: int | None = None) -> str | None:
        """The last committed version, or the last one of the batches before ``before``."""
        files, commits = _file_system(spark, f"{self.path}/_commits")
        if not files.exists(commits):
            return None
        names = [entry.getPath().getName() for entry in files.listStatus(commits)]
        return max((name for name in names if before is None or int(name[:12]) < before),
                   default=None)

    def read(self, spark: SparkSession, schema=None, before: int | None = None) -> DataFrame:
        version = self.current_version(spark, before)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no result has been written to {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(f"{self.path}/batch={version}")


class BatchTable(SnapshotTable):
    """A table folder that grows by batches: its rows are those of the last version of every batch.

    Written batches stay as they are; a batch that is written again replaces only itself.
    """

    def __init__(self, path: str):
        super().__init__(path, keep_seconds=float("inf"))

    def batches(self, spark: SparkSession) -> dict[int, str]:
        """The folder of every committed batch, by its number."""
        files, commits = _file_system(spark, f"{self.path}/_commits")
        names = [entry.getPath().getName() for entry in files.listStatus(commits)] if files.exists(commits) else []
        return {int(name[:12]): f"{self.path}/batch={name}" for name in sorted(names)}

    def read(self, spark: SparkSession, schema=None, before: int | None = None) -> DataFrame:
        folders = [path for n, path in self.batches(spark).items() if before is None or n < before]
        return spark.read.parquet(*folders) if folders else spark.createDataFrame([], schema)


def sink_snapshot_table(stream: DataFrame, path: str, checkpoint: str,
                        mode: str = "complete", trigger: str | None = None,
                        prepare: Callable[[DataFrame], DataFrame] | None = None
                        ) -> StreamingQuery:
    """Keep ``path`` equal to the latest complete result of an aggregating stream.

    ``prepare`` may finish each complete result before it is written (for example, add keys that
    must always appear).
    """
    table = SnapshotTable(path, prepare)
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(table.write))
    return _trigger(writer, trigger).start()


def sink_foreach_writer(stream: DataFrame, writer, checkpoint: str, mode: str = "complete",
                        trigger: str | None = None) -> StreamingQuery:
    """Hand every row to a user writer with ``open(partition_id, epoch_id)``, ``process(row)``
    and ``close(error)``, called once per partition and micro-batch on the executors."""
    w = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreach(writer))
    return _trigger(w, trigger).start()


def sink_jdbc_snapshot(stream: DataFrame, url: str, table: str, checkpoint: str,
                       properties: Mapping[str, str] | None = None, mode: str = "complete",
                       column_types: str | None = None,
                       trigger: str | None = None) -> StreamingQuery:
    """Keep a database table equal to the latest complete result.

    Each micro-batch overwrites the table with the whole result (complete mode), which is safe to
    repeat after a restart. Struct columns must be flattened first; ``column_types`` becomes
    ``createTableColumnTypes`` (for example ``"word VARCHAR(2000)"``).
    """
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if column_types:
            w = w.option("createTableColumnTypes", column_types)
        w.jdbc(url, table, properties=props)

    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, trigger).start()


def sink_topic_records(df: DataFrame, topic: str, options: Mapping[str, str] | None = None,
                       checkpoint: str | None = None, fmt: str = "kafka",
                       path: str | None = None, trigger: str | None = None):
    """Publish ``key`` and ``value`` columns to ``topic``; streams and tables alike.

    With ``fmt="kafka"`` the connector writes the records (``options`` carry ``kafka.*`` client
    settings). Any other format appends rows with a ``topic`` column to ``path``, a folder that
    stands in for the topic. Returns the streaming query for streams, ``None`` for tables.
    """
    from pyspark.sql import functions as F

    records = df.select("key", "value").withColumn("topic", F.lit(topic))
    if fmt == "kafka":
        records = records.drop("topic")
        if df.isStreaming:
            w = records.writeStream.format("kafka").option("topic", topic)
            for key, value in (options or {}).items():
                w = w.option(key, value)
            return _trigger(w.option("checkpointLocation", checkpoint), trigger).start()
        w = records.write.format("kafka").option("topic", topic)
        for key, value in (options or {}).items():
            w = w.option(key, value)
        w.save()
        return None
    if df.isStreaming:
        return sink_append(records, path, checkpoint, fmt=fmt, trigger=trigger)
    records.write.mode("append").format(fmt).save(path)
    return None


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
