"""Keyed tables kept current from a stream: every batch is merged in by key.

A ``KeyedTable`` is split into parts by a hash of its key. A merge reads and rewrites only the parts
whose keys are in the batch, and then commits a list of the files that make up the table. Nothing
that a reader may use is overwritten, so a stop at any moment leaves the last committed state.

An ``UpsertTable`` keeps the latest row of each key: the row with the greater ordering value wins, so
a late batch holding older rows changes nothing and replaying a batch is harmless. Deletions (a null
in ``tombstone``) are stored like any other row, so an older row arriving later cannot bring a deleted
key back; readers skip them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.messages import latest_per_key
from tallyflow.streaming.sinks import _file_system, _trigger

PART = "key_part"


class KeyedTable:
    """A table folder whose rows belong to keys; ``combine`` merges the stored and new rows of a key.

    ``combine`` takes and returns the same columns, and it must not matter in which steps rows are
    combined. ``parts`` should let a part fit one task. A batch that is merged again starts from the
    state of the batch before it. Files that this writer made and replaced are deleted after
    ``keep_seconds``, when their readers have long finished.
    """

    def __init__(self, path: str, key: str, combine: Callable[[DataFrame], DataFrame], parts: int = 64,
                 keep_seconds: float = 3600):
        self.path = path.rstrip("/")
        self.key, self.combine, self.parts, self.keep_seconds = key, combine, parts, keep_seconds
        self._made: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        new = self.combine(batch).persist()
        touched = [row[0] for row in new.select(part).distinct().collect()]
        before = self.files(spark, before=batch_id)
        rows = new
        if stored := [before[k] for k in touched if k in before]:
            rows = self.combine(spark.read.parquet(*stored).select(*new.columns).unionByName(new))
        version = f"{batch_id:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/parts/{version}"
        rows.withColumn(PART, part).repartition(PART).write.partitionBy(PART).parquet(folder)
        new.unpersist()
        self._commit(spark, version, before, {k: f"{folder}/{PART}={k}" for k in touched})

    def _commit(self, spark: SparkSession, version: str, before: dict[int, str], changed: dict[int, str]) -> None:
        listing = "".join(f"{k} {path}\n" for k, path in sorted({**before, **changed}.items()))
        files, draft = _file_system(spark, f"{self.path}/_commits/.{version}")
        out = files.create(draft, False)
        out.write(bytearray(listing.encode()))
        out.close()
        files.rename(draft, _file_system(spark, f"{self.path}/_commits/{version}")[1])
        now = time.monotonic()
        while self._replaced and now - self._replaced[0][0] > self.keep_seconds:
            files.delete(_file_system(spark, self._replaced.pop(0)[1])[1], True)
        self._replaced += [(now, before[k]) for k in changed if before.get(k) in self._made]
        self._made.update(changed.values())

    def files(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder of each part, now or as the batches before ``before`` left it."""
        files, commits = _file_system(spark, f"{self.path}/_commits")
        names = [entry.getPath().getName() for entry in files.listStatus(commits)] if files.exists(commits) else []
        version = max((name for name in names if not name.startswith(".")
                       and (before is None or int(name[:12]) < before)), default=None)
        if version is None:
            return {}
        listing = spark.read.text(f"{self.path}/_commits/{version}", wholetext=True).first()
        lines = listing[0].splitlines() if listing else []
        return {int(k): path for k, _, path in (line.partition(" ") for line in lines)}

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        current = self.files(spark)
        if not current:
            if schema is None:
                raise FileNotFoundError(f"nothing has been merged into {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(*current.values())


class UpsertTable:
    def __init__(self, path: str, key: str, order: Sequence[str], tombstone: str | None = None):
        self.table = KeyedTable(path, key, lambda rows: latest_per_key(rows, key, list(order)))
        self.tombstone = tombstone

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, batch_id)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        current = self.table.read(spark, schema)
        if self.tombstone:
            current = current.where(F.col(self.tombstone).isNotNull())
        return current


def sink_keyed_table(stream: DataFrame, table: KeyedTable | UpsertTable, checkpoint: str,
                     prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
                     trigger: str | None = None) -> StreamingQuery:
    """Merge every micro-batch of ``stream``, as ``prepare`` turns it into rows, into ``table``."""
    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: table.merge(prepare(batch), batch_id)))
    return _trigger(writer, trigger).start()


def sink_upsert_table(stream: DataFrame, table: UpsertTable, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Merge every micro-batch of ``stream`` into ``table`` (see ``UpsertTable``)."""
    return sink_keyed_table(stream, table, checkpoint, trigger=trigger)
