"""Vectors compressed to short codes: each part is replaced by its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.vectors import integer_rows, moved_centres
from tallyflow.sources.tables import table_path

SIZE = 64
SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Larger than any distance and any gap between sums of parts (see ``LIMIT`` of the vectors module).
FAR_DISTANCE, FAR_SUM = 1 << 57, 1 << 31


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest row of ``book`` for each row of ``parts``.

    Entries are sorted by the sum of their components. The search starts at a part's own sum and goes
    outwards, nearer sum first. The squared gap of the sums, over the number of components, is never
    more than the squared distance, so a part is settled once that strictly exceeds its best
    distance. Entries at the same distance are all looked at, and the lowest index wins.
    """
    sums = book.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    edged = np.concatenate([[-FAR_SUM], sums[order], [FAR_SUM]])
    own = parts.sum(axis=1)
    high = np.searchsorted(edged, own)
    low = high - 1
    best = np.full(len(parts), FAR_DISTANCE)
    found = np.full(len(parts), len(book))
    rows = np.arange(len(parts))
    while len(rows):
        above, below = edged[high[rows]] - own[rows], own[rows] - edged[low[rows]]
        gap = np.minimum(above, below)
        # The edges lie beyond every sum: reaching one on the nearer side means that none is left.
        going = (gap * gap <= best[rows] * parts.shape[1]) & (gap < FAR_SUM // 2)
        rows, up = rows[going], (above <= below)[going]
        entry = order[np.where(up, high[rows], low[rows]) - 1]
        distance = ((parts[rows] - book[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], entry[better]
        high[rows[up]] += 1
        low[rows[~up]] -= 1
    return found, best


def _coded(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integer parts, entries and squared distances of a batch, all by part position first."""
    rows = np.frombuffer(b"".join(batch["whole"].to_pylist()), "<i4").astype(np.int64)
    parts = rows.reshape(batch.num_rows, len(books), -1).swapaxes(0, 1)
    found = [nearest_entries(part, book) for part, book in zip(parts, books)]
    return parts, np.stack([index for index, _ in found]), np.stack([distance for _, distance in found])


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, whole``: usable vectors as integers ``floor(scale * x)`` of four bytes each."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = integer_rows(batch["embedding"], SIZE, scale)
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_pydict({
                "vec_id": kept["vec_id"], "label": kept["label"],
                "whole": pa.array([row.tobytes() for row in rows.astype("<i4")], pa.binary())})

    return (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .mapInArrow(convert, "vec_id bigint, label bigint, whole binary"))


def train_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """A codebook for each part position: an array of ``parts``, entries and integer components.

    The first entries are the parts of the vectors with the smallest ids. Each round assigns all parts
    of ``whole`` (see ``whole_vectors``) and moves every entry to the floored mean of its parts; an entry
    that no part uses stays. Fewer vectors than ``entries`` give as many entries.
    """
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    books = np.frombuffer(b"".join(row["whole"] for row in first), "<i4").astype(np.int64)
    books = books.reshape(len(first), parts, SIZE // parts).swapaxes(0, 1)

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, entry, _ = _coded(batch, books)
        place = entry + np.arange(parts)[:, None] * len(first)
        return place.ravel(), rows.reshape(-1, SIZE // parts)

    for _ in range(rounds if first else 0):
        books = moved_centres(whole, assign, books.reshape(-1, SIZE // parts)).reshape(books.shape)
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits per part, and the squared distance to the original."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, entry, distance = _coded(batch, books)
                digits = entry.T.astype(np.uint8).tobytes().hex()
                step = 2 * len(books)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "label": batch["label"],
                    "code": [digits[i:i + step] for i in range(0, len(digits), step)],
                    "error": pa.array(distance.sum(axis=0))})

    return whole.mapInArrow(code, "vec_id bigint, label bigint, code string, error bigint")


def decode(code: str, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that ``code`` stands for; each component is off by half a step on average."""
    return np.concatenate([book[i] for book, i in zip(books, bytes.fromhex(code))]) / scale


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The codes of ``vectors(vec_id, embedding, label)`` (see ``encode``) and their codebooks.

    Vectors that are null, do not have 64 components, or hold null or non-finite ones are left out.
    Repeated rows, and rows without ``vec_id`` or label, count like any other; an empty table gives no
    codes and empty codebooks. The driver holds only the codebooks.
    """
    whole = whole_vectors(vectors).checkpoint()
    books = train_codebooks(whole)
    return encode(whole, books), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and error, with the error of all vectors of its label."""
    codes, books = compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    codes = codes.checkpoint()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))
