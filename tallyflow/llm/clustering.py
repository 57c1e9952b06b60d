"""Clustering of vectors around centroids, with exact distances from bit planes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.vectors import integer_rows, moved_centres
from tallyflow.sources.tables import table_path

#: Components of a vector: one for each bit of a plane.
SIZE = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Rows of 64 integers as planes: bit ``i`` of plane ``p`` is bit ``p`` of component ``i``.

    Integers are in two's complement with as many planes as the largest one needs.
    """
    planes = np.arange(int(np.abs(rows).max(initial=0)).bit_length() + 1)
    bits = (rows[:, None, :] >> planes[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def _weights(planes: np.ndarray) -> np.ndarray:
    """What a bit of each plane stands for; the last plane holds the sign."""
    weights = np.int64(1) << np.arange(planes.shape[1])
    weights[-1] *= -1
    return weights


def integers(planes: np.ndarray) -> np.ndarray:
    """The rows that ``bit_planes`` packed."""
    octets = np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8)
    return np.einsum("npi,p->ni", np.unpackbits(octets, axis=2, bitorder="little"), _weights(planes))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products of planes that are aligned on their first axes.

    The product of two bits is their AND, so one popcount adds up 64 of them, and each pair of planes
    counts with the product of its weights.
    """
    total = np.int64(0)
    for p, a in enumerate(_weights(left.reshape(-1, left.shape[-1]))):
        for q, b in enumerate(_weights(right.reshape(-1, right.shape[-1]))):
            total = total + a * b * np.bitwise_count(left[..., p] & right[..., q])
    return total


def nearest_centroids(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; of equal ones, the first."""
    centres = bit_planes(centroids)
    distances = (dot_products(planes, planes)[:, None] + dot_products(centres, centres)[None, :]
                 - 2 * dot_products(planes[:, None], centres[None, :]))
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(planes)), nearest]


def _batch_planes(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``vec_id`` and planes of a batch's rows, a part for each number of planes."""
    widths = pc.binary_length(batch["planes"])
    for width in widths.unique().to_pylist():
        same = batch.filter(pc.equal(widths, width))
        yield same["vec_id"], np.frombuffer(b"".join(same["planes"].to_pylist()), "<u8").reshape(
            same.num_rows, -1)


def packed_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, planes`` of the usable rows of ``vectors(vec_id, embedding)`` (see ``integer_rows``)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = integer_rows(batch["embedding"], SIZE, scale)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].filter(pa.array(usable)),
                "planes": pa.array([row.tobytes() for row in bit_planes(rows)], pa.binary())})

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        pack, "vec_id bigint, planes binary")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for ``vectors(vec_id, embedding)``, and the centroids.

    Components become integers, ``floor(scale * x)``, and vectors are kept as bit planes, a quarter
    of their size for components up to one. The first centroids are the vectors whose ids have the
    smallest hashes. Each round assigns every vector to its nearest centroid (squared Euclidean
    distance; of equal ones the first) and moves the centroids to the floored means. The driver holds
    only the centroids.

    Vectors that are null, do not have 64 components, or hold null or non-finite ones are left out.
    Rows that repeat a vector, and rows without ``vec_id``, count like any other. With fewer vectors than
    ``clusters`` there is a centroid for each; an empty table gives no rows and no centroids.
    """
    packed = packed_vectors(vectors, scale).checkpoint()
    drawn = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(drawn, "planes").limit(clusters).select("planes").collect()
    centroids = np.zeros((len(first), SIZE), np.int64)
    for i, row in enumerate(first):
        centroids[i] = integers(np.frombuffer(row["planes"], "<u8")[None, :])[0]

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = [(nearest_centroids(planes, centroids)[0], integers(planes))
                 for _, planes in _batch_planes(batch)]
        return (np.concatenate([nearest for nearest, _ in found] or [np.zeros(0, np.int64)]),
                np.concatenate([rows for _, rows in found] or [np.zeros((0, SIZE), np.int64)]))

    for _ in range(rounds if first else 0):
        centroids = moved_centres(packed, assign, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, planes in _batch_planes(batch):
                nearest, distance = nearest_centroids(planes, centroids)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids, "cluster": pa.array(nearest, pa.int32()), "distance": pa.array(distance)})

    return packed.mapInArrow(place, "vec_id bigint, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the spread of its cluster and of all clusters."""
    placed, centroids = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    placed = placed.checkpoint()
    spread = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(k, spread.get(k, 0), sum(spread.values()), name) for k, name in enumerate(names)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
