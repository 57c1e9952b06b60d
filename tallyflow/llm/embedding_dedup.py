"""Near-duplicate vectors, found with a forest of random projections and confirmed by cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.blocks import both_blocks, in_block_pairs
from tallyflow.llm.components import connected_components
from tallyflow.sources.tables import table_path

SIMILARITY = 0.9
TREES = 10
#: Vectors that a leaf should hold; fuller leaves are compared in blocks of BLOCK.
LEAF, BLOCK = 512, 1024
#: Vectors this near to a split, in standard deviations of a projection, go both ways.
SPILL = 0.16
#: Directions that the splits of one tree draw from.
POOL = 256


def _usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``vec_id, vector`` with the floats' bytes, or null where a vector can link with nothing."""
    for batch in batches:
        found = []
        for values in batch["embedding"]:
            vector = np.array([] if values is None else values, dtype=np.float64)
            good = len(vector) and np.isfinite(vector).all() and vector.any()
            found.append(vector.astype("<f4").tobytes() if good else None)
        yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": found})


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(vectors), "<f4").reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _leaves(rows: np.ndarray, tree: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaves: at every level a node's direction sends its rows left or right."""
    pool = np.random.default_rng([tree, rows.shape[1]]).standard_normal((POOL, rows.shape[1]))
    shade = rows @ pool.T  # of unit rows: standard normal for directions of this length
    at, node = np.arange(len(rows)), np.ones(len(rows), dtype=np.int64)
    for _ in range(depth):
        value = shade[at, (node * 2654435761 >> 7) % POOL]
        near = np.abs(value) < SPILL
        right = (value > 0).astype(np.int64)
        at = np.concatenate([at, at[near]])
        node = np.concatenate([2 * node + right, (2 * node + 1 - right)[near]])
    return at, node


def _planted(vectors: DataFrame, depth: int) -> DataFrame:
    """``leaf, vec_id, vector``: every vector in its leaves of all trees."""
    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].str.len()):
                rows = _unit(same["vector"])
                for tree in range(TREES):
                    at, node = _leaves(rows, tree, depth)
                    out = same.iloc[at][["vec_id", "vector"]]
                    yield out.assign(leaf=[f"{width}/{tree}/{n}" for n in node])

    return vectors.mapInPandas(plant, "vec_id bigint, vector binary, leaf string")


def _split(pair: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray, bool]:
    """The two blocks of a pair, which of their vectors link, and whether the blocks are the same."""
    left, right, same = both_blocks(pair)
    if not len(left) or not len(right):
        return left, right, np.zeros((len(left), len(right)), dtype=bool), same
    linked = _unit(left["vector"]) @ _unit(right["vector"]).T >= SIMILARITY
    if same:
        np.fill_diagonal(linked, False)
    return left, right, linked, same


def _joined(pair: pd.DataFrame) -> pd.DataFrame:
    """Edges that connect what is linked in a pair of blocks, at most two for each vector."""
    left, right, linked, _ = _split(pair)
    a, b = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
    rows, cols = linked.any(axis=1), linked.any(axis=0)
    linked, a, b = linked[rows][:, cols], a[rows], b[cols]
    low_a, low_b = a.copy(), b.copy()
    last = np.iinfo(np.int64).max
    while len(a):
        new_a = np.minimum(low_a, np.where(linked, low_b[None, :], last).min(axis=1))
        new_b = np.minimum(low_b, np.where(linked, new_a[:, None], last).min(axis=0))
        if (new_a == low_a).all() and (new_b == low_b).all():
            break
        low_a, low_b = new_a, new_b
    return pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([low_a, low_b])})


def _counted(pair: pd.DataFrame) -> pd.DataFrame:
    """How many vectors each one links with in a pair of blocks, copies of those included."""
    left, right, linked, same = _split(pair)
    ids, links = left["vec_id"], linked @ right["copies"].to_numpy()
    if not same:
        ids = pd.concat([ids, right["vec_id"]])
        links = np.concatenate([links, linked.T @ left["copies"].to_numpy()])
    return pd.DataFrame({"vec_id": ids.to_numpy(), "links": links})


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Vectors link when their cosine is ``SIMILARITY`` or more. Exact copies count as one vector
    until the end. Each tree splits the vectors by random directions, again and again, until leaves
    hold about ``LEAF``; vectors near a split go both ways. All vectors of a leaf are compared, and
    links of all trees are united to components. Inside a component all vectors are compared once
    more, which finds every link between its members for ``n_links``; only counts leave the task.
    ``component_id`` is the smallest ``vec_id`` of the component, whose vector is kept.

    Vectors that are null, empty or zero, or hold null or non-finite values, and rows without
    ``vec_id``, link with nothing. Vectors of different lengths don't link. Rows that repeat a ``vec_id``
    with the same vector count as copies of each other. An empty table gives no rows.
    """
    # Ids travel as text: pandas would round large ones next to nulls.
    rows = (vectors.select(F.col("vec_id").cast("string"), "embedding")
            .mapInPandas(_usable, "vec_id string, vector binary")
            .withColumn("vec_id", F.col("vec_id").cast("bigint"))
            .withColumn("twin", F.when(F.col("vec_id").isNotNull(), F.sha2("vector", 256))).checkpoint())
    single = (rows.where("twin is not null").groupBy("twin")
              .agg(F.min(F.struct("vec_id", "vector")).alias("one"), F.count(F.lit(1)).alias("copies"))
              .select("twin", "one.*", "copies").checkpoint())
    depth = max(0, math.ceil(math.log2(max(single.count(), 1) / LEAF)))
    edges = (in_block_pairs(_planted(single.select("vec_id", "vector"), depth), "leaf", "vec_id", BLOCK)
             .groupBy("leaf", "low", "high").applyInPandas(_joined, "a bigint, b bigint"))
    found = connected_components(edges).withColumnRenamed("node", "vec_id").checkpoint()
    links = (in_block_pairs(single.join(found, "vec_id"), "component", "vec_id", BLOCK)
             .groupBy("component", "low", "high")
             .applyInPandas(_counted, "vec_id bigint, links bigint")
             .groupBy("vec_id").agg(F.sum("links").alias("links")))
    verdicts = (single.join(found, "vec_id", "left").join(links, "vec_id", "left")
                .select("twin", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.join(verdicts, "twin", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its links, its group of near copies and whether it is the one to keep."""
    return linked_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
