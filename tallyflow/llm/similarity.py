"""Groups of texts whose shingle sets are similar: banding, verification, components.

The steps serve whole documents and paragraphs alike:

1. Every text is reduced to a 64-bit name of its shingle set and a signature. Equal sets share one
   node from here on, so thousands of copies cost no more than one text.
2. Slices (bands) of the signatures deal the nodes into buckets. Similar sets meet in some bucket
   with a chance that ``bands_for`` keeps above a given recall.
3. In each bucket, every node is compared with the bucket's best-connected node only. After the
   links found are joined into components, buckets whose nodes are still apart are compared in
   full, but for pairs within one component. So every pair that met in a bucket is either compared
   or already connected. Pairs are listed only for buckets of up to ``SMALL`` nodes; larger ones
   are compared inside tasks, in pairs of blocks, and only links leave the task.
4. Pairs pass an estimate from their signatures, then an exact comparison of the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.blocks import both_blocks, in_block_pairs
from tallyflow.llm.components import connected_components
from tallyflow.llm.shingles import set_id, shingle_sets
from tallyflow.llm.stored import stored

#: Pairs whose estimated similarity lies this far below the threshold are not compared in full:
#: five standard deviations of an estimate from 100 places.
MARGIN = 0.18
#: Buckets up to this size have their pairs listed; larger ones are compared in blocks of BLOCK.
SMALL, BLOCK = 16, 512
#: Texts that are signed together.
SIGNED = 256


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` places needed to meet in one with chance ``recall`` at ``similarity``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of ``SIGNED`` rows, so that few shingle sets are held at a time."""
    for batch in batches:
        for start in range(0, len(batch), SIGNED):
            yield batch.slice(start, SIGNED)


def signed(units: DataFrame, kind, size: int) -> DataFrame:
    """``doc_id, unit, n_shingles, node, signature`` for ``units(doc_id, unit, text)``.

    ``node`` and ``signature`` are null for texts without words.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = shingle_sets(part.column("text"))
            signatures = iter(kind.sign([s for s in sets if len(s)], size))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("unit"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([next(signatures) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "unit", "n_shingles", "node", "signature"])

    return units.select(F.col("doc_id").cast("bigint"), F.col("unit").cast("int"), "text").mapInArrow(
        sign, "doc_id bigint, unit int, n_shingles bigint, node bigint, signature binary")


def _candidate_sets(units: DataFrame, nodes: DataFrame, kind, size: int) -> DataFrame:
    """``node, signature, shingles`` of ``nodes(node, doc_id, unit)``, from their texts."""
    wanted = nodes.select(F.col("doc_id").alias("_doc"), F.col("unit").alias("_unit"), "node")
    texts = units.join(wanted, (F.col("doc_id") == F.col("_doc")) & (F.col("unit") == F.col("_unit")))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = zip(part.column("node").to_pylist(), shingle_sets(part.column("text")))
            sets = [(node, s) for node, s in sets if len(s) and set_id(s) == node]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node for node, _ in sets], pa.int64()),
                 pa.array(kind.sign([s for _, s in sets], size), pa.binary()),
                 pa.array([s.tobytes() for _, s in sets], pa.binary())], ["node", "signature", "shingles"])

    return stored(texts.select("node", "text")
                  .mapInArrow(shingle, "node bigint, signature binary, shingles binary")
                  .dropDuplicates(["node"]))


def _shares(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of a hundred of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _similar_pairs(pairs: DataFrame, sets: DataFrame, kind, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets share at least ``percent`` of a hundred of their union."""
    def side(name: str, *cols: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in cols])

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1)
                               for c in ("a_signature", "b_signature"))
                guess = kind.estimate(left, right, batch[["a_size", "b_size"]].to_numpy(float))
                yield batch.loc[guess >= percent / 100 - MARGIN, ["a", "b"]]

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            right = [_shares(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                     for a, b in zip(batch["a_shingles"], batch["b_shingles"])]
            yield batch.loc[right, ["a", "b"]]

    sets = sets.withColumn("size", F.octet_length("shingles"))
    guessed = (pairs.join(side("a", "signature", "size"), "a").join(side("b", "signature", "size"), "b")
               .where(F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent)
               .mapInPandas(likely, "a bigint, b bigint"))
    return (guessed.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
            .mapInPandas(similar, "a bigint, b bigint"))


def _links_in_blocks(members: DataFrame, sets: DataFrame, kind, percent: int, width: int) -> DataFrame:
    """Links ``a, b`` between components within the buckets ``members(bucket, band, node, node_in)``.

    A pair that meets in several buckets is compared in the one of the first band (``width`` bytes
    of the signature each).
    """
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        left, right, same = both_blocks(pair)
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        one, two = (np.frombuffer(b"".join(side["signature"]), np.uint8).reshape(len(side), -1)
                    for side in (left, right))
        apart = left["node_in"].to_numpy()[:, None] != right["node_in"].to_numpy()[None, :]
        if same:
            apart = np.triu(apart, 1)
        for start in range(0, int(pair["band"].iloc[0]) * width, width):
            bands = [np.ascontiguousarray(x[:, start:start + width]).view(f"V{width}")[:, 0]
                     for x in (one, two)]
            names = np.unique(np.concatenate(bands), return_inverse=True)[1]
            apart &= names[:len(one), None] != names[None, len(one):]
        i, j = np.nonzero(apart)
        a_sets, b_sets = ([np.frombuffer(x, np.uint64) for x in side["shingles"]]
                          for side in (left, right))
        a_size, b_size = (np.array([len(x) for x in s], dtype=float) for s in (a_sets, b_sets))
        likely = []
        for at in range(0, len(i), 50_000):
            x, y = i[at:at + 50_000], j[at:at + 50_000]
            guess = kind.estimate(one[x], two[y], np.stack([a_size[x], b_size[y]], axis=1))
            likely.append(guess >= percent / 100 - MARGIN)
        likely = np.concatenate(likely) if likely else np.zeros(0, dtype=bool)
        found = [(x, y) for x, y in zip(i[likely], j[likely])
                 if _shares(a_sets[x], b_sets[y], percent)]
        return pd.DataFrame({"a": left["node"].to_numpy()[[x for x, _ in found]],
                             "b": right["node"].to_numpy()[[y for _, y in found]]}, dtype=np.int64)

    return (in_block_pairs(members.join(sets, "node"), "bucket", "node", BLOCK)
            .groupBy("bucket", "low", "high").applyInPandas(compare, "a bigint, b bigint"))


def similar_groups(units: DataFrame, kind, percent: int, rows: int, bands: int) -> DataFrame:
    """``doc_id, unit, n_shingles, node, component`` for ``units(doc_id, unit, text)``.

    Units of one component are linked by a chain of pairs that share ``percent`` of a hundred
    shingles or more. ``node`` is null for texts without words, which are linked with nothing.
    """
    size = rows * bands
    placed = stored(signed(units, kind, size))
    named = placed.where("node is not null and doc_id is not null")
    width = rows * kind.width
    slices = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width))
                       for i in range(bands)])
    dealt = (named.select("node", "signature").distinct()
             .select("node", F.posexplode(slices).alias("band", "bucket")))
    members = stored(dealt.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("n > 1"))

    known = members.groupBy("node").agg(F.sum("n").alias("known"))
    leaders = (members.join(known, "node").groupBy("bucket")
               .agg(F.max(F.struct("known", "node")).alias("lead"))
               .select("bucket", F.col("lead.node").alias("lead")))
    members = stored(members.join(leaders, "bucket"))
    nodes = (named.join(known, "node", "left_semi").groupBy("node")
             .agg(F.min(F.struct("doc_id", "unit")).alias("one")).select("node", "one.*"))
    sets = _candidate_sets(units, nodes, kind, size)

    def pairs(left: str, right: str, found: DataFrame) -> DataFrame:
        return (found.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                .where("a > b").distinct())

    links = _similar_pairs(pairs("node", "lead", members), sets, kind, percent)
    first = connected_components(links)

    def located(found: DataFrame, name: str) -> DataFrame:
        part = first.select(F.col("node").alias(name), F.col("component").alias(f"{name}_in"))
        return found.join(part, name, "left").withColumn(
            f"{name}_in", F.coalesce(f"{name}_in", name))

    settled = stored(located(located(members, "node"), "lead"))
    split = settled.where("node_in != lead_in").select("bucket").distinct()
    unsettled = settled.join(split, "bucket", "left_semi").select("bucket", "band", "n", "node", "node_in")
    small = unsettled.where(F.col("n") <= SMALL)
    others = small.select("bucket", F.col("node").alias("other"), F.col("node_in").alias("other_in"))
    few = pairs("node", "other", small.join(others, "bucket").where("node_in != other_in"))
    more = _similar_pairs(few, sets, kind, percent).unionByName(_links_in_blocks(
        unsettled.where(F.col("n") > SMALL), sets, kind, percent, width))
    joined = connected_components(
        first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    return (placed.drop("signature").join(joined, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
