"""Contiguous sharding: the smallest shard capacity that ordered groups of documents allow."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators.sequence import number_within_key
from tallyflow.sources.tables import table_path

SHARDS = 16
#: Sections that one pass over the groups measures. The driver gets two group ends of each at most.
SECTIONS = 4096
#: Returns group ends ``(end, nth)`` from inside gaps between known ones.
Look = Callable[[list[list[tuple[int, int]]]], list[tuple[int, int]]]


def _group_ends(sizes: DataFrame) -> DataFrame:
    """``key, end, nth``: bytes and groups up to and including each group, in order of ``key``.

    Keys are hashes, so their top bits deal the order into even blocks; each block sums its own
    groups and adds the totals of the blocks before it.
    """
    block = F.shiftright("key", 52).alias("block")
    within = Window.partitionBy("block").orderBy("key")
    local = (sizes.select("key", "size", block)
             .withColumn("end", F.sum("size").over(within)).withColumn("nth", F.row_number().over(within)))
    totals = sizes.groupBy(block).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("bytes"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("groups"))
    # Twelve bits of the key: at most 4096 blocks, whatever the input's size.
    return (local.join(F.broadcast(before), "block")
            .select("key", (F.col("end") + F.col("bytes")).alias("end"),
                    (F.col("nth") + F.col("groups")).alias("nth")))


def _greedy(known: list[tuple[int, int]], capacity: int, shards: int, hopeful: bool) -> list[int]:
    """Ends of shards filled one after another, from the ``known`` group ends ``(end, nth)``.

    Where groups may end between two known ends, ``hopeful`` assumes the best place for a cut;
    otherwise only known ends are used, so the cuts are real.
    """
    cuts, at = [], 0
    for _ in range(shards):
        i = bisect_right(known, (at + capacity, float("inf"))) - 1
        target, (at, nth) = at + capacity, known[i]
        if hopeful and i + 1 < len(known) and known[i + 1][1] > nth + 1:
            at = min(target, known[i + 1][0] - 1)
        cuts.append(at)
    return cuts


def _smallest(known: list[tuple[int, int]], low: int, shards: int, hopeful: bool) -> int:
    """Binary search for the smallest capacity with which greedy filling reaches the last group."""
    total = high = known[-1][0]
    while low < high:
        middle = (low + high) // 2
        if _greedy(known, middle, shards, hopeful)[-1] >= total:
            high = middle
        else:
            low = middle + 1
    return low


def _open_gaps(known: list[tuple[int, int]], first: int, last: int) -> list[tuple[int, int]]:
    """Neighbouring known ends from around ``first`` to ``last`` that have unknown ones between them."""
    start = max(bisect_right(known, (first, -1)) - 1, 0)
    stop = bisect_right(known, (last, float("inf"))) + 1
    return [(a, b) for (a, i), (b, j) in pairwise(known[start:stop]) if j > i + 1]


def minimax_cuts(last: tuple[int, int], shards: int, look: Look) -> list[int]:
    """The ends of ``shards`` contiguous shards whose largest is as small as the groups allow.

    ``last`` is the end of the last group and the number of groups. Capacities are checked greedily
    against known group ends, at first only the last one. As long as the capacity that surely works
    exceeds the one that might, ``look`` is given the gaps between known ends in which cuts may still
    lie, a list for each cut, and returns some ends from inside. Every gap given holds unknown ends and
    becomes smaller, so the search ends.
    """
    known = [(0, 0), last]
    while True:
        low = _smallest(known, -(-last[0] // shards), shards, hopeful=True)
        high = _smallest(known, low, shards, hopeful=False)
        if low == high:
            return _greedy(known, high, shards, hopeful=False)
        gaps = [_open_gaps(known, first, final) for first, final in zip(
            _greedy(known, low, shards, hopeful=False), _greedy(known, high, shards, hopeful=True))]
        known = sorted({*known, *look([one for one in gaps if one])})


def sections(gaps: list[list[tuple[int, int]]]) -> list[tuple[int, int, int]]:
    """``start, stop, width``: the gaps in order, and the width of the sections that one pass measures."""
    every = sorted({gap for of_cut in gaps for gap in of_cut})[:SECTIONS]
    each = SECTIONS // len(every)
    return [(start, stop, -(-(stop - start) // each)) for start, stop in every]


def look_into(ends: DataFrame) -> Look:
    """One pass over ``ends`` per call: the first and the last group end of every section of the gaps."""
    def look(gaps: list[list[tuple[int, int]]]) -> list[tuple[int, int]]:
        end = F.col("end")
        starts, stops, widths = (F.array(*map(F.lit, column)) for column in zip(*sections(gaps)))
        # Few ends lie near a cut; only for these is the gap looked up, the last that starts before them.
        near = reduce(or_, [(end > of_cut[0][0]) & (end < of_cut[-1][1]) for of_cut in gaps])
        gap = F.size(F.filter(starts, lambda start: start < end)) - 1
        inside = ends.where(near).withColumn("gap", gap).where((F.col("gap") >= 0) & (end < F.get(stops, "gap")))
        section = F.floor((end - F.get(starts, "gap") - 1) / F.get(widths, "gap"))
        place = F.struct("end", "nth")
        found = inside.groupBy("gap", section).agg(F.min(place), F.max(place)).collect()
        return [tuple(place) for row in found for place in row[2:]]

    return look


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, key, size, text_crc32, shard, slot`` for ``docs(doc_id, text)``.

    Documents with equal texts form a group that no cut divides; groups are ordered by a hash of
    the text, so a shard is a range of hashes and a document finds its shard without a join. Sizes
    are UTF-8 bytes plus one; shards are as equal as the groups allow. ``slot`` numbers each
    shard's documents from 0. Null texts count as empty. With fewer groups than shards, the last
    shards stay empty; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", F.xxhash64(text).alias("key"),
                        (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32")).checkpoint()
    ends = _group_ends(sized.groupBy("key").agg(F.sum("size").alias("size"))).checkpoint()
    last = ends.agg(F.max("end"), F.max("nth")).first()
    cuts = minimax_cuts(tuple(last), shards, look_into(ends)) if last[0] else []
    last_keys = sorted(r["key"] for r in ends.where(F.col("end").isin(cuts[:-1])).collect())
    shard = F.lit(0)
    for key in last_keys:
        shard = shard + F.when(F.col("key") > key, 1).otherwise(0)
    return number_within_key(sized.withColumn("shard", shard.cast("int")), "shard",
                             ["key", "doc_id"], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
