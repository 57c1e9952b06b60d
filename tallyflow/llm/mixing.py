"""Temperature mixing: source weights between natural and uniform, met within a repetition limit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyflow.llm.text import boxed, words
from tallyflow.sources.tables import table_path

#: Exponents tried in one pass over the source sizes; three passes fix six digits.
TRIES = 100
#: Hash blocks that each source's documents are dealt into.
BLOCKS = 4096
#: Up to this many sources, the table of their weights (under 10 MB) is broadcast.
BROADCAST_SOURCES = 100_000


def mixing_exponent(sizes: DataFrame, max_passes: float, entropy: float | None = None) -> float:
    """The smallest exponent in 0..1 that meets the limits, for ``sizes(source, tokens)``.

    Weights are ``share ** exponent``, normalised: 1 keeps natural shares, 0 makes all sources
    equal. With every source used in full at least once, the smallest source is then repeated
    ``(largest / smallest) ** (1 - exponent)`` times, which ``max_passes`` limits. ``entropy``
    (in nats) also limits how even the weights may get. Both fall as the exponent grows, so the
    interval that holds the answer is cut again and again, ``TRIES`` exponents to a pass.
    """
    spread = sizes.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not spread[0]:
        return 1.0
    total, smallest, largest = map(float, spread)
    low, high = 0.0, 1.0
    for _ in range(3):
        grid = [low + (high - low) * k / TRIES for k in range(TRIES + 1)]
        even = [0.0] * len(grid)
        if entropy is not None:
            share = F.log(F.col("tokens") / F.lit(total))
            sums = sizes.agg(*[F.sum(F.exp(share * x)) for x in grid],
                             *[F.sum(F.exp(share * x) * share) for x in grid]).first()
            mass, logs = sums[:len(grid)], sums[len(grid):]
            even = [math.log(m) - x * s / m for x, m, s in zip(grid, mass, logs)]
        fits = [k for k, x in enumerate(grid)
                if (largest / smallest) ** (1 - x) <= max_passes + 1e-9
                and (entropy is None or even[k] <= entropy)]
        best = fits[0] if fits else TRIES
        low, high = grid[max(best - 1, 0)], grid[best]
    return high


def mixture(docs: DataFrame, max_passes: float = 2.0, entropy: float | None = None,
            budget: int | None = None, block_tokens: int = 1 << 22) -> DataFrame:
    """The training mix of ``docs(doc_id, text, source)``: ``row, copy, mix_block, mix_order``.

    ``row`` holds a document with all its columns, once per ``copy`` (from 1). Tokens are words.
    Each source gets its weight's part of ``budget`` tokens; by default the budget is the smallest
    one that uses every source in full, so no document is left out. Whole passes take every
    document; the rest of a source's part is taken in a fixed random order of its documents, cut
    where the part is full. Reading ``mix_block`` by ``mix_block`` (about ``block_tokens`` each), in
    ``mix_order``, shows the sources at their weights throughout.

    A null source is a source of its own. Texts without words count one token, so that they take
    part in the order. Rows that repeat a document are taken together. The order depends on
    ``doc_id`` and text alone, not on partitions. Documents never move between tasks: they meet only
    the table of source weights.
    """
    rows = boxed(docs)
    place = F.xxhash64("row.doc_id", "row.text", F.lit("place"))
    tokens = F.greatest(F.size(words(F.col("row.text"))), F.lit(1))
    placed = rows.select(F.col("row.source").alias("source"), place.alias("place"),
                         tokens.cast("long").alias("tokens")).checkpoint()
    block = F.shiftright("place", 64 - int(math.log2(BLOCKS)))
    blocks = placed.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens"))
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = mixing_exponent(sizes, max_passes, entropy)

    norm = sizes.agg(F.sum(F.pow("tokens", F.lit(exponent))).alias("mass"),
                     F.max(F.pow("tokens", F.lit(1 - exponent))).alias("full")).first()
    mass = norm["mass"] or 1.0
    budget = budget or math.ceil(mass * (norm["full"] or 1.0))
    part = F.lit(float(budget)) * F.pow("tokens", F.lit(exponent)) / F.lit(mass)
    plan = (sizes.withColumn("part", part)
            .withColumn("passes", F.round(F.col("part") / F.col("tokens"), 9))
            .withColumn("whole", F.floor("passes").cast("int"))
            .withColumn("rest", (F.col("passes") - F.col("whole")) * F.col("tokens"))
            .select(F.col("source").alias("from"), "passes", "whole", "rest"))
    many = sizes.count() > BROADCAST_SOURCES

    def with_plan(left: DataFrame, source: str, right: DataFrame) -> DataFrame:
        return left.join(right if many else F.broadcast(right),
                         F.col(source).eqNullSafe(F.col("from")))

    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    edge = (with_plan(blocks.withColumn("before", before), "source", plan)
            .where("before <= rest and rest < before + tokens")
            .select("from", F.col("block").alias("edge"), (F.col("rest") - F.col("before")).alias("left")))
    run = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    cut = (with_plan(placed, "source", edge).where(block == F.col("edge"))
           .withColumn("run", run).where("run <= left").groupBy("from").agg(F.max("place").alias("cut")))
    first_in_block = F.shiftleft("edge", 64 - int(math.log2(BLOCKS)))
    plan = (plan.join(edge.select(F.col("from").alias("f1"), first_in_block.alias("floor")),
                      F.col("from").eqNullSafe(F.col("f1")), "left")
            .join(cut.select(F.col("from").alias("f2"), "cut"),
                  F.col("from").eqNullSafe(F.col("f2")), "left")
            .select("from", "passes", "whole", "floor", "cut")
            .checkpoint())

    n_blocks = max(1, math.ceil(budget / block_tokens))
    mixed = with_plan(rows.withColumn("place", place), "row.source", plan)
    copies = F.col("whole") + F.when(
        (F.col("place") < F.col("floor")) | (F.col("place") <= F.col("cut")), 1).otherwise(0)
    mixed = (mixed.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
             .withColumn("turn", F.xxhash64("place", "copy")))
    drawn = F.when(F.col("copy") > F.col("whole"), F.col("place")).otherwise(F.col("turn"))
    spot = (F.col("copy") - 0.5 + drawn / F.lit(2.0 ** 64)) / F.col("passes")
    return mixed.select("row", "copy", F.least(F.floor(spot * n_blocks), F.lit(n_blocks - 1))
                        .cast("long").alias("mix_block"), F.col("turn").alias("mix_order"))


def mixed_documents(docs: DataFrame, max_passes: float = 1.5) -> DataFrame:
    """``docs`` at the mix's weights: the same columns, documents of small sources repeated.

    The rows are in the mix's order, which the numbered files of a table written from them keep.
    """
    order = ["mix_block", "mix_order"]
    return (mixture(docs, max_passes).repartitionByRange(*order).sortWithinPartitions(*order)
            .select("row.*"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which a training run reads the documents, small sources seen up to twice."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mixture(docs.select("doc_id", "source", "text")).select(
        "row.doc_id", "row.source", "copy", "mix_block", "mix_order")
