"""Chat formatting: logged snapshots of growing conversations collapse into the longest one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.sources.tables import table_path

START, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the conversations that are no beginning of a longer one.

    ``turns(conv_id, turn, role, text)`` are read in order of turn, role and text, so turns that
    share a number have a fixed order; rows repeated in full count once. Every turn gets a rolling
    hash of the conversation up to it (hashes of place, role and text, combined by exclusive or, 128
    bits wide). Conversations with equal last hashes are copies: the smallest ``conv_id`` stays for
    all ``n_copies``. Those whose last hash occurs before the end of another are its snapshots and are
    removed by an anti-join. Both sides are unique by then, so a first turn or a conversation that
    many logs share meets no crowd. Turns without ``conv_id`` belong to no conversation, and an empty
    table has none.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("n_turns", F.row_number().over(order))

    def rolling(seed: int) -> Column:
        # A null and an empty field hash alike on their own, so nulls are marked.
        return F.bit_xor(F.xxhash64(F.lit(seed), "n_turns", F.isnull("role"), "role",
                                    F.isnull("text"), "text")).over(so_far)

    prefixes = placed.select("conv_id", "n_turns", rolling(1).alias("h1"), rolling(2).alias("h2"),
                             F.lead("n_turns").over(order).isNull().alias("last")).checkpoint()
    keys = ["n_turns", "h1", "h2"]
    whole = prefixes.where("last").groupBy(*keys).agg(F.min("conv_id").alias("conv_id"),
                                                      F.count(F.lit(1)).alias("n_copies"))
    inner = prefixes.where("not last").select(*keys).distinct()
    return whole.join(inner, keys, "left_anti").select("conv_id", "n_turns", "n_copies")


def chat_text(turns: Column) -> Column:
    """An array of ``role, text`` structs as one text in chat markup.

    Markers inside a role or a text get a space after their ``<``, so no turn can open another one.
    """
    def safe(value: Column) -> Column:
        return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))

    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), safe(t["role"]), F.lit("\n"), safe(t["text"]), F.lit(END + "\n"))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies, text``: the maximal conversations in chat markup.

    Null roles and texts are rendered as empty. Only turns of conversations that stay are gathered.
    """
    kept = maximal_conversations(turns)
    rows = turns.select("conv_id", F.struct("turn", "role", "text").alias("said")).distinct()
    return (rows.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies")
            .agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", "n_turns", "n_copies", chat_text(F.col("said")).alias("text")))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations as training texts, without snapshots and copies."""
    return format_conversations(spark.read.parquet(table_path(data_dir, "conversations")))
