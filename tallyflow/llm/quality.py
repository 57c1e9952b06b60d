"""Quality rules kept as a ledger: every rule runs once, policies are applied to its bits later.

``rule_ledger`` measures each document and sets bit ``i`` of ``failed`` when rule ``i`` of
``RULES`` fails. Policies are named, versioned sets of rules; choosing another one, or asking what a
rule contributes, is bit arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.once import with_computed
from tallyflow.llm.text import SPACES, bind, boxed, strip, words
from tallyflow.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name -> the SQL condition under which a document fails it. The position is the rule's bit,
#: so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
}

#: Policy name and version -> the rules it enforces.
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    "prose-1": tuple(RULES),
}


def _repeat_words(tokens: Column) -> Column:
    """Words inside 5-word windows that occur at least twice in the text, first one included."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return bind(placed, lambda rows: bind(F.sort_array(F.transform(
            F.filter(rows, lambda row, k: F.coalesce(
                (F.get(rows, k + 1)["w"] == row["w"]), F.lit(False)) | F.coalesce(
                (F.when(k > 0, F.get(rows, k - 1))["w"] == row["w"]), F.lit(False))),
            lambda row: row["i"])), covered))

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(
            *[F.get(hashes, i + k) for k in range(WINDOW)]))
        return bind(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(repeated(w)))

    return bind(F.transform(tokens, lambda word: F.xxhash64(word)), lambda hashes: F.when(
        F.size(hashes) <= WINDOW, F.lit(0)).otherwise(count(hashes)))


def measures(text: Column) -> dict[str, Column]:
    """The measurements that rules refer to, all ``bigint``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: strip(line) != "")
    counted = bind(words(text), lambda tokens: F.struct(
        F.size(tokens).alias("words"), _repeat_words(tokens).alias("repeats")))
    distinct = bind(lines, lambda rows: F.struct(
        F.size(rows).alias("all"), F.size(F.array_distinct(rows)).alias("different")))
    return {
        "counted": counted,
        "lines": distinct,
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed`` (bit ``i``: rule ``i`` of ``RULES`` fails).

    One row per row of ``docs``, repeated rows included; an empty table gives none. Null, empty and blank texts have no words
    and fail ``few_words``; a null ``doc_id`` stays null; other columns are ignored. Rows are
    measured where they are read, without a shuffle.
    """
    measured = with_computed(docs.select("doc_id", "text"), **measures(F.col("text"))).select(
        "doc_id", F.col("counted.words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.col("lines.all") - F.col("lines.different")).cast("long").alias("n_dup_lines"),
        F.col("counted.repeats").cast("long").alias("n_repeat_words"),
        F.col("lines.all").cast("long").alias("n_lines"),
        F.col("n_capitals").cast("long").alias("n_capitals"))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: Column | None = None) -> Column:
    """True where a ledger row breaks no rule of ``policy``."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does: ``rule, rejected, rejected_alone``.

    ``rejected_alone`` counts the documents that would be kept without the rule. Documents are
    first counted per combination of bits, so at most 2^rules rows are compared with the rules.
    """
    seen = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("bits"))
            .agg(F.count(F.lit(1)).alias("n")))
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule))
                               .cast("long").alias("bit")) for rule in POLICIES[policy]])
    return (seen.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0))
        .alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0))
        .alias("rejected_alone")))


def keep_good(docs: DataFrame, policy: str = "prose-1") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, unchanged, with all their columns."""
    ledger = rule_ledger(boxed(docs).select(
        F.col("row").alias("doc_id"), F.col("row.text").alias("text")))
    return ledger.where(passes(policy)).select("doc_id.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the prose policy."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("prose-1").alias("kept"),
        "failed", "n_lines", "n_capitals")
