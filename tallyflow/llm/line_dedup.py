"""Removal of repeated runs of lines, found by overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.text import bind, boxed, strip
from tallyflow.sources.tables import table_path

WINDOW = 3


def _line_windows(text: Column) -> Column:
    """Per window of three consecutive lines with a word: its hashes and the lines it covers."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("i"), F.when(strip(line) != "", F.xxhash64(line)).alias("h"),
        F.when(strip(line) != "", F.crc32(line)).alias("c")))
    worded = F.filter(lines, lambda line: line["h"].isNotNull())
    return bind(worded, lambda rows: F.when(F.size(rows) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(rows) - WINDOW), lambda k: F.struct(
            F.xxhash64(*[F.get(rows, k + j)["h"] for j in range(WINDOW)]).alias("hash"),
            F.xxhash64(*[F.get(rows, k + j)["c"] for j in range(WINDOW)]).alias("check"),
            F.get(rows, k)["i"].alias("start"),
            F.get(rows, k + WINDOW - 1)["i"].alias("stop")))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, version, later, first``: line ranges (``start, stop``, from 0, both included).

    ``version`` is a hash of the text, so texts that share a ``doc_id`` have ranges of their own.
    ``later`` are three lines that stand earlier too: in a document with a smaller ``doc_id`` (then
    ``version``), or further up in the same one. ``first`` are three lines that stand again later.
    The first occurrence is found by a minimum that is combined before the shuffle, and joined back to
    the occurrences; adaptive execution splits that join where one passage has very many of them.
    """
    place = F.struct("doc_id", "version", "start")
    found = (docs.select("doc_id", F.xxhash64("text").alias("version"), F.inline(_line_windows(F.col("text"))))
             .checkpoint())
    lowest = (found.groupBy("hash", "check").agg(F.min(place).alias("lowest"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("hash", "check", "lowest"))
    span, is_first = F.struct("start", "stop"), place.eqNullSafe(F.col("lowest"))
    return (found.join(lowest, ["hash", "check"]).groupBy("doc_id", "version")
            .agg(F.collect_set(F.when(~is_first, span)).alias("later"),
                 F.collect_set(F.when(is_first, span)).alias("first"))
            .where(F.size("later") > 0))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs of three or more lines removed from ``text``.

    The columns of ``docs`` are returned, and no others. Lines go where they are part of a later
    occurrence, unless they are part of the first occurrence of three other lines: of any three lines in
    a row that the documents hold several times, the first occurrence stays as it is. Lines are compared
    exactly; blank lines take no part and stay unless a removed run encloses them. Null and empty
    texts, and texts of fewer than three lines, are returned as they are; a text whose every line
    repeats becomes empty. Rows without a ``doc_id`` are left as they are and count as the first
    place of their lines; rows that repeat a ``doc_id`` with the same text count as one place, and
    with other texts as other documents.
    """
    rows = boxed(docs)
    spans = repeated_lines(rows.select("row.doc_id", "row.text")).withColumnRenamed("doc_id", "changed")

    def covered(ranges: str) -> Column:
        return F.flatten(F.transform(ranges, lambda s: F.sequence(s["start"], s["stop"])))

    kept = bind(F.split(F.col("row.text"), "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.array_except(covered("later"), covered("first"))),
        lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("changed").isNull(), F.col("row.text")).otherwise(kept)
    same = (F.col("row.doc_id") == F.col("changed")) & (F.xxhash64("row.text") == F.col("version"))
    return (rows.join(spans, same, "left")
            .select(*[text.alias(name) if name == "text" else F.col("row")[name].alias(name)
                      for name in docs.columns]))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with every later copy of a three-line passage taken out of the text."""
    return drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
