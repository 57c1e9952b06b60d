"""Near-duplicate documents, found with SetSketch registers and confirmed on full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.shingles import SetSketch
from tallyflow.llm.similarity import bands_for, similar_groups
from tallyflow.llm.text import boxed
from tallyflow.sources.tables import table_path

PERCENT = 85
ROWS = 6
RECALL = 0.9999


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per row of ``docs``.

    Documents are linked when their sets of 5-word shingles (ASCII capitals as small letters) share
    at least ``percent`` of a hundred of their union. ``component_id`` is the smallest ``doc_id``
    that links reach, and the document of that id is kept. Documents without words have no
    shingles, link with nothing and are kept. Rows without a ``doc_id`` link with nothing, have no
    component and are kept; rows that repeat a ``doc_id`` share its verdict.
    """
    units = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).alias("unit"), "text")
    bands = bands_for(percent / 100, ROWS, RECALL)
    found = similar_groups(units, SetSketch(), percent, ROWS, bands).checkpoint()
    smallest = (found.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return (found.join(smallest, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(),
                           F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near copies, columns unchanged.

    Groups are linked as in ``near_duplicates``, but between rows: those without a ``doc_id``, and
    different texts under one, take part like any other. The row of the smallest ``doc_id`` stays,
    one without an id only where no other is in its group. Documents without words all stay.
    """
    text = F.hash("row.text").bitwiseAND(F.lit(0x7FFFFFFF))
    doc_id = F.col("row.doc_id").cast("long")
    rows = boxed(docs).select("row", F.coalesce(doc_id, F.xxhash64("row.text")).alias("doc_id"),
                              F.when(doc_id.isNull(), -1 - text).otherwise(text).alias("unit"))
    found = similar_groups(rows.select("doc_id", "unit", F.col("row.text").alias("text")), SetSketch(),
                           percent, ROWS, bands_for(percent / 100, ROWS, RECALL))
    places = (found.where("node is not null").groupBy("component", "doc_id", "unit")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    first = places.groupBy("component").agg(
        F.min(F.struct(F.col("unit") < 0, "doc_id", "unit")).alias("first"))
    stays = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("unit") == F.col("first.unit"))
    judged = places.join(first, "component").select("doc_id", "unit", "n", stays.alias("stays"))
    kept = rows.join(judged.where("not stays"), ["doc_id", "unit"], "left_anti")
    repeated = judged.where("stays and n > 1").select("doc_id", "unit").checkpoint()
    if repeated.isEmpty():
        return kept.select("row.*")
    one = (kept.join(repeated, ["doc_id", "unit"], "left_semi").groupBy("doc_id", "unit")
           .agg(F.first("row").alias("row")))
    return (kept.join(repeated, ["doc_id", "unit"], "left_anti").select("row.*")
            .unionByName(one.select("row.*")))


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
