"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes each result as
Parquet and hands it to the next stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.document_dedup import keep_one_of_each
from tallyflow.llm.line_dedup import drop_repeated_lines
from tallyflow.llm.mixing import mixed_documents
from tallyflow.llm.packing import packed_sequences
from tallyflow.llm.quality import keep_good
from tallyflow.session import run_dir
from tallyflow.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the prose policy."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Later copies of passages of three lines and more are taken out; emptied documents go."""
    return drop_repeated_lines(docs).where("text rlike '[^\\\\s]'")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, linked from four fifths of their shingles on."""
    return keep_one_of_each(docs, percent=80)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources at their training weights: every document once, those of small sources repeated."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mixing", source_mixing),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the stages' tables stay in the shared folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
