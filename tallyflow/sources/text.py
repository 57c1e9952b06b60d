"""Line-numbered reading of plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.sequence import number_within_key


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file, line_no, value`` with 1-based line numbers per file.

    Files are split and read in parallel. A line's position is known from its file, the start of
    its split (``_metadata.file_block_start``) and its place inside the split; numbering per file
    then runs as a skew-safe keyed row number, so one huge file does not land in one task.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_pos"),
                   "value"))
    numbered = number_within_key(raw, "file", ["_split", "_pos"], name="line_no", start=1)
    return numbered.select("file", F.col("line_no").cast("bigint"), "value")
