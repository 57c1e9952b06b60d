"""Search for secrets in all versions of all files, scanning every content once per rule version.

Contents are addressed by their SHA-256, so copies, renamed files and reverted edits are one blob. A
ledger keeps which rules have seen which blob and what they found; a run scans only what is missing
from it and joins the findings back to every path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import run_dir
from tallyflow.sources.tables import table_path


class Rule(NamedTuple):
    """A pattern whose matches count if ``group`` holds ``least`` characters or more.

    A change of the pattern needs a new ``version``, which has all blobs scanned for it again.
    """

    version: int
    pattern: str
    group: int = 0
    least: int = 0


#: Kind of secret -> its rule, in the order in which spans with the same start are listed.
#: Letters are ASCII only. Too short assignments still use up their text, as later ones may start in it.
RULES = {
    "assign": Rule(1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   group=2, least=6),
    "access": Rule(1, r"AKIA[A-Z0-9]+", least=20),
    "hex": Rule(1, r"[0-9a-f]{24,}"),
    "private_key": Rule(1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    "web_token": Rule(1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    "url_login": Rule(1, r"://[^\s/:@]{1,256}:[^\s/@]{1,256}@"),
}
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<rule: string, start: int, stop: int>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"


def _names(rules: Mapping[str, Rule]) -> dict[str, str]:
    """Kind of secret by the name under which the ledger knows its rule."""
    return {f"{kind}-{rule.version}": kind for kind, rule in rules.items()}


def scan(texts: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """``blob, rules, spans`` for ``texts(blob, rules, text)``: what the named rules find in a text.

    Positions are code points from 0, the end excluded.
    """
    compiled = {name: (re.compile(rules[kind].pattern, re.ASCII), rules[kind].group, rules[kind].least)
                for name, kind in _names(rules).items()}

    def spans(text: str, names: list[str]) -> list[dict]:
        return [{"rule": name, "start": found.start(), "stop": found.end()}
                for name in names for pattern, group, least in [compiled[name]]
                for found in pattern.finditer(text) if found.end(group) - found.start(group) >= least]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            found = [spans(text.as_py(), names) for text, names in zip(batch["text"], batch["rules"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(found, kind)],
                                             ["blob", "rules", "spans"])

    return texts.select("blob", "rules", "text").mapInArrow(search, LEDGER)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The rows of a ledger; none before its first run."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException:  # no run has written to the folder yet
        return spark.createDataFrame([], LEDGER)


def _unseen(versions: DataFrame, known: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """``blob, path, rules``: contents that some rule hasn't seen, with one path that holds each."""
    none = F.array().cast("array<string>")
    seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    missing = F.array_except(F.array(*map(F.lit, _names(rules))), F.coalesce("seen", none))
    return (versions.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left")
            .select("blob", "path", missing.alias("rules")).where(F.size("rules") > 0))


def find_secrets(files: DataFrame, ledger: str, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """``path, spans`` for every row of ``files(path, text)``, a row for each version of a file.

    ``spans`` holds ``start, rank, stop, kind`` of all secrets by start, then by the order of
    ``rules``. The folder ``ledger`` must be shared by all executors and have one writer at a time; a
    run that was cut off added nothing to it or everything. Only hashes are grouped, so a text with very many
    copies is no burden, and texts move only where a blob is new. Null texts count as empty; rows
    without a path, and repeated rows, are answered like any other; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    versions = files.select("path", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    spark = files.sparkSession
    new = _unseen(versions, read_ledger(spark, ledger), rules).select(
        F.col("blob").alias("new_blob"), F.col("path").alias("of"), "rules")
    # The path is part of the key, so that copies of one text are spread over tasks.
    texts = versions.join(new, (F.col("blob") == F.col("new_blob")) & F.col("path").eqNullSafe(F.col("of")))
    scan(texts, rules).write.mode("append").parquet(ledger)

    kinds = F.create_map(*[F.lit(x) for pair in _names(rules).items() for x in pair])
    found = (read_ledger(spark, ledger).select("blob", F.explode("spans").alias("span"))
             .withColumn("kind", F.try_element_at(kinds, "span.rule")).where("kind is not null"))
    rank = F.array_position(F.array(*map(F.lit, rules)), F.col("kind"))
    found = found.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
        "span.start", rank.alias("rank"), "span.stop", "kind"))).alias("spans"))
    return (versions.select("path", "blob").join(found, "blob", "left")
            .select("path", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind and all places."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_secrets(docs.select(F.col("doc_id").alias("path"), "text"), run_dir(spark, "secrets"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        F.col("path").alias("doc_id"),
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
