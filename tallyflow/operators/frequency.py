"""The integer-frequency job: split lines into tokens, parse and scale them, count each value.

A line is accepted only when every token is a 32-bit integer; accepted lines contribute all their
tokens. Line validity is decided on the line's own token array (``forall``), so no shuffle is
needed before the single aggregation shuffle, and hot values collapse in the map-side partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.errors import check_on_error, fail_on
from tallyflow.functions.once import with_computed
from tallyflow.functions.text import parse_int32, split_dropping_trailing


def tokenize(lines: DataFrame, value_col: str = "value", sep: str = ",") -> DataFrame:
    """Add ``tokens`` (the line split with trailing empty tokens dropped) and ``ints``."""
    tokens = with_computed(lines, tokens=split_dropping_trailing(value_col, sep))
    return with_computed(tokens, ints=F.transform("tokens", parse_int32))


def _line_is_valid() -> Column:
    return F.forall("ints", lambda x: x.isNotNull())


def split_explode(lines: DataFrame, value_col: str = "value", sep: str = ",",
                  keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per token of every line, valid or not: ``*keep, pos`` (1-based) and ``token``."""
    return (lines
            .select(*keep, F.posexplode(split_dropping_trailing(value_col, sep)))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("pos"),
                    F.col("col").alias("token")))


def valid_lines(lines: DataFrame, value_col: str = "value", sep: str = ",",
                on_error: str = "drop") -> DataFrame:
    """Lines whose tokens are all integers, with their parsed ``ints`` array.

    ``on_error="drop"`` leaves other lines out (``invalid_lines`` lists them); ``"fail"`` stops
    the job at the first such line.
    """
    check_on_error(on_error)
    tokens = tokenize(lines, value_col, sep)
    if on_error == "fail":
        tokens = fail_on(tokens, ~_line_is_valid(),
                         F.concat(F.lit("not a line of integers: "), F.col(value_col)))
    return tokens.where(_line_is_valid())


def invalid_lines(lines: DataFrame, key_col: str = "line_no", value_col: str = "value",
                  sep: str = ",") -> DataFrame:
    """Lines holding a token that is no 32-bit integer, with the first such token as written."""
    tok = tokenize(lines, value_col, sep)
    bad = F.filter(F.arrays_zip("tokens", "ints"), lambda z: z["ints"].isNull())
    return (tok.where(~_line_is_valid())
            .select(key_col, value_col, F.get(bad, 0)["tokens"].alias("bad_token")))


def parse_int_scale(lines: DataFrame, factor: int = 2, key_col: str = "line_no",
                    value_col: str = "value", sep: str = ",", on_error: str = "drop") -> DataFrame:
    """One row per token of each valid line: ``key_col, pos`` and ``n = token * factor`` (bigint)."""
    return (valid_lines(lines, value_col, sep, on_error)
            .select(key_col, F.posexplode("ints"))
            .select(key_col, (F.col("pos") + 1).cast("int").alias("pos"),
                    (F.col("col") * F.lit(factor).cast("bigint")).alias("n")))


def scaled_values(lines: DataFrame, factor: int = 2, value_col: str = "value",
                  sep: str = ",") -> DataFrame:
    """Just ``n`` for every token of every valid line (the input of counts and sketches)."""
    return (valid_lines(lines, value_col, sep)
            .select(F.explode("ints").alias("t"))
            .select((F.col("t") * F.lit(factor).cast("bigint")).alias("n")))


def count_by_value(values: DataFrame, col: str = "n") -> DataFrame:
    """Occurrences of each value: ``col, cnt``. Partial counts are combined map-side."""
    return values.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))


def sort_by_count(counts: DataFrame, col: str = "n") -> DataFrame:
    """Counts in descending order of ``cnt``; equal counts by ascending value."""
    return counts.orderBy(F.desc("cnt"), F.asc(col))


def most_frequent(counts: DataFrame, col: str = "n", k: int = 1) -> DataFrame:
    """The ``k`` most frequent values (smallest value wins a tie); no row for empty input.

    Planned as a top-k (``TakeOrderedAndProject``): every task keeps only its k best rows.
    """
    return sort_by_count(counts, col).limit(k)


def rank_by_count(counts: DataFrame, col: str = "n") -> DataFrame:
    """Every value with its gap-free rank: 1 is the largest count, ties ordered by value.

    The global order comes from a range-partitioned sort; ``rank`` is ``row_number`` over the
    already-sorted output of each partition plus the row count of all earlier partitions, so no
    single task ever holds the whole table.
    """
    from tallyflow.operators.sequence import global_row_number

    ordered = counts.select(col, "cnt")
    ranked = global_row_number(ordered, [F.desc("cnt"), F.asc(col)], "rank")
    return ranked.select("rank", col, "cnt").orderBy("rank")


def frequent_pairs(lines: DataFrame, percent: int = 1) -> DataFrame:
    """Integers that share at least ``percent`` of a hundred valid lines: ``a, b, cnt, a_cnt, b_cnt, lift``.

    A pair can't be more frequent than its rarer integer, so only frequent integers are paired. Of
    these there are at most ``100 / percent`` times as many as a line holds integers on average; the
    driver gets this list. ``lift`` is how many times more often than by chance the two meet.
    """
    values = valid_lines(lines).select(F.array_distinct("ints").alias("some")).checkpoint()
    total = values.count()
    single = (values.select(F.explode("some").alias("n")).groupBy("n").count()
              .where(F.col("count") * 100 >= total * percent).collect())
    frequent = F.array(*[F.lit(r["n"]).cast("bigint") for r in single]).cast("array<bigint>")
    kept = values.select(F.array_sort(F.array_intersect("some", frequent)).alias("some")).where(F.size("some") > 1)
    pairs = F.flatten(F.transform("some", lambda a, i: F.transform(
        F.slice("some", i + 2, F.size("some")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = kept.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("cnt"))
    known = lines.sparkSession.createDataFrame([(r["n"], r["count"]) for r in single], "n bigint, n_cnt bigint")
    for side in ("a", "b"):
        counts = counts.join(known.withColumnsRenamed({"n": side, "n_cnt": f"{side}_cnt"}), side)
    lift = F.col("cnt") * F.lit(float(total)) / (F.col("a_cnt") * F.col("b_cnt"))
    return (counts.where(F.col("cnt") * 100 >= total * percent)
            .select("a", "b", "cnt", "a_cnt", "b_cnt", lift.alias("lift")))
