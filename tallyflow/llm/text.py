"""Words, lines and bindings shared by the text jobs, as Spark column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null text has no words and no lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def strip(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.btrim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    bare = F.coalesce(strip(text), F.lit(""))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def boxed(df: DataFrame, name: str = "row") -> DataFrame:
    """Every row of ``df`` as one struct column, so no helper column can clash with its names."""
    return df.select(F.struct("*").alias(name))
