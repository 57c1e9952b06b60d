"""Evaluate an expensive per-row expression exactly once.

When a filter refers to a derived column, Spark moves the filter below the projection that
computes the column and copies the column's expression into the filter. For cheap expressions
that is a win; for parsers built from higher-order functions, regular expressions or JSON
parsing it means parsing every row twice or more (once per copy). Producing the column from a
generator (``inline`` of a one-element array) makes it an output of that generator, which filters
cannot be moved below -- so the parse runs once and the filter reads its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, each computed once per row."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
