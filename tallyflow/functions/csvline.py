"""Quoted CSV lines split into fields with column expressions.

A field is either quoted (``"..."``, where ``""`` stands for one quote and commas are data) or
unquoted (no comma, no quote). A line is well formed when it is a comma-separated sequence of such
fields; an unclosed quote or a stray quote makes it malformed. Empty fields, quoted or not,
become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, with possessive quantifiers so long quoted titles never backtrack.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
LINE_PATTERN = rf'^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z'


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (F.when((field == "") | (field == '""'), F.lit(None).cast("string"))
            .when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .otherwise(field))


def csv_fields(line: Column | str) -> Column:
    """``array<string>`` of the line's fields (quotes removed, empty as null); null if malformed."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit("," + FIELD_PATTERN), 1)
    return F.when(c.rlike(LINE_PATTERN), F.transform(raw, _unquote))
