"""Text splitting and strict parsing, as Spark column expressions.

Everything here compiles to JVM expressions, so callers stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only (no spaces, no full-width digits, no fraction).
INT_TOKEN_PATTERN = r"^[+-]?[0-9]+\z"
INT32_MIN = -2147483648
INT32_MAX = 2147483647

# 'yyyy-MM-dd HH:mm:ss' with every part zero-padded and no fraction.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(c: Column | str, sep: str = ",") -> Column:
    """Split on a one-character separator the way ``java.lang.String.split`` does.

    Leading and inner empty tokens are kept and trailing ones dropped: ``"1,2,,"`` gives
    ``["1", "2"]``, ``",5"`` gives ``["", "5"]``, ``",,"`` gives ``[]`` and ``""`` gives ``[""]``.
    A null string gives a null array.
    """
    c = _col(c)
    escaped = re.escape(sep)
    stripped = F.regexp_replace(c, escaped + r"+\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, escaped, -1)))


def parse_int32(c: Column | str) -> Column:
    """A 32-bit integer token as bigint, or null when the token is not one.

    Accepts an optional sign, ASCII digits and leading zeros; rejects blanks, inner spaces, decimals
    and values outside [-2^31, 2^31 - 1].
    """
    c = _col(c)
    value = F.when(c.rlike(INT_TOKEN_PATTERN), c.try_cast("bigint"))
    return F.when(value.between(INT32_MIN, INT32_MAX), value)


def parse_timestamp_text(c: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a wall-clock ``timestamp_ntz``.

    Every part must be zero-padded, the date must exist (no 30 February) and there is no fraction.
    Anything else gives null. No time zone is involved.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def format_timestamp_text(c: Column | str) -> Column:
    """Render a timestamp truncated to the second as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(_col(c).cast("string"), 1, 19)
