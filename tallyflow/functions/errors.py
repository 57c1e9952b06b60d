"""What a parser does with input it cannot read: drop it (and let the caller quarantine it) or
fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("drop", "fail")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def fail_on(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Raise ``message`` on the first row where ``bad`` holds; other rows pass unchanged."""
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
