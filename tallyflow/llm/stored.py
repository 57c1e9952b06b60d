"""Checkpoints that leave no shuffle files behind."""

from __future__ import annotations

from pyspark.sql import DataFrame

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint, with the shuffle files that led to it deleted right away.

    Spark otherwise keeps them until the driver collects its garbage, so a job of many steps would
    hold the shuffles of all of them on disk at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, since a plan takes the setting when it is made
    finally:
        if before is None:
            conf.unset(_CLEANUP)
        else:
            conf.set(_CLEANUP, before)
