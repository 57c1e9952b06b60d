"""Zone-free conversions between wall-clock ``timestamp_ntz`` and instants (``timestamp``).

Event-time watermarks need instants, while the jobs' times are wall-clock values. Converting
through the session time zone would shift times that fall into a daylight-saving gap, so these
helpers treat the wall clock as UTC explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Microseconds from one wall-clock time to another; no session zone is involved."""
    gap = _col(later) - _col(earlier)
    minutes = (F.extract(F.lit("DAY"), gap).cast("bigint") * 24
               + F.extract(F.lit("HOUR"), gap)) * 60 + F.extract(F.lit("MINUTE"), gap)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("bigint")


def micros_since_epoch(c: Column | str) -> Column:
    """Microseconds between 1970-01-01 00:00:00 and a wall-clock time."""
    return micros_between(c, F.expr(_EPOCH_NTZ))


def wall_clock_to_instant(c: Column | str) -> Column:
    """The instant whose UTC wall clock is ``c``."""
    return F.timestamp_micros(micros_since_epoch(c))


def instant_to_wall_clock(c: Column | str) -> Column:
    """The UTC wall clock of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(_EPOCH_NTZ))


def start_of(c: Column | str, unit: str) -> Column:
    """A wall-clock time cut down to its ``"hour"`` or ``"minute"``; no session zone is involved."""
    c = _col(c)
    minutes = F.minute(c) if unit == "hour" else F.lit(0)
    return c - F.make_dt_interval(mins=minutes, secs=F.extract(F.lit("SECOND"), c))
