"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding ``ts``; NULL for NULL.

    Computed on epoch microseconds, so an event at exactly hh:00:00 opens its hour
    and the result is the same whatever the session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_end(ts: Column | str) -> Column:
    """End (exclusive) of the UTC clock hour holding ``ts``."""
    return F.timestamp_micros(F.unix_micros(hour_start(ts)) + F.lit(MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """The UTC date of ``ts``, whatever the session time zone; NULL for NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))
