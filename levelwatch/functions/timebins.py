"""Time bucketing and UTC calendar fields computed from epoch microseconds.

Working on epoch numbers keeps every result independent of the session time zone.
Buckets start at multiples of the step since 1970-01-01 00:00 UTC, so steps that
divide a day are aligned to midnight UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def bucket_number(ts: Column, step_minutes: int = 5) -> Column:
    """Index of the step-minute bucket holding ``ts`` (floor division of epoch micros)."""
    step = step_minutes * MICROS_PER_MINUTE
    return F.floor(F.unix_micros(ts) / F.lit(step)).cast("long")


def bucket_time(b: Column, step_minutes: int = 5) -> Column:
    """Start time of bucket number ``b``."""
    return F.timestamp_micros(b * F.lit(step_minutes * MICROS_PER_MINUTE))


def hour_utc(ts: Column) -> Column:
    """Hour of day in UTC, 0 to 23."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    return F.floor(micros / F.lit(3_600_000_000)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar day of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_of_week_utc(ts: Column) -> Column:
    """Weekday in UTC with Monday = 0 through Sunday = 6 (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")
