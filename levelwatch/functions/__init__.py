"""Scalar column expressions: lenient parsing, bucketing, risk bands, provenance JSON."""

from levelwatch.functions.parse import parse_flag, parse_number, parse_utc_time, strip_ws
from levelwatch.functions.timebins import (
    bucket_number, bucket_time, day_of_week_utc, hour_utc, utc_date,
)
from levelwatch.functions.bands import risk_band, nan_to_null

__all__ = [
    "parse_flag", "parse_number", "parse_utc_time", "strip_ws",
    "bucket_number", "bucket_time", "day_of_week_utc", "hour_utc", "utc_date",
    "risk_band", "nan_to_null",
]
