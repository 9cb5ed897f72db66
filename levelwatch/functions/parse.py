"""Lenient parsers for raw CSV fields. Bad input never raises; it becomes NULL or 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: 'T' or space separator, optional fraction, optional Z or +hh:mm.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
# Plain decimal number: optional sign, digits, optional point and fraction.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?$"
# Flag texts that mean 1, in any case and with white space around.
TRUE_FLAG_PATTERN = r"^\s*(?i:true|1)\s*\z"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines); ``trim`` only removes spaces."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_utc_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; text without an offset is UTC; anything else is NULL.

    The zone is made explicit before casting, so the result does not depend on the
    session time zone. Impossible dates (month 13, 31 February) cast to NULL.
    """
    zoned = F.when(text.rlike(ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIME_PATTERN), zoned.try_cast("timestamp"))


def parse_number(text: Column) -> Column:
    """Plain decimal text to double; blanks, words, NA, NaN and '-' become NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """1 if the stripped, upper-cased text is TRUE or 1, else 0 (NULL included)."""
    return F.coalesce(text.rlike(TRUE_FLAG_PATTERN), F.lit(False)).cast("int")
