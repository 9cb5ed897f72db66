import datetime as dt

from pyspark.sql import functions as F

from levelwatch.functions.bands import risk_band
from levelwatch.functions.parse import parse_flag, parse_number, parse_utc_time
from levelwatch.functions.timebins import day_of_week_utc, hour_utc


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_flags(spark):
    values = [" true ", "TRUE", "1", "True", "\ttrue\t", "FALSE", "0", "yes", "1.0", "", None, "false"]
    assert _one(spark, parse_flag, values) == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0]


def test_numbers(spark):
    values = ["2.5", "-3", "+4.25", "NA", "NaN", "abc", "-", "", None, "1e3", "1d", " 2"]
    assert _one(spark, parse_number, values) == [2.5, -3.0, 4.25] + [None] * 9


def test_times(spark):
    values = [
        "2024-01-01 01:00:00+01:00", "2024-01-01T00:00:00Z", "2024-01-01 00:00:00", "2024-01-01T00:00:00.250",
        "junk", "N/A", "", "31/01/2024 10:00", "2024-13-01 00:00:00", "2024-02-31 00:00:00", "2024-01-01",
    ]
    got = _one(spark, parse_utc_time, values)
    utc = dt.timezone.utc
    midnight = dt.datetime(2024, 1, 1, tzinfo=utc)
    assert [g.replace(tzinfo=utc) if g else None for g in got[:4]] == [
        midnight, midnight, midnight, midnight + dt.timedelta(milliseconds=250)]
    assert got[4:] == [None] * 7


def test_bands(spark):
    values = [0.3499, 0.35, 0.6499, 0.65, None, float("nan")]
    assert _one(spark, risk_band, values, "s double") == ["low", "medium", "medium", "high", None, None]


def test_calendar_is_utc_monday_zero(spark):
    df = spark.createDataFrame([("2025-01-06T23:30:00Z",), ("2025-01-12T00:10:00Z",)], "s string")
    rows = df.select(parse_utc_time(F.col("s")).alias("t")).select(
        hour_utc(F.col("t")), day_of_week_utc(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(23, 0), (0, 6)]
