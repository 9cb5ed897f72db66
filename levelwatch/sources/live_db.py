"""The live sensor database: readings joined to their sensor, sensor type and node.

Tables: ``sensor_reading`` (reading_id, sensor_id, time_stamp, raw_value), ``sensor``
(sensor_id, sensor_type_id, node_id), ``sensor_type`` (sensor_type_id, type_name) and
``sensor_node`` (node_id, location_id). Any DataFrames with these columns work:
Parquet tables, or ``spark.read.jdbc`` with the time filter pushed to the database.

The dimensions are filtered and joined to each other first, so the readings meet one
(sensor -> location) dimension in a single join; it is broadcast only when its row
count is proven small, otherwise a shuffle join runs with adaptive skew splitting
for hot sensors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.functions.bands import nan_to_null
from levelwatch.schema import DRIFT_LOOKBACK_HOURS, SCORING_LOOKBACK_HOURS
from levelwatch.session import join_dimension

TYPE_PATTERN = "ultrasonic"


def as_of_literal(as_of: dt.datetime):
    """A timestamp literal for the run clock (timezone-aware datetimes are taken as given)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def since(as_of: dt.datetime, hours: float = 0, minutes: float = 0):
    """``as_of`` minus a lookback, as a literal, so the predicate reaches the scan."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of - dt.timedelta(hours=hours, minutes=minutes)).cast("timestamp")


def matching_types(types: DataFrame, pattern: str = TYPE_PATTERN) -> DataFrame:
    """Sensor types whose name contains ``pattern`` after full Unicode lower-casing."""
    return types.where(F.lower(F.col("type_name")).contains(pattern)).select("sensor_type_id")


def typed_sensors(sensors: DataFrame, types: DataFrame, pattern: str = TYPE_PATTERN) -> DataFrame:
    """Sensors of the matching types (sensor_id, node_id)."""
    return join_dimension(sensors.select("sensor_id", "sensor_type_id", "node_id"),
                          matching_types(types, pattern), "sensor_type_id").select("sensor_id", "node_id")


def live_readings(
    readings: DataFrame,
    sensors: DataFrame,
    types: DataFrame,
    nodes: DataFrame,
    as_of: dt.datetime,
    lookback_hours: float = SCORING_LOOKBACK_HOURS,
    pattern: str = TYPE_PATTERN,
) -> DataFrame:
    """Recent readings of matching sensors with their location, as the live scorer fetches them.

    Inner joins: a NULL or unmatched sensor, type or node drops the reading. Kept:
    ``time_stamp >= as_of - lookback``, no upper bound. NaN values become NULL.
    """
    located = join_dimension(typed_sensors(sensors, types, pattern),
                             nodes.select("node_id", "location_id"), "node_id")
    recent = readings.where(F.col("time_stamp") >= since(as_of, hours=lookback_hours))
    joined = join_dimension(recent.select("reading_id", "sensor_id", "time_stamp", "raw_value"),
                            located.select("sensor_id", "location_id"), "sensor_id")
    return joined.select(
        "reading_id",
        F.col("sensor_id").cast("string").alias("station_id"),
        "sensor_id",
        F.col("location_id").cast("long").alias("location_id"),
        F.col("time_stamp").alias("time"),
        nan_to_null(F.col("raw_value")).alias("level_signal"),
    )


def typed_signal(readings: DataFrame, sensors: DataFrame, types: DataFrame, pattern: str = TYPE_PATTERN) -> DataFrame:
    """All raw values of matching sensors, without the node join (unplaced sensors stay)."""
    joined = join_dimension(readings.select("reading_id", "sensor_id", "time_stamp", "raw_value"),
                            typed_sensors(sensors, types, pattern).select("sensor_id"), "sensor_id")
    return joined.select(
        "reading_id", "sensor_id", F.col("time_stamp").alias("time"), nan_to_null(F.col("raw_value")).alias("raw_value")
    )


def drift_live_signal(
    readings: DataFrame,
    sensors: DataFrame,
    types: DataFrame,
    as_of: dt.datetime,
    lookback_hours: float = DRIFT_LOOKBACK_HOURS,
    pattern: str = TYPE_PATTERN,
) -> DataFrame:
    """``typed_signal`` of the last ``lookback_hours`` before ``as_of``."""
    return typed_signal(readings.where(F.col("time_stamp") >= since(as_of, hours=lookback_hours)), sensors, types, pattern)


def live_sensor_freshness(signal: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per sensor of ``drift_live_signal``: rows, missing values, last time and minutes since it."""
    agg = signal.groupBy("sensor_id").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count_if(F.col("raw_value").isNull()).cast("long").alias("missing_values"),
        F.max("time").alias("last_time"),
    )
    minutes = (F.unix_micros(as_of_literal(as_of)) - F.unix_micros(F.col("last_time"))) / F.lit(60_000_000.0)
    return agg.withColumn("minutes_since_last", minutes)


def approx_distinct_sensors_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact readings and an estimate (HyperLogLog++) of distinct sensors."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("time_stamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return (
        readings.where(F.col("sensor_id").isNotNull() & F.col("time_stamp").isNotNull())
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("readings"),
            F.approx_count_distinct("sensor_id", rsd).cast("double").alias("distinct_sensors"),
        )
    )


def read_jdbc_readings(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    as_of: dt.datetime,
    lookback_hours: float = SCORING_LOOKBACK_HOURS,
    slices: int = 8,
    table: str = "sensor_reading",
) -> DataFrame:
    """Recent readings from a database table, read in ``slices`` parallel time ranges.

    Each slice is one ``WHERE time_stamp >= a AND time_stamp < b`` query (the last slice
    has no upper bound, as the lookback has none), so the database filters and Spark
    reads the slices in parallel.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    start = as_of - dt.timedelta(hours=lookback_hours)
    step = (as_of - start) / slices
    bounds = [start + step * i for i in range(slices)]
    fmt = "%Y-%m-%d %H:%M:%S.%f%z"
    predicates = [
        f"time_stamp >= '{a.strftime(fmt)}' AND time_stamp < '{b.strftime(fmt)}'" for a, b in zip(bounds, bounds[1:])
    ] + [f"time_stamp >= '{bounds[-1].strftime(fmt)}'"]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """A dimension or history table from the database (filters on it are pushed down)."""
    return spark.read.jdbc(url, table, properties=properties)


def insert_predictions_jdbc(predictions: DataFrame, url: str, properties: dict[str, str],
                            table: str = "prediction") -> None:
    """Append predictions to the database table in one transaction.

    The JDBC writer commits once per partition; the rows (at most one per station) are
    written from a single partition so the insert is all or nothing. For a ``jsonb``
    column, PostgreSQL needs ``stringtype=unspecified`` in ``properties``.
    """
    (predictions.select("location_id", "time_stamp", "risk_score", "risk_level", "predicted_hazard_ts", "meta_json")
     .coalesce(1).write.mode("append").option("batchsize", 1000).jdbc(url, table, properties=properties))
