"""Queries over the live sensor database and the stored prediction history.

The run clock ``as_of`` is a parameter of every live query (``LIVE_CLOCK`` by default,
the clock of the bundled live snapshot); nothing reads the wall clock except the run
log's ``logged_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.operators import live as LV
from levelwatch.operators.metrics import one_row_join
from levelwatch.schema import COOLDOWN_MINUTES, DRIFT_LOOKBACK_HOURS, SCORING_LOOKBACK_HOURS
from levelwatch.session import materialize
from levelwatch.sources import live_db as DB
from levelwatch.sources.tables import read_table

LIVE_CLOCK = dt.datetime(2025, 3, 3, 0, 0, 0, tzinfo=dt.timezone.utc)


def live_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = ["sensor_reading", "sensor", "sensor_type", "sensor_node", "prediction"]
    return {n: read_table(spark, folder, n) for n in names}


def fetch_live(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK,
               lookback_hours: float = SCORING_LOOKBACK_HOURS) -> DataFrame:
    t = live_tables(spark, folder)
    return DB.live_readings(t["sensor_reading"], t["sensor"], t["sensor_type"], t["sensor_node"], as_of,
                            lookback_hours)


def fetch_drift_signal(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK,
                       lookback_hours: float = DRIFT_LOOKBACK_HOURS) -> DataFrame:
    t = live_tables(spark, folder)
    return DB.drift_live_signal(t["sensor_reading"], t["sensor"], t["sensor_type"], as_of, lookback_hours)


def live_readings(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    return fetch_live(spark, folder, as_of)


def drift_live_signal(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    return fetch_drift_signal(spark, folder, as_of)


def live_grid_features(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    return LV.live_grid_features(fetch_live(spark, folder, as_of))


def live_gate(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    """Latest live grid row per station with its gate verdict (all feature columns kept)."""
    return LV.completeness_gate(LV.live_grid_features(fetch_live(spark, folder, as_of)))


def live_completeness_gate(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    return live_gate(spark, folder, as_of).select(
        "station_id", "location_id", F.col("time").alias("latest_time"), "grid_buckets", "passes"
    )


def cooldown_candidates(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK,
                        cooldown_minutes: float = COOLDOWN_MINUTES) -> DataFrame:
    """Passing stations judged by the cooldown (all feature columns kept)."""
    gate = live_gate(spark, folder, as_of).where(F.col("passes"))
    return LV.cooldown_filter(gate, read_table(spark, folder, "prediction"), as_of, cooldown_minutes)


def cooldown_filter(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    return cooldown_candidates(spark, folder, as_of).select("station_id", "location_id", "time", "kept", "reason")


def recent_prediction_locations(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    return LV.recent_prediction_locations(read_table(spark, folder, "prediction"), as_of)


def run_counts(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    """The counts of one live scoring run, independent of model scores."""
    live = fetch_live(spark, folder, as_of)
    gate = materialize(LV.completeness_gate(LV.live_grid_features(live)))  # read by the counts and by the cooldown
    judged = LV.cooldown_filter(gate.where(F.col("passes")), read_table(spark, folder, "prediction"), as_of)
    return run_count_frame(live, gate, judged)


def run_count_frame(live: DataFrame, gate: DataFrame, judged: DataFrame) -> DataFrame:
    fetched = live.agg(F.count(F.lit(1)).cast("long").alias("rows_fetched"),
                       F.countDistinct("station_id").cast("long").alias("stations_fetched"))
    built = gate.agg(F.count_if("passes").cast("long").alias("stations_built"),
                     F.count_if(~F.col("passes")).cast("long").alias("stations_skipped"))
    kept = judged.agg(
        F.count_if("kept").cast("long").alias("predictions_kept"),
        F.count_if(~F.col("kept")).cast("long").alias("predictions_skipped"),
        F.count_if(F.col("kept") & F.col("location_id").isNotNull()).cast("long").alias("predictions_inserted"),
    )
    return one_row_join(fetched, built, kept)


def live_sensor_freshness(spark: SparkSession, folder: str, as_of: dt.datetime = LIVE_CLOCK) -> DataFrame:
    return DB.live_sensor_freshness(fetch_drift_signal(spark, folder, as_of), as_of)


def approx_distinct_sensors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return DB.approx_distinct_sensors_per_hour(read_table(spark, folder, "sensor_reading"))


def prediction_band_audit(spark: SparkSession, folder: str) -> DataFrame:
    return LV.prediction_band_audit(read_table(spark, folder, "prediction"))


def prediction_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    return LV.prediction_history_summary(read_table(spark, folder, "prediction"))


def latest_location_risk(spark: SparkSession, folder: str) -> DataFrame:
    return LV.latest_location_risk(read_table(spark, folder, "prediction"))


def location_risk_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return LV.location_risk_timeline(read_table(spark, folder, "prediction"))
