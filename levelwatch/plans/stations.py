"""Queries over the station CSV export: ingest, data-quality reports, grid and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.functions.timebins import day_of_week_utc, hour_utc
from levelwatch.operators import grid as G
from levelwatch.operators import reports as R
from levelwatch.operators.tail import tail_features as _tail_features
from levelwatch.schema import (
    ALL_FLAGS, CALENDAR_COLUMNS, DIFF_COLUMNS, LAG_COLUMNS, MEASUREMENTS, ROLLING_COLUMNS,
)
from levelwatch.plans.stages import output_dir, stage_dir, stage_table
from levelwatch.sources import station_csv as S
from levelwatch.sources.tables import CSV_FORMAT, publish, read_table


def station_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The export's file table and line table."""
    return read_table(spark, folder, "station_csv_files"), read_table(spark, folder, "station_csv_lines")


STATION_TABLES = ["station_csv_files", "station_csv_lines"]


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed combined readings (validated headers), computed from the export tables."""
    files, lines = station_tables(spark, folder)
    return S.ingest_station_tables(files, lines)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The combined readings stage table of ``folder``'s export (written on first use)."""
    path = f"{stage_dir(spark, folder, STATION_TABLES)}/combined_readings"
    return stage_table(spark, path, lambda: parse_readings(spark, folder))


def station_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return G.resample_buckets(readings(spark, folder))


def station_feature_grid(spark: SparkSession, folder: str, keep_internal: bool = True) -> DataFrame:
    """The training feature grid with ``future_level`` and internal ``_b`` (a stage table)."""
    path = f"{stage_dir(spark, folder, STATION_TABLES)}/feature_grid"
    grid = stage_table(spark, path, lambda: G.feature_grid(station_buckets(spark, folder), keep_internal=True))
    return grid if keep_internal else grid.drop("_b")


# ---- ingest and data quality -------------------------------------------------------------

def ingest_station_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every station CSV and publish the combined readings table."""
    return publish(readings(spark, folder), output_dir(spark, folder, "combined_readings"))


def station_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    files, lines = station_tables(spark, folder)
    return S.station_file_listing(files, lines)


def header_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    files, _ = station_tables(spark, folder)
    return S.header_contract(files)


def dropped_time_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines whose time does not parse; published as a table of their own."""
    files, lines = station_tables(spark, folder)
    return publish(S.dropped_time_lines(files, lines), output_dir(spark, folder, "quarantine"))


def normalize_flag_values(spark: SparkSession, folder: str) -> DataFrame:
    files, lines = station_tables(spark, folder)
    return S.normalize_flag_values(files, lines)


def measurement_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    files, lines = station_tables(spark, folder)
    return S.measurement_parse_failures(files, lines)


def out_of_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    files, lines = station_tables(spark, folder)
    return S.out_of_order_lines(files, lines)


def duplicate_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_reading_report(readings(spark, folder))


def station_reading_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.station_reading_summary(readings(spark, folder))


def flag_rates_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return R.flag_rates_by_station(readings(spark, folder))


def combined_readings_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the combined readings as CSV with a header, and read them back with the readings schema."""
    return publish(readings(spark, folder), output_dir(spark, folder, "combined_csv"), "csv", **CSV_FORMAT)


# ---- grid and features -----------------------------------------------------------------

def resample_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return station_buckets(spark, folder)


def dense_grid(spark: SparkSession, folder: str) -> DataFrame:
    return G.dense_grid(station_buckets(spark, folder))


def interpolate_time(spark: SparkSession, folder: str) -> DataFrame:
    return G.interpolate_time(station_buckets(spark, folder))


def grid_features(spark: SparkSession, folder: str) -> DataFrame:
    g = station_feature_grid(spark, folder)
    return g.select("station_id", "time", "is_observed", *MEASUREMENTS, *ALL_FLAGS, "level_signal",
                    *LAG_COLUMNS, *DIFF_COLUMNS, *ROLLING_COLUMNS, *CALENDAR_COLUMNS)


def lag_diff_features(spark: SparkSession, folder: str) -> DataFrame:
    g = station_feature_grid(spark, folder)
    return g.select("station_id", "time", "level_signal", *LAG_COLUMNS, *DIFF_COLUMNS)


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    g = station_feature_grid(spark, folder)
    return g.select("station_id", "time", *ROLLING_COLUMNS)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    g = station_feature_grid(spark, folder)
    return g.select("station_id", "time", hour_utc(F.col("time")).alias("hour"),
                    day_of_week_utc(F.col("time")).alias("day_of_week"))


def grid_coverage_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return R.grid_coverage(station_buckets(spark, folder))


def tail_features(spark: SparkSession, folder: str) -> DataFrame:
    return _tail_features(readings(spark, folder))
