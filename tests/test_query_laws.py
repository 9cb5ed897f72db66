"""Laws that the named queries must satisfy on the bundled tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from levelwatch.plans import labels, live, stations


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_dropped_plus_ingested_is_every_line(spark, folder):
    listing = stations.station_file_listing(spark, folder)
    station_lines = listing.where("is_station_csv").agg(F.sum("data_lines")).first()[0]
    dropped = stations.dropped_time_lines(spark, folder).count()
    assert dropped + stations.ingest_station_csvs(spark, folder).count() == station_lines


def test_observed_grid_rows_equal_buckets(spark, folder):
    buckets = stations.resample_buckets(spark, folder).drop("readings")
    observed = stations.dense_grid(spark, folder).where("is_observed").drop("is_observed")
    assert buckets.exceptAll(observed).count() == 0 and observed.exceptAll(buckets).count() == 0


def test_grid_has_no_holes(spark, folder):
    grid = stations.grid_features(spark, folder)
    spans = grid.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.unix_seconds(F.max("time")) - F.unix_seconds(F.min("time"))) / 300 + 1).alias("span"))
    assert spans.where(F.col("n") != F.col("span")).count() == 0


def test_split_is_chronological_and_threshold_exact(spark, folder):
    ranges = {r.split: r for r in labels.split_time_ranges(spark, folder).collect()}
    assert ranges["train"].last_time < ranges["valid"].first_time < ranges["test"].first_time
    ds = labels.labelled(spark, folder)
    train = np.array([r[0] for r in ds.rows.where("split = 'train'").select("level_signal").collect()])
    threshold = labels.hazard_threshold(spark, folder).first()
    assert threshold.train_rows == len(train)
    assert np.isclose(threshold.hazard_threshold, np.quantile(train, 0.9))
    leak = {r.split: r.leaking_rows for r in labels.split_boundary_leakage(spark, folder).collect()}
    assert leak["test"] == 0


def test_median_impute_exact(spark, folder):
    ds = labels.labelled(spark, folder)
    medians = {r.feature: r.median for r in labels.median_impute(spark, folder).collect()}
    pdf = ds.rows.where("split = 'train'").select("level_roll_std_3", "hour").toPandas()
    assert np.isclose(medians["level_roll_std_3"], pdf["level_roll_std_3"].dropna().median())
    assert np.isclose(medians["hour"], pdf["hour"].median())


def test_run_counts_consistent(spark, folder):
    counts = live.run_counts(spark, folder).first()
    gate = live.live_completeness_gate(spark, folder)
    assert counts.stations_built + counts.stations_skipped == gate.count() == counts.stations_fetched
    assert counts.predictions_kept + counts.predictions_skipped == counts.stations_built
    assert counts.predictions_inserted == counts.predictions_kept


def test_combined_readings_csv_round_trip_is_exact(spark, folder):
    back = stations.combined_readings_round_trip(spark, folder)
    original = stations.readings(spark, folder)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
