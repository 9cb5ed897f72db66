"""Queries over the labelled training dataset: split, threshold, labels and their reports."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.operators import evaluation as E
from levelwatch.operators import labeling as L
from levelwatch.operators import metrics as MT
from levelwatch.operators import reports as R
from levelwatch.operators.models import train_medians_frame
from levelwatch.operators.profiles import profile_rows
from levelwatch.operators.quantiles import approx_percentiles
from levelwatch.plans.stages import output_dir, stage_dir, stage_record
from levelwatch.plans.stations import STATION_TABLES, station_feature_grid
from levelwatch.schema import FEATURE_COLUMNS, HAZARD_PERCENTILE, PROFILE_PROBABILITIES
from levelwatch.session import materialize
from levelwatch.sources.tables import publish


def labelled(spark: SparkSession, folder: str) -> L.LabelledDataset:
    """The labelled dataset of the export in ``folder``: the stored feature grid, labelled.

    Cut points and threshold are computed once per input and kept as a stage record.
    """
    grid = station_feature_grid(spark, folder)

    def compute() -> dict:
        cuts, threshold, train_rows = L.split_and_threshold(grid, checkpoint=False)
        return {"cuts": asdict(cuts), "threshold": threshold, "train_rows": train_rows}

    record = stage_record(spark, f"{stage_dir(spark, folder, STATION_TABLES)}/label_record", compute)
    cuts = L.SplitCuts(**record["cuts"])
    rows = L.label_rows(grid, cuts, record["threshold"])
    return L.LabelledDataset(rows, cuts, record["threshold"], record["train_rows"])


def _threshold_frame(spark: SparkSession, ds: L.LabelledDataset) -> DataFrame:
    """The threshold as a one-row frame derived from the train rows (count computed by Spark)."""
    return (
        ds.rows.where(F.col("split") == "train")
        .agg(F.count(F.col("level_signal")).cast("long").alias("train_rows"))
        .select(F.lit(ds.threshold).cast("double").alias("hazard_threshold"), "train_rows")
    )


def build_labelled_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled dataset and publish it."""
    return publish(labelled(spark, folder).table(), output_dir(spark, folder, "labelled_dataset"))


def hazard_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return _threshold_frame(spark, labelled(spark, folder))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    ds = labelled(spark, folder)
    return ds.rows.select("time", "_b").distinct().select("time", ds.cuts.label(F.col("_b")).alias("split"))


def future_level_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every grid row with its future level and the target against the train threshold."""
    grid = station_feature_grid(spark, folder)
    ds = labelled(spark, folder)
    target = (F.col("future_level") >= F.lit(ds.threshold)).cast("int")
    return grid.select("station_id", "time", "level_signal", "future_level", target.alias("target"))


def station_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's latest grid level, its 30-minute change and whether it is at or above the threshold."""
    grid = station_feature_grid(spark, folder)
    ds = labelled(spark, folder)
    latest = grid.groupBy("station_id").agg(
        F.max_by(F.struct("time", "level_signal", "level_diff_6"), "time").alias("r")
    ).select("station_id", "r.*").where(F.col("level_signal").isNotNull())
    t = F.lit(ds.threshold).cast("double")
    return latest.select("station_id", "time", "level_signal", "level_diff_6", t.alias("hazard_threshold"),
                         (F.col("level_signal") >= t).alias("at_or_above"))


def split_boundary_leakage(spark: SparkSession, folder: str) -> DataFrame:
    return R.split_boundary_leakage(labelled(spark, folder).rows)


def split_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return R.split_time_ranges(labelled(spark, folder).rows)


def hazard_rate_by_station_split(spark: SparkSession, folder: str) -> DataFrame:
    return R.hazard_rate_by_station_split(labelled(spark, folder).rows)


def hazard_episodes(spark: SparkSession, folder: str) -> DataFrame:
    grid = station_feature_grid(spark, folder)
    ds = labelled(spark, folder)
    return R.hazard_episodes(grid, ds.threshold, rows=grid.count())


def daily_station_levels(spark: SparkSession, folder: str) -> DataFrame:
    grid = station_feature_grid(spark, folder)
    ds = labelled(spark, folder)
    return R.daily_station_levels(grid, ds.threshold)


def signal_profile_by_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled(spark, folder).rows.where(F.col("level_signal").isNotNull())
    return profile_rows(rows, "level_signal", "split", "all")


def approx_signal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled(spark, folder).rows
    return approx_percentiles(rows, "level_signal", PROFILE_PROBABILITIES)


def approx_hazard_threshold(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled(spark, folder).rows.where(F.col("split") == "train")
    q = approx_percentiles(rows, "level_signal", [HAZARD_PERCENTILE])
    return q.select(F.col("value").alias("hazard_threshold"), F.col("count").alias("train_rows"))


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled(spark, folder).rows.where(F.col("split") == "train")
    return train_medians_frame(rows)


# ---- model-free evaluation on a persistence score ---------------------------------------

def persistence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in scores for the test split: a logistic curve of the level's distance to the threshold."""
    ds = labelled(spark, folder)
    return E.persistence_scores(ds.rows.where(F.col("split") == "test"), ds.threshold)


def _persistence(spark: SparkSession, folder: str) -> tuple[DataFrame, float | None]:
    ds = labelled(spark, folder)
    return materialize(E.persistence_scores(ds.rows.where(F.col("split") == "test"), ds.threshold)), ds.threshold


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return MT.confusion_matrix(_persistence(spark, folder)[0])


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return MT.binary_metrics(MT.confusion_matrix(_persistence(spark, folder)[0]))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return MT.roc_auc(_persistence(spark, folder)[0], score="score")


def per_class_report(spark: SparkSession, folder: str) -> DataFrame:
    return MT.per_class_report(_persistence(spark, folder)[0])


def evidence_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The evidence report of the persistence score; also published as JSON with nulls kept."""
    scored, threshold = _persistence(spark, folder)
    report = MT.evidence_report(scored, "persistence", "level", 30, threshold, score="score")
    return publish(report.coalesce(1), output_dir(spark, folder, "evidence_persistence"), "json", ignoreNullFields="false")
