"""A model-free stand-in score, so metric code can be checked without a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelwatch.functions.bands import risk_band
from levelwatch.schema import DECISION_THRESHOLD, HORIZON_STEPS, STEP_MINUTES


def persistence_scores(test: DataFrame, threshold: float | None, steepness: float = 10.0) -> DataFrame:
    """score = 1 / (1 + exp(-steepness (level_signal - threshold))): persistence of the current level.

    Adds the class decision (score >= 0.5), the risk band and the forecast time.
    """
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.lit(steepness) * (F.col("level_signal") - F.lit(threshold))))
    horizon = HORIZON_STEPS * STEP_MINUTES
    return test.select(
        "station_id", "time", "target", score.alias("score"),
    ).select(
        "station_id", "time", "target", "score",
        (F.col("score") >= F.lit(DECISION_THRESHOLD)).cast("int").alias("predicted_label"),
        risk_band(F.col("score")).alias("risk_level"),
        (F.col("time") + F.make_dt_interval(mins=F.lit(horizon))).alias("predicted_hazard_ts"),
    )
