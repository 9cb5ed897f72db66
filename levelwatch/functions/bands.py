"""Risk bands and other small scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levelwatch.schema import RISK_BAND_EDGES


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so it neither sorts above every number nor poisons aggregates."""
    return F.when(~F.isnan(c), c)


def finite(c: Column) -> Column:
    """NaN and infinite values become NULL."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def risk_band(score: Column, edges: tuple[float, float] = RISK_BAND_EDGES) -> Column:
    """Below the low edge 'low', below the high edge 'medium', else 'high'; NULL or NaN gives NULL."""
    low, high = edges
    s = nan_to_null(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < F.lit(low), F.lit("low"))
        .when(s < F.lit(high), F.lit("medium"))
        .otherwise(F.lit("high"))
    )
