"""Distribution profiles: count, extremes, exact percentiles, mean and sample std."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelwatch.operators.quantiles import percentile_table
from levelwatch.schema import PROFILE_PROBABILITIES

PERCENTILE_COLUMNS = ["p01", "p10", "p50", "p90", "p99"]
PROFILE_COLUMNS = ["name", "count", "min", "p01", "p10", "p50", "p90", "p99", "max", "mean", "std"]


def profile_rows(
    df: DataFrame,
    value: str,
    group: str | None = None,
    all_name: str | None = "all",
    names: Sequence[str] = (),
    probabilities: Sequence[float] = PROFILE_PROBABILITIES,
) -> DataFrame:
    """One profile row per value of ``group`` (named by it) and, with ``all_name``, one over all rows.

    ``names`` are always present, with count 0 and NULL statistics when empty.
    """
    labels = [F.col(group).cast("string")] if group else []
    labels += [F.lit(all_name)] if all_name is not None else []
    data = (df.select(F.explode(F.array(*labels)).alias("name"), F.col(value).cast("double").alias("x"))
            .where(F.col("x").isNotNull()))
    stats = data.groupBy("name").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    quantiles = percentile_table(data, "x", probabilities, "name").select(
        F.col("g").alias("_name"), *(F.col("percentiles")[i].alias(c) for i, c in enumerate(PERCENTILE_COLUMNS)))
    out = stats.join(quantiles, F.col("name").eqNullSafe(F.col("_name")))
    if names:
        skeleton = df.sparkSession.createDataFrame([(n,) for n in names], "name string")
        out = skeleton.join(out, "name", "full").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return out.select(*PROFILE_COLUMNS)
