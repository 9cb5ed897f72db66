"""How far the distributions of two datasets lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelwatch.operators.quantiles import percentile_table, running_sums


def feature_drift(training: DataFrame, live: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: non-null values and exact median of both sides, and their distance.

    The distance is the greatest difference, over all numbers x, between the shares of
    values up to x on either side (Kolmogorov-Smirnov); NULL if a side has no values.
    """
    long = lambda df: df.select(F.explode(F.array(*(
        F.struct(F.lit(f).alias("g"), F.col(f).cast("double").alias("x")) for f in features))).alias("v")).select("v.*").where("x is not null")
    both = long(training).withColumn("side", F.lit("training")).union(long(live).withColumn("side", F.lit("live")))
    counts = both.groupBy("g", "x").agg(*(F.count_if(F.col("side") == side).alias(side) for side in ("training", "live")))
    share = lambda side: F.try_divide(F.col(f"{side}_before") + F.col(side), F.col(f"{side}_all"))
    apart = running_sums(counts, ["training", "live"]).groupBy("g").agg(
        F.max("training_all").alias("training_values"), F.max("live_all").alias("live_values"), F.max(F.abs(share("training") - share("live"))).alias("distance"))
    key = F.concat_ws(" ", "side", "g")
    medians = percentile_table(both.select(key.alias("key"), "x"), "x", [0.5], "key").select(F.col("g").alias("key"), F.col("percentiles")[0].alias("median"))
    names = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(apart, F.col("feature") == F.col("g"), "left").drop("g")
    for side in ("training", "live"):
        of_side = medians.select(F.col("key").alias("_key"), F.col("median").alias(f"{side}_median"))
        out = out.join(of_side, F.concat(F.lit(f"{side} "), F.col("feature")) == F.col("_key"), "left").drop("_key")
    return out.select("feature", *(F.coalesce(f"{side}_values", F.lit(0)).alias(f"{side}_values") for side in ("training", "live")),
                      "training_median", "live_median", "distance")
