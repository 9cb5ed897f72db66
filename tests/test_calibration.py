"""Sensor units, and forecasts held against later levels, by plain Python and by hand."""

import datetime as dt
import json
import math
import statistics

import pytest
from pyspark.sql import functions as F
from levelwatch.operators.quantiles import percentile_table

T = dt.datetime(2025, 3, 1, 12, 0)


def test_medians_of_many_groups(spark):
    # 100,000 sensors with 1 to 4 values each.
    rows = spark.range(250_000).select((F.col("id") % 100_000).alias("sensor"), F.pmod(F.hash("id"), F.lit(1000)).alias("v"))
    found = percentile_table(rows, "v", [0.5, 0.25], "sensor")
    plain = rows.groupBy("sensor").agg(F.expr("percentile(v, array(0.5, 0.25))").alias("p"), F.count("v").alias("n"))
    both = found.join(plain, F.col("g") == F.col("sensor"))
    assert found.count() == 100_000 == both.where("percentiles = p and count = n").count()
    assert percentile_table(rows.limit(0), "v", [0.5], "sensor").count() == 0
