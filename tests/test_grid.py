import random

from pyspark.sql import functions as F

from levelwatch.operators.grid import dense_grid, feature_grid, interpolate_time, resample_buckets


def _readings(spark, rows, ddl="station_id string, t string, level double, outlier int"):
    df = spark.createDataFrame(rows, ddl)
    return df.withColumn("time", F.to_timestamp("t")).drop("t")


def test_resample_and_features_golden(spark):
    r = _readings(spark, [("s", "2024-01-01 00:01:00", 10.0, 0), ("s", "2024-01-01 00:04:00", 20.0, 1),
                          ("s", "2024-01-01 00:21:00", 35.0, 0), ("s", "2024-01-01 00:30:00", 55.0, 0)])
    b = resample_buckets(r, measures=["level"], flags=["outlier"])
    g = feature_grid(b, measures=["level"], flags=["outlier"]).orderBy("time").collect()
    assert [x.level_signal for x in g] == [15, 20, 25, 30, 35, 45, 55]
    assert [x.outlier for x in g] == [1, 0, 0, 0, 0, 0, 0]
    assert [x.future_level for x in g] == [55] + [None] * 6
    last = g[-1]
    assert (last.level_lag_1, last.level_lag_3, last.level_lag_6) == (45, 30, 15)
    assert (last.level_diff_1, last.level_diff_3, last.level_diff_6) == (10, 25, 40)
    assert (last.level_roll_mean_3, last.level_roll_mean_6, last.level_roll_max_6) == (45, 35, 55)
    assert abs(last.level_roll_std_3 - 10) < 1e-12 and (last.hour, last.day_of_week) == (0, 0)
    assert g[0].level_lag_1 is None and g[0].level_roll_std_3 is None
    assert [x.is_observed for x in g] == [True, False, False, False, True, False, True]


def test_interpolation_edges_and_empty_column(spark):
    rows = [("s", "2024-01-01 00:00:00", None, 0), ("s", "2024-01-01 00:05:00", 4.0, 0),
            ("s", "2024-01-01 00:15:00", 8.0, 0), ("s", "2024-01-01 00:20:00", None, 0),
            ("e", "2024-01-01 00:00:00", None, 0), ("e", "2024-01-01 00:10:00", None, 0)]
    b = resample_buckets(_readings(spark, rows), measures=["level"], flags=["outlier"])
    got = interpolate_time(b, measures=["level"], flags=["outlier"]).orderBy("station_id", "time").collect()
    assert [x.level for x in got if x.station_id == "s"] == [4, 4, 6, 8, 8]
    assert [x.level for x in got if x.station_id == "e"] == [None, None, None]
    dense = dense_grid(b, measures=["level"], flags=["outlier"]).where("station_id = 's'").orderBy("time").collect()
    assert [x.level for x in dense] == [None, 4, None, 8, None]


def test_chunked_grid_equals_single_chunk(spark):
    # A skewed station spanning many chunks, a short one and a single-bucket one.
    rnd = random.Random(7)
    rows = []
    for minute in range(0, 3000, 1):
        if rnd.random() < 0.3 and not (900 < minute < 1400):
            rows.append(("hot", f"2024-01-0{1 + minute // 1440} {minute % 1440 // 60:02d}:{minute % 60:02d}:00",
                         rnd.choice([None, rnd.uniform(0, 5)]), rnd.choice([0, 0, 1])))
    rows += [("short", "2024-01-01 10:00:00", 1.0, 0), ("short", "2024-01-01 11:40:00", 3.0, 1),
             ("single", "2024-01-01 05:00:00", 2.0, 0)]
    b = resample_buckets(_readings(spark, rows), measures=["level"], flags=["outlier"])
    small = feature_grid(b, measures=["level"], flags=["outlier"], chunk=7)
    big = feature_grid(b, measures=["level"], flags=["outlier"], chunk=100_000)

    def key(r):
        return tuple((k, repr(round(v, 9) if isinstance(v, float) else v)) for k, v in sorted(r.asDict().items()))

    assert sorted(map(key, small.collect())) == sorted(map(key, big.collect()))
    counts = {r.station_id: r["count"] for r in small.groupBy("station_id").count().collect()}
    assert counts["single"] == 1 and counts["short"] == 21


def test_filled_values_between_anchors(spark):
    rows = [("s", "2024-01-01 00:00:00", 1.0, 0), ("s", "2024-01-01 02:00:00", 9.0, 0),
            ("s", "2024-01-01 02:05:00", -3.0, 0)]
    b = resample_buckets(_readings(spark, rows), measures=["level"], flags=["outlier"])
    g = interpolate_time(b, measures=["level"], flags=["outlier"], chunk=6).orderBy("time").collect()
    assert len(g) == 26
    filled = [x.level for x in g if not x.is_observed]
    assert all(1.0 <= v <= 9.0 for v in filled)
    assert abs(g[12].level - 5.0) < 1e-12


def test_tasks_of_a_large_grid_stay_small(spark, monkeypatch):
    """The rows of a task follow the part size, not the size of the grid."""
    monkeypatch.setattr("levelwatch.session.PART_ROWS", 50)
    ends = spark.range(2).select(F.lit("s").alias("station_id"), F.timestamp_seconds(F.col("id") * 300 * 4999).alias("time"),
                                 F.col("id").cast("double").alias("level"))
    for table in (dense_grid(ends, measures=["level"], flags=[], chunk=20),
                  interpolate_time(ends, measures=["level"], flags=[], chunk=20)):
        sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 5000 and max(sizes) <= 250
