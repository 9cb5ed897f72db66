"""Published tables are replaced whole, or not at all."""

import pytest
from pyspark.sql import functions as F

from levelwatch.plans.stages import output_dir
from levelwatch.plans.stations import combined_readings_round_trip, ingest_station_csvs
from levelwatch.sources.tables import CSV_FORMAT, publish


def files(path):
    return sorted(p.name for p in path.rglob("part-*"))


def test_a_second_run_leaves_one_copy(spark, tmp_path):
    for n in (5, 3, 0, 4):
        assert publish(spark.range(n), str(tmp_path / "t")).count() == n
        assert spark.read.parquet(str(tmp_path / "t" / "edition=current")).count() == n
    assert publish(spark.range(2).repartition(1), str(tmp_path / "t")).count() == 2 and len(files(tmp_path / "t")) == 1


def test_a_failed_run_leaves_the_old_table(spark, tmp_path):
    publish(spark.range(5), str(tmp_path / "t"))
    before = files(tmp_path / "t")
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up for the test")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        publish(broken, str(tmp_path / "t"))
    assert files(tmp_path / "t") == before
    assert spark.read.parquet(str(tmp_path / "t" / "edition=current")).count() == 5


def test_a_table_may_be_made_from_its_old_edition(spark, tmp_path):
    old = publish(spark.range(5), str(tmp_path / "t"), "csv", **CSV_FORMAT)
    assert publish(old.union(spark.range(2)), str(tmp_path / "t"), "csv", **CSV_FORMAT).count() == 7


def test_named_outputs_of_the_ingest(spark, data_dir):
    folder = f"{data_dir}/odd"
    n = ingest_station_csvs(spark, folder).count()
    again, read_back = ingest_station_csvs(spark, f"{folder}/"), combined_readings_round_trip(spark, folder)
    assert again.count() == n > 0
    assert read_back.exceptAll(again).count() == 0 == again.exceptAll(read_back).count()
    assert output_dir(spark, folder, "a") != output_dir(spark, f"{data_dir}/sf0.001", "a")
