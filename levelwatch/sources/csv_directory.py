"""Station CSV files in a directory: the export as written by the station loggers.

Every ``*.csv`` file directly in the directory (not recursive, case-sensitive) is a
station CSV. The driver only lists the files; header lines and data are read and parsed by
Spark tasks, with the same operators as the table form of the export
(``levelwatch.sources.station_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.session import materialize
from levelwatch.sources.station_csv import StationCsvError, ingest_station_tables


def decode_uri(uri: F.Column) -> F.Column:
    """File URI to a plain path: percent-decoding that keeps a literal '+'."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def ingest_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Typed readings of the given station CSV files (validated, as the batch ingest)."""
    text = spark.read.text(paths).select(
        F.element_at(F.split(decode_uri(F.col("_metadata.file_path")), "/"), -1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line_text"))
    # One task reads the block at the start of a file, line by line, so the smallest number is that of the first line.
    first = text.where("block = 0").groupBy("file_name").agg(F.min_by("line_text", "line_no").alias("header_line"))
    named = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in paths], "file_name string")
    files = materialize(named.join(first, "file_name", "left").select("file_name", F.coalesce("header_line", F.lit("")).alias("header_line")))
    # Header lines stay among the data: their time does not parse, so the ingest drops them.
    return ingest_station_tables(files, text.select("file_name", "line_no", "line_text"))


def list_station_csvs(spark: SparkSession, directory: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``directory`` (file listing only)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(directory)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().toString())
                  for s in fs.listStatus(root) if s.isFile() and s.getPath().getName().endswith(".csv"))


def ingest_directory(spark: SparkSession, directory: str) -> DataFrame:
    """The combined readings of every station CSV in ``directory``; error if there is none."""
    paths = list_station_csvs(spark, directory)
    if not paths:
        raise StationCsvError(f"no station CSV (*.csv) found in {directory}")
    return ingest_files(spark, paths)
