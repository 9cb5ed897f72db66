"""Read named Parquet tables from a folder, write stage tables, and publish finished ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.session import file_system

CSV_FORMAT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CURRENT = "edition=current"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a stage table as Parquet; overwriting makes reruns after a stop give the same table."""
    df.write.mode(mode).parquet(path)


def _file_names(spark: SparkSession, folder: str) -> set[str]:
    place, fs = file_system(spark, folder)
    return {f.getPath().getName() for f in fs.listStatus(place)} if fs.exists(place) else set()


def publish(df: DataFrame, path: str, form: str = "parquet", **options: str) -> DataFrame:
    """Replace the table published at ``path`` by ``df``, and return it as published.

    The new files are written beside the old ones and take their place when all are
    finished: readers never see half a table, and a run that stops before leaves the old one. The
    table lies in the folder ``edition=current`` of ``path``. Frames that read an edition
    cannot be evaluated once it is replaced.
    """
    if "edition" in df.columns:
        raise ValueError("a published table cannot have a column named edition")
    before = _file_names(df.sparkSession, f"{path}/{_CURRENT}")
    # Only partitions with new rows are replaced, and only when the job commits.
    (df.withColumn("edition", F.lit("current")).write.mode("overwrite").options(partitionOverwriteMode="dynamic", **options)
     .partitionBy("edition").format(form).save(path))
    if _file_names(df.sparkSession, f"{path}/{_CURRENT}") == before:  # no rows, so nothing was replaced
        df.limit(0).write.mode("overwrite").options(**options).format(form).save(f"{path}/{_CURRENT}")
    return df.sparkSession.read.schema(df.schema).options(**options).format(form).load(f"{path}/{_CURRENT}")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV with a header row."""
    df.write.mode(mode).options(**CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV table written by ``write_csv`` with the given schema; text stays text."""
    return spark.read.schema(schema).options(**CSV_FORMAT).csv(path)
