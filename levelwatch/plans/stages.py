"""Stage tables shared by the jobs of one input folder.

The combined readings, the feature grid and the labelled dataset are each written once
under the work folder and read by every later job, as the training, scoring and report
jobs hand tables to each other. A stage is keyed by a fingerprint of its input tables
(path, size and modification time of every file), so changed inputs get a new stage.
Outputs of the jobs are published under names of their own and replaced by each run.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from levelwatch.session import file_system, work_dir

# Raised whenever a stage's rows change, so that tables of older versions are not read.
STAGE_FORMAT = 2


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


def fingerprint(spark: SparkSession, folder: str, tables: list[str]) -> str:
    """A digest of the listed tables' files: path, length and modification time."""
    parts = []
    for t in sorted(tables):
        p, fs = file_system(spark, f"{folder.rstrip('/')}/{t}.parquet")
        if fs.exists(p):
            it = fs.listFiles(p, True)
            while it.hasNext():
                st = it.next()
                parts.append((str(st.getPath().toString()), st.getLen(), st.getModificationTime()))
    return hashlib.sha1(json.dumps(parts).encode()).hexdigest()[:20]


def stage_dir(spark: SparkSession, folder: str, tables: list[str]) -> str:
    return f"{work_dir(spark)}/stages/{STAGE_FORMAT}-{fingerprint(spark, folder, tables)}"


def output_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Where the jobs over ``folder`` publish their output ``name``: always the same place."""
    place = folder.rstrip("/")
    return f"{work_dir(spark)}/outputs/{place.rsplit('/', 1)[-1]}-{hashlib.sha1(place.encode()).hexdigest()[:8]}/{name}"


def stage_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The Parquet table at ``path``, built and written (overwriting) if it is not complete."""
    if not exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_record(spark: SparkSession, path: str, build: Callable[[], dict]) -> dict:
    """A small JSON record at ``path``, computed and written if absent."""
    if not exists(spark, f"{path}/_SUCCESS"):
        record = build()
        spark.createDataFrame([(json.dumps(record),)], "r string").coalesce(1).write.mode("overwrite").text(path)
        return record
    return json.loads(spark.read.text(path).first()[0])
