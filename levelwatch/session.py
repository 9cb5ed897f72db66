"""Session settings, the shared work folder and size-checked broadcast joins."""

from __future__ import annotations

import math
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast; larger ones use a shuffle join,
# where adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 1_000_000

# Sorts and windows over wide rows hold about 1 KB a row, so such a part needs some 250 MB.
PART_ROWS = 250_000

_local_work_dirs: dict[str, str] = {}


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are planned for: adaptive execution with skew-join splitting."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the recommended settings (for command-line runs and tests)."""
    builder = SparkSession.builder.master(master).appName("levelwatch")
    conf = recommended_conf()
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the setting is absent, a local session gets a fresh temporary folder, made once
    per application and registered as the checkpoint folder. On a cluster that folder
    would not be shared, so the setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    app = spark.sparkContext.applicationId
    if app not in _local_work_dirs:
        path = tempfile.mkdtemp(prefix="levelwatch-")
        spark.sparkContext.setCheckpointDir(path + "/checkpoints")
        _local_work_dirs[app] = path
    return _local_work_dirs[app]


def file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the work folder."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable checkpoint storage and cut its lineage.

    Used where one intermediate feeds several actions; a lost executor then costs a
    re-read, not a recomputation of the whole plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a dimension table, broadcasting it only when its size is proven small."""
    side = F.broadcast(dim) if is_small(dim, max_rows) else dim
    return fact.join(side, on, how)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it arrives in fewer partitions than slots.

    A small table stored as one Parquet row group is read by one task; parsing it would
    then run serially. Large inputs already arrive in many splits and pass unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def parts_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, hash-partitioned by ``keys`` into parts of ``PART_ROWS`` rows at most, on average.

    Adaptive execution merges parts by their compressed size, so the rows of a task, and the
    memory it sorts them in, would grow with the table. Parts of a given number stay as they are.
    """
    spark = df.sparkSession
    if rows <= PART_ROWS * spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # No fewer than the session's own number: joins would deal the rows again.
    return df.repartition(max(math.ceil(rows / PART_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
