"""Positions of rows in a total order, without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levelwatch.session import materialize


def numbered(rows: DataFrame, order: list[Column], group: str | None = None, name: str = "position") -> DataFrame:
    """The rows with ``name``: their 0-based position in ``order``, within ``group`` if given.

    The rows are range-partitioned by group and order, so a large group spans many
    partitions; a row's position is that within its partition plus the counts of the
    partitions before. Rows that tie in ``order`` get successive positions in any order.
    Nulls in ``group`` form one group.
    """
    key = F.lit(0) if group is None else F.col(group)
    placed = rows.withColumn("_group", key).repartitionByRange(F.col("_group"), *order)
    placed = materialize(placed.withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_group", "_part").agg(F.count("*").alias("_rows"))
              .select(F.col("_group").alias("_start_group"), F.col("_part").alias("_start_part"),
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_part", "_group").orderBy(*order)) - 1
    return (placed.withColumn("_within", within)
            .join(starts, F.col("_group").eqNullSafe(F.col("_start_group")) & (F.col("_part") == F.col("_start_part")))
            .withColumn(name, F.col("_start") + F.col("_within"))
            .select(*rows.columns, name))
