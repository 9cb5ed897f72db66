"""Labels and the chronological split.

The future level is read ``horizon`` grid rows ahead (see ``grid.feature_grid``).
Rows whose signal or future level is missing cannot be labelled and are dropped;
rows with missing lags stay. The distinct bucket times of the remaining rows, all
stations pooled, are cut chronologically at 70 % and 85 %: the first ``floor(0.70 n)``
times are train, up to ``floor(0.85 n)`` valid, the rest test (products in double
precision). The hazard threshold is the exact 0.90 quantile of train ``level_signal``
and the target is ``future_level >= threshold``.

Features are computed over the whole grid before the split, so valid and test rows
see earlier history, and the last rows of a split are labelled from the next split's
period; ``split_boundary_leakage`` counts them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelwatch.operators.quantiles import exact_quantile, order_statistics
from levelwatch.schema import (
    ALL_FLAGS, CALENDAR_COLUMNS, DIFF_COLUMNS, HAZARD_PERCENTILE, LAG_COLUMNS, MEASUREMENTS,
    ROLLING_COLUMNS, SPLIT_CUTS,
)
from levelwatch.session import materialize

LABELLED_COLUMNS = (
    ["station_id", "time", *MEASUREMENTS, *ALL_FLAGS, "level_signal", *LAG_COLUMNS, *DIFF_COLUMNS,
     *ROLLING_COLUMNS, *CALENDAR_COLUMNS, "future_level", "target", "split"]
)


@dataclass
class SplitCuts:
    """Cut points of the chronological split, as bucket numbers (None when a split is empty)."""

    distinct_times: int
    train_rows: int  # number of train times
    valid_end: int   # number of train plus valid times
    last_train: int | None
    last_valid: int | None

    def label(self, b: Column) -> Column:
        """'train', 'valid' or 'test' for bucket number ``b``."""
        out = F.lit("test")
        if self.last_valid is not None:
            out = F.when(b <= F.lit(self.last_valid), F.lit("valid")).otherwise(out)
        if self.last_train is not None:
            out = F.when(b <= F.lit(self.last_train), F.lit("train")).otherwise(out)
        return out


def labelable(grid: DataFrame) -> DataFrame:
    """Grid rows that can be labelled: signal and future level both present."""
    return grid.where(F.col("level_signal").isNotNull() & F.col("future_level").isNotNull())


def split_cuts(rows: DataFrame, order_col: str = "_b", cuts: tuple[float, float] = SPLIT_CUTS) -> SplitCuts:
    """Chronological cut points over the distinct values of ``order_col`` in ``rows``.

    Only the count of distinct times and two order statistics reach the driver.
    """
    times = rows.select(F.col(order_col).alias("t")).distinct()
    n = times.count()
    a = int(math.floor(n * cuts[0]))
    b = int(math.floor(n * cuts[1]))
    found = iter(order_statistics(times, "t", [k - 1 for k in ((a,) if a > 0 else ()) + ((b,) if b > a else ())]))
    last_train = int(next(found)) if a > 0 else None
    last_valid = int(next(found)) if b > a else None
    if last_valid is None and last_train is not None:
        last_valid = last_train
    return SplitCuts(n, a, b, last_train, last_valid)


def hazard_threshold(rows: DataFrame, percentile: float = HAZARD_PERCENTILE) -> tuple[int, float | None]:
    """(train rows, exact quantile) of ``level_signal`` over ``rows`` (the train split)."""
    return exact_quantile(rows, "level_signal", percentile)


@dataclass
class LabelledDataset:
    """The labelled feature table with its split cut points and hazard threshold."""

    rows: DataFrame          # LABELLED_COLUMNS plus internal _b
    cuts: SplitCuts
    threshold: float | None
    train_rows: int

    def table(self) -> DataFrame:
        return self.rows.select(*LABELLED_COLUMNS)


def label_rows(grid: DataFrame, cuts: SplitCuts, threshold: float | None) -> DataFrame:
    """Labelable grid rows with their split and hazard target."""
    with_split = labelable(grid).withColumn("split", cuts.label(F.col("_b")))
    target = (F.col("future_level") >= F.lit(threshold)).cast("int") if threshold is not None else F.lit(None).cast("int")
    return with_split.withColumn("target", target)


def split_and_threshold(grid: DataFrame, percentile: float = HAZARD_PERCENTILE,
                        checkpoint: bool = True) -> tuple[SplitCuts, float | None, int]:
    """Cut points, hazard threshold and train row count of a feature grid.

    The labelable rows are read by several small jobs; with ``checkpoint`` they are
    written once first (unneeded when the grid is itself a stored table).
    """
    rows = labelable(grid)
    rows = materialize(rows) if checkpoint else rows
    cuts = split_cuts(rows)
    train = rows.where(cuts.label(F.col("_b")) == "train")
    train_rows, threshold = hazard_threshold(train, percentile)
    return cuts, threshold, train_rows


def build_labelled_dataset(grid: DataFrame, percentile: float = HAZARD_PERCENTILE,
                           checkpoint: bool = True) -> LabelledDataset:
    """Label a feature grid (``feature_grid(..., keep_internal=True)``) and split it."""
    cuts, threshold, train_rows = split_and_threshold(grid, percentile, checkpoint)
    return LabelledDataset(label_rows(grid, cuts, threshold), cuts, threshold, train_rows)
