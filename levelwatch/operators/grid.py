"""Regular time series: resampling, the dense grid, time interpolation and grid features.

Readings of each station are averaged into fixed buckets, the buckets are completed
into a gap-free grid from the station's first to its last bucket, missing
measurements are interpolated linearly in time, and lag, difference, rolling,
calendar and future-value columns are computed over the grid.

Scale design. A station may hold a large share of all rows, so no step runs one
window over a whole station. The grid is cut into chunks of ``chunk`` buckets
(one week by default) and partitioned by ``(station, chunk)``:

* the grid keys are generated from each station's bucket range and joined to the
  observed buckets on ``(station, chunk, bucket)``; both sides are hash-partitioned
  by ``(station, chunk)``, so the join, the interpolation windows and the per-chunk
  summary all reuse one partitioning;
* interpolation anchors beyond a chunk come from a one-row-per-chunk summary;
* lags, rolling windows and the future value need at most ``halo`` rows from the
  neighbouring chunks, which are copied in (a halo) before one windowed pass.

Work per task is thus bounded by the chunk size, whatever the skew between stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levelwatch.functions.timebins import bucket_number, bucket_time, day_of_week_utc, hour_utc
from levelwatch.session import materialize, parts_by
from levelwatch.schema import (
    ALL_FLAGS, CALENDAR_COLUMNS, DIFF_COLUMNS, HORIZON_STEPS, LAG_COLUMNS, LAGS, MEASUREMENTS,
    ROLLING_COLUMNS, STEP_MINUTES,
)

CHUNK_BUCKETS = 2016  # one week of 5-minute buckets


def resample_buckets(
    readings: DataFrame,
    key: str = "station_id",
    measures: Sequence[str] = MEASUREMENTS,
    flags: Sequence[str] = ALL_FLAGS,
    step_minutes: int = STEP_MINUTES,
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """One row per key and bucket holding readings: mean of each measure, max of each flag.

    Buckets are ``[start, start + step)``; ``time`` is the bucket start. NULL values are
    skipped by the means; ``readings`` counts rows, repeats included. Columns in
    ``keep_first`` take the value of the bucket's earliest reading. The aggregation is
    combined map-side, so hot keys are reduced before the shuffle.
    """
    b = bucket_number(F.col("time"), step_minutes)
    aggs = [F.avg(m).alias(m) for m in measures]
    aggs += [F.max(f).cast("int").alias(f) for f in flags]
    aggs += [F.min_by(c, "time").alias(c) for c in keep_first]
    aggs.append(F.count(F.lit(1)).alias("readings"))
    out = readings.groupBy(key, b.alias("_b")).agg(*aggs)
    return out.select(
        key, bucket_time(F.col("_b"), step_minutes).alias("time"), *measures, *flags, *keep_first, "readings"
    )


def _observed_frame(
    buckets: DataFrame,
    key: str,
    measures: Sequence[str],
    flags: Sequence[str],
    step_minutes: int,
    chunk: int,
    keep_first: Sequence[str],
    checkpoint: bool,
) -> DataFrame:
    """Observed buckets with bucket number ``_b`` and chunk ``_chunk``.

    The grid reads this frame three times (station ranges, grid values, interpolation
    anchors). With ``checkpoint`` it is written once to reliable storage, so the
    upstream parse and aggregation run once and a lost executor costs a re-read.
    """
    obs = (
        buckets.withColumn("_b", bucket_number(F.col("time"), step_minutes))
        .withColumn("_chunk", F.floor(F.col("_b") / F.lit(chunk)))
        .select(key, "_chunk", "_b", *measures, *flags, *keep_first)
    )
    return materialize(obs) if checkpoint else obs


def _grid_rows(obs: DataFrame, key: str) -> int:
    """The number of rows of the dense grid over ``obs``."""
    ranges = obs.groupBy(key).agg((F.max("_b") - F.min("_b") + 1).alias("n"))
    return ranges.agg(F.sum("n")).first()[0] or 0


def _grid_frame(
    obs: DataFrame,
    key: str,
    measures: Sequence[str],
    flags: Sequence[str],
    step_minutes: int,
    chunk: int,
    keep_first: Sequence[str] = (),
    rows: int = 0,
) -> DataFrame:
    """Dense grid with internal ``_chunk`` and ``_b`` columns, partitioned by (key, _chunk).

    Grid keys are generated per chunk from each station's bucket range, unioned with the
    observed buckets and combined per bucket. One shuffle by (key, _chunk) serves the
    combine, the interpolation windows and the anchor join that follow. ``rows``, the size
    of the grid where it is known, sets the number of parts.
    """
    station_aggs = [F.min("_b").alias("_lo"), F.max("_b").alias("_hi")]
    station_aggs += [F.min_by(c, "_b").alias(c) for c in keep_first]
    ranges = obs.groupBy(key).agg(*station_aggs)
    chunk_lit = F.lit(chunk)
    keys = (
        ranges.select(
            key, "_lo", "_hi", *keep_first,
            F.explode(F.sequence(F.floor(F.col("_lo") / chunk_lit), F.floor(F.col("_hi") / chunk_lit)))
            .alias("_chunk"),
        )
        # One row per (station, chunk): spread them before generating their buckets, so a
        # long-lived station's grid keys are generated by many tasks.
        .repartition(key, "_chunk")
        .select(
            key, "_chunk", *keep_first,
            F.explode(F.sequence(
                F.greatest(F.col("_lo"), F.col("_chunk") * chunk_lit),
                F.least(F.col("_hi"), F.col("_chunk") * chunk_lit + chunk_lit - 1),
            )).alias("_b"),
            F.lit(False).alias("_seen"),
        )
    )
    observed = obs.select(key, "_chunk", "_b", *measures, *flags, F.lit(True).alias("_seen"))
    both = parts_by(observed.unionByName(keys, allowMissingColumns=True), rows, key, "_chunk")
    grid = both.groupBy(key, "_chunk", "_b").agg(
        F.max("_seen").alias("is_observed"),
        *[F.max(m).alias(m) for m in measures],
        *[F.max(f).alias(f) for f in flags],
        *[F.max(c).alias(c) for c in keep_first],
    )
    return grid.select(
        key,
        "_chunk",
        "_b",
        *keep_first,
        bucket_time(F.col("_b"), step_minutes).alias("time"),
        "is_observed",
        *measures,
        *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in flags],
    )


def _anchor(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col("_b").alias("b"), F.col(c).alias("v")))


def _interpolate_frame(grid: DataFrame, obs: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Linear time interpolation of ``columns`` on a ``_grid_frame``; edges copy the nearest value.

    Anchors inside a chunk come from running windows over (key, _chunk); anchors in other
    chunks come from a per-chunk summary of the observed buckets, carried across chunks
    by a window over the (small) summary.
    """
    if not columns:
        return grid
    up = Window.partitionBy(key, "_chunk").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(key, "_chunk").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, 0)
    # All ascending windows first, then all descending ones: windows with one ordering
    # share a single sort.
    local = grid.withColumns({f"_p_{c}": F.last(_anchor(c), ignorenulls=True).over(up) for c in columns})
    local = local.withColumns({f"_n_{c}": F.last(_anchor(c), ignorenulls=True).over(down) for c in columns})

    observed = obs.groupBy(key, "_chunk").agg(
        *[F.min(_anchor(c)).alias(f"_first_{c}") for c in columns],
        *[F.max(_anchor(c)).alias(f"_last_{c}") for c in columns],
    )
    # Every chunk of the station's range gets a summary row, including chunks that lie
    # wholly inside a gap and so hold no observed bucket.
    all_chunks = obs.groupBy(key).agg(F.min("_chunk").alias("_c0"), F.max("_chunk").alias("_c1")).select(
        key, F.explode(F.sequence("_c0", "_c1")).alias("_chunk"))
    summary = all_chunks.join(observed, [key, "_chunk"], "left")
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key,
        "_chunk",
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_pc_{c}") for c in columns],
        *[F.last(f"_first_{c}", ignorenulls=True).over(after).alias(f"_nc_{c}") for c in columns],
    )
    out = local.join(carried, [key, "_chunk"], "left")
    for c in columns:
        p = F.coalesce(F.col(f"_p_{c}"), F.col(f"_pc_{c}"))
        n = F.coalesce(F.col(f"_n_{c}"), F.col(f"_nc_{c}"))
        between = p.v + F.try_divide((n.v - p.v) * (F.col("_b") - p.b).cast("double"), (n.b - p.b).cast("double"))
        out = out.withColumn(c, F.coalesce(F.col(c), between, p.v, n.v))
    drop = [f"_{k}_{c}" for c in columns for k in ("p", "n", "pc", "nc")]
    return out.drop(*drop)


def _feature_frame(
    frame: DataFrame,
    key: str,
    signal: str,
    chunk: int,
    horizon: int | None = HORIZON_STEPS,
    rows: int = 0,
) -> DataFrame:
    """Lags, differences, rolling statistics, calendar fields and the future value of ``signal``.

    Rows of the neighbouring chunks that a window can reach are copied into each chunk's
    partition (the halo), so one windowed pass over ``(key, chunk)`` gives exact results.
    """
    back = max(max(LAGS), 5)
    ahead = horizon or 0
    if chunk < max(back, ahead):
        raise ValueError(f"chunk of {chunk} buckets is shorter than the window reach {max(back, ahead)}")
    chunk_lit = F.lit(chunk)
    pos = F.col("_b") - F.col("_chunk") * chunk_lit
    # Each row goes to its own chunk; rows near a chunk edge are also copied, as halo,
    # into the neighbouring chunk whose windows reach them. One pass, no union.
    tags = [F.struct(F.col("_chunk").alias("p"), F.lit(False).alias("h"))]
    tags.append(F.when(pos >= chunk_lit - back, F.struct((F.col("_chunk") + 1).alias("p"), F.lit(True).alias("h"))))
    if ahead:
        tags.append(F.when(pos < F.lit(ahead), F.struct((F.col("_chunk") - 1).alias("p"), F.lit(True).alias("h"))))
    u = (
        frame.withColumn("_tag", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())))
        .withColumn("_part", F.col("_tag.p"))
        .withColumn("_halo", F.col("_tag.h"))
        .drop("_tag")
    )
    u = parts_by(u, rows, key, "_part")

    w = Window.partitionBy(key, "_part").orderBy("_b")
    s = F.col(signal)
    cols = {}
    for k, lag_name, diff_name in zip(LAGS, LAG_COLUMNS, DIFF_COLUMNS):
        cols[lag_name] = F.lag(s, k).over(w)
    for k, lag_name, diff_name in zip(LAGS, LAG_COLUMNS, DIFF_COLUMNS):
        cols[diff_name] = s - F.col(lag_name)
    cols["level_roll_mean_3"] = F.avg(s).over(w.rowsBetween(-2, 0))
    cols["level_roll_mean_6"] = F.avg(s).over(w.rowsBetween(-5, 0))
    cols["level_roll_max_6"] = F.max(s).over(w.rowsBetween(-5, 0))
    cols["level_roll_std_3"] = F.stddev_samp(s).over(w.rowsBetween(-2, 0))
    if ahead:
        cols["future_level"] = F.lead(s, ahead).over(w)
    out = u
    for name in LAG_COLUMNS:
        out = out.withColumn(name, cols[name])
    out = out.withColumns({n: cols[n] for n in DIFF_COLUMNS})
    out = out.withColumns({n: cols[n] for n in ROLLING_COLUMNS})
    if ahead:
        out = out.withColumn("future_level", cols["future_level"])
    out = out.withColumn("hour", hour_utc(F.col("time"))).withColumn("day_of_week", day_of_week_utc(F.col("time")))
    return out.where(~F.col("_halo")).drop("_part", "_halo")


def dense_grid(
    buckets: DataFrame,
    key: str = "station_id",
    measures: Sequence[str] = MEASUREMENTS,
    flags: Sequence[str] = ALL_FLAGS,
    step_minutes: int = STEP_MINUTES,
    chunk: int = CHUNK_BUCKETS,
    checkpoint: bool = True,
) -> DataFrame:
    """Every bucket from each key's first to last observed bucket; empty buckets have NULL
    measures and zero flags; ``is_observed`` marks buckets that hold readings."""
    obs = _observed_frame(buckets, key, measures, flags, step_minutes, chunk, (), checkpoint)
    rows = _grid_rows(obs, key) if checkpoint else 0
    g = _grid_frame(obs, key, measures, flags, step_minutes, chunk, rows=rows)
    return g.select(key, "time", "is_observed", *measures, *flags)


def interpolate_time(
    buckets: DataFrame,
    key: str = "station_id",
    measures: Sequence[str] = MEASUREMENTS,
    flags: Sequence[str] = ALL_FLAGS,
    step_minutes: int = STEP_MINUTES,
    chunk: int = CHUNK_BUCKETS,
    checkpoint: bool = True,
) -> DataFrame:
    """The dense grid with each measure filled by linear interpolation in time.

    A NULL between two known values lies on the line between them, whatever the gap;
    NULLs before the first or after the last known value copy it; a column with no
    known value in the key stays NULL.
    """
    obs = _observed_frame(buckets, key, measures, flags, step_minutes, chunk, (), checkpoint)
    rows = _grid_rows(obs, key) if checkpoint else 0
    g = _interpolate_frame(_grid_frame(obs, key, measures, flags, step_minutes, chunk, rows=rows), obs, key, measures)
    return g.select(key, "time", "is_observed", *measures, *flags)


def feature_grid(
    buckets: DataFrame,
    key: str = "station_id",
    measures: Sequence[str] = MEASUREMENTS,
    flags: Sequence[str] = ALL_FLAGS,
    signal: str = "level",
    step_minutes: int = STEP_MINUTES,
    horizon: int | None = HORIZON_STEPS,
    chunk: int = CHUNK_BUCKETS,
    keep_first: Sequence[str] = (),
    keep_internal: bool = False,
    checkpoint: bool = True,
) -> DataFrame:
    """The interpolated grid with ``level_signal`` (the interpolated ``signal``), its lags,
    differences, rolling statistics, hour, day of week and, with a horizon, ``future_level``.

    Columns: key, time, is_observed, measures, flags, keep_first, level_signal, the lag,
    difference and rolling columns, hour, day_of_week[, future_level].
    """
    obs = _observed_frame(buckets, key, measures, flags, step_minutes, chunk, keep_first, checkpoint)
    rows = _grid_rows(obs, key) if checkpoint else 0
    g = _grid_frame(obs, key, measures, flags, step_minutes, chunk, keep_first, rows)
    g = _interpolate_frame(g, obs, key, measures)
    g = g.withColumn("level_signal", F.col(signal))
    f = _feature_frame(g, key, "level_signal", chunk, horizon, rows)
    cols = [key, "time", "is_observed", *measures, *flags, *keep_first, "level_signal",
            *LAG_COLUMNS, *DIFF_COLUMNS, *ROLLING_COLUMNS, *CALENDAR_COLUMNS]
    if horizon:
        cols.append("future_level")
    if keep_internal:
        cols += ["_b"]
    return f.select(*dict.fromkeys(cols))
