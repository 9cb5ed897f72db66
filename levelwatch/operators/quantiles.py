"""Exact and approximate quantiles that stay distributed at any size.

Exact quantiles use linear interpolation between order statistics: with sorted values
x_0 <= ... <= x_(m-1) and h = p (m - 1), the quantile is
x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h)).

Equal values are counted first, then range-partitioned by group and value. The counts of
the partitions before one, and running counts within it, give the ranks that each value
holds. The number of Spark jobs is the same for any number of rows, groups and quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levelwatch.session import materialize


def running_sums(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with, for each of ``columns``, its sum over smaller x (``<column>_before``) and over all rows (``<column>_all``), within g.

    ``rows`` has g and x, no pair of them twice. No task holds more than its range of a group.
    """
    placed = materialize(rows.repartitionByRange("g", "x").withColumn("part", F.spark_partition_id()))
    group, before = Window.partitionBy("g"), (Window.unboundedPreceding, -1)
    start = lambda c: F.coalesce(F.sum(c).over(group.orderBy("part").rowsBetween(*before)), F.lit(0))
    parts = placed.groupBy("g", "part").agg(*(F.sum(c).alias(c) for c in columns)).select(
        F.col("g").alias("_g"), F.col("part").alias("_part"), *(F.sum(c).over(group).alias(f"{c}_all") for c in columns),
        *(start(c).alias(f"_{c}_start") for c in columns))
    within = Window.partitionBy("part", "g").orderBy("x").rowsBetween(*before)
    return (placed.withColumns({f"_{c}_within": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in columns})
            .join(parts, F.col("g").eqNullSafe(F.col("_g")) & (F.col("part") == F.col("_part")))
            .select(*rows.columns, *((F.col(f"_{c}_start") + F.col(f"_{c}_within")).alias(f"{c}_before") for c in columns),
                    *(f"{c}_all" for c in columns)))


def _values_at(data: DataFrame, ranks: Column) -> DataFrame:
    """Rows of g, m (values in the group), x, first and last rank of x, for x at the wanted ``ranks``.

    ``data`` has columns g and x without nulls in x; ``ranks`` is an array of 0-based
    ranks, which may depend on ``m``.
    """
    ranked = running_sums(data.groupBy("g", "x").agg(F.count(F.lit(1)).alias("n")), ["n"]).select(
        "g", F.col("n_all").alias("m"), "x", F.col("n_before").alias("first"), (F.col("n_before") + F.col("n") - 1).alias("last"))
    return ranked.where(F.exists(ranks, lambda r: r.between(F.col("first"), F.col("last"))))


def percentile_table(df: DataFrame, value: str, probabilities: Sequence[float], group: str | None = None) -> DataFrame:
    """Exact linearly interpolated percentiles of the non-null ``value``, for any number of groups.

    One row per value of ``group`` that has values (without ``group``: one row, if there are any):
    g, count, and percentiles, an array in the order of ``probabilities``.
    """
    key = F.col(group) if group else F.lit(None).cast("string")
    data = df.select(key.alias("g"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    places = [F.lit(float(p)) * (F.col("m") - 1) for p in probabilities]
    found = _values_at(data, F.array(*(f(h).cast("long") for h in places for f in (F.floor, F.ceil))))
    held = lambda rank: F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col("x")))
    ends = found.groupBy("g").agg(F.max("m").alias("m"), *(f(h) for i, h in enumerate(places) for f in (
        lambda h, i=i: held(F.floor(h)).alias(f"low_{i}"), lambda h, i=i: held(F.ceil(h)).alias(f"high_{i}"))))

    def between(i: int, h: Column) -> Column:
        low, high = F.col(f"low_{i}"), F.col(f"high_{i}")
        return F.when(low == high, low).otherwise(low + (h - F.floor(h)) * (high - low))

    return ends.select("g", F.col("m").cast("long").alias("count"), F.array(*(between(i, h) for i, h in enumerate(places))).alias("percentiles"))


def exact_percentiles(df: DataFrame, value: str, probabilities: Sequence[float], group: str | None = None) -> dict:
    """``percentile_table`` for few groups, fetched: ``{group_value: (count, [q_1, ...])}``, with None without a group."""
    return {r.g: (r["count"], r.percentiles) for r in percentile_table(df, value, probabilities, group).collect()}


def exact_quantile(df: DataFrame, value: str, p: float) -> tuple[int, float | None]:
    """(count, exact quantile p) of the non-null ``value`` over all rows."""
    count, quantiles = exact_percentiles(df, value, [p]).get(None, (0, [None]))
    return count, quantiles[0]


def exact_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> dict[str, tuple[int, float | None]]:
    """(count, exact median) of the non-null values of each column; the median is None where there are none.

    An approximate quantile just below and one just above the middle enclose the median. So only
    the few values between them are put in order; those below are counted.
    """
    value = {c: F.col(c).cast("double") for c in columns}
    near = [0.5 - 3 / accuracy, 0.5 + 3 / accuracy]
    ends = df.agg(*(F.percentile_approx(value[c], near, accuracy).alias(f"q{i}") for i, c in enumerate(columns))).first()
    known = {c: q for c, q in zip(columns, ends) if q is not None}
    if not known:
        return {c: (0, None) for c in columns}
    counts = df.agg(*(f for c, (low, _) in known.items() for f in (F.count(value[c]), F.count_if(value[c] < low)))).first()
    total, below = dict(zip(known, counts[::2])), dict(zip(known, counts[1::2]))
    inside = df.select(F.explode(F.array_compact(F.array(*(
        F.when(value[c].between(low, high), F.struct(F.lit(c).alias("g"), F.lit(below[c]).alias("below"), F.lit(total[c]).alias("m"), value[c].alias("x")))
        for c, (low, high) in known.items())))).alias("v")).select("v.*")
    last = F.col("below") + F.sum("n").over(Window.partitionBy("g").orderBy("x")) - 1
    ranked = inside.groupBy("g", "below", "m", "x").agg(F.count(F.lit(1)).alias("n")).withColumn("last", last)
    wanted = [F.floor((F.col("m") - 1) / 2), F.ceil((F.col("m") - 1) / 2)]
    holds = [w.between(F.col("last") - F.col("n") + 1, F.col("last")) for w in wanted]
    found = ranked.groupBy("g").agg(*(F.max(F.when(h, F.col("x"))).alias(name) for h, name in zip(holds, ("low", "high")))).collect()
    medians = {r.g: r.low + (r.high - r.low) / 2 for r in found if r.low is not None and r.high is not None}
    for c in known.keys() - medians.keys():  # the approximate quantiles did not enclose it
        medians[c] = exact_quantile(df, c, 0.5)[1]
    return {c: (total.get(c, 0), medians.get(c)) for c in columns}


def order_statistics(df: DataFrame, value: str, ranks: Sequence[int]) -> list[float]:
    """The values at the given 0-based ranks among the non-null ``value`` of ``df``; the ranks must exist."""
    if not ranks:
        return []
    data = df.select(F.lit(None).cast("string").alias("g"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    found = _values_at(data, F.array(*(F.lit(int(r)).cast("long") for r in ranks))).collect()
    return [next(float(row.x) for row in found if row.first <= r <= row.last) for r in ranks]


def approx_percentiles(df: DataFrame, value: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles with rank error at most 1/accuracy of the count.

    One row per probability: p, value (an input value), count (exact). Spark's
    ``percentile_approx`` merges small per-partition sketches, so it scales with the data.
    """
    agg = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probabilities], accuracy).alias("q"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("v"))),
        "count",
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias("value"), "count")
