"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents stand in line, ordered by size;
each takes up as much of the line as the copies expected of it, the line begins at one
random offset, and a document is taken once for every whole number that its stretch
crosses. As neighbours in the line have like sizes, the words taken come close to the
target: they differ by no more than the source's longest document.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.ranks import numbered
from levelwatch.llm.texts import SPACE_CLASS, text_of
from levelwatch.session import materialize
from levelwatch.sources.tables import read_table

# Sources in code-point order take these weights in turn.
WEIGHTS = (5, 2, 1)
BUDGET = Fraction(3, 2)  # words of the mix per word of the corpus
MOST_COPIES = 2
SEED = 17


def word_count(name: str = "text") -> F.Column:
    """Number of words between ASCII white space; null has none."""
    return F.regexp_count(text_of(name), F.lit(f"[^{SPACE_CLASS}]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: Fraction = BUDGET,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Words wanted of each source, from rows of source and source_size.

    The budget is shared by weight; no source gives more than ``most_copies`` times its
    size, and what it cannot give is shared among the others, again by weight.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    ranked = numbered(sizes, [F.col("source").asc_nulls_last()], name="turn")
    sources = materialize(ranked.withColumn("weight", turn).withColumn("most", F.col("source_size") * most_copies))
    total, free_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    left, level, before = budget * (total or 0), Fraction(0), -1
    full_weight, full_size = 0, 0
    while full_weight != before and (free_weight or 0) > full_weight:
        before = full_weight
        level = (left - full_size) / (free_weight - full_weight)
        full = sources.where(F.col("weight") * F.lit(float(level)) >= F.col("most"))
        full_weight, full_size = full.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.sum("most"), F.lit(0))).first()
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(level)))
    return sources.select("source", "source_size", target.alias("target"))


def plan_mixture(documents: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size, source_size, target, copies.

    ``shares`` are the weights, budget and most_copies of ``source_targets``. Documents
    without source form one source, the last. Every row has its own place in the line, also
    repeated rows and those without id. A source without words has target 0. Empty documents
    are taken as often as others.
    """
    rows = materialize(documents.select("doc_id", "source", word_count().alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    line = numbered(rows, [F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")], group="source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = (F.floor(offset + expected * (F.col("position") + 1)) - F.floor(offset + expected * F.col("position")))
    targets = targets.withColumnRenamed("source", "_source")
    return (line.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.least(crossed, F.ceil(expected)).cast("long").alias("copies")))


def mix(documents: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """The documents of the mix, all columns kept, each row repeated as often as it is taken.

    Rows that agree in id, source and size share what they are taken together as evenly as whole copies allow.
    """
    alike = lambda size: F.xxhash64("doc_id", "source", size).alias("alike")
    plan = materialize(plan_mixture(documents, seed, **shares).groupBy(alike(F.col("size")))
                       .agg(F.sum("copies").alias("total"), F.count("*").alias("n_rows")).where("total > 0"))
    rows = documents.select(F.struct("*").alias("row"), alike(word_count()))
    taken = rows.join(plan.where("n_rows = 1"), "alike").select("row", F.col("total").alias("copies"))
    several = plan.where("n_rows > 1")
    if not several.isEmpty():
        placed = numbered(rows.join(several, "alike"), [F.xxhash64("row.text")], group="alike")
        until = lambda place: F.floor(place * F.col("total") / F.col("n_rows"))
        taken = taken.union(placed.select("row", (until(F.col("position") + 1) - until(F.col("position"))).alias("copies")).where("copies > 0"))
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of the sources at their target weights."""
    return plan_mixture(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
