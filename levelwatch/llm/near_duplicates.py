"""Near-duplicate documents by MinHash signatures in an inverted index.

A document is the set of its runs of a few words. Documents with equal sets are one
class from the start. Of each other class, 64 coordinates of a MinHash signature are
posted in an index, coordinate and value being the key. Pairs of classes that agree in
enough coordinates are candidates, and the full sets decide.

Three steps keep groups of thousands of copies from turning into all their pairs:

* A count-min sketch bounds how much of a set any other document can share. Classes that
  cannot reach the similarity are not posted, and pairs that cannot are not formed.
* To agree in enough coordinates, two classes must share one of the rarest that each has,
  so only those are posted (prefix); the rest is counted on the signatures (skip).
* Classes are first compared with the least edited one they meet, which joins most of a
  group. Only pairs across the parts that remain are then formed, all of them.
* Where many classes meet under one key, each is described by how its set differs from that
  of the least edited one, the centre. Two sets that are not both similar to the centre can
  only be similar to each other if their differences have enough in common, so these are
  indexed in turn, the rarest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.components import connected_components
from levelwatch.llm.count_min import open_sketch, sketch_repeats
from levelwatch.llm.hashing import RunHashes, mixed, word_hashes
from levelwatch.llm.texts import free_name, text_of, utf8
from levelwatch.session import materialize
from levelwatch.sources.tables import read_table

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
COORDINATES = 64
# How often a pair that is just similar enough may agree in too few coordinates to be found.
MISSED = 2e-7
# Up to so many classes under one key are compared in pairs, more by their differences from a centre.
CROWD = 32

_DOCUMENT = "struct<size: bigint, high: bigint, low: bigint, shared: bigint, keys: array<bigint>, sketch: array<bigint>, shingles: binary>"
_ARROW = pa.struct([("size", pa.int64()), ("high", pa.int64()), ("low", pa.int64()), ("shared", pa.int64()), ("keys", pa.list_(pa.int64())),
                    ("sketch", pa.list_(pa.int64())), ("shingles", pa.binary())])
_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


class _Shingles:
    """The set of a text's shingles as sorted hashes."""

    def __init__(self, length: int):
        self.runs = RunHashes(length)

    def of(self, text: bytes) -> np.ndarray:
        words = word_hashes(text.lower().split())
        if 0 < len(words) < self.runs.length:  # the whole text is one shingle, unlike any run
            return mixed(RunHashes(len(words)).of(words) + np.uint64(len(words)))
        return np.unique(self.runs.of(words))


def _signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[i:i + 4096, None] * _FACTORS).min(0), out=lowest)
    return mixed(lowest + np.arange(COORDINATES, dtype=np.uint64))


def _least_common(total: Column, percent: int) -> Column:
    """What two sets of ``total`` elements together must share to be similar."""
    return total * percent / (100 + percent)


def _least_agreeing(percent: int) -> int:
    """In how many coordinates similar sets agree, but for a share of ``MISSED`` of them at most."""
    p, fewer = percent / 100, 0.0
    for k in range(COORDINATES):
        fewer += math.comb(COORDINATES, k) * p**k * (1 - p)**(COORDINATES - k)
        if fewer > MISSED:
            return max(1, k)
    return COORDINATES


def _agreeing(a: str, b: str) -> Column:
    """In how many coordinates two signatures agree, by one byte of each: never too few."""
    differing = F.lit(0)
    for k in range(COORDINATES // 8):
        x = F.element_at(a, k + 1).bitwiseXOR(F.element_at(b, k + 1))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return COORDINATES - differing


def _describe(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id and a hash of the text with the description of its set; only sets that may have a partner carry a signature."""
    texts = documents.select("doc_id", text_of().alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shingles = _Shingles(length)
    sketch = sketch_repeats(texts, shingles.of, size // 6)

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = open_sketch(sketch)
        for batch in batches:
            rows = []
            for text in utf8(batch):
                found = shingles.of(text)
                high, low = (int(mixed(found + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2))
                shared = int(known.may_repeat(found).sum())
                if len(found) and 100 * shared >= percent * len(found):
                    keys = _signature(found)
                    bytes_ = np.ascontiguousarray(keys.view(np.uint8)[::8])
                    rows.append((len(found), high, low, shared, keys.view(np.int64).tolist(), bytes_.view(np.int64).tolist(), found.tobytes()))
                else:
                    rows.append((len(found), high, low, shared, None, None, None))
            yield pa.array([dict(zip(_ARROW.names, r, strict=True)) for r in rows], _ARROW)

    return (texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.arrow_udf(describe, _DOCUMENT)("text").alias("set"))
            .select("doc_id", "text_key", "set.*"))


def _by_rarity(posted: DataFrame, *holder: str) -> DataFrame:
    """The keys of each holder that others hold too, the rarest first."""
    held = posted.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    return posted.join(held, "key").groupBy(*holder).agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("keys"))


def _postings(classes: DataFrame, least: int) -> DataFrame:
    """The index: each class under the rarest keys that it shares with others, for pairs that agree in ``least``."""
    posted = classes.select("class", F.explode("keys").alias("key"))
    ranked = _by_rarity(posted, "class").where(F.size("keys") >= least)
    prefix = F.slice("keys", F.lit(1), F.size("keys") - least + 1)
    # The keys that come before in a class's own list tell a pair's first common key.
    short = F.transform(prefix, lambda k: k["key"].bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    keyed = ranked.select("class", short.alias("keys"), F.posexplode(prefix).alias("at", "k"))
    return (keyed.select("class", "k.key", F.slice("keys", F.lit(1), F.col("at")).alias("before"))
            .join(classes.select("class", "size", "shared", "sketch"), "class"))


def _confirmed(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar."""
    sets = classes.select("class", "shingles")

    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    both = (pairs.join(sets.withColumnsRenamed({"class": "a", "shingles": "set_a"}), "a")
            .join(sets.withColumnsRenamed({"class": "b", "shingles": "set_b"}), "b"))
    return both.where(F.arrow_udf(similar, "boolean")("set_a", "set_b")).select("a", "b")


def _shared_centres(index: DataFrame, crowded: DataFrame) -> DataFrame:
    """One centre for each crowded key: the least edited that its own least edited class meets, so that a group has few."""
    best = index.join(crowded, "key").groupBy("class").agg(F.min("centre").alias("best"))
    return materialize(crowded.join(best, F.col("centre.class") == F.col("class")).select("key", F.col("best.class").alias("centre")))


def _differences(around: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """For each ``class`` and ``centre`` the shingles that only one of them has, and how many of
    these the class must share with any other that it is similar to; none if it is similar to the centre."""
    sets = classes.select("class", "size", "shingles")

    def differing(a: pa.Array, b: pa.Array) -> pa.Array:
        both = zip(a, b, strict=True)
        return pa.array([np.setxor1d(np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64), assume_unique=True)
                         for x, y in both], pa.list_(pa.int64()))

    centres = sets.select(F.col("class").alias("centre"), F.col("size").alias("centre_size"), F.col("shingles").alias("centre_set"))
    found = (around.join(sets, "class").join(centres, "centre")
             .select("class", "centre", "size", "centre_size", F.arrow_udf(differing, "array<bigint>")("shingles", "centre_set").alias("differing"))
             .withColumn("n_differing", F.size("differing")))
    needed = _least_shared(F.col("n_differing"), F.col("size") + F.col("centre_size"), percent)
    return found.select("class", "centre", "size", "differing", "n_differing", F.greatest(F.lit(0), F.ceil(needed)).cast("int").alias("needed"))


def _least_shared(differing: Column, total: Column, percent: int) -> Column:
    """How many differences from a centre two sets must share to be similar, from the sums of their differences and sizes."""
    return (differing * (100 + percent) - total * (100 - percent)) / (2 * (100 + percent))


def _across(rows: DataFrame, can_be_similar: Column) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that meet under a ``key``, belong to different parts and can be similar.

    The largest part under a key is not compared with itself, nor are keys with one part only.
    """
    sizes = rows.groupBy("key", "part").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("key").agg(F.max_by("part", F.struct("members", "part")).alias("main"), F.count("*").alias("n_parts")).where("n_parts > 1")
    split = rows.join(largest, "key").select("key", "part", "main", F.struct(*(c for c in rows.columns if c not in ("key", "part"))).alias("row"))
    return (split.where("part <> main").select("key", F.col("row").alias("a"), F.col("part").alias("part_a"))
            .join(split.select("key", F.col("row").alias("b"), F.col("part").alias("part_b"), "main"), "key")
            .where((F.col("part_a") != F.col("part_b")) & ((F.col("part_b") == F.col("main")) | (F.col("a.class") < F.col("b.class"))) & can_be_similar)
            .select(F.col("a.class").alias("a"), F.col("b.class").alias("b")))


def _across_crowds(apart: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs across parts that share enough of their differences from a common centre."""
    about = ("class", "centre", "size", "n_differing", "needed")
    ranked = _by_rarity(apart.select(*about, F.explode("differing").alias("shingle")).withColumn("key", F.xxhash64("centre", "shingle")), *about)
    prefix = F.slice("keys", F.lit(1), F.greatest(F.lit(0), F.size("keys") - F.greatest(F.lit(1), F.col("needed")) + 1))
    # A pair's first common difference shows how many more it can have: what follows in the shorter list.
    rows = ranked.select("class", "size", "n_differing", F.size("keys").alias("n_keys"), F.posexplode(prefix).alias("at", "k"))
    rows = rows.select("class", "size", "n_differing", (F.col("n_keys") - F.col("at")).alias("left"), "k.key")
    needed = _least_shared(F.col("a.n_differing") + F.col("b.n_differing"), F.col("a.size") + F.col("b.size"), percent)
    return _across(_with_part(rows, parts), F.least("a.left", "b.left") >= needed)


def _with_part(rows: DataFrame, parts: DataFrame) -> DataFrame:
    return rows.join(parts.withColumnRenamed("node", "class"), "class", "left").withColumn("part", F.coalesce("component", "class")).drop("component")


def _links(classes: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all classes which similar pairs connect."""
    least = _least_agreeing(percent)
    index = materialize(_postings(classes, least))
    columns = ("class", "size", "shared", "sketch")
    can_be_similar = ((F.least("a.shared", "b.shared") >= _least_common(F.col("a.size") + F.col("b.size"), percent))
                      & (_agreeing("a.sketch", "b.sketch") >= least))

    edited = (F.col("size") - F.col("shared")) / F.col("size")
    centres = materialize(index.groupBy("key").agg(F.count("*").alias("holders"), F.min(F.struct(edited.alias("edited"), *columns)).alias("a")))
    crowded = _shared_centres(index, centres.where(F.col("holders") > CROWD).select("key", F.struct("a.edited", "a.class").alias("centre")))
    apart = materialize(_differences(index.join(crowded, "key").select("class", "centre").distinct(), classes, percent))
    met = (index.select("key", F.struct(*columns).alias("b")).join(centres.where(F.col("holders") <= CROWD), "key")
           .where((F.col("a.class") != F.col("b.class")) & can_be_similar)
           .groupBy(F.col("b.class").alias("b")).agg(F.max_by(F.col("a.class"), F.struct(-F.col("a.edited"), F.col("a.class"))).alias("a")))
    near = apart.where("needed = 0 and class <> centre").select(F.col("centre").alias("a"), F.col("class").alias("b"))
    first = materialize(_confirmed(met, classes, percent).union(near))

    parts = connected_components(first)
    # Pairs with a common centre are found by their differences from it, whatever other keys they share.
    none = F.array().cast("array<bigint>")
    around = apart.groupBy("class").agg(F.collect_list("centre").alias("centres"))
    sparse = index.join(crowded, "key", "left_anti").join(around, "class", "left").withColumn("centres", F.coalesce("centres", none))
    met_once = ~F.arrays_overlap("a.before", "b.before") & ~F.arrays_overlap("a.centres", "b.centres")
    across = _across(_with_part(sparse, parts), can_be_similar & met_once).union(_across_crowds(apart, parts, percent)).distinct()
    return first.union(_confirmed(across, classes, percent))


def _grouped(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id and text_key of each row with n_shingles, its group and the group's smallest doc_id."""
    described = materialize(_describe(documents, length, percent))
    same_set = ["size", "high", "low"]
    # A signature is the same for all documents of a class, so any of them will do.
    classes = materialize(described.where("keys is not null and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("first_id"), F.max("shared").alias("shared"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch"),
        F.first("shingles").alias("shingles")).withColumn("class", F.xxhash64(*same_set)))
    parts = connected_components(_links(classes, percent))
    placed = materialize(_with_part(classes.select(*same_set, "class", "first_id"), parts))
    smallest = placed.groupBy("part").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "part").select(*(F.col(c).alias(f"_{c}") for c in same_set), "part", "component_id")
    linked = F.col("doc_id").isNotNull() & F.col("part").isNotNull()
    return (described.select("doc_id", "text_key", *same_set)
            .join(groups, [F.col(c) == F.col(f"_{c}") for c in same_set], "left")
            .select("doc_id", "text_key", F.col("size").alias("n_shingles"),
                    F.when(linked, F.col("part")).otherwise(F.xxhash64("doc_id", "text_key")).alias("group"),
                    F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_groups(documents: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links of similar documents lead to.

    Words are separated by ASCII white space, A-Z count as lower case. A text with fewer
    words than a shingle is one shingle; a null or empty text has none and is linked with
    nothing. Nor are rows without doc_id; their component_id is null. Rows that share an id
    are judged each by its own text.
    """
    return _grouped(documents, length, percent).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(documents: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group, one with the smallest doc_id; all columns stay.

    Of rows that agree in id and text one is kept. Rows without id are all kept.
    """
    key = free_name(documents, "_text_key")
    first = _grouped(documents.where("doc_id is not null"), length, percent).where("doc_id = component_id")
    kept = first.groupBy("group", "doc_id").agg(F.min("text_key").alias(key)).select("doc_id", key).distinct()
    return (documents.withColumn(key, F.xxhash64(text_of())).join(kept, ["doc_id", key], "left_semi").dropDuplicates(["doc_id", key])
            .select(*documents.columns).unionByName(documents.where("doc_id is null")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it stays."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
