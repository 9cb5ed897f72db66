"""SimHash fingerprints: near texts get fingerprints that differ in few bits.

Every pair of neighbouring words is a term. The bits of a term's hash vote for or against
the fingerprint's bits, weighted by how often the term occurs; the signs of the sums are
the fingerprint. Fingerprints within a Hamming radius are found through block tables:
with two blocks more than the radius, two near fingerprints agree in two blocks at least,
so they meet in the table of that pair of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from levelwatch.llm.hashing import mixed, word_hashes
from levelwatch.llm.texts import utf8

BITS = 128
RADIUS = 6
_PART = 1 << 16
_ARROW = pa.struct([("high", pa.int64()), ("low", pa.int64())])


def _bits(terms: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.stack([mixed(terms), mixed(~terms)], 1).view(np.uint8), axis=1)


def fingerprint_of(text: bytes) -> np.ndarray:
    """The fingerprint of one text in UTF-8, as two 64-bit integers."""
    words = text.lower().split()
    h = np.zeros(len(words) + 2, np.uint64)  # zeros mark both ends of the text
    h[1:-1] = word_hashes(words)
    terms, counts = np.unique(h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:], return_counts=True)
    weights = 1 + np.log(counts)
    ones = np.zeros(BITS)  # weight of the terms whose bit is set
    for i in range(0, len(terms), _PART):
        part, weight = terms[i:i + _PART], weights[i:i + _PART]
        ones += _bits(part[weight == 1]).sum(0, dtype=np.uint32)
        ones += weight[weight > 1] @ _bits(part[weight > 1])
    return np.packbits(2 * ones > weights.sum()).view(np.int64)


@F.arrow_udf(StructType([StructField("high", LongType()), StructField("low", LongType())]))
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The 128-bit fingerprint of whole texts, as two longs. Null and empty texts share one."""
    for texts in batches:
        found = np.array([fingerprint_of(t) for t in utf8(texts)], np.int64).reshape(-1, 2)
        yield pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], fields=list(_ARROW))


def distance(a: str, b: str) -> Column:
    """Number of bits in which two fingerprint columns differ."""
    return (F.bit_count(F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high")))
            + F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low"))))


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of the texts' term weights, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(math.pi / BITS)))


def as_text(name: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(f"{name}.{half}"), 16, "0") for half in ("high", "low"))))


def near_fingerprints(fingerprints: DataFrame, name: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """All pairs of different fingerprints within ``radius`` bits: a, b, distance, with a below b.

    Equal fingerprints count once, so copies add no pairs; join the result with the
    documents' fingerprints for the members. Rows without fingerprint are left out.
    """
    distinct = fingerprints.select(F.col(name).alias("f")).where("f is not null").distinct()
    blocks = radius + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    digits = F.concat(*(F.lpad(F.bin(f"f.{half}"), 64, "0") for half in ("high", "low")))
    cut = [F.substring(digits, a + 1, b - a) for a, b in zip(edges, edges[1:])]
    keys = F.array(*(F.xxhash64(F.lit(i), F.lit(j), cut[i], cut[j]) for i, j in combinations(range(blocks), 2)))
    tables = distinct.select("f", F.explode(keys).alias("key"))
    a, b = tables.select("key", F.col("f").alias("a")), tables.select("key", F.col("f").alias("b"))
    return (a.join(b, "key").where((F.col("a") < F.col("b")) & (distance("a", "b") <= radius))
            .select("a", "b", distance("a", "b").alias("distance")).distinct())
