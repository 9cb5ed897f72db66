"""Text quality by a factorisation machine.

The features of a text are its hashed words, statistics of its structure, and numeric
metadata. Besides a weight, each feature has a short vector; the product of two vectors
weighs the pair. The sum over all pairs is half of the squared sum less the sum of
squares, so a text is scored in time linear in its number of features.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.texts import bounded_sample, learnable, utf8
from levelwatch.sources.tables import read_table

BUCKETS = 1 << 15
RANK = 8
SAMPLE_ROWS = 6_000  # labelled rows the machine is fitted on, at most
EPOCHS = 6
BATCH = 64
RATE, SHRINK = 0.05, 1e-4
GOOD_AT = 0.5

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_SPACE = b" \t\n\r\x0b\x0c"
_STOPS = b".,;:'\"()-?!"


def statistics(text: bytes, words: list[bytes], distinct: set[bytes]) -> list[float]:
    """Structure of a text: lengths, shares of character kinds, repetition, shape of its lines."""
    n, n_words = max(1, len(text)), max(1, len(words))
    upper, letters, digits, space, stops = (len(text) - len(text.translate(None, kind)) for kind in (_UPPER, _LETTERS, _DIGITS, _SPACE, _STOPS))
    lines = [line.rstrip() for line in text.split(b"\n") if line.strip()]
    n_lines = max(1, len(lines))
    return [
        math.log1p(len(text)), math.log1p(len(words)), math.log1p(len(lines)), math.log1p(n / n_lines),
        letters / n, upper / n, digits / n, space / n, stops / n, (len(text) - letters - digits - space - stops) / n,
        len(text) / n_words, len(distinct) / n_words, sum(map(bytes.__eq__, words, words[1:])) / n_words,
        len(set(lines)) / n_lines, sum(line[-1:] in b".!?" for line in lines) / n_lines,
        sum(len(w) < 4 for w in distinct) / max(1, len(distinct)), len(zlib.compress(text, 1)) / n,
    ]


def _features(text: bytes, metadata: list[float | None] | None) -> tuple[np.ndarray, list[float]]:
    words = text.split()
    distinct = set(words)
    buckets = np.unique(np.fromiter((zlib.crc32(w) % BUCKETS for w in distinct), np.int32, len(distinct)))
    return buckets, statistics(text, words, distinct) + [0.0 if m is None or m != m else m for m in metadata or ()]


@dataclass
class FactorisationMachine:
    """Weights and vectors of the hashed words, then of the statistics and metadata."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def inputs(self, buckets: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature positions and values of one text."""
        scaled = np.clip((numbers - self.centre) / self.spread, -4, 4)
        return (np.concatenate([buckets, BUCKETS + np.arange(len(scaled))]),
                np.concatenate([np.full(len(buckets), 1 / math.sqrt(max(1, len(buckets)))), scaled]))

    def margin(self, at: np.ndarray, x: np.ndarray) -> float:
        v = self.vectors[at] * x[:, None]
        return float(self.bias + self.weights[at] @ x + 0.5 * ((v.sum(0) ** 2).sum() - (v * v).sum()))

    def score(self, buckets: np.ndarray, numbers: list[float]) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.margin(*self.inputs(buckets, np.array(numbers)))))))


def fit(buckets: list[np.ndarray], numbers: np.ndarray, good: np.ndarray, seed: int = 5) -> FactorisationMachine:
    """Minimise the logistic loss by AdaGrad over small batches of texts."""
    random = np.random.default_rng(seed)
    size = BUCKETS + numbers.shape[1]
    machine = FactorisationMachine(0.0, np.zeros(size), random.normal(0, 0.02, (size, RANK)), numbers.mean(0), numbers.std(0) + 1e-6)
    share = np.clip(good.mean(), 0.01, 0.99)
    machine.bias = math.log(share / (1 - share))
    rows = [machine.inputs(b, n) for b, n in zip(buckets, numbers, strict=True)]
    past_w, past_v = np.full(size, 1e-3), np.full((size, RANK), 1e-3)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for first in range(0, len(order), BATCH):
            batch = order[first:first + BATCH]
            at, x = (np.concatenate(c) for c in zip(*(rows[i] for i in batch), strict=True))
            lengths = np.array([len(rows[i][0]) for i in batch])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            v = machine.vectors[at] * x[:, None]
            sums = np.add.reduceat(v, starts)
            margin = machine.bias + np.add.reduceat(machine.weights[at] * x, starts) + 0.5 * ((sums ** 2).sum(1) - np.add.reduceat((v * v).sum(1), starts))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good[batch]) / len(batch)
            each = np.repeat(error, lengths) * x
            used, inverse = np.unique(at, return_inverse=True)
            slope_w = np.bincount(inverse, each) + SHRINK * machine.weights[used]
            pulls = each[:, None] * (np.repeat(sums, lengths, axis=0) - v)
            slope_v = np.column_stack([np.bincount(inverse, p) for p in pulls.T]) + SHRINK * machine.vectors[used]
            past_w[used] += slope_w ** 2
            past_v[used] += slope_v ** 2
            machine.weights[used] -= RATE * slope_w / np.sqrt(past_w[used])
            machine.vectors[used] -= RATE * slope_v / np.sqrt(past_v[used])
            machine.bias -= RATE * error.sum()
    return machine


def _metadata(columns: tuple[str, ...]) -> F.Column:
    return F.array(*(F.log1p(F.greatest(F.lit(0.0), F.col(c).cast("double"))) for c in columns)).cast("array<double>")


def learn_quality(labelled: DataFrame, metadata: tuple[str, ...] = (), max_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """A machine fitted on rows of doc_id, text, quality (0 or 1) and the metadata columns.

    At most about ``max_rows`` rows are used, drawn by a hash of doc_id. Rows without label
    teach nothing; without any, every text scores 0.5.
    """
    sample = bounded_sample(labelled.where("quality in (0, 1)"), "doc_id", max_rows)

    @F.arrow_udf("struct<buckets: array<int>, numbers: array<double>>")
    def features(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        found = [_features(t, m) for t, m in zip(utf8(texts), numbers.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([n for _, n in found], pa.list_(pa.float64()))],
                                          ["buckets", "numbers"])

    rows = sample.orderBy("doc_id").select(features("text", _metadata(metadata)).alias("f"), "quality").select("f.*", "quality").toArrow()
    if not rows.num_rows:
        size = len(statistics(b"", [], set())) + len(metadata)
        return FactorisationMachine(0.0, np.zeros(BUCKETS + size), np.zeros((BUCKETS + size, RANK)), np.zeros(size), np.ones(size))
    buckets = [np.array(b.as_py(), np.int32) for b in rows["buckets"]]
    return fit(buckets, np.array(rows["numbers"].to_pylist()), rows["quality"].to_numpy().astype(float))


def with_quality(documents: DataFrame, machine: FactorisationMachine, metadata: tuple[str, ...] = (), name: str = "quality_score") -> DataFrame:
    """The documents with ``name``: how likely the whole text is good, from 0 to 1.

    Null texts count as empty, null metadata as 0. A column of that name is replaced;
    other columns and repeated rows stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (machine.bias, machine.weights.astype(np.float32), machine.vectors.astype(np.float32), machine.centre, machine.spread))

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fitted = FactorisationMachine(*shared.value)
        for texts, numbers in batches:
            yield pa.array([fitted.score(*_features(t, m)) for t, m in zip(utf8(texts), numbers.to_pylist(), strict=True)], pa.float64())

    return documents.withColumn(name, F.arrow_udf(score, "double")("text", _metadata(metadata)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, by a machine fitted on two thirds of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, folder, "labels").where(learnable()).select("doc_id", "quality")
    machine = learn_quality(documents.join(labels, "doc_id"), ("n_chars",))
    return with_quality(documents, machine, ("n_chars",)).select(
        "doc_id", (~learnable()).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_AT).cast("int").alias("predicted"))
