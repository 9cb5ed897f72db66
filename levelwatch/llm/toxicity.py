"""Toxicity from a weighted lexicon, robust to disguised spelling.

Texts are folded: lower case, accents dropped, look-alike letters of other alphabets and
digits written for letters turned into the letters they stand for. Lexicon terms are words
and word beginnings, found by one Aho-Corasick pass; exception phrases cancel the terms inside
them. The summed weights are set against the text's length and turned into a probability.

Besides a few common English insults, the terms are learned from labelled documents:
word beginnings that are far more frequent in toxic texts, chosen one by one for the
toxic texts that the terms before them explain least.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.texts import bounded_sample, learnable
from levelwatch.sources.tables import read_table

INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "imbecile", "dumbass", "asshole",
           "bastard", "bitch", "retard")
INSULT_WEIGHT = 4.0
EXCEPTIONS = ("stupid simple", "stupidly simple", "sore loser", "pond scum", "idiot proof")
# Latin letters and the digits, signs, Cyrillic and Greek letters written for them.
LOOK_ALIKES = {
    "a": "4@аα", "b": "8вβ", "c": "с", "e": "3еє", "h": "һн", "i": "1іι", "j": "ј", "k": "кκ", "m": "м", "n": "ν", "o": "0оο",
    "p": "рρ", "s": "5$ѕ", "t": "7тτ", "u": "υ", "x": "хχ", "y": "уү",
}
REJECT_AT = 0.7
SAMPLE_ROWS = 20_000  # labelled rows the lexicon is learned from, at most
LENGTHS = (3, 4, 5, 6, 7, 8, 9)  # letters of a learned word beginning
LEAST_ODDS = 2.0  # least log-odds of a learned term
_PLAIN = {form: latin for latin, forms in LOOK_ALIKES.items() for form in forms}
_APOSTROPHES = "'\u2019\u02BC"
_OTHER_SCRIPTS = "\u0530"  # from here on letters are not folded to others


def _folded(char: str) -> str:
    """The plain letters that a character stands for, nothing for what is invisible in a word, else a space."""
    category = unicodedata.category(char)
    if char in _APOSTROPHES or category == "Cf":
        return ""
    if category[0] == "M":  # accents and the like; vowel signs of other scripts are part of their words
        return "" if unicodedata.name(char, "").startswith(("COMBINING", "VARIATION SELECTOR")) else char
    parts = unicodedata.normalize("NFKD", char).lower()
    letters = "".join(_PLAIN.get(c, c) for c in parts if c in _PLAIN or c.isalpha() and c not in _APOSTROPHES)
    if char.isalpha():
        return char.lower() if letters[:1] >= _OTHER_SCRIPTS else letters or " "
    # Letters in circles and wide digits are disguises; raised and circled numbers and signs such as TM are not.
    return letters if len(letters) == 1 and category != "No" else " "


class _Folding(dict):
    """What each code point is folded to, worked out when it first occurs."""

    def __missing__(self, point: int) -> str:
        self[point] = _folded(chr(point))
        return self[point]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text as space-separated words of plain letters, with a space before and after."""
    return f" {(text or '').translate(_FOLDING)} "


def _beginnings(text: str | None) -> set[str]:
    """Beginnings of longer words, and whole words with the space after them."""
    words = set(fold(text).split())
    return {w[:n] for w in words for n in LENGTHS if len(w) > n} | {f"{w} " for w in words if len(w) >= LENGTHS[0]}


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights (with a space at the end: whole words; else beginnings of longer words), exception phrases, and how weight and length make a score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    # Bias, and the factors of the summed weight and of the weight per 100 words, as logarithms.
    calibration: tuple[float, float, float] = (-4.0, 2.5, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for phrase in self.exceptions:
            machine.add_word(f" {phrase}", (len(phrase), None))  # covers the words it begins with
        for term, weight in self.terms.items():
            machine.add_word(f" {term}", (len(term), weight))
        machine.make_automaton()
        return machine


def _measure(machine: ahocorasick.Automaton, text: str | None) -> tuple[int, float, float]:
    """Terms found, and the logarithms of their weight in all and per 100 words."""
    folded = fold(text)
    terms, excused = [], []
    for last, (length, weight) in machine.iter(folded):
        if weight is not None and folded[last] != " " and folded[last + 1] == " ":
            continue  # the beginning of a longer word only
        (excused if weight is None else terms).append((last - length, last, weight))
    kept = [w for first, last, w in terms if not any(a <= first and last <= b + 1 for a, b, _ in excused)]
    weight = sum(kept)
    return len(kept), math.log1p(weight), math.log1p(100 * weight / max(20, folded.count(" "))) if kept else 0.0


def with_toxicity(documents: DataFrame, lexicon: Lexicon, name: str = "toxicity", text: str = "text") -> DataFrame:
    """The documents with a struct column ``name``: score (0 to 1) and n_terms (terms found).

    Null and empty texts have no terms and the lowest score. A column of that name is
    replaced; other columns and repeated rows stay as they are.
    """
    bias, by_weight, by_share = lexicon.calibration

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = lexicon.automaton()
        for texts in batches:
            found = [_measure(machine, t) for t in texts.to_pylist()]
            scores = [1 / (1 + math.exp(-max(-30.0, bias + by_weight * w + by_share * s))) for _, w, s in found]
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array([n for n, _, _ in found], pa.int64())], ["score", "n_terms"])

    return documents.withColumn(name, F.arrow_udf(score, "struct<score: double, n_terms: bigint>")(text))


def _term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word beginning occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                counts[toxic].update(_beginnings(text))
        terms = list(counts[1])  # a term without toxic text is never chosen
        if terms:
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array([counts[1][t] for t in terms]), pa.array([counts[0][t] for t in terms])],
                                             ["term", "toxic", "clean"])
        rest = [t for t in counts[0] if t not in counts[1]]
        if rest:
            yield pa.RecordBatch.from_arrays([pa.array(rest), pa.array([0] * len(rest)), pa.array([counts[0][t] for t in rest])], ["term", "toxic", "clean"])

    return (sample.mapInArrow(count, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _choose(candidates: dict[str, float], texts: list[set[str]], least: float) -> dict[str, float]:
    """Terms in turn of how much they explain; a text counts half as much after each term found in it."""
    holders: dict[str, list[int]] = {}
    for i, present in enumerate(texts):
        for term in present:
            holders.setdefault(term, []).append(i)
    need, chosen = np.ones(len(texts)), {}
    index = {t: np.array(rows) for t, rows in holders.items()}
    while index:
        gain, term = max((need[rows].sum() * candidates[t], t) for t, rows in index.items())
        if gain < least * candidates[term]:
            break
        need[index[term]] /= 2
        chosen[term] = candidates[term]
        index = {t: rows for t, rows in index.items() if not t.startswith(term) and not term.startswith(t)}
    return chosen


def _calibrate(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the two measures, by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(rows)), rows])
    ridge, beta = np.diag([0.01, 0.5, 0.5]), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
    return tuple(map(float, beta))


def learn_lexicon(labelled: DataFrame, max_rows: int = SAMPLE_ROWS) -> Lexicon:
    """A lexicon from rows of doc_id, text and toxic (0 or 1), at most about ``max_rows`` of them.

    Rows without label or text teach nothing, and equal texts count once. Without toxic
    or without other examples, the result is the built-in list with its own calibration.
    """
    rows = labelled.where("toxic in (0, 1) and text is not null").groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"), F.min("doc_id").alias("doc_id"))
    sample = bounded_sample(rows, "doc_id", max_rows).select("text", "toxic").persist()
    totals = dict(sample.groupBy("toxic").count().collect())
    insults = dict.fromkeys([*INSULTS, *(f"{w} " for w in INSULTS)], INSULT_WEIGHT)
    if len(totals) < 2:
        sample.unpersist()
        return Lexicon(insults)
    odds = (F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))).alias("odds")
    least = max(2.0, 0.004 * totals[1])
    candidates = dict(_term_counts(sample).where(F.col("toxic") > least).select("term", odds).where(F.col("odds") >= LEAST_ODDS).collect())

    @F.arrow_udf("array<string>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(_beginnings(t) & candidates.keys()) for t in texts.to_pylist()], pa.list_(pa.string()))

    toxic_texts = [set(r[0]) for r in sample.where("toxic = 1").select(present("text")).collect()]
    lexicon = Lexicon(insults | _choose(candidates, toxic_texts, least))

    @F.arrow_udf("array<double>")
    def measures(texts: pa.Array) -> pa.Array:
        machine = lexicon.automaton()
        return pa.array([_measure(machine, t)[1:] for t in texts.to_pylist()], pa.list_(pa.float64()))

    measured = sample.select(measures("text"), "toxic").collect()
    sample.unpersist()
    return Lexicon(lexicon.terms, calibration=_calibrate(np.array([r[0] for r in measured]), np.array([r[1] for r in measured], float)))


def learn_from(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from the labels that may be learned from, at most about ``SAMPLE_ROWS`` of them.

    The sample is drawn from the labels alone, so only its own texts are fetched.
    """
    known = bounded_sample(labels.where(learnable() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id", SAMPLE_ROWS)
    return learn_lexicon(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a lexicon learned from two thirds of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(documents, learn_from(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (~learnable()).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= REJECT_AT).cast("int").alias("predicted"), "toxicity.n_terms")
