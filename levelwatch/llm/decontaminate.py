"""Benchmark decontamination: find test questions and answers inside training texts.

Texts are normalised to words (A-Z lower-cased; digits, letters and all characters
beyond ASCII count). Every run of 13 consecutive words of a benchmark item is a window;
a shorter item is one window. One Aho-Corasick automaton over the windows, with words as
its symbols (one character stands for each word), scans each document once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.texts import utf8
from levelwatch.session import materialize
from levelwatch.sources.tables import read_table

WINDOW_WORDS = 13
# A document is contaminated if one word in this many, or more, lies in a window.
CONTAMINATED_ONE_IN = 20
# Benchmark text held by one automaton; about 100 bytes of memory for each byte.
BLOCK_BYTES = 1_000_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOLDED = bytes(b if _WORD.match(bytes([b])) else 32 for b in bytes(range(256)).lower())

HITS = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
        "stretches: array<struct<first: bigint, last: bigint>>, spans: array<struct<start: bigint, end: bigint>>>")
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("stretches", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("spans", _SPAN)])


class _Symbols(dict):
    """One character for each word of the benchmark; all other words share the first."""

    def __missing__(self, word: bytes) -> str:
        return "\0"

    def add(self, word: bytes) -> str:
        number = len(self) + 1
        return self.setdefault(word, chr(number if number < 0xD800 else number + 0x800))  # no surrogates


class _Automaton:
    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.symbols = _Symbols()
        windows: dict[str, set] = {}
        for item, text in items:
            words = "".join(map(self.symbols.add, text.translate(_FOLDED).split()))
            for i in range(max(1, len(words) - WINDOW_WORDS + 1)) if words else ():
                windows.setdefault(words[i:i + WINDOW_WORDS], set()).add(item)
        self.machine = ahocorasick.Automaton()
        for window, owners in windows.items():
            self.machine.add_word(window, (len(window), owners))
        if windows:
            self.machine.make_automaton()
        # Only runs of benchmark words as long as the shortest window can hold one.
        self.runs = re.compile("[^\\0]{%d,}" % min(map(len, windows))) if windows else None

    def scan(self, text: bytes, before: dict | None) -> dict:
        """Hits in one text, joined with those that earlier automata found."""
        folded = text.translate(_FOLDED)
        words = folded.split()
        items = set(before["items"]) if before else set()
        found = [(s["first"], s["last"]) for s in before["stretches"]] if before else []
        for run in self.runs.finditer("".join(map(self.symbols.__getitem__, words))) if self.runs else ():
            for last, (length, owners) in self.machine.iter(run[0]):
                items.update(owners)
                found.append((run.start() + last - length + 1, run.start() + last))
        stretches: list[list[int]] = []
        for first, last in sorted(found):
            if stretches and first <= stretches[-1][1] + 1:
                stretches[-1][1] = max(stretches[-1][1], last)
            else:
                stretches.append([first, last])
        return {
            "n_words": len(words),
            "n_hit": sum(last - first + 1 for first, last in stretches),
            "items": sorted(i for i in items if i is not None),
            "stretches": [{"first": first, "last": last} for first, last in stretches],
            "spans": _original_spans(text, folded, stretches) if stretches else [],
        }


def _original_spans(text: bytes, folded: bytes, stretches: list[list[int]]) -> list[dict]:
    """Code-point offsets in the original text of stretches of words."""
    words = [m.span() for m in _WORD.finditer(folded)]
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(points[words[a][0]]), "end": int(points[words[b][1]])} for a, b in stretches]


def _scanner(items: list[tuple[str | None, bytes]]):
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _Automaton(items)
        for texts, before in batches:
            yield pa.array([automaton.scan(t, b) for t, b in zip(utf8(texts), before.to_pylist(), strict=True)], _ARROW)

    return F.arrow_udf(scan, HITS)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, hits: str = "benchmark_hits",
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with a struct column ``hits`` on the benchmark text they hold.

    n_words, n_hit: words in all and inside windows; items: ids of the items with a window
    in the text, sorted; spans: where the hits lie in the original text, in code points
    (``stretches`` has the same in words). Null and empty texts have no words. A document
    column of the name ``hits`` is replaced; all others and repeated rows stay.
    Items that repeat an id count as one; the words of an item without id are hits, though
    it is not listed. An empty benchmark hits nothing.

    A benchmark of more than ``block_bytes`` is scanned for in several passes, so that no
    task and no broadcast ever holds more than one block of it.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = documents.withColumn(hits, F.lit(None).cast(HITS))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).where("text is not null").collect()
        found = materialize(found) if k else found
        found = found.withColumn(hits, _scanner([(r.id, bytes(r.text)) for r in block])("text", hits))
    return found


def is_contaminated(hits: str = "benchmark_hits") -> Column:
    """True where windows cover at least one word in twenty."""
    n_hit, n_words = F.col(f"{hits}.n_hit"), F.col(f"{hits}.n_words")
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and whether it must leave the training set."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "benchmark_hits.n_words",
        "benchmark_hits.n_hit",
        F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "benchmark_hits.spans",
    )
