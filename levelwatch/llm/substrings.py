"""Removal of passages that repeat across or within documents.

A window is a run of 20 successive words. Words covered by a window that also starts
earlier, in a document with a smaller id or further up in the same one, are removed.

First pass: of each window only its anchor counts, the part of 12 words with the smallest hash.
Equal windows have equal anchors, and successive windows mostly share theirs, so there is one
for about five words. Every task counts its anchors in a count-min sketch, and the merged
sketch tells which may occur twice. It only ever overestimates, so no repeated window is lost. Second
pass: each task groups just those windows exactly. All but its first occurrence of a
window are repeats already; the first ones of all tasks are then compared, so even a
window that a third of all documents hold sends one entry per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.count_min import open_sketch, sketch_repeats
from levelwatch.llm.hashing import RunHashes, mixed, word_hashes
from levelwatch.llm.texts import free_name, text_of, utf8
from levelwatch.sources.tables import read_table

WINDOW_WORDS = 20

_MARKS = "id long, text_hash long, marks binary"
_ENTRY = np.dtype([("hash", "<u8"), ("check", "<u4"), ("id", "<i8"), ("start", "<i4"), ("text_hash", "<u4")])


class _Anchors:
    """For every window of a text, the shorter run of words in it that has the smallest hash, the first of equal ones."""

    def __init__(self, length: int):
        self.runs = RunHashes(max(1, length * 3 // 5))
        self.span = length - self.runs.length + 1  # runs in a window

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all anchors, each place once, and for every window which of them is its own."""
        hashes = self.runs.of(words)
        if len(hashes) < self.span:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        least, at, width = hashes, np.arange(len(hashes)), 1
        while width < self.span:  # the least of twice as many runs each time
            step = min(width, self.span - width)
            right = least[step:] < least[:-step]
            least, at, width = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step]), width + step
        new = np.concatenate([[True], at[1:] != at[:-1]])
        return hashes[at[new]], np.cumsum(new) - 1


def _ordered(entries: np.ndarray, *fields: str) -> np.ndarray:
    return entries[np.lexsort([entries[f] for f in reversed(fields)])]


def _marks(entries: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """The window starts of each text, packed."""
    entries = _ordered(entries, "id", "text_hash", "start")
    new = np.flatnonzero((entries["id"][1:] != entries["id"][:-1]) | (entries["text_hash"][1:] != entries["text_hash"][:-1])) + 1
    for part in np.split(entries, new) if len(entries) else ():
        yield int(part["id"][0]), int(part["text_hash"][0]), zlib.compress(np.diff(part["start"], prepend=0).astype("<i4").tobytes(), 1)


def _later(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first entry of each window, and those that start later."""
    entries = _ordered(entries, "hash", "check", "id", "text_hash", "start")
    first = np.ones(len(entries), bool)
    first[1:] = (entries["hash"][1:] != entries["hash"][:-1]) | (entries["check"][1:] != entries["check"][:-1])
    leader = entries[np.maximum.accumulate(np.where(first, np.arange(len(entries)), 0))]
    # Rows that repeat a document are the same place, not a later one.
    same = (leader["id"] == entries["id"]) & (leader["text_hash"] == entries["text_hash"]) & (leader["start"] == entries["start"])
    return entries[first], entries[~same]


def repeated_windows(texts: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Window starts to remove, packed: rows of id, text_hash and marks; a text may have several rows."""
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    runs = RunHashes(length)
    anchors = _Anchors(length)
    sketch = sketch_repeats(texts, lambda text: anchors.of(word_hashes(text.split()))[0], size // 30)
    bucket_bits = min(16, max(5, (size >> 26).bit_length()))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = open_sketch(sketch), []
        for batch in batches:
            for doc, text_hash, text in zip(batch["id"].to_pylist(), batch["text_hash"].to_pylist(), utf8(batch["text"]), strict=True):
                hashes = word_hashes(text.split())
                anchored, places = anchors.of(hashes)
                maybe = known.may_repeat(anchored)
                if maybe.any():
                    starts, windows = np.flatnonzero(maybe[places]), runs.of(hashes)
                    entries = np.empty(len(starts), _ENTRY)
                    entries["hash"], entries["start"], entries["id"], entries["text_hash"] = windows[starts], starts, doc, text_hash
                    entries["check"] = runs.of(mixed(hashes))[starts] >> np.uint64(32)
                    found.append(entries)
        if not found:
            return
        first, later = _later(np.concatenate(found))
        del found
        rows = [(-1, doc, text_hash, marks) for doc, text_hash, marks in _marks(later)]
        buckets = first["hash"] >> np.uint64(64 - bucket_bits)
        present, begins = np.unique(buckets, return_index=True)
        for bucket, part in zip(present.tolist(), np.split(first, begins[1:]), strict=True):
            packed = b"".join(part[c].tobytes() for c in _ENTRY.names)  # by column, which compresses better
            rows.append((bucket, None, None, zlib.compress(packed, 1)))
        for i in range(0, len(rows), 200):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 200]), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["bucket", "id", "text_hash", "data"])

    def unpack(data: bytes) -> np.ndarray:
        data = zlib.decompress(data)
        n, at = len(data) // _ENTRY.itemsize, 0
        entries = np.empty(n, _ENTRY)
        for name in _ENTRY.names:
            entries[name] = np.frombuffer(data, _ENTRY[name], n, at)
            at += n * _ENTRY[name].itemsize
        return entries

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))], ["id", "text_hash", "marks"])

        for batch in batches:
            known = []
            for bucket, doc, text_hash, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket < 0:
                    known.append((doc, text_hash, data))
                    continue
                if bucket != current and parts:
                    known.extend(_marks(_later(np.concatenate(parts))[1]))
                    parts = []
                current = bucket
                parts.append(unpack(data))
            if known:
                yield rows(known)
        if parts and (known := list(_marks(_later(np.concatenate(parts))[1]))):
            yield rows(known)

    # Finished marks go anywhere; entries go by their bucket.
    spread = F.when(F.col("bucket") < 0, F.xxhash64("id")).otherwise(F.col("bucket").cast("long"))
    return (texts.mapInArrow(group, "bucket int, id long, text_hash long, data binary")
            .repartition(1 << bucket_bits, spread).sortWithinPartitions("bucket").mapInArrow(compare, _MARKS))


def remove_repeats(documents: DataFrame, length: int = WINDOW_WORDS, name: str = "kept") -> DataFrame:
    """The documents with a struct column ``name``: n_words, n_removed, and text, the kept words joined by one space.

    Null and empty texts have no words. Documents without id count as earlier than all
    others; of documents that share an id, the order is that of a hash of their texts,
    and rows that repeat id and text are one document: each keeps what the first keeps.
    A column of that name is replaced; other columns stay.
    """
    own_id, own_hash, mark_id, mark_hash, packed_marks = (free_name(documents, n) for n in ("_id", "_hash", "_mark_id", "_mark_hash", "_marks"))
    keyed = documents.drop(name).withColumns({
        own_id: F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), own_hash: F.crc32(text_of().cast("binary"))})
    marks = (repeated_windows(keyed.select(F.col(own_id).alias("id"), F.col(own_hash).alias("text_hash"), text_of().alias("text")), length)
             .groupBy(F.col("id").alias(mark_id), F.col("text_hash").alias(mark_hash)).agg(F.collect_list("marks").alias(packed_marks)))

    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, packed in batches:
            rows = []
            for text, parts in zip(utf8(texts), packed.to_pylist(), strict=True):
                words = text.split()
                n_words = len(words)
                if parts:
                    edge = np.zeros(n_words + 1, np.int64)
                    for part in parts:
                        starts = np.cumsum(np.frombuffer(zlib.decompress(part), "<i4"))
                        np.add.at(edge, starts, 1)
                        np.add.at(edge, starts + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                rows.append((n_words, n_words - len(words), b" ".join(words).decode()))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "text"])

    joined = keyed.join(marks, (F.col(own_id) == F.col(mark_id)) & (F.col(own_hash) == F.col(mark_hash)), "left")
    kept = F.arrow_udf(keep, "struct<n_words: bigint, n_removed: bigint, text: string>")("text", packed_marks)
    return joined.withColumn(name, kept).select(*(c for c in documents.columns if c != name), name)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that stand earlier are removed."""
    kept = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
