"""Align the tokens of two tokenizers over the bytes of the same texts.

Each tokenizer's tokens are the rows of a sparse matrix in compressed row form (CSR), whose
columns are the bytes that a token covers. The product of one matrix with the other's
transpose, row by row as by Gustavson, links the tokens that overlap. Where tokens of both end at the
same byte, the text falls into groups; the product of the token-by-group matrices links
the tokens that share a group.

How often two token ids are linked in the whole corpus tells which id of the second
tokenizer has which best partner. Texts are handled in blocks: a block asks once for the
count of each id pair it holds, however often it holds it, and no task needs all counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.storage import open_shared
from levelwatch.session import materialize, run_dir
from levelwatch.sources.tables import read_table

BLOCK_LINKS = 3_000_000  # links of a block of texts, about 8 MB of text; one text is never split
_PRODUCT_ENTRIES = 1 << 21  # entries worked out at a time
_MEMO_WORDS = 400_000  # distinct words whose alignment a Python worker remembers, about 400 bytes each
ID_WIDTH = 1 << 32  # an id pair is one number: this times the second id, plus the first

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Csr(NamedTuple):
    """A sparse matrix of ones: row i has its columns in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def intervals(cls, ends: np.ndarray) -> Csr:
        """Row i covers the columns from the end of the row before to ``ends[i]``."""
        starts = np.concatenate([[0], ends])
        return cls(starts, np.arange(starts[-1]))

    @classmethod
    def members(cls, columns: np.ndarray) -> Csr:
        """Row i has the one column ``columns[i]``."""
        return cls(np.arange(len(columns) + 1), columns)

    def transposed(self, n_columns: int) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Csr(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=n_columns))]), rows[np.argsort(self.columns, kind="stable")])


def row_products(a: Csr, b: Csr, most: int = _PRODUCT_ENTRIES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The non-zero places (row, column) of the product of ``a`` and ``b``, in order, a few rows at a time.

    Each row of the product gathers the rows of ``b`` that the row of ``a`` names.
    """
    lengths = np.diff(b.starts)[a.columns]
    work = np.concatenate([[0], np.cumsum(lengths)])[a.starts]  # entries gathered before each row
    width, first = int(b.columns.max(initial=0)) + 1, 0
    while first < len(a.starts) - 1:
        last = max(first + 1, int(np.searchsorted(work, work[first] + most, side="right")) - 1)
        part = slice(a.starts[first], a.starts[last])
        n = lengths[part]
        ends = np.cumsum(n)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(b.starts[a.columns[part]] - ends + n, n)
        found = np.repeat(np.arange(first, last), np.diff(work[first:last + 1])) * width + b.columns[places]
        if len(found) and (found[1:] < found[:-1]).any():
            found.sort()
        found = found[np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]]
        yield found // width, found % width
        first = last


class Alignment(NamedTuple):
    """The tokens of a text or of several words: their groups and the links between them."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    overlaps: tuple[np.ndarray, np.ndarray]
    shared: np.ndarray  # for each token of a, the tokens of b in its group

    @classmethod
    def of(cls, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> Alignment:
        """Align token ids ``a`` and ``b`` that end at the given bytes."""
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        n_bytes = int(ends_a[-1]) if len(ends_a) else 0
        links = list(row_products(Csr.intervals(ends_a), Csr.intervals(ends_b).transposed(n_bytes)))
        shared = row_products(Csr.members(group_a), Csr.members(group_b).transposed(len(cuts)))
        overlaps = tuple(np.concatenate(part) for part in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
        n_shared = sum((np.bincount(rows, minlength=len(a)) for rows, _ in shared), np.zeros(len(a), np.int64))
        return cls(a, b, group_a, group_b, overlaps, n_shared)


class _Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, model_a: bytes, model_b: bytes):
        described = json.loads(model_a)
        letters = _byte_letters()
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in described["model"]["vocab"].items() if piece not in special}
        # Merges are listed in the order of the ids they give, so ids serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.bytes_a[i] = piece
        self.bytes_b = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, pieces))) for pieces in (self.bytes_a, self.bytes_b))
        # No token of either reaches across a single space into the next word, so words are aligned once each.
        if any(re.search("[^▁]▁", self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())):
            raise ValueError("The second tokenizer has tokens that span words")
        self.between = re.compile(r"(?<=\S) (?=\S)")
        text = lambda n, mark: [b"%d%s" % (i, mark) for i in range(n)]
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        self.written = text(n_a, b",") + text(n_a, b"|") + text(n_b, b",") + text(n_b, b";")
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.figures = np.zeros((0, 5), np.int64)
        self.pairs: list[bytes] = []
        self.groups: list[bytes] = []
        self.unspelled: set[int] = set()

    def _learn(self, words: set[str]) -> None:
        """Align the words that are new."""
        if len(words.difference(self.slots)) + len(self.slots) > _MEMO_WORDS:
            self._forget()
        new = sorted(words.difference(self.slots))
        ids_a, ids_b = [self.a.encode_ordinary(f" {w}") for w in new], self.b.encode(new)
        for i, word in enumerate(new):
            self.slots[word] = slot = len(self.slots)
            spelled = b" " + word.encode()
            if b"".join(map(self.bytes_a.__getitem__, ids_a[i])) != spelled or b"".join(map(self.bytes_b.__getitem__, ids_b[i])) != spelled:
                self.unspelled.add(slot)
                ids_a[i] = ids_b[i] = []
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        found = Alignment.of(a, np.cumsum(self.lengths_a[a]), b, np.cumsum(self.lengths_b[b]))
        # Up to the end of each word: tokens, groups, links, tokens sharing a group, and bytes of the groups' text.
        n_a, n_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        rows_a, rows_b = found.overlaps
        n_links = np.searchsorted(rows_a, n_a)
        totals = [n_a, n_b, np.concatenate([[0], found.group_a + 1])[n_a], n_links, np.concatenate([[0], np.cumsum(found.shared)])[n_a]]
        self.figures = np.concatenate([self.figures, np.diff(np.stack(totals, 1), axis=0)])
        pairs = (b[rows_b] * ID_WIDTH + a[rows_a]).tobytes()
        self.pairs.extend(pairs[8 * i:8 * j] for i, j in pairwise(n_links.tolist()))
        pieces = self._written_groups(found)
        at = np.cumsum([0, *map(len, pieces)])[n_a + n_b].tolist()
        text = b"".join(pieces)
        self.groups.extend(text[i:j] for i, j in pairwise(at))

    def _written_groups(self, found: Alignment) -> list[bytes]:
        """The ids of each group: those of the first tokenizer, ``|``, those of the second, ``;``."""
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        last = lambda group: np.append(group[1:] != group[:-1], True)[:len(group)]
        codes = np.concatenate([found.a + n_a * last(found.group_a), 2 * n_a + found.b + n_b * last(found.group_b)])
        order = np.argsort(np.concatenate([2 * found.group_a, 2 * found.group_b + 1]), kind="stable")
        return list(map(self.written.__getitem__, codes[order].tolist()))

    def align(self, texts: list[str | None]) -> Iterator[tuple[list[int], str, bytes]]:
        """Figures (n_a, n_b, n_groups, n_links, n_shared), the digest of the groups, and the id pair of each link.

        All are zero or empty where there is no text, or where the tokens of either do not spell a space and the text.
        """
        split = [self.between.split(t) if t else [] for t in texts]
        self._learn(set().union(*split))
        for words in split:
            slots = list(map(self.slots.__getitem__, words))
            if not slots or not self.unspelled.isdisjoint(slots):
                yield [0] * 5, "", b""
                continue
            groups = b"".join(map(self.groups.__getitem__, slots))[:-1]
            yield self.figures[slots].sum(0).tolist(), hashlib.sha256(groups).hexdigest(), b"".join(map(self.pairs.__getitem__, slots))


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves, the rest follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


_DESCRIBED = "block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, pairs binary"
_USED = "block string, b int, a int, n long"


def _pack(pairs: bytes) -> bytes:
    return pa.compress(pairs, "zstd", asbytes=True) if pairs else b""


def _unpack(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.int64) if n else np.zeros(0, np.int64)


def align_tokens(documents: DataFrame, file_a: str, file_b: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """One row per document on how the tokens of two tokenizers cover its text.

    ``file_a`` is a byte-level BPE in JSON, ``file_b`` a SentencePiece model. Columns: doc_id;
    n_a and n_b, tokens; n_groups; n_links, pairs of tokens that overlap; n_shared, pairs in
    one group; groups_sha256; n_best, links whose id pair is the most frequent of its second id in the
    corpus, ties included; count_sum, the corpus-wide counts of all links, summed.

    Texts that are null or empty, or that the tokens do not spell byte by byte, have zeros
    and an empty digest. The second tokenizer must not have tokens that span words. Repeated rows and rows without id count and return like any other;
    other columns are ignored.
    """
    spark = documents.sparkSession
    models = []
    for path in (file_a, file_b):
        with open_shared(path) as file:
            models.append(file.read())
    # A Python worker keeps what it reads from a broadcast, so it builds the tokenizers once.
    shared = spark.sparkContext.broadcast({"models": models})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizers" not in shared.value:
            shared.value["tokenizers"] = _Tokenizers(*shared.value["models"])
        tokenizers, block, held = shared.value["tokenizers"], 0, 0
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(first, 500), []
                for doc_id, (figures, groups, pairs) in zip(batch["doc_id"].to_pylist(), tokenizers.align(batch["text"].to_pylist()), strict=True):
                    if held and held + len(pairs) // 8 > block_links:
                        block, held = block + 1, 0
                    held += len(pairs) // 8
                    rows.append((f"{TaskContext.get().partitionId()}-{block}", doc_id, *figures, groups, _pack(pairs)))
                kinds = (pa.string(), *[pa.int64()] * 6, pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [k.split()[0] for k in _DESCRIBED.split(", ")])

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each block holds each id pair."""

        def rows() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array([current] * len(pairs)), pa.array((pairs // ID_WIDTH).astype(np.int32)),
                                               pa.array((pairs % ID_WIDTH).astype(np.int32)), pa.array(n)], ["block", "b", "a", "n"])

        current, held = None, []
        for batch in batches:
            for block, n_links, pairs in zip(*(batch[c].to_pylist() for c in ("block", "n_links", "pairs")), strict=True):
                if block != current and held:
                    yield rows()
                    held = []
                current = block
                held.append(_unpack(pairs, n_links))
        if held:
            yield rows()

    def look_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        """Sums over the links of each text, from the counts that its block asked for."""
        keys = counts["b"].to_numpy().astype(np.int64) * ID_WIDTH + counts["a"].to_numpy()
        order = np.argsort(keys)
        keys, total, best = keys[order], counts["total"].to_numpy()[order], counts["best"].to_numpy()[order]
        sums = []
        for n_links, pairs in zip(texts["n_links"].to_pylist(), texts["pairs"].to_pylist(), strict=True):
            at = np.searchsorted(keys, _unpack(pairs, n_links))
            sums.append((int(best[at].sum()), int(total[at].sum())))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        return texts.drop(["block", "pairs"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    out = run_dir(spark, "token_alignment")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, _DESCRIBED).write.parquet(f"{out}/texts")
    texts = spark.read.parquet(f"{out}/texts")
    used = texts.where("n_links > 0").select("block", "n_links", "pairs").mapInArrow(use, _USED)
    used.write.parquet(f"{out}/used")
    used = spark.read.parquet(f"{out}/used")
    totals = materialize(used.groupBy("b", "a").agg(F.sum("n").alias("total")))
    # One row for each id of the second tokenizer at most.
    most = F.broadcast(totals.groupBy("b").agg(F.max("total").alias("most")))
    judged = totals.join(most, "b").select("b", "a", "total", (F.col("total") == F.col("most")).alias("best"))
    counts = used.select("block", "b", "a").join(judged, ["b", "a"])
    result = ", ".join(k for k in _DESCRIBED.split(", ") if k.split()[0] not in ("block", "pairs")) + ", n_best long, count_sum long"
    return texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(look_up, result)


def default_files() -> tuple[str, str]:
    """A byte-level BPE and a SentencePiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in each document."""
    return align_tokens(read_table(spark, folder, "documents"), *default_files())
