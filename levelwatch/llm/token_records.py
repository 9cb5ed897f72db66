"""Token ids as length-delimited binary records, with a separate offset index.

A shard file is a sequence of records: the payload's length (8 bytes, little endian), the
masked CRC-32C of those 8 bytes, the payload, and the masked CRC-32C of the payload; this
is the framing of TFRecord files. A payload holds one document's token ids as unsigned
little-endian integers, of 16 bits if all ids of the tokenizer fit, else of 32. The index is a Parquet table with one row per record, so
records can be read in any order, for example shuffled, without scanning the shards.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections import ChainMap
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, pre_tokenizers

from levelwatch.llm.crc32c import crc32c, masked
from levelwatch.llm.storage import attempt_name, create, open_shared
from levelwatch.llm.texts import text_of
from levelwatch.session import run_dir
from levelwatch.sources.tables import read_table

END_ID = 2
# Distinct words whose ids a Python worker remembers, about 200 bytes each.
_MEMO_WORDS = 800_000
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
_PLAIN_WORD = re.compile(f"[A-Za-z{_ACCENTED}{_ACCENTED[:-2].upper()}]+").fullmatch
_ENTRY = pa.schema([("doc_id", pa.int64()), ("shard", pa.string()), ("offset", pa.int64()),
                    ("n_tokens", pa.int64()), ("id_bytes", pa.int32()), ("start_in_shard", pa.int64())])


def frame(payloads: list[bytes]) -> list[bytes]:
    """The records of some payloads: length, its checksum, payload, its checksum."""
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    sums = zip(masked(crc32c(lengths)).tolist(), masked(crc32c(payloads)).tolist(), strict=True)
    return [n + struct.pack("<I", a) + p + struct.pack("<I", b) for n, p, (a, b) in zip(lengths, payloads, sums, strict=True)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The payloads of records; a wrong length or checksum is an error."""
    payloads = [r[12:-4] for r in records]
    if b"".join(frame(payloads)) != b"".join(records):
        raise ValueError("A record does not match its length or checksum: the shard file is damaged")
    return payloads


class _Encoder:
    """Token ids of whole texts, as unsigned little-endian integers of 2 or 4 bytes."""

    def __init__(self, model: str, by_word: bool, id_bytes: int):
        self.id_kind, self.letter_kind = (f"<u{id_bytes}", "H" if id_bytes == 2 else "I")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(model)
        self.by_word = by_word
        self.known: dict[str, bytes] = {}
        self.marks = {"": b""} | dict(zip(".,", self._whole([".", ","]), strict=True))
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in _ACCENTED}

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._whole(texts.to_pylist())
        # Lower case shares entries between writings, but could turn text into a special token.
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(lower)
        coded = words.flatten().dictionary_encode()
        ids = pa.array(self._of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        _, places, data = ids.buffers()
        edges = np.frombuffer(places, np.int64)[words.offsets.to_numpy()].tolist() if data else [0] * (len(texts) + 1)
        view = memoryview(data or b"")
        return [bytes(view[a:b]) for a, b in zip(edges, edges[1:])]

    def _of_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; those of new ones are remembered."""
        new = [w for w in words if w not in self.known]
        known = ChainMap({}, self.known) if len(self.known) + len(new) > _MEMO_WORDS else self.known
        other = []
        for word in new:
            # A last mark is a piece of its own.
            letters, mark = (word[:-1], word[-1:]) if word[-1:] in self.marks else (word, "")
            if _PLAIN_WORD(letters):
                known[word] = self._letters(letters.lower()) + self.marks[mark]
            else:
                other.append(word)
        known.update(zip(other, self._whole(other), strict=True))
        return [known[w] for w in words]

    def _letters(self, word: str) -> bytes:
        pieces = self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.spelling))
        return array(self.letter_kind, [p.id for p in pieces]).tobytes()

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.id_kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def write_token_records(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = END_ID,
                        by_word: bool = False) -> DataFrame:
    """Encode the whole texts and write them to ``folder`` in ascending doc_id order; returns the index.

    The index has doc_id, shard (file), offset, n_tokens, id_bytes (width of an id) and start
    (tokens of all documents before this one). ``end_id`` is appended to every document; None appends nothing.
    Documents without id come first, equal ids are ordered by text, and each repeated row
    is a record of its own. A null text has no ids but the end id. No documents give an
    empty index. Other columns are ignored.

    ``by_word`` is for tokenizers that lower-case, discard white space and take a run of
    letters as one piece and other marks as pieces of their own. The ids of a text are then
    those of its words one after the other, and each distinct word is encoded once.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    # A Python worker keeps what it reads from a broadcast, so it builds its encoder once.
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})
    largest = max(Tokenizer.from_str(model).get_vocab_size(with_added_tokens=True) - 1, end_id or 0)
    id_bytes = 2 if largest < 1 << 16 else 4
    end = b"" if end_id is None else end_id.to_bytes(id_bytes, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = _Encoder(shared.value["model"], by_word, id_bytes)
        encoder = shared.value["encoder"]
        shard = f"{folder}/{attempt_name('tokens')}.records"
        file, offset, start = None, 0, 0
        for batch in batches:
            file = file or create(shard)
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                payloads = [ids + end for ids in encoder.encode(part["text"])]
                rows = []
                for doc_id, record in zip(part["doc_id"].to_pylist(), frame(payloads), strict=True):
                    file.write(record)
                    n_tokens = (len(record) - 16) // id_bytes
                    rows.append((doc_id, shard, offset, n_tokens, id_bytes, start))
                    offset, start = offset + len(record), start + n_tokens
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ENTRY.types)], schema=_ENTRY)
        if file:
            file.close()

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text"))
    kinds = "doc_id long, shard string, offset long, n_tokens long, id_bytes int, start_in_shard long"
    ordered.mapInArrow(write, kinds).write.parquet(f"{folder}/entries")

    entries = documents.sparkSession.read.parquet(f"{folder}/entries")
    # One row per shard; shard names sort as their partitions do.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start")))
    index = entries.join(shards, "shard").select(
        "doc_id", "shard", "offset", "n_tokens", "id_bytes", (F.col("shard_start") + F.col("start_in_shard")).alias("start"))
    index.write.parquet(f"{folder}/index")
    return read_index(documents.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index of a folder of token records."""
    return spark.read.parquet(f"{folder}/index")


def read_token_records(index: DataFrame) -> DataFrame:
    """The index rows with ``ids``: the token ids, 4 bytes each, little endian; checksums are verified.

    Rows are read in the order they have within their partition, so an index that was
    shuffled gives shuffled documents. Other columns of the index stay;
    one named ``ids`` is replaced.
    """
    index = index.drop("ids")
    schema = StructType([*index.schema.fields, StructField("ids", BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                records = []
                widths = batch["id_bytes"].to_pylist()
                for shard, offset, n_tokens, width in zip(*(batch[c].to_pylist() for c in ("shard", "offset", "n_tokens")), widths, strict=True):
                    if shard != name:
                        name, file = shard, open_shared(shard)
                    file.seek(offset)
                    records.append(file.read(16 + width * n_tokens))
                ids = [np.frombuffer(p, f"<u{width}").astype("<u4").tobytes() for p, width in zip(unframe(records), widths, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    return index.mapInArrow(read, schema)


def shuffled(index: DataFrame, seed: int) -> DataFrame:
    """The index in an order drawn by ``seed``, for reads in training order."""
    return index.orderBy(F.xxhash64(F.lit(seed), "shard", "offset"))


def in_file_order(index: DataFrame) -> DataFrame:
    """The index with each shard's rows together, in the order they are stored."""
    shards = max(1, index.select("shard").distinct().count())
    return index.repartition(2 * shards, "shard").sortWithinPartitions("shard", "offset")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the corpus's token stream, read back from the record files."""
    index = write_token_records(read_table(spark, folder, "documents"), run_dir(spark, "token_records"),
                                default_tokenizer(), by_word=True)
    return read_token_records(in_file_order(index)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
