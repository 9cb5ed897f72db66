"""Helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, the characters that bytes.split() separates words at.
SPACE_CLASS = r"\x20\x09-\x0D"


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def text_of(name: str = "text") -> Column:
    """The text column, null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or what follows from it by adding underscores until no column of the table has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded_sample(labelled: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the rows at most, chosen by a hash of ``key`` so that reruns agree."""
    rows = max(1, labelled.count())
    share = min(1.0, max_rows / rows)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000))
    return labelled.where(draw < int(1_000_000 * share))


def learnable(doc_id: str = "doc_id") -> Column:
    """True for the rows whose labels may be learned from: two thirds, by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1, F.lit(False))
