"""A count-min sketch that tells which hashes may occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame

from levelwatch.llm.hashing import mixed
from levelwatch.llm.storage import open_shared
from levelwatch.llm.texts import utf8
from levelwatch.session import run_dir

SKETCH_ROWS = 2
# Cells of a sketch row, as powers of two. Beyond the largest size the sketch lets more
# windows through to the second pass; the result stays the same.
CELLS_LEAST, CELLS_MOST = 20, 30
_SEGMENT = 16  # cells are sent in segments of this power of two


def _cells(windows: np.ndarray, row: int, power: int) -> np.ndarray:
    return (mixed(windows + np.uint64(row)) if row else windows) >> np.uint64(64 - power)


class Sketch(NamedTuple):
    """For each sketch row, the cells counted at least twice, as bits."""

    rows: list[np.ndarray]
    power: int

    def may_repeat(self, windows: np.ndarray) -> np.ndarray:
        """True for every hash that occurs twice, and for few others."""
        maybe = np.ones(len(windows), bool)
        for row, bits in enumerate(self.rows):
            cells = _cells(windows, row, self.power)
            maybe &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return maybe


def sketch_repeats(texts: DataFrame, hashes: Callable[[bytes], np.ndarray], n_hashes: int) -> Broadcast:
    """A sketch of the hashes that occur at least twice in the texts, given ``hashes`` of one text; see ``open_sketch``.

    ``n_hashes``, about how many there are in all, sets the number of cells: two to four for each.
    Each task sends only the cells it counted. The merged sketch stays in the shared work
    folder, where workers read it; it has a fixed largest size, 256 MB for both rows.
    """
    power = min(CELLS_MOST, max(CELLS_LEAST, (2 * n_hashes).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [hashes(t) for batch in batches for t in utf8(batch["text"])]
        windows = np.concatenate(found) if found else np.zeros(0, np.uint64)
        del found
        for row in range(SKETCH_ROWS):
            cells = np.sort(_cells(windows, row, power))
            cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[:len(cells)]]  # two of a cell are enough
            segments, starts = np.unique(cells >> np.uint64(_SEGMENT), return_index=True)
            low = cells.astype("<u2")
            parts = [p.tobytes() for p in np.split(low, starts[1:])] if len(cells) else []
            for i in range(0, len(parts), 500):
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(parts[i:i + 500]), pa.int32()), pa.array(segments[i:i + 500].astype(np.int32)),
                                                  pa.array(parts[i:i + 500], pa.binary())], ["row", "segment", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, counts = None, np.zeros(1 << _SEGMENT, np.int64)

        def repeated() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()),
                                               pa.array([np.packbits(counts >= 2, bitorder="little").tobytes()])], ["row", "segment", "cells"])

        for batch in batches:
            for row, segment, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (row, segment) != key:
                    if key:
                        yield repeated()
                    key, counts = (row, segment), np.zeros(1 << _SEGMENT, np.int64)
                counts += np.bincount(np.frombuffer(cells, "<u2"), minlength=1 << _SEGMENT)
        if key:
            yield repeated()

    kinds = "row int, segment int, cells binary"
    merged = (texts.select("text").mapInArrow(count, kinds).repartition("row", "segment").sortWithinPartitions("row", "segment").mapInArrow(merge, kinds))
    spark, folder = texts.sparkSession, run_dir(texts.sparkSession, "sketches")
    merged.write.parquet(folder)
    return spark.sparkContext.broadcast({"files": spark.read.schema(kinds).parquet(folder).inputFiles(), "power": power})


def open_sketch(shared: Broadcast) -> Sketch:
    """The sketch, in a task. A Python worker keeps what it reads from a broadcast, so it reads the files once."""
    known = shared.value
    if "sketch" not in known:
        size = (1 << _SEGMENT) // 8
        bits = [np.zeros((1 << known["power"]) // 8, np.uint8) for _ in range(SKETCH_ROWS)]
        for name in known["files"]:
            with open_shared(unquote(name)) as file:
                for batch in pq.ParquetFile(file).iter_batches(1000):
                    for row, segment, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        bits[row][segment * size:(segment + 1) * size] = np.frombuffer(cells, np.uint8)
        known["sketch"] = Sketch(bits, known["power"])
    return known["sketch"]
