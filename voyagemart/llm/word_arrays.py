"""Words of whole Arrow batches as NumPy arrays.

Operators that look at every word of every text run inside ``mapInArrow`` and work on the UTF-8
bytes of a batch at once, so Python never loops over words. A word is a run of characters other
than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20

IS_WHITE = np.zeros(256, bool)
IS_WHITE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of a batch: ``distinct[codes[i]]`` is word i, row r has words ``rows[r]:rows[r+1]``."""

    codes: np.ndarray
    distinct: pa.Array
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` whose Python workers also look for this package where the driver found it,
    so that a checkout works without being installed."""
    environment, root = df.sparkSession.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    paths = [x for x in environment.get("PYTHONPATH", "").split(os.pathsep) if x]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return df.mapInArrow(function, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text; a longer text stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        row = 0
        while row < len(size):
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the offsets of each text; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Values that lie end to end in ``data``, each from its start to the next one's."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def split_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None, cuts: np.ndarray | None = None) -> Words:
    """Words of each row. ``kinds`` and ``cuts`` also end a word between two bytes b and c where
    ``cuts[kinds[b], kinds[c]]`` is set."""
    at = np.flatnonzero(~IS_WHITE[data])
    solid = data[at]
    first = np.ones(len(at), bool)
    first[1:] = np.diff(at) != 1
    if cuts is not None and len(at):
        kind = kinds[solid]
        first[1:] |= cuts[kind[:-1], kind[1:]]
    row_at = np.searchsorted(at, offsets)
    first[row_at[row_at < len(at)]] = True
    starts = np.flatnonzero(first)
    encoded = binary_array(solid, starts).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary, np.searchsorted(starts, row_at))


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def combined(*codes: np.ndarray) -> np.ndarray:
    """One code for each combination of codes, equal exactly where all of them are equal."""
    out = codes[0]
    for more in codes[1:]:
        if not len(out):
            return out
        width = int(more.max()) + 1
        if (int(out.max()) + 1) * width >= 2**63:
            out = pd.factorize(out)[0].astype(np.int64)
        out = out * width + more
    return out


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a window of ``length`` words of one row begins, and their rows."""
    row = words.row_of_word()
    begin = np.flatnonzero(np.arange(len(row)) + length <= words.rows[1:][row])
    return begin, row[begin]
