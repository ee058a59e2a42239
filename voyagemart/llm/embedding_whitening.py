"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The rows X, centred on their mean, stay in Spark's tasks. Each pass over them multiplies a few
directions by X and the outcome by X transposed, and sends back sums as large as those directions.
The driver keeps two orthonormal bases, in which X is a small bidiagonal matrix; its singular
values and vectors are the deviations and components of the embeddings.

Directions go in blocks as large as the number of components asked for. That takes as many times
fewer passes, and it finds components of equal deviation, which a single start vector can't tell
apart. The left basis has an entry for each row of X, so it is never stored: each of its vectors is
X times a known vector, and its products with others follow from the sums of earlier passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.llm.word_arrays import map_batches
from voyagemart.session import materialise_counted

COMPONENTS = 8
#: Entries become whole numbers: ``floor(SCALE * entry) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
#: Components are accepted once X maps them onto themselves with at most this error, as a share of
#: the largest singular value.
TOLERANCE = 1e-13
#: Directions in which X is this much weaker than in its strongest one count as flat.
FLAT = 1e-7
RESULT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """What whitening has learned: ``components`` are columns, ``deviations`` their standard
    deviations, and ``explained`` their shares of the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ (self.components / self.deviations)


def whole_number_rows(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Stored table of vec_id and the vector's whole numbers as doubles, and the vectors' length.

    Vectors that are null, hold a null or non-finite entry, or are shorter than the longest one are
    left out.
    """

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("embedding")))
            vectors = batch.column("embedding")
            lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
            entries = vectors.flatten().to_numpy(zero_copy_only=False)  # null becomes NaN
            ends = np.concatenate([[0], np.cumsum(lengths)])
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])[ends]
            good = (np.diff(bad) == 0) & (lengths > 0)
            data = np.ascontiguousarray((np.floor(SCALE * entries[np.repeat(good, lengths)]) + SHIFT).astype("<f8"))
            offsets = np.concatenate([[0], 8 * np.cumsum(lengths[good])]).astype(np.int32)
            rows = pa.Array.from_buffers(pa.binary(), int(good.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.record_batch([batch.column("vec_id").filter(pa.array(good)), rows], ["vec_id", "row"])

    source = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows, _, seen = materialise_counted(map_batches(source, convert, "vec_id bigint, row binary"), longest=F.max(F.octet_length("row")))
    longest = seen["longest"] or 0
    return rows.where(F.octet_length("row") == longest), longest // 8


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    rows = batch.column("row")
    _, offsets, data = rows.buffers()
    start = np.frombuffer(offsets, np.int32)[rows.offset] if len(rows) else 0
    return np.frombuffer(data or b"", "<f8", len(rows) * width, start).reshape(-1, width)


def sum_over_rows(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of the flat arrays that ``part`` makes of each batch of rows. Tasks add up their own
    batches, so what is shuffled and collected doesn't grow with the rows."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + part(_matrix(batch, width))
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["entry", "value"])

    sums = map_batches(rows.select("row"), add, f"entry int, value {kind}").groupBy("entry").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("entry")["value"].to_numpy()


def _orthogonal(block: np.ndarray, basis: np.ndarray, least: float) -> np.ndarray:
    """Orthonormal directions of ``block`` outside ``basis``; those shorter than ``least`` are left out."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, size, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, size > least]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and singular values of X, largest first.

    ``multiply(w)`` returns X'(Xw) and (Xw)'(Xw). The bases are V and U = XW, with T = X'U. Every new
    block of either is made orthogonal to all before it.
    """
    start = np.random.default_rng(7).standard_normal((width, min(components, width)))
    v = np.zeros((width, 0))
    w, t = v, v
    small = np.zeros((0, 0))
    block, largest = _orthogonal(start, v, 0.0), 0.0
    while True:
        along = t.T @ block
        ahead = block - w @ along
        again = t.T @ ahead
        along, ahead = along + again, ahead - w @ again
        back, squares = multiply(ahead)
        size, turn = np.linalg.eigh(squares)
        largest = max(largest, float(np.sqrt(max(size[-1], 0.0))))
        turn, size = turn[:, size > (FLAT * largest) ** 2], np.sqrt(size[size > (FLAT * largest) ** 2])
        # X times the new block of V is U times this column of the bidiagonal matrix.
        small = np.block([[small, along], [np.zeros((len(size), small.shape[1])), (turn * size).T]])
        v, w, t = np.hstack([v, block]), np.hstack([w, ahead @ turn / size]), np.hstack([t, back @ turn / size])
        left, values, right = np.linalg.svd(small, full_matrices=False)
        most = int((values[:components] > FLAT * largest).sum())
        missed = t @ left[:, :most]
        missed = missed - v @ (v.T @ missed)
        if v.shape[1] < width and len(size):
            block = _orthogonal(t[:, -len(size) :], v, TOLERANCE * largest)[:, : width - v.shape[1]]
        if v.shape[1] == width or not len(size) or not block.shape[1] or (most == components and np.abs(missed).max() <= TOLERANCE * largest):
            return v @ right[:most].T, values[:most]


def learn_whitening(rows: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Components of the stored rows; none where there are no rows."""
    if not width:
        return None
    n_and_sums = sum_over_rows(rows, width, lambda x: np.append(x.astype(np.int64).sum(0), len(x)), "bigint")
    n, sums = int(n_and_sums[-1]), n_and_sums[:-1]
    mean = sums / n

    def multiply(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def products(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ w
            return np.append(x.T @ u, u.T @ u)

        out = sum_over_rows(rows, width, products).reshape(-1, w.shape[1])
        return out[:width], out[width:]

    total = sum_over_rows(rows, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0]
    if not total:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    found, values = bidiagonalise(multiply, width, components)
    return Whitening(n, sums, found, values / np.sqrt(n), values**2 / total)


def _deviation(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n * x - S)^2 over the dimensions, exact; null where it doesn't fit 64 bits."""
    apart = n * rows.astype(np.int64) - sums
    fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
    return pa.array((apart**2).sum(1), mask=~fits)


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per embedding and component: vec_id, component (from 1, by falling deviation), n
    (embeddings used), deviation (n squared times the squared distance from the mean), whitened,
    explained (the component's share of the variance) and identity_error (how far the covariance of
    the whitened values is from the identity, one value for all).

    Embeddings that are null, hold null or non-finite entries, or are shorter than the longest one
    have no rows. Components without variance are left out, so equal embeddings, or a single one,
    give no rows either. Repeated rows count, and come back, as often as they occur.
    """
    rows, width = whole_number_rows(embeddings)
    learned = learn_whitening(rows, width, components)
    if learned is None or not len(learned.deviations):
        return embeddings.sparkSession.createDataFrame([], RESULT)
    k = len(learned.deviations)

    def products(x: np.ndarray) -> np.ndarray:
        white = learned.whiten(x)
        return np.append(white.T @ white, white.sum(0))

    sums = sum_over_rows(rows, width, products).reshape(k + 1, k) / learned.n
    error = float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max())

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, learned.n)),
                _deviation(x, learned.n, learned.sums).take(each),
                pa.array(learned.whiten(x).ravel()),
                pa.array(np.tile(learned.explained, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(rows, whiten, RESULT)
