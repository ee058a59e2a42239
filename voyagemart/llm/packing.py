"""Packing of tokenised documents into training sequences by vector best-fit.

A sequence has room for so many tokens, documents and units of attention cost (the sum of squared
lengths, as attention stays within a document). Documents go in descending order of length, each
to the open sequence that it fills best under every constraint: the one with the largest weighted
dot product of need and room, or with the smallest norm of what is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.llm import word_arrays as wa
from voyagemart.llm.word_tokens import word_tokens
from voyagemart.session import materialise_counted

#: Closes each document.
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces that are packed together in one task. Only the last sequences of each such group may
#: stay part empty, so the loss over packing all at once is about one sequence in thousands.
GROUP_PIECES = 8192

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@dataclass(frozen=True)
class Room:
    """Capacities of a sequence and how the best one is chosen: ``residual`` or ``dot``."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    choice: str = "residual"


def token_pieces(docs: DataFrame, tokenizer: str, longest: int) -> DataFrame:
    """Lengths and checksums of each document's ids, cut after every ``longest`` tokens."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        for batch in wa.slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), longest):
                    part = ids[start : start + longest]
                    rows.append((doc_id, start // longest, start, len(part), zlib.crc32(part.tobytes())))
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return wa.map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")), encode, PIECES)


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; a piece that no sequence admits stands alone."""
    most = np.array([room.tokens, room.documents, room.attention], float)
    weights = np.array(room.weights)
    left, number, used = np.empty((1024, 3)), np.empty(1024, np.int64), 0
    sequence, offset, sequences = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for k in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[k], 1, lengths[k] ** 2], float)
        fits = np.flatnonzero((left[:used] >= need).all(axis=1))
        if len(fits):
            rest = left[fits] / most
            score = -(rest * (need / most)) @ weights if room.choice == "dot" else ((rest - need / most) ** 2) @ weights
            at = fits[np.argmin(score)]
        else:
            if used == len(left):
                left, number = np.concatenate([left, np.empty_like(left)]), np.concatenate([number, np.empty_like(number)])
            at, used = used, used + 1
            left[at], number[at], sequences = most, sequences, sequences + 1
        sequence[k], offset[k] = number[at], room.tokens - left[at, 0]
        left[at] -= need
        if (left[at] <= 0).any():  # nothing fits any more
            used -= 1
            left[at], number[at] = left[used], number[used]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str | None = None, room: Room = Room()) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``tokenizer`` is the path of a ``tokenizers`` file, by default the word-level one in the folder
    that TOKENIZER_DIR names. A null or empty text is its end mark alone. Only documents of more
    than ``room.tokens`` tokens are cut. Repeated rows are packed as often as they occur.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces, n = materialise_counted(token_pieces(docs, tokenizer, room.tokens))
    groups = -(-n // GROUP_PIECES) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(group["length"].to_numpy(), room)
        return group.assign(sequence_id=(group["pack_group"].to_numpy() << 32) + sequence, offset=offset).drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, f"{PIECES}, sequence_id bigint, offset bigint")
