"""Token counts of a document's sections, with the whole document encoded once.

Tokens depend on what stands around them, so sections encoded one by one would not add up to their
document. Instead each token of the whole text has a span of characters, spans are joined with the
sections' intervals, and a rule says who gets a token that crosses a border.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.llm import word_arrays as wa

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How texts of this vocabulary are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A token that crosses borders goes to the section where it begins, to the one with most of its
#: characters (the first of equals), or to all of them by their share of its characters.
RULES = ("first", "most", "share")
COUNTS = "doc_id bigint, section int, start bigint, end bigint, n_tokens double, n_crossing bigint"


@lru_cache(maxsize=2)
def encoding(path: str):
    """A worker's encoder, and the number of bytes of each token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(x) for x in ranks]
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def token_spans(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token. Tokens lie end to end over the text's bytes; one
    that holds part of a character spans that character."""
    characters = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(sizes)
    return characters[ends - sizes], characters[ends - 1]


def attribute(first: np.ndarray, last: np.ndarray, borders: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of those that touch it cross a border. Section k runs
    from ``borders[k]`` to the next border."""
    n = len(borders) - 1
    a, b = (np.searchsorted(borders[:-1], x, side="right") - 1 for x in (first, last))
    counts, crossing = np.bincount(a[a == b], minlength=n).astype(float), np.zeros(n, np.int64)
    for k in np.flatnonzero(a != b):
        touched = np.arange(a[k], b[k] + 1)
        part = np.minimum(borders[touched + 1], last[k] + 1) - np.maximum(borders[touched], first[k])
        crossing[touched] += 1
        if rule == "share":
            counts[touched] += part / part.sum()
        else:
            counts[touched[np.argmax(part) if rule == "most" else 0]] += 1
    return counts, crossing


def section_token_counts(docs: DataFrame, ranks: str | None = None, rule: str = "most") -> DataFrame:
    """One row per section, which is a line with its line feed: doc_id, section (from 0), start and
    end in characters, n_tokens, and n_crossing, its tokens that also touch other sections.

    A document's n_tokens sum to its number of tokens. Null and empty texts have one empty section
    without tokens. Repeated rows are counted as often as they occur. ``ranks`` is the path of a
    rank file, by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = encoding(ranks)
        for batch in wa.slices(batches):
            data, offsets = wa.text_bytes(batch.column("text"))
            columns = [[] for _ in range(6)]
            for k, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                own = data[offsets[k] : offsets[k + 1]]
                whole = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
                breaks = np.flatnonzero(own[:-1] == 0x0A) + 1
                borders = np.concatenate([[0], whole[breaks], whole[-1:]])
                ids = encoder.encode_to_numpy(text) if text else np.zeros(0, np.int64)
                counts, crossing = attribute(*token_spans(own, sizes[ids]), borders, rule)
                n = len(counts)
                for column, values in zip(columns, ([doc_id] * n, range(n), borders[:-1], borders[1:], counts, crossing), strict=True):
                    column.extend(values)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], [x.split()[0] for x in COUNTS.split(", ")])

    return wa.map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")), count, COUNTS)
