"""Token ids of whole texts by a BPE tokenizer, encoding each distinct word once where that is exact.

The word-level tokenizer drops white space and never joins letters with ASCII punctuation or digits, so a
text's ids are those of its pieces between such borders. Pieces repeat a lot: encoding only new
ones is several times faster than encoding texts, with the same ids. Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voyagemart.llm import word_arrays as wa

#: Kinds of bytes: ASCII letter, ASCII digit, ASCII sign, and what is left uncut: apostrophes,
#: which may join a contraction, and characters beyond ASCII, whose kind needs more than a byte.
KIND = np.full(256, 3, np.int8)
KIND[0x21:0x7F] = 2
KIND[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 0
KIND[[*b"0123456789"]] = 1
KIND[ord("'")] = 3
CUTS = np.array([[0, 1, 1, 0], [1, 1, 1, 0], [1, 1, 0, 0], [0, 0, 0, 0]], bool)
#: How the word-level tokenizer splits normalised text; nothing that joins these parts may be cut.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Special tokens are found in raw text before it is cut, so texts that hold one are encoded whole.
SPECIAL = "<|"
MAX_CACHED = 600_000


def splits_words(tokenizer: str) -> bool:
    """Whether the tokenizer file (its JSON text) is word-level: lower case, split by WORD_PATTERN."""
    parts = json.loads(tokenizer)
    normalizers = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
    steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    pattern = steps[0].get("pattern", {}).get("Regex")
    return normalizers == ["NFC", "Replace", "Lowercase"] and pattern == WORD_PATTERN and steps[0]["behavior"] == "Removed"


class WordTokens:
    """Encoder that remembers the ids of pieces it has seen."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = file.read()
        self.tokenizer, self.word_level = Tokenizer.from_str(content), splits_words(content)
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(1 << 20, np.uint32), np.zeros(1, np.int64)

    def _places(self, pieces: list[bytes]) -> np.ndarray:
        if len(self.place) > MAX_CACHED:
            self.forget()
        new = [x for x in pieces if x not in self.place]
        if new:
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)]
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            ends = self.ends[-1] + np.cumsum([len(x) for x in encoded])
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.ends[-1] : ends[-1]] = np.fromiter((i for x in encoded for i in x), np.uint32)
            self.ends = np.concatenate([self.ends, ends])
        return np.fromiter(map(self.place.__getitem__, pieces), np.int64, len(pieces))

    def _pieces(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A list of ids, and where in it those of each piece begin and how many they are."""
        place = self._places(distinct.to_pylist())
        return self.ids, self.ends[place], self.ends[place + 1] - self.ends[place]

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers; null counts as empty."""
        if not self.word_level:
            return self._whole(pc.fill_null(texts, "").to_pylist())
        data, offsets = wa.text_bytes(texts)
        words = wa.split_words(wa.ASCII_LOWER[data], offsets, KIND, CUTS)
        ids, begin, length = self._pieces(words.distinct)
        begin, length = begin[words.codes], length[words.codes]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = ids[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
        out = np.split(ids, ends[words.rows[1:-1]])
        special = np.flatnonzero(pc.fill_null(pc.match_substring(texts, SPECIAL), False).to_numpy(zero_copy_only=False))
        for k, whole in zip(special, self._whole(texts.take(pa.array(special)).to_pylist()), strict=True):
            out[k] = whole
        return out


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The encoder of a worker process, which later tasks use again."""
    return WordTokens(path)
