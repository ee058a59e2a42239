"""Groups of spelling variants: words of the corpus that differ by one letter.

A bit-sliced index holds, for each position and letter, the set of words with that letter there, as
bits. Reading a word letter by letter, intersections of these sets keep track of the words that agree
with it so far and, shifted by one position where a letter is missing or too many, of those with one
error. Each step works on 64 words at a time.

Two words with one error agree on either side of it. Words are cut into PARTS parts, and the index is
built anew for each group of words that agree on all parts but one, so no task sees all words. Within
a group an error counts only in that part and at the first letter that differs, so each pair of words
is found once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagemart.session import materialise_counted, reliable_checkpoint

RUN = r"[A-Za-z\x{00C0}-\x{00FF}]++"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as its variant.
DOMINANCE = 2
PARTS = 4
#: Words that share an index, about; groups of few words are put together up to this number.
INDEX_WORDS = 16_384
#: Words that are looked up at once.
READ_WORDS = 1024


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Letter runs of all texts with ASCII capitals in lower case, and how often each occurs: word, n."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(RUN), F.lit(0))).alias("run"))
    # Runs are counted as written first, so that few of them are left to be lower-cased.
    runs = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    words = runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def _part_starts(length: int) -> list[int]:
    """Where the parts of words of ``length`` letters begin, and the end of the last, which includes
    the place after the last letter."""
    return [length * k // PARTS for k in range(PARTS)] + [length + 1]


def _group_keys(length: Column) -> Column:
    """Groups of a word for pairs whose shorter word has ``length`` letters: one for each part, by all
    letters outside it."""
    word = F.col("word")
    keys = []
    for k in range(PARTS):
        start = F.floor(length * k / PARTS).cast("int")
        rest = F.greatest(length - F.floor(length * (k + 1) / PARTS).cast("int"), F.lit(0)) if k + 1 < PARTS else F.lit(0)
        outside = F.xxhash64(F.substr(word, F.lit(1), start), F.right(word, rest))
        keys.append(F.struct(length.alias("length"), F.lit(k).alias("part"), outside.alias("outside")))
    return F.array(*keys)


class PositionIndex:
    """Words with each letter at each position, as bits; ``at(i, letters)`` has a row for each letter."""

    def __init__(self, letters: np.ndarray):
        self.codes = np.unique(letters[letters > 0])
        n, width = letters.shape
        self.words = -(-n // 64)
        self.table = np.zeros((width + 1, len(self.codes) + 1, self.words), np.uint64)
        for i in range(width):
            for k in np.unique(np.searchsorted(self.codes, letters[letters[:, i] > 0, i])):
                self.table[i, k] = self.bits(letters[:, i] == self.codes[k])

    def bits(self, chosen: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.words * 64, bool)
        padded[: len(chosen)] = chosen
        return np.packbits(padded, bitorder="little").view("<u8")

    def at(self, position: int, letters: np.ndarray) -> np.ndarray:
        return self.table[position, np.searchsorted(self.codes, letters)]


def one_error_away(index: PositionIndex, short: np.ndarray, long: np.ndarray, read: np.ndarray, length: int, first: int, last: int) -> np.ndarray:
    """Bits of the indexed words that differ from each word of ``read`` (its letters as a row) by one
    error at a position from ``first`` up to ``last``.

    ``short`` marks the indexed words of ``length`` letters, and ``long`` those with one more. The
    words that are read have either length. Two words that both have one more are not compared.
    """
    letters = read.shape[1]
    same = np.full((len(read), index.words), ~np.uint64(0))
    replaced, added, missing = (np.zeros_like(same) for _ in range(3))
    for i in range(letters):
        here = index.at(i, read[:, i])
        wrong = same & ~here if first <= i < last else np.uint64(0)
        if letters == length:
            replaced = replaced & here | wrong
            added = (added | wrong) & index.at(i + 1, read[:, i])
        else:
            missing = missing & (index.at(i - 1, read[:, i]) if i else np.uint64(0)) | wrong
        same &= here
    if letters > length:
        return missing & short
    if first <= length < last:
        added |= same
    return replaced & short | added & long


def _near_in_group(group: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words in this group: how many, and the most frequent of them."""
    length, part = int(group["length"].iloc[0]), int(group["part"].iloc[0])
    group = group.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    letters = np.zeros((len(group), length + 1), np.uint32)
    for size in (length, length + 1):
        chosen = np.flatnonzero(group["word"].str.len() == size)
        letters[chosen, :size] = np.frombuffer("".join(group["word"].iloc[chosen]).encode("utf-32-le"), "<u4").reshape(-1, size)
    index, short = PositionIndex(letters), letters[:, length] == 0
    marks = index.bits(short), index.bits(~short)
    starts, found = _part_starts(length), []
    for size, rows in ((length, np.flatnonzero(short)), (length + 1, np.flatnonzero(~short))):
        for k in range(0, len(rows), READ_WORDS):
            at = rows[k : k + READ_WORDS]
            near = one_error_away(index, *marks, letters[at, :size], length, starts[part], starts[part + 1])
            n_near = np.bitwise_count(near).sum(1, dtype=np.int64)
            at, near, n_near = at[n_near > 0], near[n_near > 0], n_near[n_near > 0]
            # Words are in order of frequency, so the best one is the lowest bit.
            block = (near != 0).argmax(1)
            bits = near[np.arange(len(near)), block]
            best = 64 * block + np.bitwise_count((bits & -bits) - np.uint64(1))
            found.append(pd.DataFrame({"word": group["word"].to_numpy()[at], "n_near": n_near, "form_n": group["n"].to_numpy()[best], "form": group["word"].to_numpy()[best]}))
    return pd.concat(found)


def near_words(words: DataFrame, n_words: int) -> DataFrame:
    """Words with near words: word, n_near, and the most frequent near word as (minus its n, word)."""
    length = F.length("word")
    keys = F.concat(_group_keys(length), _group_keys(length - 1))
    groups = -(-n_words // INDEX_WORDS) or 1
    dealt = words.select("word", "n", F.inline(keys)).withColumn("bucket", F.pmod("outside", F.lit(groups))).drop("outside")
    found = dealt.groupBy("length", "part", "bucket").applyInPandas(_near_in_group, "word string, n_near bigint, form_n bigint, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word, root. Each round doubles the steps taken."""
    links = reliable_checkpoint(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    moved = 1
    while moved:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps, _, seen = materialise_counted(links.join(further, "root", "left"), moved=F.count("next"))
        links, moved = steps.select("word", F.coalesce("next", "root").alias("root")), seen["moved"]
    return links


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per frequent word: word, form, root, n, n_near and form_n.

    Near words differ by one letter that is replaced, missing or too many. A word's form is its most
    frequent near word (of equal ones the first by code points), if it is at least DOMINANCE times as
    frequent as the word; ``root`` is the last form that forms lead to, or the word itself. Null and
    empty texts have no words, and an empty table gives no rows. Repeated rows count each time.
    """
    words, n_words = materialise_counted(word_counts(docs, min_length, min_count))
    found = words.join(near_words(words, n_words), "word", "left")
    formed = -F.col("best.less") >= DOMINANCE * F.col("n")
    forms = reliable_checkpoint(
        found.select(
            "word",
            F.when(formed, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(formed, -F.col("best.less")).alias("form_n"),
        )
    )
    return forms.join(last_forms(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
