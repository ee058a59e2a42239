"""Quality rules: length, repetition, and divergence from what a language's texts look like.

A document's histogram of character classes and its histogram of common words are compared with
those of its language over the whole corpus; without a known language, the nearest one counts. The Jensen-Shannon distance (base 2, 0 to 1) is small
for ordinary prose and large for tables, shouting, symbol noise and word lists. Short texts have
rough histograms, so the two distances only count from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.llm import word_arrays as wa

SYMBOLS = "#*$%&|<>"
#: Classes of characters: lower-case letter, capital, letter beyond ASCII, digit, white space,
#: sentence punctuation, any other sign; the last code marks bytes that continue a character.
N_CLASSES = 7
CLASS_OF_BYTE = np.full(256, 6, np.int64)
CLASS_OF_BYTE[[*b"abcdefghijklmnopqrstuvwxyz"]] = 0
CLASS_OF_BYTE[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
CLASS_OF_BYTE[0xC0:] = 2
CLASS_OF_BYTE[[*b"0123456789"]] = 3
CLASS_OF_BYTE[wa.IS_WHITE] = 4
CLASS_OF_BYTE[[*b".,;:!?'\"()-"]] = 5
CLASS_OF_BYTE[0x80:0xC0] = N_CLASSES
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[[*SYMBOLS.encode()]] = True
PUNCTUATION = ".,;:!?'\"()-" + SYMBOLS
#: Language name of documents without one. They shape a reference of their own, so that texts in a
#: language that is never named have one too.
UNNAMED = ""

MEASURES = "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, class_distance double, word_distance double, kept boolean"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules. The distance of character classes counts for texts of at least
    ``min_class_words`` words, that of common words from ``min_common_words`` on.
    Texts with more than ``max_reference_symbols`` percent of symbols are judged like all others,
    but do not shape the references. Every text's words are looked up among the ``common_words`` of its
    own language and of the ``large_languages`` with the most text."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_class_words: int = 50
    max_class_distance: float = 0.185
    min_common_words: int = 100
    max_word_distance: float = 0.8
    max_reference_symbols: int = 1
    common_words: int = 100
    large_languages: int = 64


@dataclass
class References:
    """Histograms of every language, one row of ``classes`` for each of ``languages``. ``words`` holds the
    common words of all of them, and ``in_large`` tells which are common in a large language. ``at`` lists
    the languages of each word as word * number of languages + language, in order, and ``share`` how
    much of the language's common words it makes up. A language takes about 10 KB."""

    languages: list[str]
    classes: np.ndarray
    words: list[str]
    in_large: np.ndarray
    at: np.ndarray
    share: np.ndarray


def base_measures(data: np.ndarray, offsets: np.ndarray, words: wa.Words) -> dict[str, np.ndarray]:
    """Counts of the fixed rules for each row."""
    n = len(offsets) - 1
    whole = (data & 0xC0) != 0x80
    return {
        "n_words": words.counts,
        "word_chars": wa.per_row(whole & ~wa.IS_WHITE[data], offsets),
        "n_symbols": wa.per_row(IS_SYMBOL[data], offsets),
        "n_dup_lines": _repeated_lines(data, offsets, n),
        "n_repeat_words": _repeated_words(words, n),
    }


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.append(starts[1:], len(data))
    filled = np.concatenate([[0], np.cumsum(~wa.IS_WHITE[data])])
    has_word = filled[ends] > filled[starts]
    lines = wa.binary_array(data[data != 0x0A], starts - np.searchsorted(breaks, starts))
    row = np.searchsorted(offsets, starts[has_word], side="right") - 1
    codes = lines.filter(pa.array(has_word)).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return np.bincount(row[pd.Series(wa.combined(row, codes)).duplicated().to_numpy()], minlength=n)


def _repeated_words(words: wa.Words, n: int) -> np.ndarray:
    begin, row = wa.windows(words, 3)
    if not len(begin):
        return np.zeros(n, np.int64)
    window = pd.factorize(wa.combined(words.codes[begin], words.codes[begin + 1], words.codes[begin + 2]))[0].astype(np.int64)
    again = np.bincount(window)[window] > 1
    begin, row, window = begin[again], row[again], window[again]
    begin = begin[pd.Series(wa.combined(row, window)).duplicated(keep=False).to_numpy()]
    covered = np.zeros(len(words.codes), bool)
    for k in range(3):
        covered[begin + k] = True
    return wa.per_row(covered, words.rows)


def base_failed(counts: dict[str, np.ndarray], rules: Rules) -> np.ndarray:
    return (counts["n_words"] < rules.min_words) | (100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"])


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n, width = len(offsets) - 1, N_CLASSES + 1
    row = np.repeat(np.arange(n) * width, np.diff(offsets))
    return np.bincount(row + CLASS_OF_BYTE[data], minlength=n * width).reshape(n, width)[:, :N_CLASSES]


def _plain(words: wa.Words) -> pa.Array:
    """The distinct words in lower case without punctuation at their ends."""
    return pc.ascii_trim(pc.utf8_lower(words.distinct.cast(pa.string())), PUNCTUATION)


def _languages(batch: pa.RecordBatch) -> pa.Array:
    return pc.fill_null(batch.column("lang").cast(pa.string()), UNNAMED)


def corpus_references(docs: DataFrame, rules: Rules = Rules()) -> References:
    """Histograms of each language over all documents that pass the fixed rules and hold few
    symbols. Words are counted per batch first, so one row per distinct word and batch is
    shuffled; only the common words of each language reach the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches, most=2 * wa.SLICE_BYTES):
            data, offsets = wa.text_bytes(batch.column("text"))
            words = wa.split_words(data, offsets)
            counts = base_measures(data, offsets, words)
            good = ~base_failed(counts, rules) & (100 * counts["n_symbols"] <= rules.max_reference_symbols * counts["word_chars"])
            lang = _languages(batch).dictionary_encode()
            code = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            classes = _class_counts(data, offsets)
            for k, name in enumerate(lang.dictionary.to_pylist()):
                rows = good & (code == k)
                n = np.bincount(words.codes[np.repeat(rows, words.counts)], minlength=len(words.distinct))
                used = np.flatnonzero(n)
                yield pa.record_batch([pa.array([name] * len(used), pa.string()), _plain(words).take(pa.array(used)), pa.array([None] * len(used), pa.int32()), pa.array(n[used])], ["lang", "word", "class", "n"])
                yield pa.record_batch([pa.array([name] * N_CLASSES), pa.array([None] * N_CLASSES, pa.string()), pa.array(range(N_CLASSES), pa.int32()), pa.array(classes[rows].sum(axis=0))], ["lang", "word", "class", "n"])

    counted = wa.map_batches(docs.select(F.col("text").cast("string"), F.col("lang").cast("string")), count, "lang string, word string, class int, n bigint")
    counted = counted.groupBy("lang", "word", "class").agg(F.sum("n").alias("n"))
    ranked = counted.withColumn("place", F.row_number().over(Window.partitionBy("lang", F.col("class").isNull()).orderBy(F.desc("n"), "word", "class")))
    top = ranked.where(F.col("place") <= max(rules.common_words, N_CLASSES)).toPandas()
    return _as_references(top, rules)


def _as_references(top: pd.DataFrame, rules: Rules) -> References:
    """``top`` has the class counts and the commonest words of each language."""
    classes = top[top["class"].notna()].pivot_table(index="lang", columns="class", values="n", aggfunc="sum", fill_value=0).reindex(columns=range(N_CLASSES), fill_value=0)
    classes = classes.loc[classes.sum(axis=1).sort_values(ascending=False, kind="stable").loc[lambda n: n > 0].index]
    words = top[top["class"].isna() & top["lang"].isin(classes.index)].sort_values(["lang", "n", "word"], ascending=[True, False, True]).groupby("lang").head(rules.common_words)
    word, names = pd.factorize(words["word"])
    lang = classes.index.get_indexer(words["lang"])
    in_large = np.zeros(len(names), bool)
    in_large[word[lang < rules.large_languages]] = True
    at = word * len(classes) + lang
    order = np.argsort(at)
    share = (words["n"] / words.groupby("lang")["n"].transform("sum")).to_numpy(float)
    return References(classes.index.tolist(), classes.to_numpy(float), [str(w) for w in names], in_large, at[order], share[order])


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance between rows of counts; 0 where a row of either side is empty."""
    sums = p.sum(axis=1), q.sum(axis=1)
    p, q = (x / np.maximum(s, 1e-300)[:, None] for x, s in zip((p, q), sums, strict=True))
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.where((sums[0] > 0) & (sums[1] > 0), np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1)), 0.0)


def _class_distance(found: np.ndarray, lang: np.ndarray, references: References) -> np.ndarray:
    """Distance of each row to its language, or to the nearest one where ``lang`` is -1."""
    out, unknown = distance(found, references.classes[lang]), lang < 0
    if unknown.any():
        out[unknown] = np.min([distance(found[unknown], x[None]) for x in references.classes], axis=0)
    return out


def _word_distance(row: np.ndarray, word: np.ndarray, lang: np.ndarray, references: References) -> np.ndarray:
    """The same for common words; word i of the texts is ``word[i]`` and stands in ``row[i]``.

    Only words that a text shares with a language are looked at: all others add what they weigh, so
    the distance squared is 1 less what the shared ones save.
    """
    n_words, n_lang = len(references.words), len(references.languages)
    cells, n = np.unique(row * n_words + word, return_counts=True)
    row, word = np.divmod(cells, n_words)
    in_large = references.in_large[word]
    begin = np.searchsorted(references.at, word * n_lang + np.maximum(lang[row], 0))
    end = np.searchsorted(references.at, word * n_lang + np.where(lang[row] < 0, n_lang - 1, lang[row]), side="right")
    # One entry for each word of a row and each language to compare it with.
    cell = np.repeat(np.arange(len(cells)), end - begin)
    entry = np.arange(len(cell)) + np.repeat(end - np.cumsum(end - begin), end - begin)
    pairs, pair = np.unique(row[cell] * n_lang + references.at[entry] % n_lang, return_inverse=True)
    total = np.bincount(row, n * in_large, len(lang))[pairs // n_lang] + np.bincount(pair, (n * ~in_large)[cell], len(pairs))
    p, q = n[cell] / total[pair], references.share[entry]
    saved = np.bincount(pair, p * np.log2(p / (p + q)) + q * np.log2(q / (p + q)), len(pairs))
    out = np.ones(len(lang))
    np.minimum.at(out, pairs // n_lang, np.sqrt(np.clip(1 + saved / 2, 0, 1)))
    return out


def _judged(batch: pa.RecordBatch, references: References, rules: Rules) -> dict[str, np.ndarray]:
    data, offsets = wa.text_bytes(batch.column("text"))
    words = wa.split_words(data, offsets)
    out = base_measures(data, offsets, words)
    out["base_failed"] = base_failed(out, rules)
    out["class_distance"] = out["word_distance"] = np.zeros(batch.num_rows)
    if references.languages:
        names = pa.array([None if x == UNNAMED else x for x in references.languages], pa.string())
        lang = pc.fill_null(pc.index_in(_languages(batch), value_set=names), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        out["class_distance"] = _class_distance(_class_counts(data, offsets), lang, references)
        place = pc.fill_null(pc.index_in(_plain(words), value_set=pa.array(references.words, pa.string())), -1).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
        out["word_distance"] = _word_distance(words.row_of_word()[place >= 0], place[place >= 0], lang, references)
    odd_signs = (out["class_distance"] > rules.max_class_distance) & (out["n_words"] >= rules.min_class_words)
    odd_words = (out["word_distance"] > rules.max_word_distance) & (out["n_words"] >= rules.min_common_words)
    out["kept"] = ~out["base_failed"] & ~odd_signs & ~odd_words
    return out


def quality_measures(docs: DataFrame, rules: Rules = Rules(), references: References | None = None) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    A null text counts as empty and fails; a text whose language is null or has no
    reference is compared with the nearest language; repeated rows are judged alike. Other columns of ``docs`` are not read.
    """
    references = references or corpus_references(docs, rules)
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches):
            found = _judged(batch, references, rules) | {"doc_id": batch.column("doc_id")}
            yield pa.record_batch([pa.array(found[x]) if x != "doc_id" else found[x] for x in names], names)

    return wa.map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("lang").cast("string")), judge, MEASURES)


def keep_good(docs: DataFrame, rules: Rules = Rules(), references: References | None = None) -> DataFrame:
    """The documents that pass, with all their columns."""
    references = references or corpus_references(docs, rules)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches):
            yield batch.filter(pa.array(_judged(batch, references, rules)["kept"]))

    return wa.map_batches(docs, judge, docs.schema)
