"""Spelling variants, token ids and whitened embeddings, against plain computations."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from voyagemart.llm import bpe_encoding, word_lexicon
from voyagemart.llm import embedding_whitening as ew
from voyagemart.llm import spelling_variants as sv

VECTORS = "vec_id bigint, embedding array<float>, n bigint, row string"
TEXTS = "doc_id bigint, text string, ids string, word string, n int"


def _one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _expected_variants(counts):
    near = {a: [b for b in counts if _one_error(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants(spark):
    # Made-up words over few letters, so that many are near each other in several ways.
    rng = random.Random(4)
    words = ["".join(rng.choices("aabé", k=rng.choice([4, 5, 5, 6, 7, 8]))) for _ in range(150)]
    words += ["harbour", "harbor", "arbour", "harbours", "x" * 300, "x" * 301]
    drawn = Counter({w: rng.choice([1, 2, 3, 4, 8, 20, 70]) for w in words})
    texts = [None, "", "12 ..."] + [f"{w}, {w.replace('a', 'A')}!" for w, n in drawn.items() for _ in range(n)]
    counts = {w: 2 * n for w, n in drawn.items() if len(w) >= 5 and 2 * n >= 3}
    docs = spark.createDataFrame([(k % 40, t, "clash", "clash", 1) for k, t in enumerate(texts)], TEXTS)
    got = [tuple(r) for r in sv.spelling_variants(docs).collect()]
    assert len(got) == len(counts) and set(got) == _expected_variants(counts)
    assert sv.spelling_variants(docs.limit(0)).count() == 0


def test_large_groups_are_read_in_slices(monkeypatch, spark):
    monkeypatch.setattr(sv, "READ_WORDS", 7)
    words = {f"ship{a}{b}": 1 + ord(a) * ord(b) % 50 for a in "abcdefghijk" for b in "abcdefghijk"}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    got = {r["word"]: (r["n_near"], r["best"]["form"]) for r in sv.near_words(table, len(words)).collect()}
    for word in words:
        near = [x for x in words if _one_error(word, x)]
        assert got[word] == (len(near), min(near, key=lambda x: (-words[x], x)))


def test_lexicon_numbers_its_words(scratch):
    rng = random.Random(8)
    words = sorted({bytes(rng.choices(b"abc\x00\xff", k=rng.randrange(1, 7))) for _ in range(3000)})
    known, ids = words[::2], [list(range(k % 5)) for k in range(len(words[::2]))]
    with open(f"{scratch}/lexicon.npy", "wb") as file:
        file.write(word_lexicon.compile_lexicon(known, ids))
    lexicon = word_lexicon.Lexicon(f"{scratch}/lexicon.npy")
    number = lexicon.numbers(pa.array([*words, b"", b"abcabcabc"], pa.binary())).tolist()
    place = {w: k for k, w in enumerate(known)}
    assert number == [*(place.get(w, -1) for w in words), -1, -1]
    assert [lexicon.ids[lexicon.id_ends[k] : lexicon.id_ends[k + 1]].tolist() for k in range(len(known))] == ids


def test_lexicon_shares_ends():
    words = sorted(a + b for a in (b"sail", b"row", b"steam") for b in (b"", b"ed", b"ing", b"s"))
    # Twelve letters spell the three beginnings, one of their ends is shared, and six more the endings.
    letters = len({w[:k] for w in words for k in range(len(w) + 1)})
    assert len(word_lexicon.minimal_states(words)) < letters / 2


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_texts(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = ["The ship's at SEA, isn't it?", None, "", " \n\t", "été été ΑΣ ß ǅ", "x<|endoftext|>y <| z", "a\x00b c d", "7seas 12,5 !!? 日本語テキスト 🚢🚢", "the ship " * 3000, "ab" * 4000]
    docs = spark.createDataFrame([(k, t, "clash", "clash", 1) for k, t in enumerate(texts * 2)], TEXTS)
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for k, text in enumerate(texts * 2):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[k, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    for lexicon_words in (0, 4, 1000):
        coded = bpe_encoding.decode_documents(bpe_encoding.encode_documents(docs, path, lexicon_words), path)
        assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist()), r["text"]) for r in coded.collect()) == want
    assert bpe_encoding.encode_documents(docs.limit(0), path).count() == 0


def _check_whitening(result, vectors, components):
    """Compare with the eigenvectors of the whole covariance matrix, where deviations may repeat."""
    x = np.floor(1024 * np.array([v for _, v in vectors], np.float32).astype(float)) + 100_000
    n = len(x)
    centred = x - x.mean(0)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    rows = sorted((tuple(r) for r in result.collect()), key=lambda r: r[:2])
    assert [r[:3] for r in rows] == [(i, c, n) for i in sorted(i for i, _ in vectors) for c in range(1, components + 1)]
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0), strict=True)) for (i, _), row in zip(vectors, x, strict=True)}
    assert all(r[3] == exact[r[0]] and r[6] < 1e-9 for r in rows)
    assert np.allclose([r[5] for r in rows], np.tile(values[:components] / values.sum(), n), rtol=1e-9)
    white = np.array([r[4] for r in rows]).reshape(n, components)
    order = np.argsort([i for i, _ in vectors])
    # Whitened values times deviations map back onto components that the covariance only stretches.
    found = centred[order].T @ white / n / np.sqrt(values[:components])
    assert np.allclose(found.T @ found, np.eye(components), atol=1e-8)
    assert np.allclose(centred.T @ (centred @ found) / n, found * values[:components], atol=1e-7 * values[0])


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, v.tolist()) for k, v in enumerate(rng.standard_normal((300, 20)) * np.linspace(3, 0.2, 20))]
    bad = [(900, None), (901, [None] + [0.5] * 19), (902, [float("nan")] * 20), (903, [float("inf")] + [1.0] * 19), (904, []), (905, [1.0] * 7)]
    table = spark.createDataFrame([(k, v, 1, "clash") for k, v in vectors + bad], VECTORS).repartition(5)
    _check_whitening(ew.whiten_embeddings(table), vectors, 8)


def test_components_of_equal_deviation(spark):
    # The corners of a box: three dimensions have the same deviation, and the fourth is flat.
    corners = [(k, [float(k & 1), float(k >> 1 & 1), float(k >> 2 & 1), 0.25]) for k in range(8)]
    table = spark.createDataFrame([(k, v, 1, "clash") for k, v in corners], VECTORS)
    _check_whitening(ew.whiten_embeddings(table), corners, 3)


def test_embeddings_without_variance(spark):
    same = spark.createDataFrame([(k, [0.5, 1.5], 1, "clash") for k in range(4)], VECTORS)
    for table in (same, same.limit(1), same.limit(0)):
        assert ew.whiten_embeddings(table).count() == 0
