"""Corpus operators on small made-up documents, against plain Python computations."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voyagemart.llm import exact_dedup, near_dedup, packing, personal_data, quality_rules, source_mix, token_counts
from voyagemart.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, key int, bucket int"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose, exact and near copies, null, empty, blank, long, repeated lines."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", "Bay", "ships,", "harbour.", "été", "37", "it's", "tide;", "naïve", "x<y", *(f"w{k}" for k in range(200))]
    prose = [" ".join(rng.choices(vocabulary, k=n)) for n in (60, 80, 120, 200, 90, 70)]
    near = prose[3].split(" ")
    texts = [*prose, prose[0], prose[0].replace(" ", "\n\t", 3), " ".join([*near[:50], "other", *near[51:]]), prose[3].upper(), None, "", " \n ", "one two", "one two", "a b c " * 40, "same line\nsame line\n\nsame line", "long " + " ".join(rng.choices(vocabulary, k=9000))]
    return [(k, t, "en" if k % 3 else None, None if k == 4 else f"s{k % 4}", 1, "clash", 2, 3) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    want = {(i, min(g), len(g), i == min(g), d) for d, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()} == want
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_one_of_repeated_rows_stays(docs):
    twice = docs.unionByName(docs)
    assert exact_dedup.duplicate_groups(twice).where("kept").count() == exact_dedup.duplicate_groups(docs).where("kept").count()
    assert exact_dedup.drop_duplicates(twice).count() == exact_dedup.drop_duplicates(docs).count()


def test_later_loads_use_the_stored_index(spark, docs, rows, scratch):
    index = exact_dedup.DigestIndex(spark, f"{scratch}/index", expected=10)
    first = exact_dedup.deduplicate_load(docs.where("doc_id >= 9"), index).where("kept").count()
    before = {r["digest"]: r["keep_id"] for r in index.read().collect()}
    assert first == len(before)
    index.close()
    # A new session knows only the folder.
    index = exact_dedup.DigestIndex(spark, f"{scratch}/index")
    load = {r["doc_id"]: r for r in exact_dedup.deduplicate_load(docs, index).collect()}
    after = {r["digest"]: r["keep_id"] for r in index.read().collect()}
    assert len(load) == len(rows) and index.read().count() == len(after) == docs.select(exact_dedup.text_digest(F.col("text"))).distinct().count()
    assert before.items() <= after.items()
    for r in load.values():
        assert r["keep_id"] == after[r["text_sha256"]]
        assert r["kept"] == (r["text_sha256"] not in before and r["keep_id"] == r["doc_id"])
    index.close()


def test_ids_over_the_whole_range(docs, rows):
    spread = docs.withColumn("doc_id", F.when(F.col("doc_id") == 0, F.lit(-(2**63))).when(F.col("doc_id") == 7, F.lit(2**63 - 1)).otherwise(F.col("doc_id")))
    got = {r["doc_id"]: r["keep_id"] for r in exact_dedup.duplicate_groups(spread).collect()}
    plain = {r["doc_id"]: r["keep_id"] for r in exact_dedup.duplicate_groups(docs).collect()}
    ids = {0: -(2**63), 7: 2**63 - 1}
    assert plain[7] == 0
    assert got == {ids.get(a, a): ids.get(b, b) for a, b in plain.items()}


def _near_groups(rows):
    """(doc_id, size of its shingle set, smallest id of its group, whether it is that one), by comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if a and 100 * len(a & b) >= 75 * len(a | b)]
    group, before = {i: i for i in sets}, None
    while group != before:  # spread the smallest id over links until nothing changes
        before = dict(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_groups(docs, rows):
    want = _near_groups(rows)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == want
    assert {r["doc_id"] for r in near_dedup.keep_one_of_each_group(docs).collect()} == {i for i, *_, kept in want if kept}


def test_near_groups_among_form_letters(spark):
    # Made-up letters from one form. Each fills in and leaves out another part, some of them alike.
    rng, letters = random.Random(11), []
    form = [f"form{k}" for k in range(150)]
    for _ in range(250):
        begin, n = rng.randrange(100), rng.randrange(8, 40)
        field = f"field{rng.randrange(12)}" if rng.random() < 0.5 else f"own{len(letters)}"
        letters.append(" ".join([*form[:begin], *(f"{field}x{k}" for k in range(n)), *form[begin + rng.randrange(n) :]]))
    rows = list(enumerate(letters))
    want = _near_groups(rows)
    assert 20 < sum(kept for *_, kept in want) < 230
    assert {tuple(r) for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()} == want


def test_parity_never_differs_more_than_the_sets(rows):
    texts = pa.array([r[1] for r in rows] + [f"{rows[3][1]} w{k} w{k + 1}" for k in range(5)])
    batch = pa.record_batch([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    found = [r for b in near_dedup._sets([batch]) for r in b.to_pylist()]
    for a, b in itertools.combinations(found, 2):
        bits = sum(((a[x] ^ b[x]) & (2**64 - 1)).bit_count() for x in near_dedup.PARITY)
        apart = len(set(a["shingles"]) ^ set(b["shingles"]))
        assert bits <= apart and (apart - bits) % 2 == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 160)] + [(200, 200), (7, 6)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(1, 31), 0), **dict.fromkeys(range(101, 160), 100)}


def test_quality_counts(docs, rows):
    got = {r["doc_id"]: r for r in quality_rules.quality_measures(docs).collect()}
    for doc_id, text, *_ in rows:
        text, words = text or "", _words(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if _words(x)]
        want = (len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, doc_id
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r["base_failed"] and r["kept"])


def test_distance_of_known_histograms():
    p, q = np.array([[1.0, 0], [2, 2], [0, 0]]), np.array([[0, 3.0], [5, 5], [1, 1]])
    assert quality_rules.distance(p, q).tolist() == [1, 0, 0]


def _prose(rng, language, n=150):
    """Made-up prose of a language whose words no other language has."""
    return " ".join(rng.choices([f"{language}{a}{b}" for a in "aeiou" for b in "klmnprst"], k=n))


def test_texts_without_language_are_judged_by_the_nearest(spark):
    rng = random.Random(5)
    texts = [("en", _prose(rng, "eng")) for _ in range(60)] + [("es", _prose(rng, "esp")) for _ in range(4)]
    texts += [(None, _prose(rng, "esp")), (None, _prose(rng, "eng")), (None, " ".join(f"{k}x{k}" for k in range(150)))]
    docs = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(texts)], "doc_id bigint, text string, lang string")
    references = quality_rules.corpus_references(docs.where("lang IS NOT NULL"))
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs, references=references).collect()}
    assert kept == set(range(len(texts) - 1))


def test_every_language_has_a_reference(spark):
    rng = random.Random(6)
    names = [a + b for a in "abcdefghi" for b in "abcdefghi"]
    rows = [(lang, _prose(rng, lang)) for k, lang in enumerate(names) for _ in range(2 + (k < 70))]
    docs = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(rows)], "doc_id bigint, text string, lang string")
    assert quality_rules.keep_good(docs).count() == len(rows)


def test_word_distance_is_that_of_whole_histograms():
    rng = np.random.default_rng(2)
    common = np.where(rng.random((3, 12)) < 0.6, rng.integers(1, 9, (3, 12)), 0)
    lang, word = common.nonzero()
    order = np.argsort(word * 3 + lang)
    share = common / common.sum(axis=1, keepdims=True)
    references = quality_rules.References(["a", "b", "c"], np.ones((3, 7)), [str(k) for k in range(12)], np.ones(12, bool), (word * 3 + lang)[order], share[lang, word][order])
    texts = rng.integers(0, 5, (8, 12))
    row, word = np.repeat(np.arange(8), texts.sum(axis=1)), np.concatenate([np.repeat(np.arange(12), t) for t in texts])
    far = np.array([quality_rules.distance(texts, c[None]) for c in common])
    of = np.array([0, 1, 2, 0, -1, -1, 1, -1])
    want = [far[:, k].min() if x < 0 else far[x, k] for k, x in enumerate(of)]
    assert quality_rules._word_distance(row, word, of, references) == pytest.approx(want)


def test_mix_targets_and_uses(spark, docs, rows):
    sizes = spark.createDataFrame([("0a", 100), ("0b", 1000), ("0c", 10), ("1", 0)], "key string, source_size bigint")
    got = {r["key"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # a is held at 3 * 100 and c at 3 * 10; b takes the rest; an empty source gives nothing.
    assert got == pytest.approx({"0a": 300, "0b": 780, "0c": 30, "1": 0})
    plan = source_mix.mix_plan(docs).collect()
    assert {r["doc_id"]: r["size"] for r in plan} == {i: len(_words(t)) for i, t, *_ in rows}
    assert all(r["taken"] == len(r["positions"]) * r["size"] <= 3 * r["size"] for r in plan)
    assert all(0 <= x <= 1 for r in plan for x in r["positions"])
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r["doc_id"] for r in plan for _ in r["positions"])


def test_packed_ids_match_whole_texts(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    want = {}
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        for start in range(0, len(ids), 4096):
            part = ids[start : start + 4096]
            want[doc_id, start // 4096] = (start, len(part), zlib.crc32(part.tobytes()))
    got = packing.pack_documents(docs).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in got} == want
    ends = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096


@pytest.mark.parametrize("choice", ["residual", "dot"])
def test_best_fit_keeps_every_capacity(choice):
    lengths = np.random.default_rng(1).integers(1, 60, 400)
    room = packing.Room(tokens=100, documents=4, attention=5000, choice=choice)
    sequence, _ = packing.best_fit(lengths, room)
    for k in range(sequence.max() + 1):
        inside = lengths[sequence == k]
        assert inside.sum() <= 100 and len(inside) <= 4 and (inside**2).sum() <= 5000


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_add_up(docs, rows, rule):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE)
    encoder, _ = token_counts.encoding(path)
    total = Counter()
    for r in token_counts.section_token_counts(docs, rule=rule).collect():
        total[r["doc_id"]] += r["n_tokens"]
    assert total == pytest.approx({i: len(encoder.encode_ordinary(t or "")) for i, t, *_ in rows})


def test_tokens_across_borders():
    first, last, borders = np.array([0, 2, 6]), np.array([1, 5, 7]), np.array([0, 3, 8])
    counts = {rule: token_counts.attribute(first, last, borders, rule)[0].tolist() for rule in token_counts.RULES}
    assert counts == {"first": [2, 1], "most": [1, 2], "share": [1.25, 1.75]}


def test_personal_data_spans_and_terms(spark):
    # All identifiers and names are made up for the test.
    texts = ["é a.b@mail.example.org, 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111 or +1 (555) 010-9999.", None, "a@b a@b.c@d.e"]
    texts += [f"note {k} zanzibarian jo@x.example {'filler ' * k}" for k in range(5)] + [f"plain note with filler {k}" for k in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs)
    got = {r["doc_id"]: r["spans"] for r in found.where("doc_id < 9").collect()}
    assert got[0] == "email:2:22,ip:24:32"
    assert got[1] == "card:5:24,phone:28:45"
    assert (got[2], got[3]) == ("", "email:4:9")
    assert got[5] == "term:7:18,email:19:31"
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted(docs, found).where("doc_id < 9").collect()}
    assert clean[0] == "é [email], [ip] and 300.1.1.1" and clean[2] is None
    assert clean[5].startswith("note 1 [term] [email]")


def test_names_far_from_the_identifier(spark):
    # The name, the address and the number are made up for the test.
    letter = "Dear Zanzibarian,\n" + "thank you for the rarest note. " * 40 + "Zanzibarian wrote so.\nQuibblethorpe, jo@x.example, +1 555 010 9999, Zanzibarian"
    texts = [letter, "thank you for the note, Quibblethorpe"] + [f"Dear reader {k}, thank you for the note they wrote so" for k in range(3000)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    spans = found.where("doc_id = 0").first()["spans"].split(",")
    marked = [letter[int(a) : int(b)] for kind, a, b in (x.split(":") for x in spans) if kind == "term"]
    # The other name is also in a text without the identifier, and "rarest" is an ordinary word.
    assert marked == ["Zanzibarian"] * 3


def test_identifiers_by_brute_force(spark):
    """Spans found by plain regular expressions, on random texts of the characters that matter."""
    rng = random.Random(12)
    texts = ["".join(rng.choices("0123456789.@+-() aZ%\n", weights=[4] * 10 + [6, 3, 2, 2, 1, 1, 3, 3, 2, 1, 1], k=120)) for _ in range(3000)]
    texts += ["4111 1111-1111 1111", "a@b.c@d.e", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(d := re.sub("[^0-9]", "", x)) <= 19 and sum(int(c) if k % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for k, c in enumerate(d[::-1])) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15),
    }
    for k, text in enumerate(texts):
        spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, good)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if good(m[0])]
        assert got[k]["base_sha256"] == hashlib.sha256(",".join(x for *_, x in sorted(spans)).encode()).hexdigest(), text
        assert [got[k][f"n_{kind}"] for kind in kinds] == [sum(place == p for _, p, _ in spans) for place in range(len(kinds))], text


def test_terms_joined_by_punctuation(spark):
    # The name and the address are made up for the test.
    texts = [f'"Zanzibarian","jo@x.example",{k}' for k in range(5)] + [f"plain note with filler {k}" for k in range(3000)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r["spans"] for r in found.where("doc_id < 5").collect()} == {"term:1:12,email:15:27"}


def test_term_frequencies_count_documents(spark):
    texts = ["a-one,Two;two three3", "two/one one", "x_one", None, ""]
    got = {r["term"]: r["n_term"] for r in personal_data.document_frequencies(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {personal_data._hash("one"): 3, personal_data._hash("two"): 2}


def test_mix_by_brute_force(spark):
    """Uses and words taken follow from walking through each source's documents in their order."""
    rng = random.Random(9)
    rows = [(k, " ".join(["w"] * rng.choice([0, 1, 5, 30])), "", ["a", "b", "b", "c", None][k % 5], 1, "", 1, 1) for k in range(400)]
    rows += [(400, None, "", "wordless", 1, "", 1, 1), (401, "", "", "wordless", 1, "", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = {r["doc_id"]: r for r in source_mix.mix_plan(docs).collect()}
    size = defaultdict(int)
    for _, text, _, source, *_ in rows:
        size[source] += len(_words(text))
    names = sorted((x for x in size if x is not None)) + [None]
    weight = dict(zip(names, [5, 2, 1] * 2, strict=False))
    target, free = {}, set(names)
    while True:  # sources at their limit leave the rest to the others
        left = (sum(size.values()) - sum(target.values())) / sum(weight[x] for x in free)
        full = {x for x in free if left * weight[x] >= 3 * size[x]}
        if not full:
            break
        target |= {x: 3 * size[x] for x in full}
        free -= full
    target |= {x: left * weight[x] for x in free}
    taken = defaultdict(int)
    for doc_id, text, _, source, *_ in rows:
        r = plan[doc_id]
        assert (r["size"], r["source_size"]) == (len(_words(text)), size[source]) and r["target"] == pytest.approx(target[source])
        assert r["taken"] == r["size"] * len(r["positions"]) <= 3 * r["size"]
        assert all(0 <= x <= 1 for x in r["positions"]) and r["positions"] == sorted(r["positions"])
        taken[source] += r["taken"]
    assert all(abs(taken[x] - target[x]) <= 30 for x in names) and target["wordless"] == 0
    mixed = Counter(r["doc_id"] for r in source_mix.mixed_documents(docs).collect())
    assert mixed == {k: len(r["positions"]) for k, r in plan.items() if r["positions"]}


def test_empty_tables(empty):
    for job in (exact_dedup.duplicate_groups, near_dedup.near_duplicates, quality_rules.quality_measures, source_mix.mix_plan, source_mix.mixed_documents, packing.pack_documents, token_counts.section_token_counts, personal_data.find_personal_data):
        assert job(empty).count() == 0, job.__name__


def test_null_ids(docs):
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    for job in (exact_dedup.duplicate_groups, near_dedup.near_duplicates, quality_rules.quality_measures, source_mix.mix_plan, personal_data.find_personal_data):
        assert job(odd).count() == odd.count(), job.__name__
