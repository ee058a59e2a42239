"""Archives by exact round trip, and learned operators by held-out accuracy."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from voyagemart.llm import secret_scan, toxicity, warc


def _gzip_members(data):
    while data:
        member = zlib.decompressobj(wbits=31)
        yield member.decompress(data)
        assert member.eof
        data = member.unused_data


@pytest.mark.parametrize("size", [0, 1, 2**24 - 1, 2**24, 2**24 + 5])
def test_members_end_with_a_zero(size):
    record = b"x" * size
    member = warc.gzip_member(record) + b"\0"
    assert gzip.decompress(member) == record
    assert len(list(_gzip_members(member))) == 1 + (size >= 2**24)


def test_archives_keep_payloads_once(spark, scratch):
    # Made-up pages; one payload looks like the records around it.
    tricky = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n é"
    pages = [(5, "u\r\nX: y", tricky), (2, "u", tricky), (9, None, tricky), (3, "v", None), (4, "v", ""), (7, "w", "<p>" * 5000), (None, "x", "lone"), (None, "x", "lone")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(table).collect()}
    first = {2: 2, 5: 2, 9: 2, 3: 3, 4: 3, 7: 7, None: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        again = first[page_id] != page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id] == (len(payload), digest, "revisit" if again else "response", first[page_id] if again else None)
    warc.write_archives(table, f"{scratch}/a", min_bytes=1000, written_at=datetime(2025, 1, 1, tzinfo=UTC))
    members = [m for f in Path(f"{scratch}/a").glob("part-*") for m in _gzip_members(f.read_bytes())]
    records = [r for m in members for r in warc.parse_records(io.BytesIO(m))]
    assert len(members) == len(records)
    assert sorted(p for _, _, p in records) == sorted((h or "").encode() for *_, h in pages)
    assert len({r["WARC-Record-ID"] for r, _, _ in records}) == len(pages)
    assert warc.archived_pages(table.limit(0)).count() == 0


def test_transducers_mark_clauses():
    t = toxicity
    insult, end = t.INSULT, t.CLAUSE_END
    got = t.matched_patterns([insult, t.TARGET, t.OTHER, insult, end, t.NEGATION, insult, end, t.REPORT, *[t.OTHER] * 9, insult, end, insult, t.THREAT, end, t.THREAT, t.TARGET])
    assert got == [1, 2, 1, 1, 1, 1]


def test_clause_patterns_decide_on_held_out_documents(spark):
    """Only the way that a made-up insult or threat is used tells toxic from other documents."""
    rng, rows, labels, kinds = random.Random(7), [], [], {}
    uses = {
        "plain": ("A {} came by.", 1), "short": ("Such a zub, all of them.", 1), "quoted end": ('He said "all is well." A {} came.', 1), "threat": ("We will plimf you soon.", 1),
        "negated": ("That is not a {} at all.", 0), "reported": ("They said he was a {} then.", 0), "undirected": ("We will plimf the nets soon.", 0), "none": ("All is well.", 0),
    }
    for k in range(2400):
        kind = rng.choice(list(uses))
        words = [" ".join(f"word{rng.randrange(300)}" for _ in range(12)) + "." for _ in range(2)]
        rows.append((k, " ".join([words[0], uses[kind][0].format(rng.choice(["grobnik", "grobniks"])), words[1]])))
        labels.append((k, uses[kind][1]))
        kinds[k] = kind
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    grammar = toxicity.learn_grammar(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    right = {kind: [] for kind in uses}
    for r in toxicity.toxicity_scores(docs, grammar).where("held_out").collect():
        right[kinds[r["doc_id"]]].append(r["predicted"] == labels[r["doc_id"]][1])
    assert all(len(x) > 20 and sum(x) >= 0.95 * len(x) for x in right.values()), {k: (sum(x), len(x)) for k, x in right.items()}


def test_toxicity_on_held_out_documents(spark):
    # Made-up texts with made-up insults, which share stems.
    rng, rows, labels = random.Random(5), [], []
    for k in range(1500):
        words = [f"word{rng.randrange(300)}" for _ in range(40)]
        toxic = k % 5 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["grobnik", "plimf"]) + rng.choice(["", "a", "en", "s!"])
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    rows += [(1500, None), (1501, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    grammar = toxicity.learn_grammar(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, grammar).collect()}
    held = [k for k, _ in labels if got[k]["held_out"]]
    assert len(held) > 200 and sum(got[k]["predicted"] == labels[k][1] for k in held) >= 0.98 * len(held)
    assert got[1500]["score"] == got[1501]["score"] < 0.5


def test_every_occurrence_is_a_candidate(spark):
    # The tokens are made up for the test.
    a, b = "0123456789abcdefABCD", "zyxwvutsrqponmlkjihg"
    texts = [f"é https://x.example/{a} token = '{a}'", f"{a}{b} {a}\n{b}", f"{a}", f"ünï {b}!{b}!{a}, end", "none", "", None]
    found = secret_scan.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    want = {(k, m[0], m.start(), t[max(0, m.start() - 40) : m.start()], t[m.end() : m.end() + 40]) for k, t in enumerate(texts) for m in re.finditer(r"[A-Za-z0-9_+/=\-]{20,}", t or "")}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_assigned_values_of_any_length(spark):
    # The passwords are made up for the test.
    texts = ["é password = \"Tr0ub4dor&3\", ok", "API-key:'x' and Secret=hunter2; the passwords: none", "token: " + "a" * 25, "password = ", "my token"]
    found = secret_scan.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["secret"]) for r in found} == {(0, "Tr0ub4dor&3"), (1, "x"), (1, "hunter2"), (2, "a" * 25)}
    for r in found:
        text, end = texts[r["doc_id"]], r["start"] + len(r["secret"])
        assert (text[r["start"] : end], text[max(0, r["start"] - 40) : r["start"]], text[end : end + 40]) == (r["secret"], r["before"], r["after"])


def test_texts_with_many_candidates(spark):
    # A made-up text in which every second word is a candidate; the time must not grow with their square.
    words = [f"{k:020d}" for k in range(100_000)]
    found = secret_scan.candidates(spark.createDataFrame([(1, " é ".join(words))], "doc_id bigint, text string"))
    assert found.where(F.col("start") == F.col("secret").cast("bigint") * 23).count() == len(words)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_findings_of_one_kind(spark, label):
    docs = spark.createDataFrame([(1, "token = 'abc'"), (2, "password: x1"), (3, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, "abc", label), (9, "other", 1)], "doc_id bigint, secret string, is_secret int")
    want = (None, None) if label is None else (float(label), bool(label))
    assert {(r["doc_id"], r["probability"], r["is_secret"]) for r in secret_scan.scan_secrets(docs, labels).collect()} == {(1, *want), (2, *want)}
    assert secret_scan.scan_secrets(docs.limit(0), labels).count() == 0


def test_secrets_on_unlabelled_documents(spark):
    # Made-up credentials and look-alikes.
    rng, rows, labels = random.Random(6), [(-1, None), (-2, "")], []
    for k in range(400):
        digits = "".join(rng.choices("0123456789abcdef", k=40))
        word = "".join(rng.choices(["ship", "tide", "bay", "sea"], k=6))
        real = k % 2 == 0
        rows.append((k, f"the ship and the tide token = \"{digits}\" end" if real else f"the sea and {word} at the bay"))
        if k % 5:
            labels.append((k, digits if real else word, int(real)))
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, secret string, is_secret int"))
    held = [r for r in found.collect() if r["doc_id"] % 5 == 0]
    assert len(held) >= 70 and all(r["is_secret"] == (r["doc_id"] % 2 == 0) for r in held)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("text", ["", "abc"])
def test_payload_digest(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(warc.payload_digest(F.col("t").cast("binary"))).first()[0]
    assert got == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
