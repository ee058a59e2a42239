"""Personal data: identifiers by format, and terms that give them away.

Email addresses, IP addresses, payment cards and phone numbers are found by their format. Other words
of a document can reveal whom they belong to. The corpus tells how strongly: a term that occurs in
few documents, most of which hold one and the same identifier, carries nearly all the information
needed to name it. Terms above a disclosure threshold are marked wherever they occur in the documents
that hold the identifier, and the redacted text replaces each span by its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagemart.llm import word_arrays as wa
from voyagemart.session import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_SIGNS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A number can only match from its first digit on, as every digit that follows it belongs to it.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Letters with neither a letter nor a digit beside them.
TERM = re.compile(r"(?<![^\W_])[^\W\d_]{3,}+(?![^\W_])")


@dataclass(frozen=True)
class Disclosure:
    """A term discloses an identifier if documents with the term hold the identifier with an estimated
    probability of at least ``min_share``, and knowing the term gives ``min_bits`` of information
    about it.

    The estimate is the share of documents, lowered by a doubt that shrinks with the number of distinct
    texts behind it. Names (words with a capital) are doubted less, as a single text can introduce one.
    """

    min_share: float = 0.8
    min_bits: float = 8.0
    doubt_of_names: float = 0.2
    doubt_of_words: float = 0.7


def luhn(digits: str) -> bool:
    values = [int(x) for x in digits[::-1]]
    return sum(values[::2] + [sum(divmod(2 * x, 10)) for x in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of identifiers, leftmost and non-overlapping within each kind, in order."""
    out = [(a, 0, b) for a, b in _emails(text)]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x) <= 3 and int(x or 0) <= 255 for x in re.split(r"\.0*", "." + m[0])[1:])]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(x.isdigit() for x in m[0]) <= 15]
    return sorted(out)


def terms_beside(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """All terms of a text outside its identifiers: start, end, and which identifiers come next
    before and after it (the same one twice if there is none on the other side)."""
    at = covered = 0
    for m in TERM.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            covered, at = max(covered, spans[at][2]), at + 1
        if m.start() >= covered:
            yield m.start(), m.end(), max(at - 1, 0), min(at, len(spans) - 1)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wa.slices(batches):
        ids, texts, base, terms = batch.column("doc_id"), [], [], []
        for text in batch.column("text").to_pylist():
            spans = base_spans(text or "")
            texts.append(_hash(text) if spans else None)
            base.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            entities = [_hash(text[a:b].lower()) for a, _, b in spans]
            beside = terms_beside(text, spans) if spans else ()
            terms.append([{"term": _hash(text[a:b].lower()), "name": text[a].isupper(), "start": a, "end": b, "before": entities[x], "after": entities[y]} for a, b, x, y in beside])
        span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
        term = [("term", pa.int64()), ("name", pa.bool_()), ("start", pa.int32()), ("end", pa.int32()), ("before", pa.int64()), ("after", pa.int64())]
        yield pa.record_batch([ids, pa.array(texts, pa.int64()), pa.array(base, pa.list_(pa.struct(span))), pa.array(terms, pa.list_(pa.struct(term)))], ["doc_id", "text_id", "base", "terms"])


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Number of documents of the whole corpus that hold each term (by hash)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches, most=2 * wa.SLICE_BYTES):
            words, codes = wa.split_words(*wa.text_bytes(batch.column("text"))), {}
            terms = [[codes.setdefault(m[0].lower(), len(codes)) for m in TERM.finditer(word)] for word in words.distinct.cast(pa.string()).to_pylist()]
            if codes:
                row, word = np.divmod(np.unique(wa.combined(words.row_of_word(), words.codes)), int(words.codes.max()) + 1)
                size, flat = np.array([len(x) for x in terms]), np.array([x for found in terms for x in found])
                # A word such as a line of a CSV file holds several terms.
                times = size[word]
                place = np.arange(times.sum()) + np.repeat(np.cumsum(size)[word] - np.cumsum(times), times)
                pairs = np.unique(np.repeat(row, times) * len(codes) + flat[place])
                yield pa.record_batch([pa.array([_hash(x) for x in codes], pa.int64()), pa.array(np.bincount(pairs % len(codes), minlength=len(codes)))], ["term", "n"])

    return wa.map_batches(docs.select(F.col("text").cast("string").alias("text")), count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n_term"))


def disclosing_terms(found: DataFrame, docs: DataFrame, rule: Disclosure) -> DataFrame:
    """Pairs (row_no, term): the documents' terms that disclose one of their identifiers.

    The information that a term gives about an identifier is log2 of how much likelier documents
    with the term hold it than documents at large. A term is compared with the identifiers next to it
    on either side, so a text's pairs grow with its length even if it is full of identifiers.
    """
    terms = found.select("row_no", "text_id", F.explode("terms").alias("t"))
    near = terms.select("row_no", "text_id", "t.term", "t.name", F.explode(F.array_distinct(F.array("t.before", "t.after"))).alias("entity"))
    near = reliable_checkpoint(near.groupBy("row_no", "text_id", "term", "entity").agg(F.min("name").alias("name")))
    entities = near.select("row_no", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    # Copies of one text are one piece of evidence, so distinct texts are counted as well.
    pairs = near.groupBy("term", "entity", "text_id").agg(F.count("*").alias("n"), F.min("name").alias("name"))
    pairs = pairs.groupBy("term", "entity").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_texts"), F.min("name").alias("name"))
    # Stored first, as a join with single counts would shuffle them before they are added up.
    pairs = pairs.join(reliable_checkpoint(document_frequencies(docs)), "term").join(entities, "entity")
    doubt = F.when(F.col("name"), rule.doubt_of_names).otherwise(rule.doubt_of_words)
    share = F.col("n_both") / F.greatest("n_term", "n_both") * F.col("n_texts") / (F.col("n_texts") + doubt)
    bits = F.log2(share * found.count() / F.col("n_entity"))
    # Both results are stored, so that Spark knows their sizes and needn't shuffle the other side of a small one.
    disclosing = reliable_checkpoint(pairs.where((share >= rule.min_share) & (bits >= rule.min_bits)).select("term", "entity"))
    return reliable_checkpoint(near.join(disclosing, ["term", "entity"], "left_semi").select("row_no", "term").distinct())


def _named(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """One row per document: doc_id, the count of each format, a digest of the spans found by
    format, and all spans as kind:start:end in code points, joined by commas.

    Null texts count as empty. Repeated rows each get a row and count once as evidence.
    """
    schema = "doc_id bigint, text_id bigint, base array<struct<start:int,kind:int,end:int>>, terms array<struct<term:bigint,name:boolean,start:int,end:int,before:bigint,after:bigint>>"
    found = reliable_checkpoint(wa.map_batches(_texts(docs), _find, schema).withColumn("row_no", F.monotonically_increasing_id()))
    marked = found.select("row_no", F.explode("terms").alias("t")).select("row_no", "t.*").join(disclosing_terms(found, docs, rule), ["row_no", "term"], "left_semi")
    marked = marked.groupBy("row_no").agg(F.collect_set(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("more"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{KINDS[k]}") for k in range(4)]
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))
    return found.join(marked, "row_no", "left").select("doc_id", *counts, F.sha2(_named(F.col("base")), 256).alias("base_sha256"), _named(spans).alias("spans"))


def redacted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id and text of each document with every span replaced by its kind, as in [email]; of
    overlapping spans, the first stands for both. ``found`` comes from ``find_personal_data``."""

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches):
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                parts, end = [], 0
                for kind, a, b in (x.split(":") for x in (spans or "").split(",") if x):
                    if int(a) >= end:
                        parts += [text[end : int(a)], f"[{kind}]"]
                    end = max(end, int(b))
                out.append(text if text is None else "".join(parts) + text[end:])
            yield pa.record_batch([batch.column("doc_id"), pa.array(out, pa.string())], ["doc_id", "text"])

    spans = found.where("spans <> ''").select("doc_id", "spans").distinct()
    return wa.map_batches(_texts(docs).join(spans, "doc_id", "left"), redact, "doc_id bigint, text string")
