"""Toxicity by a weighted pattern grammar over clauses.

A lexicon names the role of each word: insult, threat, target, negation or report. Small
finite-state transducers rewrite the sequence of roles one after another: a negation or a
reporting verb marks the attacks that follow it in its clause, a target nearby on either side marks
them as directed. What is left are matched clauses of a few patterns, and a document's score is a
weighted sum over its patterns, turned into a probability.

Insults and threats are learned from labelled documents as word stems, in any language, as are the
patterns' weights. An insult is toxic by itself, a threat only beside a target; what is negated or
reported teaches neither. The short lists below hold function words that steer the grammar, and the
stems of a few plain threats.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagemart.llm import word_arrays as wa
from voyagemart.session import reliable_checkpoint

#: English, German, French and Spanish words that steer the grammar.
ROLES = {
    "target": "you your yours yourself du dich dir dein ihr euch tu toi vous votre tú usted vosotros",
    "negation": "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says called wrote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, CLAUSE_END = range(7)
THREAT_STEMS = frozenset("kill hurt destroy murder töte umbring détrui matar destrui".split())
#: Words after which a negation or a target no longer counts.
REACH = 3
#: Words of up to SHORT letters are learned whole, longer ones by these first letters.
SHORT = 3
STEM_LENGTHS = range(SHORT + 1, 9)
#: The lexicon holds at most this many stems of either kind, those of the most toxic documents.
MAX_STEMS = 20_000
MAX_TRAINING_DOCUMENTS = 20_000
PATTERNS = ["insult", "directed insult", "negated insult", "reported insult", "threat", "directed threat"]
CLAUSE_ENDS = r"[.;:!?][\"'\x{201D}\x{2019}\x{BB})\]]*$"
PUNCTUATION = ".,;:!?'\"()[]*#$%&|<>-“”‘’«»"


@dataclass(frozen=True)
class Lexicon:
    """Learned stems; a word belongs to a stem that it begins with, a short word only to itself."""

    insults: frozenset[str] = frozenset()
    threats: frozenset[str] = THREAT_STEMS

    def role(self, word: str) -> int:
        stems = {word} if len(word) <= SHORT else {word[:n] for n in STEM_LENGTHS if n <= len(word)}
        return INSULT if stems & self.insults else THREAT if stems & self.threats else OTHER


@dataclass(frozen=True)
class Grammar:
    """The lexicon, and the weight of each pattern."""

    lexicon: Lexicon
    weights: tuple[float, ...]
    bias: float


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def after(trigger: int, reach: int | None) -> dict[tuple[int, int], tuple[int, bool]]:
    """Transducer whose state counts down from ``trigger``: words within reach (None: to the end of
    the clause) get a mark."""
    steps = reach or 1
    table: dict[tuple[int, int], tuple[int, bool]] = {}
    for state in range(steps + 1):
        for symbol in range(CLAUSE_END + 1):
            rest = 0 if symbol == CLAUSE_END else steps if symbol == trigger else state if reach is None else max(0, state - 1)
            table[state, symbol] = rest, state > 0
    return table


NEGATED, REPORTED, DIRECTED = after(NEGATION, REACH), after(REPORT, None), after(TARGET, REACH)


def _marks(transducer: dict[tuple[int, int], tuple[int, bool]], symbols: Iterable[int]) -> list[bool]:
    state, out = 0, []
    for symbol in symbols:
        state, mark = transducer[state, symbol]
        out.append(mark)
    return out


PLAIN, AT_TARGET, DENIED, QUOTED = range(4)


def clause_marks(symbols: list[int]) -> list[int]:
    """How each word of a document stands in its clause: quoted, denied, beside a target, or plain; the
    first that holds decides. Targets are looked for in both directions."""
    ahead = reversed(_marks(DIRECTED, reversed(symbols)))
    marks = zip(_marks(REPORTED, symbols), _marks(NEGATED, symbols), _marks(DIRECTED, symbols), ahead, strict=True)
    return [QUOTED if quoted else DENIED if denied else AT_TARGET if before or later else PLAIN for quoted, denied, before, later in marks]


def matched_patterns(symbols: list[int]) -> list[int]:
    """Counts of the patterns of a document."""
    counts = [0] * len(PATTERNS)
    for symbol, mark in zip(symbols, clause_marks(symbols), strict=True):
        if symbol == INSULT:
            counts[mark] += 1
        elif symbol == THREAT and mark in (PLAIN, AT_TARGET):
            counts[4 + mark] += 1
    return counts


def _plain(words: wa.Words) -> list[str]:
    return pc.utf8_trim(pc.utf8_lower(words.distinct.cast(pa.string())), PUNCTUATION).to_pylist()


def _symbols(texts: pa.Array, lexicon: Lexicon) -> tuple[wa.Words, list[str], np.ndarray, np.ndarray]:
    """The words of a batch, the plain form of each distinct one, and for each word its role and whether
    it ends a clause."""
    words = wa.split_words(*wa.text_bytes(texts))
    plain = _plain(words)
    roles = {w: k for k, name in enumerate(ROLES, TARGET) for w in ROLES[name].split()}
    kinds = np.array([roles.get(w) or lexicon.role(w) for w in plain], np.int64)
    ends = pc.match_substring_regex(words.distinct.cast(pa.string()), CLAUSE_ENDS).to_numpy(zero_copy_only=False).astype(bool)
    return words, plain, kinds[words.codes], ends[words.codes]


def _row_symbols(kind: np.ndarray, ends: np.ndarray) -> list[int]:
    """Roles of a row's words, with the ends of clauses between them."""
    return np.insert(kind, np.flatnonzero(ends) + 1, CLAUSE_END).tolist()


def _pattern_counts(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    words, _, kind, ends = _symbols(texts, lexicon)
    out = np.zeros((len(texts), len(PATTERNS)))
    attacks = wa.per_row((kind == INSULT) | (kind == THREAT), words.rows)
    for row in np.flatnonzero(attacks):
        part = slice(words.rows[row], words.rows[row + 1])
        out[row] = matched_patterns(_row_symbols(kind[part], ends[part]))
    return np.log1p(out)


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def _without_longer(stems: Iterable[str]) -> frozenset[str]:
    """Leave out stems that begin with another one."""
    kept: set[str] = set()
    for stem in sorted(stems, key=len):
        if not any(stem[:n] in kept for n in STEM_LENGTHS if n < len(stem)):
            kept.add(stem)
    return frozenset(kept)


def _stem_counts(train: DataFrame) -> DataFrame:
    """Toxic and other documents with each stem, by half of the documents: once for words that are
    neither negated nor reported, once for those of them that stand beside a target."""

    def stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches):
            words, names, kind, ends = _symbols(batch.column("text"), Lexicon())
            marks: list[int] = []
            for begin, end in zip(words.rows[:-1], words.rows[1:], strict=True):
                symbols = _row_symbols(kind[begin:end], ends[begin:end])
                marks += [m for s, m in zip(symbols, clause_marks(symbols), strict=True) if s != CLAUSE_END]
            mark, rows = np.array(marks, np.int64), words.row_of_word()
            toxic, half = (batch.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("toxic", "half"))
            plain = pd.Series(names, dtype=object)
            length = plain.str.len()
            for n in (SHORT, *STEM_LENGTHS):
                stem, found = pd.factorize(plain.where(length <= SHORT, "") if n == SHORT else plain.str[:n].where(length >= n, ""))
                for directed, one in itertools.product((False, True), repeat=2):
                    chosen = (mark == AT_TARGET if directed else mark <= AT_TARGET) & (half[rows] == one)
                    row, code = np.divmod(np.unique(rows[chosen] * len(found) + stem[words.codes[chosen]]), max(len(found), 1))
                    n_all, n_toxic = np.bincount(code, minlength=len(found)), np.bincount(code[toxic[row]], minlength=len(found))
                    here = np.flatnonzero(n_all)
                    columns = [pa.array(found[here], pa.string()), *(pa.array(np.full(len(here), x)) for x in (directed, one)), pa.array(n_toxic[here]), pa.array((n_all - n_toxic)[here])]
                    yield pa.record_batch(columns, ["stem", "directed", "half", "toxic", "clean"])

    counts = wa.map_batches(train.select("text", "toxic", "half"), stems, "stem string, directed boolean, half boolean, toxic bigint, clean bigint")
    return counts.where("stem <> ''").groupBy("stem", "directed", "half").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _learn_lexicon(counts: DataFrame, train: DataFrame) -> Lexicon:
    """Stems that occur in many toxic documents and in hardly any other: insults wherever they are
    neither negated nor reported, threats only beside a target."""
    counts = counts.groupBy("stem", "directed").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    n = train.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = n["toxic"] or 0, n["all"] - (n["toxic"] or 0)
    # A stem counts if its share of toxic documents is 20 times its share of others.
    likely = reliable_checkpoint(counts.where((F.col("toxic") >= 3) & ((F.col("toxic") + 0.0) * (clean + 1) >= 20.0 * (F.col("clean") + 0.5) * (toxic + 1))))

    def most_toxic(directed: bool) -> set[str]:
        return {r["stem"] for r in likely.where(F.col("directed") == directed).orderBy(F.desc("toxic"), "stem").limit(MAX_STEMS).collect()}

    insults = most_toxic(False)
    return Lexicon(_without_longer(insults), _without_longer((most_toxic(True) - insults) | THREAT_STEMS))


def learn_grammar(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> Grammar:
    """Fit the lexicon and the weights on at most ``most`` labelled documents, chosen by a hash.
    For the weights, each half of them is matched with stems learned from the other half, so that
    stems which are there by chance weigh little; the final lexicon is learned from all. Labels
    that are null and held-out documents are left out."""
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.col("toxic") == 1).cast("int").alias("toxic")).where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "toxic").limit(most).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    train = reliable_checkpoint(_texts(docs).join(chosen, "doc_id").withColumn("half", F.xxhash64("doc_id", F.lit(1)) % 2 == 0))
    counts = reliable_checkpoint(_stem_counts(train))
    lexicon = _learn_lexicon(counts, train)

    def patterns(half: DataFrame, known: Lexicon) -> DataFrame:
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in wa.slices(batches):
                yield pa.record_batch([pa.array(list(_pattern_counts(batch.column("text"), known)), pa.list_(pa.float64())), batch.column("toxic")], ["patterns", "toxic"])

        return wa.map_batches(half.select("text", "toxic"), count, "patterns array<double>, toxic int")

    one, other = train.where("half"), train.where("NOT half")
    from_one, from_other = _learn_lexicon(counts.where("half"), one), _learn_lexicon(counts.where("NOT half"), other)
    rows = reliable_checkpoint(patterns(one, from_other).unionByName(patterns(other, from_one)))
    if rows.select("toxic").distinct().count() < 2:
        return Grammar(lexicon, tuple([1.0] * len(PATTERNS)), -2.0)
    model = LogisticRegression(featuresCol="features", labelCol="toxic", regParam=0.001, standardization=False).fit(rows.select(array_to_vector("patterns").alias("features"), "toxic"))
    return Grammar(lexicon, tuple(float(x) for x in model.coefficients), float(model.intercept))


def toxicity_scores(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    Null and empty texts match no pattern and get the score of such texts."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches):
            sums = _pattern_counts(batch.column("text"), grammar.lexicon) @ np.array(grammar.weights) + grammar.bias
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-sums)))], ["doc_id", "score"])

    out = wa.map_batches(_texts(docs), score, "doc_id bigint, score double")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
