"""Near-duplicate documents by MinHash.

A document is the set of its five-word shingles. Universal hash functions give each set its
minima; documents that share a band of four minima become candidates, their one-bit signatures
discard most false ones, and the full sets confirm the rest. Links form groups by connected
components.

Large groups never become all pairs. Documents with equal sets are one node. Within a
band every document is compared with one pivot first, and after each round only bands that still
hold several components go on. Documents with too many shingles that no other component has can't
link to one and drop out. What remains outside a band's main component is then compared with the
whole band, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagemart.llm import word_arrays as wa
from voyagemart.llm.components import connected_components
from voyagemart.session import materialise_counted, reliable_checkpoint

SHINGLE_WORDS = 5
#: Bands of minima; two sets of similarity s share none with probability (1 - s^4)^32, 5e-6 at 0.75.
BANDS, BAND_ROWS = 32, 4
#: Signature bits, one for each hash function; the first of them also make the bands. Sets of
#: similarity 0.75 differ in 64 bits on average with deviation 7.5, those of 0.5 in 128.
N_HASHES = 512
MAX_DIFFERENT_BITS = 96
BITS = [f"bits_{k}" for k in range(N_HASHES // 64)]
#: Parity bits: each shingle flips one of 1024. Two sets' parities never differ in more bits than
#: shingles are in only one of the sets, so a pair that differs in more can be ruled out exactly.
PARITY = [f"parity_{k}" for k in range(16)]
PIVOT_ROUNDS = 2

_random = np.random.default_rng(20)
WORD_FACTORS = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
HASH_FACTORS = _random.integers(0, 2**31, N_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
HASH_SHIFTS = _random.integers(0, 2**32, N_HASHES, dtype=np.uint32)

SKETCH = ", ".join(["doc_id bigint", "n_shingles bigint", "set_a bigint", "set_b bigint", *(f"{x} bigint" for x in BITS), "bands array<bigint>"])

SETS = ", ".join(["id bigint", "shingles array<bigint>", *(f"{x} bigint" for x in PARITY)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and the row of each hash in ascending order."""
    data, offsets = wa.text_bytes(texts)
    words = wa.split_words(wa.ASCII_LOWER[data], offsets)
    of_word = np.array([xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)
    word = of_word[words.codes] if len(of_word) else np.zeros(0, np.uint64)
    begin, row = wa.windows(words, SHINGLE_WORDS)
    hashes = [sum((word[begin + k] * WORD_FACTORS[k] for k in range(SHINGLE_WORDS)), np.uint64(0))]
    rows = [row]
    for n in range(1, SHINGLE_WORDS):  # texts of fewer words are one shingle
        row = np.flatnonzero(words.counts == n)
        hashes.append(sum((word[words.rows[row] + k] * WORD_FACTORS[k] for k in range(n)), np.uint64(n)))
        rows.append(row)
    found, row = _mixed(np.concatenate([np.atleast_1d(x) for x in hashes if np.size(x)] or [np.zeros(0, np.uint64)]).astype(np.uint64)), np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    found, row = found[order], row[order]
    new = ~pd.Series(found + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).duplicated().to_numpy()
    return found[new], row[new]


def minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set, which begins at its start, the smallest value of each hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), N_HASHES), np.uint32)
    for k in range(N_HASHES):
        out[:, k] = np.minimum.reduceat(x * HASH_FACTORS[k] + HASH_SHIFTS[k], starts)
    return out


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SKETCH.split(", ")]
    for batch in wa.slices(batches):
        shingles, row = shingle_sets(batch.column("text"))
        n = np.bincount(row, minlength=batch.num_rows)
        full = np.flatnonzero(n)
        starts = (np.cumsum(n) - n)[full]
        # Equal sets have equal sums; two sums of 64 bits tell different sets apart.
        sums, bits = np.zeros((2, batch.num_rows), np.uint64), np.zeros((len(BITS), batch.num_rows), np.int64)
        bands = np.zeros((len(full), BANDS), np.int64)
        if len(full):
            sums[0][full] = np.add.reduceat(shingles, starts)
            sums[1][full] = np.add.reduceat(_mixed(shingles), starts)
            least = minima(shingles, starts)
            bit = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
            bits[:, full] = np.packbits(bit.astype(bool), axis=1).view(np.int64).T
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape)
            for k in range(BAND_ROWS):
                band = _mixed(band * np.uint64(0x9E3779B97F4A7C15) + least[:, k : BANDS * BAND_ROWS : BAND_ROWS])
            bands = band.view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((n > 0) * BANDS)]), pa.int32()), pa.array(bands.ravel()))
        yield pa.record_batch([batch.column("doc_id"), pa.array(n), *(pa.array(x.view(np.int64)) for x in sums), *(pa.array(x) for x in bits), lists], names)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wa.slices(batches):
        shingles, row = shingle_sets(batch.column("text"))
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
        parity = np.zeros(batch.num_rows * len(PARITY), np.uint64)
        place = (shingles >> np.uint64(6)).astype(np.int64) % len(PARITY)
        np.bitwise_xor.at(parity, row * len(PARITY) + place, np.uint64(1) << (shingles & np.uint64(63)))
        parity = parity.view(np.int64).reshape(-1, len(PARITY)).T
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64)))
        yield pa.record_batch([batch.column("doc_id"), lists, *(pa.array(x) for x in parity)], ["id", "shingles", *PARITY])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b") - shared).alias("union")).where(F.lit(100) * F.col("shared") >= F.lit(percent) * F.col("union")).select("a", "b")


def _different(columns: list[str]) -> Column:
    return sum(F.bit_count(F.col(x).bitwiseXOR(F.col(f"other_{x}"))) for x in columns)


def _alike(entries: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of one band with different components and similar signatures, of which
    neither set has too many shingles of its own to share ``percent`` of the union. Entries with
    parity bits are also compared by these."""
    parity = [x for x in PARITY if x in entries.columns]
    other = others.select("band", *(F.col(x).alias(f"other_{x}") for x in ("id", "component", "n_shingles", "n_shared", *BITS, *parity)))
    both = F.col("n_shingles") + F.col("other_n_shingles")
    possible = (100 + percent) * F.least("n_shared", "other_n_shared") >= percent * both
    if parity:
        possible &= (100 + percent) * _different(parity) <= (100 - percent) * both
    pairs = entries.join(other, "band").where((F.col("component") != F.col("other_component")) & possible & (_different(BITS) <= MAX_DIFFERENT_BITS))
    return pairs.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()


def _open_entries(entries: DataFrame, components: DataFrame | None) -> tuple[DataFrame, int]:
    """Entries with their present component, of the bands that hold more than one; their number."""
    if components is None:
        return materialise_counted(entries.withColumn("component", F.col("id")))
    now = entries.drop("component").join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    now = reliable_checkpoint(now)
    several = reliable_checkpoint(now.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select("band"))
    return materialise_counted(now.join(several, "band"))


def _linkable(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Entries with their parity bits and n_shared, how many of a set's shingles other components
    have as well. No link between components can cover more, which rules out most documents that
    only have a common passage or form letter."""
    members = reliable_checkpoint(entries.select("id", "component").distinct())
    shingles = members.join(sets, "id").select("id", "component", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select("shingle")
    shared = shingles.join(reliable_checkpoint(common), "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("n_shared"))
    shared = shared.join(sets.select("id", *PARITY), "id")
    return reliable_checkpoint(entries.drop("n_shared").join(reliable_checkpoint(shared), "id").where(100 * F.col("n_shared") >= percent * F.col("n_shingles")))


def similar_links(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between different shingle sets that join all sets connected by similar pairs.
    ``nodes`` has one sketch for each set."""
    entries = nodes.select("doc_id", F.explode("bands").alias("band"))
    shared = reliable_checkpoint(entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"))
    entries = reliable_checkpoint(entries.join(shared, "band").select("band", F.col("doc_id").alias("id")))
    ids = reliable_checkpoint(entries.select("id").distinct())
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = reliable_checkpoint(wa.map_batches(texts.join(ids, F.col("doc_id") == F.col("id"), "left_semi"), _sets, SETS))
    signs = nodes.select(F.col("doc_id").alias("id"), "n_shingles", F.col("n_shingles").alias("n_shared"), *BITS)
    entries = entries.join(signs, "id")
    links, components = None, None
    for k in range(PIVOT_ROUNDS + 1):
        entries, left = _open_entries(entries, components)
        if not left:
            break
        if k < PIVOT_ROUNDS:
            # The first pivot is the smallest id, which is the same one in many bands.
            order = F.xxhash64("id", F.lit(k)) if k else F.col("id")
            others = reliable_checkpoint(entries.groupBy("band").agg(F.min_by(F.struct("id", "component", "n_shingles", "n_shared", *BITS), order).alias("pivot")).select("band", "pivot.*"))
            pairs = _alike(entries, others, percent)
        else:
            entries = _linkable(entries, sets, percent)
            size = entries.groupBy("band", "component").agg(F.count("*").alias("n"))
            main = reliable_checkpoint(size.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
            pairs = _alike(entries.join(main, "band").where("component <> main").drop("main"), entries, percent)
        found = reliable_checkpoint(confirmed(reliable_checkpoint(pairs), sets, percent))
        links = found if links is None else links.unionByName(found)
        components = reliable_checkpoint(connected_components(links))
    return components if components is not None else ids.select(F.col("id").alias("node"), F.col("id").alias("component"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id of its group) and
    kept (it is that document).

    Null and empty texts have no shingles and stand alone, as do rows without an id, whose
    component_id is null. Repeated rows share their id's group. ``docs`` is read twice.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = reliable_checkpoint(wa.map_batches(texts, _sketch, SKETCH))
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = reliable_checkpoint(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")))
    firsts = classes.select(F.col("first_id").alias("doc_id"), "set_a", "set_b")
    nodes = reliable_checkpoint(sketches.join(firsts, ["doc_id", "set_a", "set_b"], "left_semi").dropDuplicates(["doc_id", "set_a", "set_b"]))
    components = similar_links(nodes, docs, percent)
    classes = classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
    classes = reliable_checkpoint(classes.select("set_a", "set_b", F.coalesce("component", "first_id").alias("component")))
    group = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    out = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), group))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents without near copies of a smaller id, with all their columns."""
    gone = near_duplicates(docs, percent).where("NOT kept").select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, docs["doc_id"].cast("bigint") == F.col("_gone_id"), "left_anti")
