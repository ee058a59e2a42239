"""Mixing of sources to target weights along a time-varying curriculum.

Each source has a weight at the start and one at the end of training and moves evenly between
them. The weight's integral gives the source's share of all words; its running integral says how
many words of the source are due at each moment. Turned around, it gives every use of a document
the moment at which its words are due, and the corpus is sorted by that position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.session import materialise_counted, reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]++"
#: Weights (start, end) that sources get in the order of their names, over and over. Their means
#: are 5, 2 and 1: the heaviest sources lead at first and give way to the lightest.
CURRICULUM = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MAX_USES = 3


def _source_key(source: Column) -> Column:
    """Sorts by code point with null last, and joins where null should equal null."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def source_targets(sizes: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM, max_uses: int = MAX_USES) -> DataFrame:
    """Words to take from each source. ``sizes`` has one row per source: key and source_size.

    All sources together give as many words as there are. A source gives at most ``max_uses``
    times its size, and what it can't give goes to the others by weight. In ascending order of
    limit per weight, the sources at their limit come first, so running sums find the level
    (words per weight) of the rest.
    """
    weights = F.array(*(F.struct(F.lit(float(a)).alias("early"), F.lit(float(b)).alias("late")) for a, b in curriculum))
    place = F.row_number().over(Window.orderBy("key")) - 1
    out = sizes.withColumn("weight", weights[(place % len(curriculum)).cast("int")])
    out = out.withColumn("share", (F.col("weight.early") + F.col("weight.late")) / 2)
    out = out.withColumn("most", F.lit(float(max_uses)) * F.col("source_size"))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("share"), "key").rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shares = F.sum("share").over(every) - F.coalesce(F.sum("share").over(before), F.lit(0.0))
    out = out.withColumn("level", words / shares)
    below = F.col("most") > F.col("level") * F.col("share")
    level = F.max(F.when(below, F.col("level"))).over(every)
    return out.select("key", "source_size", "weight", F.when(below, level * F.col("share")).otherwise(F.col("most")).alias("target"))


def _with_positions(rows: DataFrame, n_rows: int, sizes: DataFrame, targets: DataFrame, max_uses: int) -> DataFrame:
    """Add source_size, target and positions to rows of key, size and place.

    A source's documents follow one another in a random but fixed order, and each begins where
    the running sum of sizes stands. The sum is taken in two levels, over about the square root
    of the number of rows each, so a source with most of the rows is spread over many tasks.
    """
    n = max(1, int(n_rows**0.5))
    bucket = F.floor((F.col("place") / 2.0**64 + 0.5) * n).alias("bucket")
    sums = sizes.groupBy("key", bucket).agg(F.sum("size").alias("in_bucket"))
    running = F.sum("in_bucket").over(Window.partitionBy("key").orderBy("bucket"))
    sums = sums.withColumn("before", running - F.col("in_bucket")).join(targets, "key")
    out = rows.withColumn("bucket", bucket).join(reliable_checkpoint(sums), ["key", "bucket"])
    inner = Window.partitionBy("key", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(inner) - F.col("size") / 2
    uses = F.floor(F.try_divide(F.col("target") - F.col("middle"), F.col("source_size"))) + 1
    out = out.withColumn("middle", middle).withColumn("uses", F.greatest(F.lit(0), F.least(F.lit(max_uses), F.coalesce(uses, F.lit(0)))).cast("int"))
    early, late = F.col("weight.early"), F.col("weight.late")

    def position(use: Column) -> Column:
        due = F.try_divide(F.col("middle") + use * F.col("source_size"), F.col("target")) * (early + late) / 2
        return F.coalesce(F.try_divide(2 * due, early + F.sqrt(early * early + 2 * (late - early) * due)), F.lit(0.0))

    order = F.filter(F.sequence(F.lit(0), F.lit(max_uses - 1)), lambda use: use < F.col("uses"))
    return out.withColumn("positions", F.transform(order, position))


def _rows(docs: DataFrame, *more: Column) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select(_source_key(F.col("source")).alias("key"), size.alias("size"), F.xxhash64(F.col("doc_id").cast("bigint"), size).alias("place"), *more)


def mix_plan(docs: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM, max_uses: int = MAX_USES) -> DataFrame:
    """One row per document, sorted by its first position in training: doc_id, size in words,
    source_size, target of its source, taken (words the mix takes, repeats counted) and positions
    (0 to 1, one for each use).

    Documents without words have size 0 and take no share, and a source without any words has target
    0; a null source is a source of its own,
    named last. Repeated rows count as separate documents.
    """
    sizes, n = materialise_counted(_rows(docs, F.col("doc_id").cast("bigint").alias("doc_id")))
    targets = source_targets(sizes.groupBy("key").agg(F.sum("size").alias("source_size")), curriculum, max_uses)
    out = _with_positions(sizes, n, sizes, targets, max_uses)
    taken = (F.col("uses") * F.col("size")).alias("taken")
    return out.select("doc_id", "size", "source_size", "target", taken, "positions").orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM, max_uses: int = MAX_USES) -> DataFrame:
    """The training mix itself: the documents with all their columns, each as often as it is
    used, sorted by position."""
    sizes, n = materialise_counted(_rows(docs))
    targets = source_targets(sizes.groupBy("key").agg(F.sum("size").alias("source_size")), curriculum, max_uses)
    rows = _rows(docs, F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    used = _with_positions(rows, n, sizes, targets, max_uses).select("document", F.explode("positions").alias("position"))
    return used.orderBy("position", "document.doc_id").select("document.*")
