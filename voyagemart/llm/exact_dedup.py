"""Exact deduplication against a persistent index of text digests.

Texts are equal when they are identical after each run of ASCII white space becomes one space.
The index is a table bucketed and sorted by digest, so a new load is compared with it by a
sort-merge anti-join that shuffles only the load's own distinct digests, and is then appended.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.session import reliable_checkpoint, scratch_path

#: White space that is not already a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"

#: Digests in a bucket of the index, about, and the fewest buckets.
BUCKET_ROWS = 2_000_000
LEAST_BUCKETS = 16


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), UNEVEN_SPACE, " "), 256)


def document_digests(docs: DataFrame) -> DataFrame:
    """A stored table with a row for each document: doc_id, digest, and a number that tells
    repeated rows apart."""
    return reliable_checkpoint(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row_no")))


def first_of_group() -> Column:
    """The row that stays of equal texts: smallest doc_id, null last; among repeated ids, one."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no"))


class DigestIndex:
    """Digests seen so far, each with the id of the document that stays, in ``folder``.

    The folder must be one that all executors reach. An index that is there already is used as it is,
    also by a later session. ``expected`` is about how many digests it will hold one day; it sets the
    number of buckets when the index is created.
    """

    def __init__(self, spark: SparkSession, folder: str, expected: int = 1_000_000_000):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.table = f"digest_index_{hashlib.sha256(self.folder.encode()).hexdigest()[:32]}"
        if spark.catalog.tableExists(self.table):
            return
        try:
            buckets = spark.read.parquet(f"{self.folder}/buckets").first()["buckets"]
        except AnalysisException:
            buckets = max(LEAST_BUCKETS, -(-expected // BUCKET_ROWS))
            spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.parquet(f"{self.folder}/buckets")
        spark.sql(
            f"CREATE TABLE {self.table} (digest string, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.folder}/digests'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, digests: DataFrame) -> DataFrame:
        """Add the digests of a load that the index lacks, each with its first document. The result
        has them with keep_id and keep_row, the row of ``digests`` that stays."""
        load = digests.groupBy("digest").agg(first_of_group().alias("first"))
        new = load.join(self.read(), "digest", "left_anti").select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row_no").alias("keep_row"))
        # The anti-join reads the table that is appended to, so its result is stored first.
        new = reliable_checkpoint(new)
        buckets = self.spark.read.parquet(f"{self.folder}/buckets").first()["buckets"]
        rows = new.select("digest", "keep_id").repartition(buckets, "digest")
        rows.write.format("parquet").bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(self.table)
        return new

    def close(self) -> None:
        """Forget the table's name; the stored index stays for later use."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def deduplicate_load(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Compare new documents with the index and add what it lacks: doc_id, keep_id (the document that
    stays, of this load or an earlier one), kept, text_sha256.

    Earlier texts aren't read again. A document that came first stays, whatever its id.
    """
    digests = document_digests(docs)
    new = index.append_new(digests).select("digest", "keep_row")
    kept = F.coalesce(F.col("row_no") == F.col("keep_row"), F.lit(False))
    return digests.join(new, "digest", "left").join(index.read(), "digest").select("doc_id", "keep_id", kept.alias("kept"), F.col("digest").alias("text_sha256"))


def duplicate_groups(docs: DataFrame, loads: int = 2) -> DataFrame:
    """One row per document: doc_id, keep_id (the equal document that stays), group_size, kept,
    text_sha256.

    The documents enter a new index in ``loads`` loads of ascending id ranges, as they would
    arrive over time, so the smallest id of equal texts is always the one indexed. Of repeated
    rows one is kept; a null id loses to any other; an empty table gives no rows.
    """
    digests = document_digests(docs)
    low, high, n = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    index = DigestIndex(docs.sparkSession, scratch_path(docs.sparkSession, "digest-index"), expected=n)
    part = F.lit(loads - 1)
    if low is not None and high > low:
        # Ids can be spread over all 64 bits, so their distance may only fit a double.
        place = (F.col("doc_id").cast("double") - float(low)) / (float(high) - float(low)) * loads
        part = F.coalesce(F.least(F.floor(place), part), part)
    try:
        new = [index.append_new(digests.where(part == k)) for k in range(loads)]
    finally:
        index.close()
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = reliable_checkpoint(sizes.join(reduce(DataFrame.unionByName, new), "digest"))
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row_no") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. Of repeated rows with one id, one stays."""
    kept = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    rows = docs.select(docs["doc_id"].cast("bigint").alias("_doc_id"), text_digest(docs["text"]).alias("_digest"), F.struct(*(docs[c] for c in docs.columns)).alias("_row"))
    kept = rows.join(kept, F.col("_doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")), "left_semi")
    return kept.dropDuplicates(["_doc_id", "_digest"]).select("_row.*")
