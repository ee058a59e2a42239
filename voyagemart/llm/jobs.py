"""Corpus jobs over a data folder: each takes (spark, data_dir), reads whole tables, and returns
its operator's result with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.llm import bpe_encoding, embedding_whitening, exact_dedup, near_dedup, packing, personal_data, quality_rules, source_mix, token_counts, toxicity, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when training uses each document."""
    return source_mix.mix_plan(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 4096."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality_rules.quality_measures(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal documents and the one of each group that stays."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document."""
    return token_counts.section_token_counts(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a grammar learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.toxicity_scores(docs, toxicity.learn_grammar(docs, _table(spark, data_dir, "labels")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of archives that hold each payload of the pages once."""
    return warc.archived_pages(_table(spark, data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, and terms that disclose it."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their strongest components, each scaled to unit deviation."""
    return embedding_whitening.whiten_embeddings(_table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksums of each document's token ids and of the text that they decode to."""
    coded = bpe_encoding.decode_documents(bpe_encoding.encode_documents(_table(spark, data_dir, "documents")))
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return coded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
