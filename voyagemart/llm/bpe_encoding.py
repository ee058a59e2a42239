"""BPE token ids of whole documents, and back, with a lexicon of the corpus's frequent words.

The words of all documents are counted. The frequent ones are encoded once and compiled into a
minimal acyclic transducer, whose file Spark hands to every executor. Tasks look words up in it and
merge only those that it lacks, so ids are exactly the tokenizer's, whatever the lexicon holds.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.llm import word_arrays as wa
from voyagemart.llm.word_lexicon import Lexicon, compile_lexicon
from voyagemart.llm.word_tokens import CUTS, KIND, WordTokens, word_tokens
from voyagemart.session import reliable_checkpoint, scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words of the lexicon and the longest one in bytes: together they bound its file and what reaches
#: the driver. Rarer and longer words are merged where they occur.
LEXICON_WORDS = 200_000
LONGEST_WORD = 48
#: Words are counted in larger slices than texts are encoded in, as more of them repeat there.
COUNTED_BYTES = 8 << 20
#: Steps between a count and twice that count in which words enter the lexicon.
COUNT_LEVELS = 16


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[bytes]:
    """The commonest words of all documents in byte order, cut and lower-cased as they are encoded."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches, most=COUNTED_BYTES):
            data, offsets = wa.text_bytes(batch.column("text"))
            words = wa.split_words(wa.ASCII_LOWER[data], offsets, KIND, CUTS)
            n = pa.array(np.bincount(words.codes, minlength=len(words.distinct)))
            yield pa.record_batch([words.distinct, n], ["word", "n"])

    words = wa.map_batches(docs.select(F.col("text").cast("string").alias("text")), count, "word binary, n bigint")
    counts = reliable_checkpoint(words.where(F.octet_length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("n").alias("n")))
    # Words of about the same count are taken together, the commonest first, as long as they fit.
    level = F.floor(COUNT_LEVELS * F.log2("n"))
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fits = [r["level"] for r, total in zip(sizes, np.cumsum([r["count"] for r in sizes]), strict=True) if total <= most]
    return sorted(bytes(r["word"]) for r in counts.where(level >= min(fits)).select("word").collect()) if fits else []


def share_file(spark: SparkSession, content: bytes) -> str:
    """Store ``content`` in the shared checkpoint folder and hand it to all executors, also to those
    that start later; the result is its name for ``SparkFiles.get``."""
    jvm = spark.sparkContext._jvm
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "lexicon"), name)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(content)
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


class LexiconTokens(WordTokens):
    """Encoder that finds words in a lexicon and merges the others."""

    def __init__(self, path: str, lexicon: str):
        super().__init__(path)
        self.lexicon = Lexicon(lexicon)

    def _pieces(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number = self.lexicon.numbers(distinct)
        new = np.flatnonzero(number < 0)
        merged = self._whole([x.decode() for x in distinct.take(pa.array(new)).to_pylist()])
        size = len(self.lexicon.id_ends) - 1
        number[new] = size + np.arange(len(new))
        ends = np.concatenate([self.lexicon.id_ends, len(self.lexicon.ids) + np.cumsum([len(x) for x in merged], dtype=np.int64)])
        return np.concatenate([self.lexicon.ids.astype(np.uint32), *merged]), ends[number], ends[number + 1] - ends[number]


@lru_cache(maxsize=1)
def _lexicon_tokens(tokenizer: str, lexicon: str) -> LexiconTokens:
    return LexiconTokens(tokenizer, SparkFiles.get(lexicon))


def _tokenizer_path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """One row per document: doc_id and ids, a binary of little-endian unsigned 32-bit token ids as
    training files hold them. Special tokens are found in texts but none are added.

    ``tokenizer`` is the path of a ``tokenizers`` file, by default the word-level one in the folder
    that TOKENIZER_DIR names. The lexicon serves word-level tokenizers; others encode whole texts.
    A null or empty text has no ids. Repeated rows come back as often as they occur.
    """
    tokenizer = _tokenizer_path(tokenizer)
    encoder, lexicon = word_tokens(tokenizer), None
    if encoder.word_level:
        words = frequent_words(docs, lexicon_words)
        ids = encoder.tokenizer.encode_batch_fast([x.decode() for x in words], add_special_tokens=False)
        lexicon = share_file(docs.sparkSession, compile_lexicon(words, [x.ids for x in ids]))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _lexicon_tokens(tokenizer, lexicon) if lexicon else word_tokens(tokenizer)
        for batch in wa.slices(batches):
            ids = [x.astype("<u4").tobytes() for x in encoder.encode(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return wa.map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")), encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encoded documents with their decoded text: doc_id, ids and text. Special tokens are kept. The
    word-level tokenizer has no record of white space or case, so its text differs from the original."""
    tokenizer = _tokenizer_path(tokenizer)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = word_tokens(tokenizer).tokenizer
        for batch in wa.slices(batches, "ids"):
            ids = [np.frombuffer(x or b"", "<u4").tolist() for x in batch.column("ids").to_pylist()]
            texts = decoder.decode_batch(ids, skip_special_tokens=False)
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return wa.map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids binary, text string")
