"""Text jobs over the tables of a folder: each applies one operator to a whole table.

Results carry ids, counts and checksums of what the operators give, so that runs
can be compared without storing the texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import language_model, near_dups, packing, quality, vectors, warc
from starflow.llm.blocks import scratch
from starflow.llm.sentencepiece_fst import decode_ids, encode_texts
from starflow.llm.suffix_dedup import remove_repeated_strings
from starflow.llm.word_repeats import remove_repeated_passages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sentencepiece_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all documents, and the checksum of the text decoded again."""
    codes = encode_texts(_table(spark, folder, "documents")).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return decode_ids(codes).select("doc_id", "n_tokens", "ids_crc32", F.sha2("text", 256).alias("text_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 13 words that an earlier one has are removed."""
    out = remove_repeated_passages(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for all documents."""
    return quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once strings of 50 bytes that an earlier one has are removed."""
    return remove_repeated_strings(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    archives = scratch(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dups.near_duplicates(_table(spark, folder, "documents"), words=2)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return language_model.score_texts(_table(spark, folder, "documents"))
