"""From raw documents to training sequences: filter, drop near copies, cut repeats, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.blocks import stored
from starflow.llm.near_dups import near_duplicates
from starflow.llm.packing import pack_documents
from starflow.llm.quality import judge
from starflow.llm.suffix_dedup import remove_repeated_strings


def _with_kept(docs: DataFrame, verdict: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id the verdict keeps."""
    kept = verdict.where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    return _with_kept(docs, judge(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its runs of five words."""
    return _with_kept(docs, near_duplicates(docs))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 50 bytes that an earlier document has; those left empty go."""
    cut = remove_repeated_strings(docs, whole_characters=True).where("n_removed > 0").select(
        F.col("doc_id").alias("cut_id"), F.col("kept").cast("string").alias("cut_text"))
    text = F.when(F.col("cut_id").isNotNull(), F.col("cut_text")).otherwise(F.col("text"))
    joined = docs.join(cut, docs.doc_id == cut.cut_id, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns).where(F.coalesce(F.length("text") > 0, F.lit(False)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of at most 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
