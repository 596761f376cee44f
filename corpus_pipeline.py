"""Prepare a table of documents for training, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read again, and
returns documents with the same columns; the last returns training sequences.

Defined results: a document without an id gets one made from its text by the first
stage.  Equal documents are one document, also if they share their id.  Different texts
under one id all pass the exact-duplicate stage; the stages after it keep or drop them
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.llm.decontaminate import find_benchmark_passages
from gaugewatch.llm.exact_dedup import exact_duplicates, squeezed
from gaugewatch.llm.jaccard_join import jaccard_components
from gaugewatch.llm.language_id import UNDETERMINED, identify_languages
from gaugewatch.llm.packing import pack_documents
from gaugewatch.llm.queries import vocabulary
from gaugewatch.llm.staging import staged


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents for which no language is more likely than not; those without an id get one."""
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))))
    none = F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), none.alias("domain"), none.alias("suffix"))
    found = identify_languages(rows).where(F.col("language") != UNDETERMINED)
    return _only(docs, found.withColumnRenamed("id", "doc_id"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of equal documents: the longest text of the id that stays."""
    key = ["doc_id", "text_sha256"]
    rows = docs.withColumn("text_sha256", F.sha2(squeezed(F.col("text")), 256))
    kept = rows.join(exact_duplicates(docs).where("kept").select(*key), key, "left_semi")
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text"))
    return kept.groupBy(*key).agg(longest.alias("row")).select("row.*")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, jaccard_components(docs, percent=80, width=5).where("component_id = doc_id"))


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; items of under five words stand in clean texts too."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark).where("item_words >= 5")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary(), 4096)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("benchmark passages", unseen_by_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet``; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
