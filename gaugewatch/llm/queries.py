"""The corpus jobs over a folder of tables, one function per job.

Each takes a Spark session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and returns a DataFrame.  Vocabulary files
are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.llm import chat_format, warc
from gaugewatch.llm.decontaminate import find_benchmark_passages
from gaugewatch.llm.exact_dedup import exact_duplicates
from gaugewatch.llm.jaccard_join import jaccard_components
from gaugewatch.llm.language_id import identify_languages, page_evidence
from gaugewatch.llm.packing import pack_documents
from gaugewatch.llm.periodic_runs import collapse_periodic_runs
from gaugewatch.llm.phrase_dedup import remove_repeated_phrases
from gaugewatch.llm.phrase_graph import collocations
from gaugewatch.llm.piece_encoding import decode_texts, encode_texts
from gaugewatch.llm.pii import KINDS, find_personal_data
from gaugewatch.llm.suffix_dedup import remove_repeated_strings
from gaugewatch.session import run_dir


def _table(spark: SparkSession, d: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{d.rstrip('/')}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))


def personal_data(spark: SparkSession, d: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_personal_data(_table(spark, d, "documents"))
    count = lambda kind: F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed("seeds"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def page_languages(spark: SparkSession, d: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    return identify_languages(page_evidence(_table(spark, d, "pages"))).withColumnRenamed("id", "page_id")


def packed_documents(spark: SparkSession, d: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return pack_documents(_table(spark, d, "documents"), vocabulary(), 4096)


def repeated_strings(spark: SparkSession, d: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that stand elsewhere too."""
    return remove_repeated_strings(_table(spark, d, "documents"), 200)


def duplicate_documents(spark: SparkSession, d: str) -> DataFrame:
    """For every document the equal document that stays."""
    return exact_duplicates(_table(spark, d, "documents"))


def archived_pages(spark: SparkSession, d: str) -> DataFrame:
    """Write all pages as WARC archives that store equal payloads once, and list what they hold."""
    pages = _table(spark, d, "pages")
    path = f"{run_dir(spark, 'archived_pages')}/warc"
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path, date)
    records = warc.read_archives(spark, path)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Components of documents whose sets of 3-word shingles are at least 90 % alike."""
    return jaccard_components(_table(spark, d, "documents"), percent=90, width=3)


def repeated_phrases(spark: SparkSession, d: str) -> DataFrame:
    """Every document without the 13-word phrases that an earlier document holds."""
    return remove_repeated_phrases(_table(spark, d, "documents"), 13)


def benchmark_passages(spark: SparkSession, d: str) -> DataFrame:
    """Documents that hold a benchmark item, also with a few words changed."""
    return find_benchmark_passages(_table(spark, d, "documents"), _table(spark, d, "benchmark"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and digest what the examples hold when read back."""
    return chat_format.conversation_digests(chat_format.reply_examples(conversations))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one with most repeats, and a digest of the text without them."""
    found = collapse_periodic_runs(documents)
    # a / b < c / d as whole numbers; among equals the first in order of start and period stays.
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    strongest = F.aggregate("runs", F.col("runs")[0], lambda best, r: F.when(more(r, best), r).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    return found.withColumn("most", F.when(F.size("runs") > 0, strongest)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def encoded_documents(spark: SparkSession, d: str) -> DataFrame:
    """Every document as ids of a merge-type vocabulary, and the text that they decode to."""
    model = vocabulary("piece_bpe_32k.model")
    read = decode_texts(encode_texts(_table(spark, d, "documents"), model), model)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return read.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, d: str) -> DataFrame:
    """The phrases of each language whose words keep each other's company most."""
    return collocations(_table(spark, d, "documents"))
