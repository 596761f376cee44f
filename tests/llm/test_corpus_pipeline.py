"""The stages that prepare documents for training, on a few rows."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "a b", "en", "s", 3)] * 4 + [(1, "a  b", "en", "s", 4), (1, "c", "en", "s", 1), (2, "ab", "en", "s", 2), (3, "c", "en", "s", 1)]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, COLUMNS).repartition(3), "")
    assert sorted(map(tuple, kept.collect())) == [(1, "a  b", "en", "s", 4), (1, "c", "en", "s", 1)]


def test_documents_without_id_stay(spark, docs):
    rows = docs.orderBy("doc_id").limit(40).collect()
    unnamed = spark.createDataFrame([(None if k % 4 == 0 else r[0], *r[1:]) for k, r in enumerate(rows)], COLUMNS)
    found = corpus_pipeline.known_language(spark, unnamed, "").collect()
    assert sorted(r.text for r in found) == sorted(r.text for r in rows)
    assert all(r.doc_id is not None for r in found)


def test_all_stages(spark, data_root, tmp_path):
    # Made up: a near copy, an exact copy, a document with a benchmark item, and rows that hold nothing.
    folder = f"{data_root}/sf0.001"
    stored = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").where("length(text) > 1500").orderBy("doc_id").limit(30).collect()]
    (item,) = spark.read.parquet(f"{folder}/benchmark.parquet").selectExpr("text").where("length(text) > 100").orderBy("text").limit(1).collect()
    _, text, lang, source, _ = stored[0]
    added = [text + " the end", " " + text, stored[1][1][:700] + " " + item.text + " " + stored[1][1][700:]]
    rows = stored + [(1_000_000 + k, t, lang, source, len(t)) for k, t in enumerate(added)] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect() if r.doc_id > 0}
    assert packed and packed <= {r[0] for r in stored} | {1_000_000, 1_000_001}
    assert len(packed & {stored[0][0], 1_000_000, 1_000_001}) <= 1


def test_no_documents(spark, data_root, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
