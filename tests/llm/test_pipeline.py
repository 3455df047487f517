"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline
from made_up_corpus import made_up_corpus
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts):
    rows = [(i, text, "aa", None if i % 9 == 0 else f"s{i % 3}", None if text is None else len(text)) for i, text in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i, _ in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_on_odd_documents(spark, tmp_path):
    texts = [(i, text) for i, text in made_up_corpus() if len(text or "") < 20_000]
    write_tables(spark, tmp_path, texts + texts[:2])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, {i for i, _ in texts}
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "test-stage")
        ids = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        assert ids and ids <= kept
        kept = ids
        assert at == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    filled = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert all(r.n == r.end <= 1024 for r in filled.collect())


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
