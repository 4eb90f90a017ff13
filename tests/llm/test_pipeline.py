"""The corpus pipeline on documents with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from llm.samples import DOCUMENTS, words


def test_stages_keep_the_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        fewer = stage(spark, docs, odd)
        assert fewer.columns == columns
        assert 0.8 * docs.count() < fewer.count() < docs.count(), name
        docs = fewer


def test_whole_run(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001)
    assert rows.columns[-1] == "shard" and rows.select("shard").distinct().count() == 40
    assert rows.filter("text IS NULL").count() == 0
    # Every shard is a folder of its own, in one file as long as it is small.
    assert sorted(path.split("/")[-2] for path in rows.inputFiles()) == sorted(f"shard={shard}" for shard in range(40))


def test_empty_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_other_columns_pass_unchanged(spark, sf001):
    # Made-up documents; the extra columns have names that the stages use themselves.
    extra = {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in ("size", "target", "taken", "key", "row", "score")}
    docs = spark.createDataFrame([(i, words(i, 60), "en", "web", 1) for i in range(40)] * 2, DOCUMENTS).withColumns(
        {**extra, "tags": F.create_map(F.lit("id"), F.col("doc_id"))})
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        rows = docs.collect()
        assert rows, name
        for r in rows:
            assert r["tags"] == {"id": r["doc_id"]} and all(r[c] == f"{c}{r['doc_id']}" for c in extra), name


def test_documents_stay_without_evidence_and_short_questions(spark, scratch):
    # Made-up labels that no word explains, and a question that is a common phrase.
    docs = spark.createDataFrame([(i, "Who was she? " + words(i, 60), "en", "web", 1) for i in range(200)], DOCUMENTS)
    spark.createDataFrame([(i, 1, int(i % 5 < 2)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "Who was she?")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 200
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).count() == 200


def test_one_of_equal_rows_stays(spark, sf001):
    texts = [(1, words(1, 60)), (1, words(1, 60)), (None, words(2, 60)), (None, words(2, 60)), (None, words(3, 60)),
             (4, words(4, 60)), (5, words(4, 60)), (5, words(4, 60))]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in texts], DOCUMENTS)
    left = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()]
    assert sorted(left, key=str) == sorted({texts[0], texts[2], texts[4], texts[5]}, key=str)
