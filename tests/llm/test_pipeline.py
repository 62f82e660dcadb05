"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy(spark, scratch):
    # Made-up documents: clean ones, exact and near copies of some, shouted ones, null and empty texts.
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ato", "eni", "ussa", "or")]
    text = lambda i: " ".join(words[(i * 7 + k * k * (i % 5 + 1) + k) % 28] + str((i * k) % 11) for k in range(60))
    rows = [(i, text(i)) for i in range(60)]
    rows += [(100 + i, text(i).upper()[:1] + text(i)[1:]) for i in range(10)]
    rows += [(200 + i, text(i) + " more") for i in range(10)]
    rows += [(300 + i, text(i).upper() + "!!") for i in range(40)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.filter("doc_id < 400").selectExpr("doc_id", "int(doc_id < 300) AS quality").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept - {400, 401} == set(range(60))


def test_stages_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string, kept_id int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
