"""All stages from documents to tokens, on small made-up tables with odd rows and on empty ones."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import sentence


def test_stages_keep_clean_documents_once(spark, documents, scratch):
    symbols = [(1000 + i, sentence(i, 60).replace(" ", "### ")) for i in range(60)]
    clean = [(2000 + i, sentence(100 + i, 60)) for i in range(60)]
    made = spark.createDataFrame(symbols + clean, "doc_id long, text string")
    documents.unionByName(made, allowMissingColumns=True).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i >= 2000)) for i, _ in symbols + clean]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {row.doc_id for row in rows}
    assert {i for i, _ in clean} <= kept and not {i for i, _ in symbols} & kept
    assert not {2, 3, 12} & kept  # copies of documents 1 and 11
    assert all(len(row.token_ids) > 0 for row in rows if row.doc_id and row.doc_id >= 2000)


def test_empty_tables(spark, no_documents, scratch):
    no_documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
