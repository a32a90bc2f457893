"""The pipeline from documents to tokens, and its near-duplicate stage with odd rows."""

from __future__ import annotations

from collections import Counter

import brute
import corpus_pipeline

from channelscope.llm import simhash


def test_every_stage_keeps_whole_documents(spark, small_tables):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    docs, sizes = documents, []
    for name, step in corpus_pipeline.STAGES:
        before, docs = docs, step(spark, docs, small_tables)
        sizes.append((name, docs.count()))
        if name != "pieces":
            assert docs.columns == documents.columns
    found = corpus_pipeline.run(spark, small_tables)
    assert found.count() == sizes[-1][1] > 0 and found.columns == [*documents.columns, "ids"]
    assert found.where("size(ids) = 0 and length(text) > 0").count() == 0


def test_the_language_of_a_text_is_found_once(spark, small_tables):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    plan = corpus_pipeline.with_language(spark, documents, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1


def test_one_row_of_each_group_stays(spark, documents, odd_documents, no_documents):
    for df in (documents, odd_documents):
        kept = Counter(r["doc_id"] for r in simhash.one_of_each(df).collect())
        prints = {r["doc_id"]: brute.fingerprint(r["text"]) for r in df.where("doc_id is not null").collect()}
        if df is documents:
            assert kept == Counter(set(brute.components(prints, 2).values()))
    assert simhash.one_of_each(odd_documents).columns == odd_documents.columns
    assert simhash.one_of_each(no_documents).count() == 0
