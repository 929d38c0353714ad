"""The corpus jobs and the pipeline over whole tables with nulls and repeated rows."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokewise.llm import jobs, language, quality


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_quality_and_language_answers(spark, odd):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    documents = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    scored = jobs.text_quality(spark, odd).collect()
    assert {r.doc_id for r in scored} == set(documents)
    for r in scored:
        assert r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    tested = [r for r in scored if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in tested) >= 0.8 * len(tested)
    spoken = jobs.text_language(spark, odd).collect()
    tested = [r for r in spoken if r.held_out and documents[r.doc_id].lang and (documents[r.doc_id].text or "").strip()]
    assert sum(r.lang_pred == documents[r.doc_id].lang for r in tested) >= 0.9 * len(tested)


@pytest.mark.parametrize("name", ["chosen", "good", "spoken", "place", "x"])
def test_learning_ignores_other_columns(spark, name):
    # Made-up texts; the further column has the name of one used inside.
    docs = spark.createDataFrame([(i, "Good words here." if i % 2 else "### 12 ###", "en", None) for i in range(40)],
                                 f"doc_id long, text string, lang string, {name} string")
    model = quality.learn(docs, docs.where("doc_id % 2 = 1").select("doc_id"))
    scores = dict(docs.select("doc_id", quality.score(model, F.col("text"))).collect())
    assert scores[1] > scores[0]
    assert list(language.learn(docs)) == ["en"]


def test_pipeline(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == [*documents.columns, "piece_ids", "lossless"]
    rows = result.collect()
    assert 0.5 * documents.count() < len(rows) and {r.doc_id for r in rows} <= {r.doc_id for r in documents.collect()}
    texts = {}
    for r in rows:  # a text stays under one id, however often the mix repeats it
        assert texts.setdefault(r.text, r.doc_id) == r.doc_id
        assert (r.piece_ids is None) == (r.text is None)


def test_pipeline_without_documents(spark, odd, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
