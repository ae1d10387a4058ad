"""Test resuming the corpus pipeline after a stage failure."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpora import documents


def test_failed_run_resumes_from_last_completed_stage(spark, tmp_path, monkeypatch):
    documents(spark, [(n, "") for n in range(6)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls = []

    def filter_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def filter_positive_ids(spark, docs, sf_dir):
        calls.append("positive")
        return docs.filter(
            "doc_id > 0" if len(calls) > 2 else "assert_true(doc_id < 4) IS NULL"
        )

    stages = [
        ("even", filter_even_ids),
        ("positive", filter_positive_ids),
        ("last", lambda spark, docs, *_: docs),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, str(tmp_path), work_dir=f"{tmp_path}/work")
    result = corpus_pipeline.run(spark, str(tmp_path), work_dir=f"{tmp_path}/work")
    assert sorted(row.doc_id for row in result.collect()) == [2, 4]
    assert calls == ["even", "positive", "positive"]
