"""The whole way from raw documents to token ids, on a small corpus that the test builds."""

from __future__ import annotations

import pytest

from .conftest import prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    copy = prose(1000, 200)
    texts = [prose(i, 80 + i) for i in range(60)] + ["$$ ## %% " * 40] * 20 + [copy] * 5 + [copy + " end", None, "", "short text"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), i, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _text long, _first string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, kept, corpus)
        assert found.columns == docs.columns, name
        kept = found.checkpoint()
    ids = {r["doc_id"] for r in kept.collect()}
    assert not ids & set(range(60, 80)) and len(ids & set(range(60))) > 50
    assert ids & set(range(80, 86)) == {80}


def test_run(spark, corpus, tmp_path):
    tokens = corpus_pipeline.run(spark, corpus).collect()
    assert len(tokens) > 50 and all(r["n_tokens"] == len(r["ids"]) > 0 for r in tokens)
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{corpus}/{name}.parquet")
        table.where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
