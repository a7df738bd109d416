"""The corpus pipeline keeps what is good and drops what its stages are there for."""

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def results(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    docs, found = spark.read.parquet(f"{tables_dir}/documents.parquet"), {}
    found["documents"] = docs
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, tables_dir), "stage")
        found[name] = docs
    return found


def test_stages_return_documents_and_only_drop(results):
    names = ["documents", *(n for n, _ in corpus_pipeline.STAGES[:-1])]
    for before, after in zip(names, names[1:]):
        assert results[after].columns == results["documents"].columns
        assert 0.7 * results[before].count() <= results[after].count() <= results[before].count()


def test_packed_pieces_cover_the_kept_documents(results):
    pieces = results["packing"].groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert all(r["sum(length)"] == r["max(doc_tokens)"] for r in pieces)
    assert {r.doc_id for r in pieces} == {r.doc_id for r in results["decontamination"].select("doc_id").collect()}
