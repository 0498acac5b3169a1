"""Each stage of the corpus pipeline on documents with everything odd."""

import os

import pytest

import corpus_pipeline as pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark, odd_docs):
    return odd_docs.withColumnRenamed("row", "copy_number").checkpoint()


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=repr)


def test_exact_copies_go(spark, docs, sf0001):
    kept = pipeline.drop_exact_copies(spark, docs, sf0001)
    assert kept.columns == docs.columns
    # 2 and 9 read like 1 once white space is made equal, and 4 like 3; 5 is one space.
    assert ids(kept) == ids(docs.where("doc_id is null or doc_id in (1, 3, 5, 6, 7, 8)"))


def test_near_copies_go(spark, docs, sf0001):
    kept = pipeline.drop_near_copies(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(docs.where("doc_id is null or doc_id in (1, 3, 6, 7, 8)"))


def test_rejected_documents_go(spark, docs, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = pipeline.keep_good_documents(spark, documents, sf0001)
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    good = labels.where("quality = 1").join(documents, "doc_id", "left_semi").count()
    assert kept.columns == documents.columns
    assert kept.join(labels.where("quality = 1"), "doc_id").count() > 0.8 * good
    assert set(ids(pipeline.keep_good_documents(spark, docs, sf0001))) <= set(ids(docs))


def test_the_mix_numbers_copies(spark, docs, sf0001):
    mixed = pipeline.mix_to_weights(spark, docs, sf0001)
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert {r.copy_number for r in mixed.collect()} <= {0, 1}


def test_encoding_is_lossless(spark, docs, sf0001):
    coded = pipeline.encode(spark, docs, sf0001)
    assert ids(coded) == ids(docs) and all(r.lossless for r in coded.collect())


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_no_documents(spark, docs, sf0001, name, stage):
    assert stage(spark, docs.where("false"), sf0001).count() == 0
