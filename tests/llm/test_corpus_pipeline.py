"""The corpus pipeline and each of its stages on tables without rows."""

import pytest

import corpus_pipeline


@pytest.fixture
def empty_tables(spark, sf001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_stages_take_empty_tables(spark, empty_tables):
    docs = spark.read.parquet(f"{empty_tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, empty_tables).count() == 0, name
    assert corpus_pipeline.run(spark, empty_tables).count() == 0


def test_documents_without_labels_are_kept(spark, sf001, empty_tables):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(20)
    assert corpus_pipeline.keep_good_documents(spark, docs, empty_tables).count() == 20
