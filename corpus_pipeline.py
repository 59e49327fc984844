"""Prepare a training corpus in five stages, each a job of its own.

Every stage reads what its predecessor wrote: low-quality documents go, one document of each
near-duplicate group stays, documents contaminated by benchmark items go, sources are mixed to
their target weights, and the result is dealt into equally full shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmarts.llm.decontamination import decontaminated
from tripmarts.llm.names import free_names
from tripmarts.llm.quality_model import accepted_documents
from tripmarts.llm.sharding import assign_shards
from tripmarts.llm.simhash import one_of_each_group
from tripmarts.llm.source_mixing import mix_sources
from tripmarts.sources.sinks import fresh_location


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return accepted_documents(docs, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of, or more."""
    return decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until sources reach their target weights."""
    return mix_sources(docs, copy=free_names(docs.columns, "copy")[0]).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the sharded corpus.

    Between stages the documents lie as Parquet in the shared work folder, so a lost executor
    costs only its own tasks.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
