"""Prepares a document table for training, stage by stage.

Toxic documents go, near copies are reduced to one, documents that hold
benchmark passages go, sources are mixed to their target weights and the mix
is dealt into shards.  Every stage is a function of ``(spark, docs, data_dir)``
that works on all rows its predecessor kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotaline.llm import decontamination, mixing, queries, simhash, toxicity
from quotaline.sources.lake import checkpoint_root


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the labelled documents of ``data_dir``."""
    model = queries.toxicity_model(spark, data_dir)
    return toxicity.without_toxic(docs, model, threshold=queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_per_group(docs, shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover 5% of the words or more."""
    return decontamination.without_contaminated(docs, queries.read(spark, data_dir, "benchmark"), window=13, min_share=0.05)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for; a document taken twice has two rows."""
    return mixing.mixed_documents(docs, weights=(3, 1, 2), budget=1.5, most_copies=2)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and slot of every row of the mix, equal texts together."""
    return queries.shard_assignment(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table, each reading what the one before has written to shared storage."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
