"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All but the last return input rows with every column unchanged, so extra columns pass through.
Null and empty texts are valid documents, rows with a null `doc_id` can only be dropped by the toxicity filter,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.jobs import (
    build_domain_mixture,
    build_shard_manifest,
    build_toxicity_model,
)
from claimloom.llm.selection import replicate_documents
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.llm.tables import read_table
from claimloom.llm.toxicity import drop_toxic
from claimloom.scratch import materialize, release
from claimloom.session import apply_default_settings
from claimloom.sources.stores import open_store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir, docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Texts with no words form a single cluster."""
    apply_default_settings(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including all their duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to each language's target token share, preserving the total token count."""
    return replicate_documents(docs, build_domain_mixture(spark, sf_dir, docs))


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot. Upsampled copies of a document share a shard but get distinct slots."""
    apply_default_settings(spark)
    return build_shard_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    docs = open_store(spark, sf_dir).load("documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs
