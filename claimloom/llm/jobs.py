"""Job entry points that each apply one corpus operator to a full source table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    when,
)

from claimloom.llm import simhash, toxicity
from claimloom.llm.archive import Archive, parse_page_id
from claimloom.llm.chat import format_chats
from claimloom.llm.decontamination import flag_contaminated
from claimloom.llm.language import identify_languages, train_language_model
from claimloom.llm.mixing import DomainClassifier, plan_mixture
from claimloom.llm.passages import PassageRules, remove_repeated_passages
from claimloom.llm.sampling import in_fold
from claimloom.llm.search import BlockIndex, quantize
from claimloom.llm.sharding import assign_shards
from claimloom.llm.tables import read_table
from claimloom.llm.warc import get_header_field, split_records
from claimloom.scratch import materialize
from claimloom.sinks.folders import next_version_path
from claimloom.sources.stores import Location, open_store, open_target_folder

SHARDS = 8

# Target fraction of training tokens per language, and the default weight for unlisted domains.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_WEIGHT = 0.05

# (number of folds, held-out fold) for each model.
LANGUAGE_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)


def build_toxicity_model(
    spark: SparkSession, source: Location, documents: DataFrame
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `documents` using the source's labels, excluding the holdout fold."""
    return toxicity.train_toxicity(
        documents,
        read_table(spark, source, "labels").filter(~in_fold(*TOXICITY_HOLDOUT)),
    )


def build_domain_mixture(
    spark: SparkSession,
    source: Location,
    documents: DataFrame,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
    other_weight: float = OTHER_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Plan a mixture of `documents`, learning the `domain` column from the source's high-quality documents."""
    high_quality = read_table(spark, source, "labels").filter(col("quality") == 1)
    labelled = read_table(spark, source, "documents", domain).withColumnRenamed(
        domain, "domain"
    )
    classifier = DomainClassifier.train(
        labelled.join(high_quality, "doc_id", "left_semi")
    )
    return plan_mixture(
        documents, classifier, weights, other_weight=other_weight, seed=seed
    )


def build_shard_manifest(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Return each document's shard assignment and text CRC-32 (0 if null) for validating written shards.

    The `law` column records that shards are balanced by bytes. This packing cannot predict a document's
    assignment after adding a shard, so `grown_shard` is null.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(documents, shards, text_crc32=checksum)
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "tokens"
    )


def passages_deduplicated(
    spark: SparkSession, source: Location, *, threshold: float = 0.8
) -> DataFrame:
    """Remove passages that also appear in a document with a lower id; return the texts and the removed spans."""
    return remove_repeated_passages(
        read_table(spark, source, "documents"), PassageRules(threshold=threshold)
    )


def nearest_embeddings(
    spark: SparkSession,
    source: Location,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector whose id is a multiple of `query_every`."""
    vectors = materialize(quantize(open_store(spark, source).load("embeddings"), scale))
    return BlockIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def mixture_rates(
    spark: SparkSession,
    source: Location,
    *,
    domain: str = "lang",
    weights: Sequence[str] = tuple(
        f"{name}={weight}" for name, weight in LANGUAGE_WEIGHTS.items()
    ),
    other_weight: float = OTHER_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document sampling rates and copy counts that give each domain its target share of tokens.

    Domains are the values of a string column in `documents`, such as `lang` or `source`. `weights` are name=weight
    entries, e.g. en=0.5; unlisted domains get `other_weight`.
    """
    weight_map = {
        name: float(weight)
        for name, weight in (entry.rsplit("=", 1) for entry in weights)
    }
    return build_domain_mixture(
        spark,
        source,
        read_table(spark, source, "documents"),
        domain,
        weight_map,
        other_weight,
        seed,
    )


def document_languages(spark: SparkSession, source: Location) -> DataFrame:
    """Train a language identifier, excluding the holdout fold, then label every document and its spans."""
    documents = read_table(spark, source, "documents", "lang")
    is_holdout = in_fold(*LANGUAGE_HOLDOUT)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "spans"
    )


def pages_archived(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    fetched_at: str | None = None,
) -> DataFrame:
    """Write the pages to a new archive under `page_archives`, then read it back and return per-record metadata.

    `fetched_at` (e.g. 2025-01-31T12:00:00Z) is the record date and crawl name. It defaults to the current time.
    """
    archive = Archive(
        spark,
        next_version_path(
            spark, open_target_folder(spark, target, source).path("page_archives")
        ),
    )
    fetched_at = fetched_at or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    archive.store_pages(
        read_table(spark, source, "pages"), crawl=fetched_at, date=fetched_at
    )

    header = col("header")
    record_type = get_header_field(header, "WARC-Type")
    payload = when(record_type == "revisit", col("payload")).otherwise(col("body"))
    return split_records(archive.records()).select(
        parse_page_id(get_header_field(header, "WARC-Record-ID")).alias("page_id"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
        record_type.alias("record_type"),
        parse_page_id(get_header_field(header, "WARC-Refers-To")).alias("refers_to"),
    )


def conversations_formatted(spark: SparkSession, source: Location) -> DataFrame:
    """Format each conversation as one training text, with the spans of the assistant's turns."""
    return format_chats(read_table(spark, source, "conversations"))


def benchmark_contamination(spark: SparkSession, source: Location) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with altered numbers, names and units."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def near_duplicates(
    spark: SparkSession, source: Location, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the lowest id among its near-duplicates."""
    groups = simhash.group_near_duplicates(
        read_table(spark, source, "documents"), max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(
    spark: SparkSession, source: Location, *, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shard sizes and co-locating identical texts."""
    return build_shard_manifest(read_table(spark, source, "documents"), shards)


def toxicity_scores(
    spark: SparkSession, source: Location, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train a toxicity model, excluding the holdout fold, then score every document and find its toxic sentences."""
    documents = read_table(spark, source, "documents")
    scored = toxicity.score_toxicity(
        documents, build_toxicity_model(spark, source, documents), threshold
    )
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
        "offending",
    )


CORPUS_JOBS = {
    job.__name__: job
    for job in (
        passages_deduplicated,
        near_duplicates,
        benchmark_contamination,
        toxicity_scores,
        document_languages,
        mixture_rates,
        document_shards,
        nearest_embeddings,
        pages_archived,
        conversations_formatted,
    )
}
