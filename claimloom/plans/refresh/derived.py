"""Derived claims datasets: a CSV export, claims enriched with member details, and claims deduplicated by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count

from claimloom.functions.text import is_active
from claimloom.operators.frames import first_per_key
from claimloom.operators.joins import join_summary
from claimloom.plans.claims import (
    CLAIM_COLUMNS,
    ClaimInputs,
    build_claims,
    build_claim_headers,
    build_unique_headers,
    attach_all_lines,
)
from claimloom.sinks.csv import export_table, read_export
from claimloom.sources.documents import PROFILE_FIELDS, member_profiles, read_documents
from claimloom.sources.stores import Location, open_target, open_target_folder

# Claims for this many invoice lines take about 300 MB as uncompressed CSV, several times more than in other formats.
MAX_PLAIN_LINES = 1_000_000


def claims_csv_export(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the `claims_csv` folder with all claims as CSV and read them back with their original schema.

    Files are gzipped only above one million invoice lines. Set `compression` to `none` or `gzip` to override.
    """
    inputs = ClaimInputs.read(spark, source)
    claims = build_claims(inputs)
    output_path = open_target_folder(spark, target, source).path("claims_csv")
    export_table(
        claims,
        output_path,
        compression or ("gzip" if inputs.lines.count() > MAX_PLAIN_LINES else "none"),
    )
    return read_export(spark, output_path, claims.schema)


def enrich_claims(inputs: ClaimInputs, documents: DataFrame) -> DataFrame:
    """Enrich claims with the `doc_id`, name, gender and payer from the member's document, or nulls if there is none.

    Documents are joined before lines to avoid shuffling the lines by member.
    """
    headers = join_summary(
        build_claim_headers(inputs), member_profiles(documents), ["member_id"], "left"
    )
    return attach_all_lines(inputs, headers)


def claims_with_beneficiaries(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `enriched_claims` and return each row's keys, price and member details."""
    enriched = enrich_claims(
        ClaimInputs.read(spark, source), read_documents(spark, source)
    )
    stored = open_target(spark, target, source).replace("enriched_claims", enriched)
    return stored.select(
        "invoice_linesid", "parquetsid", "member_id", "price", "doc_id", *PROFILE_FIELDS
    )


def _asc_nulls_last_keys(*columns: str) -> list[Column]:
    return [
        sort_key for name in columns for sort_key in (col(name).isNull(), col(name))
    ]


def deduplicate_headers(inputs: ClaimInputs) -> DataFrame:
    """Return one claim header per invoice, with the header count before deduplication as `copies`.

    Prefer an active card, then the highest card number, then the smallest values in the other columns.
    An invoice's headers are the cross product of its cards and board entries, so both sides are
    deduplicated before the join to avoid fan-out.
    """
    highest_card_first = [col("parquetsid").isNull(), bitwise_not("parquetsid")]
    card_order = [
        ~is_active(),
        *highest_card_first,
        *_asc_nulls_last_keys("status", "card_type"),
    ]
    cards = first_per_key(
        inputs.card_rows, ["member_id"], card_order, count("*").alias("holdings")
    )
    provider_order = _asc_nulls_last_keys("mondayapi_id", "mondayapi_name")
    providers = first_per_key(
        inputs.provider_rows,
        ["invoiceprovider"],
        provider_order,
        count("*").alias("listings"),
    )
    return build_unique_headers(inputs, providers, cards)


def deduplicate_claim_lines(inputs: ClaimInputs) -> DataFrame:
    """Return the preferred claims row per invoice line, with the row count before deduplication as `copies`."""
    return attach_all_lines(inputs, deduplicate_headers(inputs)).select(
        *CLAIM_COLUMNS, "copies"
    )


def claims_one_row_per_line(spark: SparkSession, source: Location) -> DataFrame:
    """Deduplicate claims by invoice line, keeping the member's preferred card, so sums do not double-count."""
    return deduplicate_claim_lines(ClaimInputs.read(spark, source))
