"""Read and parse the beneficiary collection: schemaless JSON documents with unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from claimloom.functions.documents import parse_member_id, skip_reason
from claimloom.functions.json_text import parse_string_fields, parse_variant_fields
from claimloom.operators.frames import first_per_key
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.stores import Location, open_store

PROFILE_FIELDS = ("name", "gender", "payer_code")


def read_documents(
    spark: SparkSession, source: Location, collection: str = "beneficiaries"
) -> DataFrame:
    """Read a source collection as rows of `doc_id` and the JSON string `doc`."""
    return open_store(spark, source).read(collection, SCHEMAS["beneficiaries"])


def _with_parsed(
    documents: DataFrame, column_name: str, parse_expr: Column
) -> DataFrame:
    # Predicate pushdown inlines a plain projection into every filter on it, which would reparse each
    # document once per use. The explode generator acts as an optimization barrier.
    return documents.select("*", explode(array(parse_expr)).alias(column_name))


def with_fields(documents: DataFrame) -> DataFrame:
    """Add `fields`, a map of the document's top-level keys to their values as strings."""
    return _with_parsed(documents, "fields", parse_string_fields(col("doc")))


def with_typed_fields(
    documents: DataFrame, only: Sequence[str] | None = None
) -> DataFrame:
    """Add `typed_fields`, the document's top-level values as variants, optionally limited to the keys in `only`."""
    return _with_parsed(
        documents, "typed_fields", parse_variant_fields(col("doc"), only)
    )


def filter_skipped_documents(documents: DataFrame) -> DataFrame:
    """Add `fields` and filter out documents that are flagged to be skipped."""
    return with_fields(documents).filter(skip_reason(col("fields")).isNull())


def explode_fields(documents: DataFrame) -> DataFrame:
    """Return one row per document and top-level key: `doc_id`, `field` and its `value` as a variant."""
    return with_typed_fields(documents).select(
        "doc_id", explode("typed_fields").alias("field", "value")
    )


def document_members(documents: DataFrame) -> DataFrame:
    """Return `member_id`, `doc_id` and the string profile fields for each document that has a member id."""
    fields = col("fields")
    profile_columns = [fields[name].alias(name) for name in PROFILE_FIELDS]
    members_df = with_fields(documents).select(
        parse_member_id(fields).alias("member_id"), "doc_id", *profile_columns
    )
    return members_df.filter(col("member_id").isNotNull())


def member_profiles(documents: DataFrame) -> DataFrame:
    """Return one profile per member, keeping the document with the smallest `doc_id`."""
    return first_per_key(document_members(documents), ["member_id"], ["doc_id"])
