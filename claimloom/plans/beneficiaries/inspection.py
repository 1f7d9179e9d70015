"""Data profiling for beneficiary documents: field types, date values and duplicate enrollments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    is_variant_null,
    lower,
    regexp_replace,
    trim,
    when,
)

from claimloom.functions.documents import (
    DATE_KEY_MARKER,
    parse_timestamp,
    to_local_time,
    offset_minutes,
)
from claimloom.functions.json_text import json_type, text_of
from claimloom.functions.text import parse_integer
from claimloom.operators.joins import join_summary
from claimloom.plans.beneficiaries.extract import LOCAL_ZONE, validate_time_zone
from claimloom.scratch import materialize
from claimloom.sources.documents import (
    explode_fields,
    read_documents,
    with_typed_fields,
)
from claimloom.sources.stores import Location


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count documents per top-level field and JSON type, along with the documents missing each field."""
    type_counts = (
        explode_fields(documents)
        .groupBy("field", json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("documents"), F.min("doc_id").alias("first_doc_id"))
    )
    present_count = F.sum("documents").over(Window.partitionBy("field"))
    missing_count = documents.agg(count("*")).scalar() - present_count
    return type_counts.select(
        "field",
        "json_type",
        "documents",
        missing_count.alias("missing"),
        "first_doc_id",
    )


def beneficiaries_field_census(spark: SparkSession, source: Location) -> DataFrame:
    """Profile the collection's schema: its fields, their types and how often they are missing."""
    return profile_fields(read_documents(spark, source))


def localize_date_fields(documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Classify non-null values of fields named *DATE* as instant (converted to `zone`), text or unconvertible."""
    validate_time_zone(zone)
    value, utc = col("value"), col("utc")
    date_fields = explode_fields(documents).filter(
        col("field").contains(DATE_KEY_MARKER) & ~is_variant_null(value)
    )
    parsed = date_fields.select(
        "doc_id",
        "field",
        parse_timestamp(value).alias("utc"),
        text_of(value, "STRING").alias("text_value"),
    )
    kind = (
        when(utc.isNotNull(), "instant")
        .when(col("text_value").isNotNull(), "text")
        .otherwise("unconvertible")
    )
    return parsed.select(
        "doc_id",
        "field",
        kind.alias("kind"),
        to_local_time(utc, zone).alias("local_time"),
        offset_minutes(utc, zone).alias("offset_minutes"),
        "text_value",
    )


def beneficiaries_local_dates(
    spark: SparkSession, source: Location, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert the timestamps in all date fields to local time and report values that cannot be converted."""
    return localize_date_fields(read_documents(spark, source), zone)


def _normalize_name(name: Column) -> Column:
    return trim(regexp_replace(lower(name), "[ \t\r\n]+", " "))


def find_duplicate_enrollments(documents: DataFrame) -> DataFrame:
    """Return documents with the same normalized name and birth date, with the size of each duplicate group."""
    typed_fields = col("typed_fields")
    match_keys = ["name", "birth_date"]
    parsed = with_typed_fields(documents, only=["id", *match_keys]).select(
        "doc_id",
        parse_integer(
            text_of(typed_fields["id"], "STRING", "BIGINT"), signed=False
        ).alias("member_id"),
        _normalize_name(text_of(typed_fields["name"], "STRING")).alias("name"),
        text_of(typed_fields["birth_date"], "STRING").alias("birth_date"),
    )
    enrollments = materialize(parsed).filter(
        (col("name") != "") & (col("birth_date") != "")
    )
    match_groups = enrollments.groupBy(match_keys).agg(
        F.min("doc_id").alias("first_doc_id"),
        count("*").alias("documents"),
        count_distinct("member_id").alias("member_ids"),
    )
    return join_summary(
        enrollments, match_groups.filter(col("documents") > 1), match_keys
    ).drop(*match_keys)


def beneficiaries_enrolled_twice(spark: SparkSession, source: Location) -> DataFrame:
    """Find duplicate enrollments of the same person and report whether their member IDs differ."""
    return find_duplicate_enrollments(read_documents(spark, source))
