"""Billing audits: invoice-to-line reconciliation, provider mismatches and resubmitted invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
)

from claimloom.functions.dates import days_between
from claimloom.functions.money import LINE_VALUE_TYPE, round_to_cents, line_value
from claimloom.operators.frames import first_per_key
from claimloom.operators.joins import join_summary
from claimloom.operators.rules import first_matching_rule
from claimloom.plans.invoices import line_totals, with_encounter
from claimloom.scratch import materialize
from claimloom.sources.stores import Location, open_store

# Allowed rounding difference between an invoice amount and the sum of its lines.
TOLERANCE = "0.01"


def reconcile_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return invoices that have no lines, no amount, or an amount over or under the sum of their lines."""
    headers = invoices.select(
        col("id").alias("invoice_id"),
        "provider",
        round_to_cents("invoiced_amount").alias("amount"),
    )
    joined = headers.join(line_totals(lines), "invoice_id", "left").fillna(
        0, ["lines", "line_total"]
    )
    difference = (col("amount") - col("line_total")).cast(LINE_VALUE_TYPE)
    tolerance = lit(TOLERANCE).cast(LINE_VALUE_TYPE)
    problem = first_matching_rule(
        {
            "no_lines": col("lines") == 0,
            "no_amount": col("amount").isNull(),
            "over": difference > tolerance,
            "under": difference < -tolerance,
        }
    )
    metric_cols = ["lines", "amount", "line_total", difference.alias("difference")]
    return joined.select(
        "invoice_id", "provider", problem.alias("problem"), *metric_cols
    ).dropna(subset="problem")


def invoice_line_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Find invoices whose invoiced amount does not match the sum of their lines."""
    return reconcile_invoices(
        *open_store(spark, source).read_all("invoices", "invoice_lines")
    )


def summarize_provider_mismatches(
    invoices: DataFrame, lines: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Aggregate lines, invoices and value per mismatched combination of invoice, line and encounter provider."""
    provider_cols = ["invoice_provider", "line_provider", "encounter_provider"]
    headers = with_encounter(invoices, encounters, "left").select(
        col("id").alias("invoice_id"),
        col("provider").alias("invoice_provider"),
        "encounter_provider",
    )
    billed_lines = lines.withColumnRenamed("provider", "line_provider").join(
        headers, "invoice_id"
    )
    # greatest and least skip nulls, so they differ only when two non-null providers differ.
    mismatches = billed_lines.filter(greatest(*provider_cols) != least(*provider_cols))
    return mismatches.groupBy(provider_cols).agg(
        count("*").alias("lines"),
        count_distinct("invoice_id").alias("invoices"),
        F.sum(line_value()).alias("line_value"),
    )


def provider_mismatches(spark: SparkSession, source: Location) -> DataFrame:
    """Find provider mismatches between invoices, their lines and their encounters."""
    return summarize_provider_mismatches(
        *open_store(spark, source).read_all("invoices", "invoice_lines", "encounters")
    )


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Map each duplicate `invoice_id` to the earliest `original_id` with the same encounter, provider and amount."""
    match_keys = ["encounter_id", "provider", "amount"]
    rounded = invoices.withColumn("amount", round_to_cents("invoiced_amount"))
    candidates = rounded.select(
        col("id").alias("invoice_id"), *match_keys, "invoice_date"
    ).dropna(subset=match_keys)
    order_by = [col("invoice_date").isNull(), "invoice_date", "invoice_id"]
    originals = first_per_key(
        candidates, match_keys, order_by, count("*").alias("sent")
    ).filter(col("sent") > 1)
    originals = originals.withColumnsRenamed(
        {"invoice_id": "original_id", "invoice_date": "original_date"}
    )
    duplicates = join_summary(candidates, originals, match_keys).filter(
        col("invoice_id") != col("original_id")
    )
    return duplicates.select(
        "invoice_id",
        "original_id",
        days_between("original_date", "invoice_date").alias("days_after"),
    )


def find_resubmissions(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Find duplicate invoices by encounter, provider and amount, and flag whether their lines also match.

    Lines are compared exactly, using counts per (name, quantity, price). Each duplicate's counts are
    looked up in the original, which avoids fanning out the original's lines for every duplicate.
    """
    duplicates = materialize(find_duplicate_invoices(invoices))
    invoice_ids = duplicates.select(
        explode(array("invoice_id", "original_id")).alias("invoice_id")
    ).distinct()
    match_keys = ["name", "quantity", "price", "count"]
    candidate_lines = join_summary(lines, invoice_ids, ["invoice_id"], "left_semi")
    line_counts = materialize(
        candidate_lines.groupBy("invoice_id", *match_keys[:-1]).count()
    )
    original_counts = line_counts.withColumnRenamed("invoice_id", "original_id")

    duplicate_counts = line_counts.join(duplicates, "invoice_id")
    lookup = original_counts.withColumn("twin", lit(True))
    compared = join_summary(
        duplicate_counts, lookup, ["original_id", *match_keys], "left", nulls_equal=True
    )
    duplicate_stats = compared.groupBy("invoice_id").agg(
        count("*").alias("kinds"), count("twin").alias("shared_kinds")
    )
    original_stats = original_counts.groupBy("original_id").agg(
        count("*").alias("original_kinds")
    )

    joined = join_summary(
        duplicates.join(duplicate_stats, "invoice_id", "left"),
        original_stats,
        ["original_id"],
        "left",
    )
    same_lines = col("kinds").eqNullSafe(col("shared_kinds")) & col("kinds").eqNullSafe(
        col("original_kinds")
    )
    return joined.select(
        "invoice_id", "original_id", "days_after", same_lines.alias("same_lines")
    )


def resubmitted_invoices(spark: SparkSession, source: Location) -> DataFrame:
    """Find invoices resubmitted under a new id, to prevent duplicate payment."""
    return find_resubmissions(
        *open_store(spark, source).read_all("invoices", "invoice_lines")
    )
