"""Shared invoice joins and aggregations for lines, encounters, member coverage and payment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from claimloom.functions.money import invoiced_total, line_value
from claimloom.functions.text import is_active


def line_totals(lines: DataFrame, key_alias: str = "invoice_id") -> DataFrame:
    """Compute the line count (`lines`) and `line_total` per invoice ID, naming the ID column `key_alias`."""
    aggregates = count("*").alias("lines"), F.sum(line_value()).alias("line_total")
    return lines.groupBy(col("invoice_id").alias(key_alias)).agg(*aggregates)


def with_encounter(
    invoices: DataFrame, encounters: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join invoices to their encounters, adding `encounter_provider`, `started_on` and `member_id`."""
    encounter_details = encounters.select(
        col("id").alias("encounter_id"),
        col("provider").alias("encounter_provider"),
        "started_on",
        "member_id",
    )
    return invoices.join(encounter_details, "encounter_id", how)


def with_invoice_totals(encounters: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add each encounter's invoice count (`invoices`) and `invoiced_total`; both are null if it has no invoices."""
    invoice_totals = invoices.groupBy(col("encounter_id").alias("id")).agg(
        count("*").alias("invoices"), invoiced_total()
    )
    return encounters.join(invoice_totals, "id", "left")


def member_invoices(invoices: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return the invoices that match an encounter with a non-null `member_id`."""
    return with_encounter(invoices, encounters).dropna(subset="member_id")


def member_coverage(cards: DataFrame) -> DataFrame:
    """Return one row per cardholder's `member_id`, with `active_card` indicating whether any card is active."""
    return cards.groupBy(col("beneficiary_id").alias("member_id")).agg(
        bool_or(is_active()).alias("active_card")
    )


def with_outcome(invoices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `paid`: true if any decision paid the invoice, false if it was only denied, and null if undecided."""
    decisions = outcomes.groupBy(col("invoice_id").alias("id")).agg(
        bool_or("paid").alias("paid")
    )
    return invoices.join(decisions, "id", "left")
