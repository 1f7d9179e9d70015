"""Reports on insurer decisions: open invoice aging and appeal outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit, when

from claimloom.functions.dates import day_of, days_between
from claimloom.functions.money import round_to_cents, invoiced_total, total
from claimloom.operators.rules import first_matching_rule
from claimloom.sources.stores import Location, open_store

# Inclusive upper bound, in days, of each aging bucket.
AGE_BANDS = {"1-30": 30, "31-60": 60, "61-90": 90, "91-180": 180}


def open_by_age(invoices: DataFrame, outcomes: DataFrame, as_of: date) -> DataFrame:
    """Aggregate invoices dated before `as_of` and not yet paid or refused by then, per provider and aging bucket.

    Invoices without a date have a null age and go in the `undated` bucket.
    """
    decisions = outcomes.filter(
        col("paid").isNotNull() & ~(day_of("decided_on") >= as_of).eqNullSafe(True)
    )
    age_days = datediff(lit(as_of), day_of("invoice_date"))
    band_rules = {name: age_days <= max_days for name, max_days in AGE_BANDS.items()}
    age_band = first_matching_rule(
        {"undated": age_days.isNull(), **band_rules, "older": lit(True)}
    )
    return (
        invoices.filter(age_days.isNull() | (age_days > 0))
        .join(
            decisions.select(col("invoice_id").alias("id")).distinct(),
            "id",
            "left_anti",
        )
        .groupBy("provider", age_band.alias("age_band"))
        .agg(
            count("*").alias("invoices"),
            invoiced_total(),
            F.max(age_days).alias("oldest_days"),
        )
    )


def open_invoice_aging(
    spark: SparkSession, source: Location, *, as_of: str = "2025-01-01"
) -> DataFrame:
    """Report the age of each provider's open invoices at the start of the `as_of` date."""
    invoices, outcomes = open_store(spark, source).read_all(
        "invoices", "invoice_outcomes"
    )
    return open_by_age(invoices, outcomes, date.fromisoformat(as_of))


def appeal_outcomes(invoices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count each provider's `refused`, `appealed` (decided again later) and `overturned` (later paid) invoices."""
    refusals = (
        outcomes.dropna(subset=["paid", "decided_on"])
        .groupBy(col("invoice_id").alias("id"))
        .agg(
            F.min(when(~col("paid"), col("decided_on"))).alias("refused_on"),
            F.max(when(col("paid"), col("decided_on"))).alias("paid_on"),
            F.max("decided_on").alias("closed_on"),
        )
        .dropna(subset="refused_on")
    )
    is_overturned = col("paid_on") > col("refused_on")
    return (
        invoices.join(refusals, "id")
        .groupBy("provider")
        .agg(
            count("*").alias("refused"),
            count_if(col("closed_on") > col("refused_on")).alias("appealed"),
            count_if(is_overturned).alias("overturned"),
            total(when(is_overturned, round_to_cents("invoiced_amount"))).alias(
                "overturned_amount"
            ),
            avg(when(is_overturned, days_between("refused_on", "paid_on"))).alias(
                "mean_days_to_overturn"
            ),
        )
    )


def provider_appeal_outcomes(spark: SparkSession, source: Location) -> DataFrame:
    """Report each provider's appealed and overturned refusal counts and the total overturned amount."""
    return appeal_outcomes(
        *open_store(spark, source).read_all("invoices", "invoice_outcomes")
    )
