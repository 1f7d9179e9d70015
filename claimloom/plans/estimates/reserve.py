"""Estimate the reserve for incurred but not reported (IBNR) claims using the chain-ladder method.

Month-to-month development factors are derived from older visit months. A recent month's cumulative
billed amount is then multiplied by its remaining factors. After the first aggregation, rows are keyed
only by service type and months, so the row count is bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lead,
    lit,
    months_between,
    product,
    sequence,
    when,
)

from claimloom.functions.dates import month_of
from claimloom.functions.money import invoiced_total, safe_divide, total
from claimloom.functions.text import SERVICE_TYPES, normalize_category
from claimloom.operators.joins import join_summary
from claimloom.plans.invoices import with_encounter
from claimloom.scratch import materialize
from claimloom.sources.stores import Location, open_store


def _months_after_visit(month: Column) -> Column:
    return greatest(months_between(month, "visit_month").cast("int"), lit(0))


def with_reported_dates(invoices: DataFrame, entries: DataFrame) -> DataFrame:
    """Set `invoice_date` to the date reported to the insurer: the later of the invoice date and its first entry."""
    first_entries = entries.groupBy(col("invoice_id").alias("id")).agg(
        F.min("entered_at").alias("entered_at")
    )
    joined = join_summary(invoices, first_entries, ["id"], "left")
    return joined.withColumn(
        "invoice_date", greatest("invoice_date", "entered_at")
    ).drop("entered_at")


def billing_triangle(
    invoices: DataFrame, encounters: DataFrame, valuation_month: date
) -> DataFrame:
    """Compute cumulative `billed` amounts per service type, visit month and `delay` in months, as of `valuation_month`."""
    service_type = normalize_category("service_type")
    dated_invoices = with_encounter(invoices, encounters).select(
        when(service_type.isin(*SERVICE_TYPES), service_type)
        .otherwise("OTHER")
        .alias("service_type"),
        month_of("started_on").alias("visit_month"),
        month_of("invoice_date").alias("invoice_month"),
        "invoiced_amount",
    )
    incremental_totals = (
        dated_invoices.filter(
            (col("visit_month") <= valuation_month)
            & (col("invoice_month") <= valuation_month)
        )
        .groupBy(
            "service_type",
            "visit_month",
            _months_after_visit(col("invoice_month")).alias("billed_after"),
        )
        .agg(invoiced_total())
    )
    return (
        incremental_totals.withColumn(
            "delay",
            explode(sequence(lit(0), _months_after_visit(lit(valuation_month)))),
        )
        .groupBy("service_type", "visit_month", "delay")
        .agg(
            total(
                when(col("billed_after") <= col("delay"), col("invoiced_total"))
            ).alias("billed")
        )
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Return each visit month's latest `billed` amount, cumulative development factor (`growth`) and `reserve`."""
    billed = col("billed")
    next_billed = col("next_billed")
    development_window = Window.partitionBy("service_type", "visit_month").orderBy(
        "delay"
    )
    steps = materialize(
        triangle.withColumn("next_billed", lead(billed).over(development_window))
    )

    denominator = F.sum(when(next_billed.isNotNull(), billed))
    development_factor = when(
        denominator > 0, safe_divide(F.sum(next_billed), denominator)
    ).otherwise(1.0)
    remaining_window = Window.partitionBy("service_type").orderBy(desc("delay"))
    cumulative_factors = steps.groupBy("service_type", "delay").agg(
        product(development_factor).over(remaining_window).alias("growth")
    )

    latest_diagonal = steps.filter(next_billed.isNull()).join(
        cumulative_factors, ["service_type", "delay"]
    )
    reserve = (billed * (col("growth") - 1)).alias("reserve")
    return latest_diagonal.select(
        "service_type", "visit_month", billed, "growth", reserve
    )


def unbilled_claims_reserve(
    spark: SparkSession, source: Location, *, month: str = "2024-12"
) -> DataFrame:
    """Estimate the unbilled amount per service type and visit month as of the end of `month`.

    Late-arriving invoices count from their entry date, so the reserve also covers invoices not yet entered.
    """
    invoices, entries, encounters = open_store(spark, source).read_all(
        "invoices", "invoice_entries", "encounters"
    )
    return chain_ladder(
        billing_triangle(
            with_reported_dates(invoices, entries),
            encounters,
            date.fromisoformat(f"{month}-01"),
        )
    )
