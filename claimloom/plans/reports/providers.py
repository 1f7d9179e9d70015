"""Reports on provider billing: monthly trends, billing lag and payment rates.

Window partitions hold one row per month or per lag in days, so their size is bounded by the date range.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    sequence,
    when,
)

from claimloom.functions.dates import days_between, month_of
from claimloom.functions.money import round_to_cents, safe_divide, total
from claimloom.operators.joins import join_summary
from claimloom.operators.quantiles import (
    OCCURRENCES_COL,
    cumulative_histogram,
    histogram_mean,
    quantile,
)
from claimloom.plans.invoices import with_outcome, with_encounter
from claimloom.sources.stores import Location, open_store

LATE_AFTER_DAYS = 30


def monthly_trend(invoices: DataFrame) -> DataFrame:
    """Compute each provider's monthly billing from its first invoice to its last, zero-filling missing months."""
    monthly_totals = (
        invoices.dropna(subset=["provider", "invoice_date"])
        .groupBy("provider", month_of("invoice_date").alias("billed_in"))
        .agg(
            count("*").alias("invoices"),
            total(round_to_cents("invoiced_amount")).alias("amount"),
        )
    )
    market_totals = monthly_totals.groupBy(col("billed_in").alias("month")).agg(
        F.sum("amount").alias("market_amount")
    )

    next_billed = lead("billed_in").over(
        Window.partitionBy("provider").orderBy("billed_in")
    )
    months = monthly_totals.withColumn(
        "quiet_until", coalesce(add_months(next_billed, -1), "billed_in")
    ).withColumn(
        "month", explode(sequence("billed_in", "quiet_until", expr("INTERVAL 1 MONTH")))
    )
    is_billed = col("month") == col("billed_in")
    filled = months.withColumns(
        {
            name: when(is_billed, col(name)).otherwise(0)
            for name in ("invoices", "amount")
        }
    )

    window = Window.partitionBy("provider").orderBy("month")
    trend = filled.withColumns(
        {
            "change": col("amount") - F.lag("amount").over(window),
            "three_month_amount": F.sum("amount").over(
                window.rowsBetween(-2, Window.currentRow)
            ),
        }
    )
    share = safe_divide(col("amount"), col("market_amount")).alias("share")
    return join_summary(trend, market_totals, ["month"], "left").select(
        "provider", "month", "invoices", "amount", "change", "three_month_amount", share
    )


def provider_monthly_trend(spark: SparkSession, source: Location) -> DataFrame:
    """Report each provider's monthly billing, month-over-month change, rolling three-month total and market share."""
    return monthly_trend(open_store(spark, source).read("invoices"))


def payment_rates(invoices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each provider's invoice counts and amounts by outcome, and its paid rate excluding open invoices."""
    paid = col("paid")
    conditions = {"paid": paid, "refused": ~paid, "open": paid.isNull()}
    counts = [count_if(cond).alias(status) for status, cond in conditions.items()]
    amounts = [
        total(when(cond, col("amount"))).alias(f"{status}_amount")
        for status, cond in conditions.items()
    ]
    invoice_outcomes = with_outcome(invoices, outcomes).withColumn(
        "amount", round_to_cents("invoiced_amount")
    )
    provider_totals = invoice_outcomes.groupBy("provider").agg(*counts, *amounts)
    return provider_totals.withColumn(
        "paid_rate", safe_divide(paid, paid + col("refused"))
    )


def provider_payment_rates(spark: SparkSession, source: Location) -> DataFrame:
    """Report how much of each provider's billing is paid, refused or still open."""
    return payment_rates(
        *open_store(spark, source).read_all("invoices", "invoice_outcomes")
    )


def billing_lag(invoices: DataFrame, encounters: DataFrame) -> DataFrame:
    """Summarize each provider's visit-to-invoice lag in calendar days: mean, exact quantiles and outlier counts."""
    lag = col("lag")
    lags = with_encounter(invoices, encounters).select(
        "provider", days_between("started_on", "invoice_date").alias("lag")
    )
    histogram = cumulative_histogram(
        lags.dropna(subset="lag"), ["provider"], "lag", few_values=True
    )
    return histogram.groupBy("provider").agg(
        F.sum(OCCURRENCES_COL).alias("invoices"),
        total(when(lag < 0, col(OCCURRENCES_COL))).alias("early"),
        total(when(lag > LATE_AFTER_DAYS, col(OCCURRENCES_COL))).alias("late"),
        histogram_mean("lag").alias("mean_days"),
        quantile("lag", Fraction(1, 2)).alias("median_days"),
        quantile("lag", Fraction(9, 10)).alias("p90_days"),
    )


def billing_lag_by_provider(spark: SparkSession, source: Location) -> DataFrame:
    """Measure how long each provider takes to invoice a visit."""
    return billing_lag(*open_store(spark, source).read_all("invoices", "encounters"))
