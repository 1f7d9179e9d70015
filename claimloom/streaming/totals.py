"""Streaming aggregation of daily invoice totals per provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from claimloom.functions.dates import day_of
from claimloom.functions.money import round_to_cents, invoiced_total
from claimloom.sources.stores import Location
from claimloom.streaming.runs import FILES_PER_BATCH, StreamRun


def daily_totals(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice count, amount and credit note count by provider and invoice day (one state row per group)."""
    credit_notes = count_if(round_to_cents("invoiced_amount") < 0).alias("credit_notes")
    return (
        invoices.dropna(subset="invoice_date")
        .groupBy("provider", day_of("invoice_date").alias("day"))
        .agg(count("*").alias("invoices"), invoiced_total(), credit_notes)
    )


def stream_provider_daily_totals(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert daily totals into `provider_days` for the dashboard. Late invoices update the day they are dated."""
    run = StreamRun(spark, source, target, "provider_days", files_per_batch, interval)
    return run.upsert(daily_totals(run.read("invoices")), ["provider", "day"])
