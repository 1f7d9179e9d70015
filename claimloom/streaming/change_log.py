"""Consume the invoice change log, which is delivered at least once and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from claimloom.functions.dates import hour_of, seconds_between
from claimloom.operators.frames import last_per_key
from claimloom.plans.changes.invoices import CHANGE_ORDER, to_invoice_states
from claimloom.sources.schemas import INVOICE_VALUES
from claimloom.sources.stores import Location
from claimloom.streaming.runs import FILES_PER_BATCH, StreamRun

LATE_AFTER_SECONDS = 3600
OPERATIONS = {"inserts": "I", "updates": "U", "deletes": "D"}


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, however far apart the duplicates arrive. Streaming state holds one `change_id` per change."""
    return changes.dropDuplicates(["change_id"])


def latest_invoice_states(changes: DataFrame) -> DataFrame:
    """Return each invoice's latest state and its number of `changes`, with deleted invoices flagged."""
    latest = last_per_key(
        to_invoice_states(deduplicate_changes(changes)),
        ["id"],
        CHANGE_ORDER,
        count("*").alias("changes"),
    )
    return latest.select(
        "id", "changes", "change_id", "changed_at", "deleted", *INVOICE_VALUES
    )


def stream_invoice_upserts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the current state of each changed invoice into `invoice_states`, handling duplicate and late changes."""
    run = StreamRun(spark, source, target, "invoice_states", files_per_batch, interval)
    return run.upsert(latest_invoice_states(run.read("invoice_changes")), ["id"])


def hourly_delays(changes: DataFrame) -> DataFrame:
    """Aggregate changes by event-time hour: total, per-operation and late counts, and the maximum delay."""
    delay_seconds = floor(seconds_between(col("changed_at"), col("received_at"))).cast(
        "bigint"
    )
    delays_df = changes.select(
        "change_id",
        "op",
        hour_of("changed_at").alias("hour_start"),
        delay_seconds.alias("delay"),
    )
    return (
        deduplicate_changes(delays_df)
        .groupBy("hour_start")
        .agg(
            count("*").alias("changes"),
            *[count_if(col("op") == op).alias(name) for name, op in OPERATIONS.items()],
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def stream_change_delay_monitor(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the change log's hourly volume and delay into `change_delays` to monitor claims data freshness."""
    run = StreamRun(spark, source, target, "change_delays", files_per_batch, interval)
    return run.upsert(hourly_delays(run.read("invoice_changes")), ["hour_start"])
