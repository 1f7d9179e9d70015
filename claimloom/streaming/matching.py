"""Match invoices to encounters when both streams can arrive out of order and arbitrarily late.

A stream-stream outer join requires a watermark, which drops late rows, and it sends all invoices for
an encounter to a single task. This job instead keeps its state in two tables sorted by encounter: visits seen so
far, and pending invoices whose visit has not arrived. Each micro-batch reads only the key ranges it needs, never
reads earlier matches, and uses a regular batch join whose skewed partitions Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimloom.functions.dates import SECONDS_PER_DAY, seconds_between
from claimloom.operators.frames import union_by_name
from claimloom.operators.joins import join_summary
from claimloom.scratch import materialize, release
from claimloom.sinks.versioned import VersionedTable
from claimloom.sources.schemas import FLAG, ID, TIME, schema_of
from claimloom.sources.stores import Location
from claimloom.streaming.runs import FILES_PER_BATCH, StreamRun

MATCH_DAYS = 30

INVOICE_COLUMNS = dict(invoice_id=ID, encounter_id=ID, invoice_date=TIME)
VISITS_SCHEMA = schema_of(visit_id=ID, member_id=ID, started_on=TIME)
PENDING_SCHEMA = schema_of(**INVOICE_COLUMNS)
MATCHES_SCHEMA = schema_of(
    **INVOICE_COLUMNS, matched=FLAG, member_id=ID, started_on=TIME
)


def match_invoices(invoices: DataFrame, visits: DataFrame) -> DataFrame:
    """Match each invoice to its encounter if it started in the prior 30 days. `waits` marks an encounter not yet seen."""
    in_window = seconds_between(col("started_on"), col("invoice_date")).between(
        0, MATCH_DAYS * SECONDS_PER_DAY
    )
    joined_df = join_summary(
        invoices,
        visits.withColumn("encounter_id", col("visit_id")),
        ["encounter_id"],
        "left",
    )
    visit_columns = [
        when(in_window, col(name)).alias(name) for name in ("member_id", "started_on")
    ]
    is_pending = col("encounter_id").isNotNull() & col("visit_id").isNull()
    return joined_df.select(
        *INVOICE_COLUMNS,
        in_window.eqNullSafe(True).alias("matched"),
        *visit_columns,
        is_pending.alias("waits"),
    )


def process_batch(
    batch_df: DataFrame,
    visits: VersionedTable,
    pending: VersionedTable,
    matches: VersionedTable,
) -> None:
    """Upsert a micro-batch's encounters, then match its invoices and any pending invoices for those encounters.

    Pending invoices are removed only after their matches are written, so an interrupted batch can be safely replayed.
    """
    batch_df = materialize(batch_df)
    encounter_ids_df = visits.upsert(batch_df.dropna(subset="visit_id")).select(
        col("visit_id").alias("encounter_id")
    )
    resolved_df = materialize(pending.lookup(encounter_ids_df))
    invoices = (
        batch_df.dropna(subset="invoice_id")
        .select(*INVOICE_COLUMNS)
        .unionByName(resolved_df)
    )
    if not invoices.isEmpty():
        referenced_visits_df = visits.lookup(
            invoices.select(col("encounter_id").alias("visit_id"))
        )
        results_df = materialize(match_invoices(invoices, referenced_visits_df))
        matches.upsert(results_df)
        pending.upsert(results_df.filter("waits"), remove=resolved_df)
        release(results_df)
    release(batch_df, resolved_df)


def stream_invoice_encounter_match(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one row per invoice in `invoice_matches`, indicating whether its visit started in the prior 30 days."""
    run = StreamRun(spark, source, target, "invoice_matches", files_per_batch, interval)
    visits = VersionedTable(
        spark,
        run.target.path("encounters_seen"),
        VISITS_SCHEMA,
        ["visit_id"],
        ordered=True,
    )
    pending_key = ["encounter_id", "invoice_id"]
    pending = VersionedTable(
        spark,
        run.target.path("invoices_waiting"),
        PENDING_SCHEMA,
        pending_key,
        ordered=True,
    )
    matches = VersionedTable(spark, run.folder, MATCHES_SCHEMA, ["invoice_id"])
    invoices = (
        run.read("invoices")
        .withColumnRenamed("id", "invoice_id")
        .select(*INVOICE_COLUMNS)
    )
    encounters = (
        run.read("encounters")
        .withColumnRenamed("id", "visit_id")
        .select(VISITS_SCHEMA.names)
    )
    run.for_each_batch(
        union_by_name([invoices, encounters]),
        lambda batch_df: process_batch(batch_df, visits, pending, matches),
    )
    return matches.read()
