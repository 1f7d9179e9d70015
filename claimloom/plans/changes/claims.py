"""Incremental refreshes and backfills of stored claims, and a diff to preview what a refresh would change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimloom.functions.dates import month_of
from claimloom.functions.money import round_to_cents, total
from claimloom.operators.frames import create_empty_df
from claimloom.operators.joins import join_summary
from claimloom.operators.rules import matching_rule_names
from claimloom.plans.changes.invoices import (
    CHANGE_ORDER,
    INVOICE_STATE_SCHEMA,
    get_latest_states,
    get_live_invoices,
    to_invoice_states,
)
from claimloom.plans.claims import (
    INVOICE_COLUMNS,
    ClaimInputs,
    build_claims,
    claimed_invoices,
    claims_of,
)
from claimloom.scratch import materialize, release
from claimloom.sinks.folders import (
    exists,
    success_marker_writer,
    overwrite_parquet,
    overwrite_writer,
)
from claimloom.sinks.versioned import VersionedTable
from claimloom.sources.stores import (
    FolderStore,
    Location,
    open_store,
    open_target_folder,
)

BACKFILL_MONTHS = ("2024-10", "2024-11", "2024-12")


def claims_incremental_refresh(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Apply the invoice change log to the stored claims, recomputing only the affected invoices.

    The first run initializes the table from the invoice snapshot. Returns the updated table as read back.
    """
    inputs = ClaimInputs.read(spark, source)
    target_store = open_target_folder(spark, target, source)
    initial_claims = build_claims(inputs)
    claims = VersionedTable(
        spark, target_store.path("claims_current"), initial_claims.schema, ["invoiceid"]
    )
    if not claims.exists():
        claims.replace(initial_claims)
    apply_changes(
        claims, target_store, inputs, open_store(spark, source).read("invoice_changes")
    )
    return claims.read()


def apply_changes(
    claims: VersionedTable, target: FolderStore, inputs: ClaimInputs, changes: DataFrame
) -> None:
    """Replace the claims of invoices that have a change in this batch newer than the last one applied.

    Applied changes are tracked in `invoices_changed`, so stale or replayed changes are no-ops. That
    table is written after the claims, so changes from an interrupted run are reapplied on retry.
    """
    applied_changes = VersionedTable(
        target.spark,
        target.path("invoices_changed"),
        INVOICE_STATE_SCHEMA,
        ["id"],
        ordered=True,
    )
    newer_states = materialize(
        applied_changes.improvements(
            to_invoice_states(changes), keep_greatest=CHANGE_ORDER
        )
    )
    if not newer_states.isEmpty():
        claims.upsert(
            claims_of(get_live_invoices(newer_states), inputs),
            remove=newer_states.select(col("id").alias("invoiceid")),
        )
        applied_changes.upsert(newer_states)
    release(newer_states)


def compute_refresh_diff(inputs: ClaimInputs, changes: DataFrame) -> DataFrame:
    """Return the invoices whose claim rows the change log would add, remove or modify.

    Lines, encounters, cards and the board are identical before and after, so an invoice's claim rows differ
    if and only if its own values do. Claim rows are counted without being built.
    """
    latest_states = materialize(get_latest_states(changes))
    changed_ids = latest_states.select("id")
    lines = inputs.lines.join(
        changed_ids.withColumnRenamed("id", "invoice_id"), "invoice_id", "left_semi"
    )
    compare_columns = [name for name in INVOICE_COLUMNS if name != "invoiceid"]

    def summarize_side(invoices: DataFrame, label: str) -> DataFrame:
        summary = claimed_invoices(replace(inputs, invoices=invoices, lines=lines))
        row_count = (col("lines") * col("copies")).alias(f"rows_{label}")
        return summary.select(
            "invoiceid", row_count, struct(*compare_columns).alias(label)
        )

    before, after = col("before"), col("after")
    joined = summarize_side(
        inputs.invoices.join(changed_ids, "id", "left_semi"), "before"
    ).join(
        summarize_side(get_live_invoices(latest_states), "after"), "invoiceid", "full"
    )
    is_matched = before.isNotNull() & after.isNotNull()
    diff_conditions = {
        name: is_matched & ~before[name].eqNullSafe(after[name])
        for name in compare_columns
    }
    return joined.filter(~before.eqNullSafe(after)).select(
        "invoiceid",
        when(is_matched, "changed")
        .when(before.isNull(), "added")
        .otherwise("removed")
        .alias("change"),
        coalesce("rows_before", lit(0)).alias("rows_before"),
        coalesce("rows_after", lit(0)).alias("rows_after"),
        matching_rule_names(diff_conditions).alias("changed_columns"),
    )


def claims_refresh_diff(spark: SparkSession, source: Location) -> DataFrame:
    """Preview the change log's effect on each invoice's claims before the warehouse table is overwritten."""
    return compute_refresh_diff(
        ClaimInputs.read(spark, source),
        open_store(spark, source).read("invoice_changes"),
    )


class MonthlyClaims:
    """Claims partitioned by month of `invoice_date`, with a separate partition for null dates."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has been fully written, based on its `_SUCCESS` marker."""
        return exists(self.spark, f"{self.folder}/_SUCCESS")

    def replace(self, claims: DataFrame) -> None:
        """Overwrite the entire table."""
        overwrite_writer(self._by_month(claims), self.folder).partitionBy(
            "month"
        ).parquet(self.folder)

    def replace_months(self, claims: DataFrame, months: Sequence[date]) -> None:
        """Overwrite the given month partitions with their rows in `claims`, leaving other partitions untouched."""
        observation = Observation()
        monthly_claims = self._by_month(
            claims.filter(month_of("invoice_date").isin(*months))
        )
        writer = success_marker_writer(
            monthly_claims.observe(observation, collect_set("month").alias("months"))
        ).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(
            self.folder
        )
        # Dynamic partition overwrite skips months that no longer have any rows, so clear them explicitly.
        for month in sorted(set(months) - set(observation.get.get("months", []))):
            overwrite_parquet(
                create_empty_df(self.spark, self.schema), f"{self.folder}/month={month}"
            )

    def read(self) -> DataFrame:
        """Read all rows, including the `month` partition column."""
        return self.spark.read.schema(
            StructType(list(self.schema)).add("month", "date")
        ).parquet(self.folder)

    @staticmethod
    def _by_month(claims: DataFrame) -> DataFrame:
        # Rebalance to write a few large files per month and split skewed months across tasks.
        return claims.withColumn("month", month_of("invoice_date")).hint(
            "rebalance", "month"
        )


def claims_month_backfill(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    months: Sequence[str] = BACKFILL_MONTHS,
) -> DataFrame:
    """Backfill `months` (e.g. 2024-10) of `claims_by_month` with invoice changes applied; return monthly totals.

    The first run initializes the table from the invoice snapshot. Partitions outside `months` are unchanged.
    """
    month_starts = [date.fromisoformat(f"{month}-01") for month in months]
    inputs = ClaimInputs.read(spark, source)
    initial_claims = build_claims(inputs)
    table = MonthlyClaims(
        spark,
        open_target_folder(spark, target, source).path("claims_by_month"),
        initial_claims.schema,
    )
    if not table.exists():
        table.replace(initial_claims)

    latest_states = get_latest_states(open_store(spark, source).read("invoice_changes"))
    merged_invoices = join_summary(
        inputs.invoices, latest_states.select("id"), ["id"], "left_anti"
    ).unionByName(get_live_invoices(latest_states))
    table.replace_months(
        claims_of(
            merged_invoices.filter(month_of("invoice_date").isin(*month_starts)), inputs
        ),
        month_starts,
    )

    return (
        table.read()
        .groupBy("month")
        .agg(
            coalesce(col("month").isin(*month_starts), lit(False)).alias("rebuilt"),
            count("*").alias("claims_rows"),
            count_distinct("invoiceid").alias("invoices"),
            total(round_to_cents("price")).alias("price_total"),
        )
    )
