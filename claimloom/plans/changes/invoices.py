"""Change data capture (CDC) for the invoices table.

The change log is delivered at least once and out of order. For each invoice, the latest change by event
time wins, regardless of arrival order; ties are broken by the higher `change_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from claimloom.operators.frames import last_per_key, union_by_name
from claimloom.operators.joins import join_summary
from claimloom.operators.ordered import lead, running_sum, scan
from claimloom.sinks.versioned import VersionedTable
from claimloom.sources.schemas import FLAG, ID, INVOICE_VALUES, TIME, schema_of
from claimloom.sources.stores import (
    FolderStore,
    Location,
    open_store,
    open_target,
    open_target_folder,
)

CHANGE_ORDER = ("changed_at", "change_id")
INVOICE_STATE_SCHEMA = schema_of(
    id=ID, change_id=ID, changed_at=TIME, deleted=FLAG, **INVOICE_VALUES
)


def is_delete() -> Column:
    """Check whether a change record is a delete. Any other op is a full-row upsert."""
    return col("op") == "D"


def to_invoice_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting invoice state. Deletes become tombstones with null values."""
    value_columns = [
        when(~is_delete(), col(name)).alias(name) for name in INVOICE_VALUES
    ]
    return changes.select(
        "id", "change_id", "changed_at", is_delete().alias("deleted"), *value_columns
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each invoice in the change log."""
    return last_per_key(to_invoice_states(changes), ["id"], CHANGE_ORDER)


def get_live_invoices(states: DataFrame) -> DataFrame:
    """Filter out tombstones and select the columns of the invoices table."""
    return states.filter(~col("deleted")).select("id", *INVOICE_VALUES)


class MergedInvoices:
    """The stored invoices table that change logs are merged into.

    Each row records the change that produced it, and deleted invoices are kept as tombstones. Stale changes
    that arrive late are therefore ignored, and merges are idempotent and independent of batch order.
    """

    def __init__(self, target: FolderStore):
        self.table = VersionedTable(
            target.spark,
            target.path("invoices_merged"),
            INVOICE_STATE_SCHEMA,
            ["id"],
            ordered=True,
        )

    def land(self, invoices: DataFrame) -> None:
        """Initialize the table from a snapshot if it does not exist. Any change supersedes the snapshot."""
        if not self.table.exists():
            cdc_defaults = {
                "change_id": lit(None).cast(ID),
                "changed_at": lit(None).cast(TIME),
                "deleted": lit(False),
            }
            self.table.replace(invoices.withColumns(cdc_defaults))

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes, writing only the affected invoices."""
        self.table.merge(to_invoice_states(changes), keep_greatest=CHANGE_ORDER)

    def read(self) -> DataFrame:
        """Read the current invoices, excluding tombstones."""
        return get_live_invoices(self.table.read())


def invoices_merge_changes(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Merge the change log's inserts, updates and deletes into the landed invoices and read the result back."""
    store = open_store(spark, source)
    merged_invoices = MergedInvoices(open_target_folder(spark, target, source))
    merged_invoices.land(store.read("invoices"))
    merged_invoices.merge(store.read("invoice_changes"))
    return merged_invoices.read()


def build_version_history(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of invoices. A delete closes the current version without creating a new one.

    Only the change log is sorted; the much larger snapshot is just joined to each invoice's first change.
    """
    first_change = changes.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    snapshot_versions = join_summary(invoices, first_change, ["id"], "left").withColumn(
        "version_no", lit(1)
    )

    sequenced_states = scan(
        to_invoice_states(changes).dropDuplicates(["change_id"]),
        ["id"],
        CHANGE_ORDER,
        versions=running_sum((~col("deleted")).cast("int")),
        valid_to=lead("changed_at"),
    )
    snapshot_ids = invoices.select("id", lit(1).alias("in_dump"))
    change_versions = (
        sequenced_states.filter(~col("deleted"))
        .join(snapshot_ids, "id", "left")
        .withColumn(
            "version_no", (col("versions") + coalesce("in_dump", lit(0))).cast("int")
        )
        .withColumnRenamed("changed_at", "valid_from")
    )
    return union_by_name([snapshot_versions, change_versions]).select(
        "id", "version_no", "change_id", "valid_from", "valid_to", *INVOICE_VALUES
    )


def invoice_version_history(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `invoice_history` with every version of each invoice so that past reports can be reproduced."""
    store = open_store(spark, source)
    history = build_version_history(
        store.read("invoices"), store.read("invoice_changes")
    )
    return open_target(spark, target, source).replace("invoice_history", history)
