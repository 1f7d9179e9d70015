"""Load each source into a staging table in the target for the claims refresh."""

from __future__ import annotations

import logging
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from claimloom.operators.frames import union_by_name
from claimloom.session import run_concurrently
from claimloom.sources.board import build_provider_lookup
from claimloom.sources.stores import Location, open_store, open_target

log = logging.getLogger(__name__)

OPERATIONAL_TABLES = ("invoices", "invoice_lines", "encounters")


class IncompleteLoadError(RuntimeError):
    """Raised when a loaded table's row count does not match its source."""


def check_row_count(table_name: str, expected: int, actual: int) -> None:
    """Raise `IncompleteLoadError` if the actual and expected row counts differ."""
    if actual != expected:
        raise IncompleteLoadError(
            f"{table_name} holds {actual} rows instead of {expected}"
        )


def cards_stage(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite the staged `cards` table with the source card file, excluding the index column added by its writer."""
    staged = open_target(spark, target, source).replace(
        "cards", open_store(spark, source).read("cards")
    )
    log.info("Staged cards: %d rows, %d columns.", staged.count(), len(staged.columns))
    return staged


def provider_board_stage(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the staged `providers` table with the ID, code and name of each entry on the latest usable board.

    With `strict`, a malformed entry fails the job and leaves the staged table unchanged.
    """
    lookup = build_provider_lookup(
        open_store(spark, source).read("board_responses"), strict
    )
    return open_target(spark, target, source).replace("providers", lookup)


def relational_sources_ingest(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Run a full load of invoices, lines and encounters from files or a database, and reconcile row counts.

    Column names and types are preserved. Returns the row count, ID range and null count of each loaded table.
    The source must not change during the load: the job fails if source and target row counts differ.
    """
    source_store = open_store(spark, source)
    target_store = open_target(spark, target, source)

    def ingest_table(name: str) -> DataFrame:
        source_df = source_store.read_whole(name)
        loaded_df = target_store.replace(name, source_df)
        check_row_count(name, source_df.count(), loaded_df.count())
        return _audit_table(name, loaded_df)

    return union_by_name(
        run_concurrently(
            spark, [partial(ingest_table, name) for name in OPERATIONAL_TABLES]
        )
    )


def _audit_table(name: str, df: DataFrame) -> DataFrame:
    null_count = reduce(
        add, (count_if(col(f"`{column}`").isNull()) for column in df.columns)
    )
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        null_count.alias("null_cells"),
    )
