"""Full refresh: stage the sources, rebuild claims and replace the warehouse table.

Each step overwrites its entire table, so the refresh is idempotent and an interrupted run can be rerun.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.operators.distinct import count_rows
from claimloom.operators.frames import union_by_name
from claimloom.plans.claims import ClaimInputs, build_claims
from claimloom.plans.refresh.staging import (
    cards_stage,
    check_row_count,
    provider_board_stage,
)
from claimloom.session import run_concurrently
from claimloom.sources.stores import Location, open_store, open_target

log = logging.getLogger(__name__)

PREVIEW_ROWS = 2


@dataclass(frozen=True)
class RefreshResult:
    """The output tables of a full refresh, read back from storage, and the warehouse row count."""

    tables: dict[str, DataFrame]
    loaded_rows: int


def refresh_claims(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    warehouse: Location | None = None,
    strict: bool = False,
) -> RefreshResult:
    """Overwrite `cards`, `providers` and `claims` in the target, then publish `warehouse_claims` to the warehouse.

    `warehouse` defaults to the target. Readers see the previous version until the new one is written
    and its row count validated, so a failure in any step leaves the previous version intact.
    """
    source_store = open_store(spark, source)
    target_store = open_target(spark, target, source)
    tasks = [
        lambda: ClaimInputs.read(spark, source_store, providers=None),
        lambda: cards_stage(spark, source_store, target_store),
        lambda: provider_board_stage(spark, source_store, target_store, strict=strict),
    ]
    inputs, cards, providers = run_concurrently(spark, tasks)

    claims = target_store.replace(
        "claims", build_claims(replace(inputs, cards=cards, providers=providers))
    )
    loaded_rows = claims.count()
    published = open_store(spark, warehouse or target_store).publish(
        "warehouse_claims",
        claims,
        lambda df: check_row_count("warehouse_claims", loaded_rows, df.count()),
    )
    log.info("The warehouse holds %d claims rows.", loaded_rows)
    return RefreshResult(
        {
            "cards": cards,
            "providers": providers,
            "claims": claims,
            "warehouse": published,
        },
        loaded_rows,
    )


def claims_full_refresh(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    warehouse: Location | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild claims from all five sources, publish them to the warehouse and return the published table."""
    return refresh_claims(
        spark, source, target, warehouse=warehouse, strict=strict
    ).tables["warehouse"]


def claims_refresh_four_tables(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Rebuild claims without joining the provider board, so rows from unlisted providers are retained."""
    source_store = open_store(spark, source)
    target_store = open_target(spark, target, source)
    inputs = ClaimInputs.read(spark, source_store, providers=None)

    start_time = time.monotonic()
    cards = cards_stage(spark, source_store, target_store)
    log.info("Staging the cards took %.1f seconds.", time.monotonic() - start_time)

    claims = target_store.replace(
        "claims_without_board", build_claims(replace(inputs, cards=cards))
    )
    for row in claims.take(PREVIEW_ROWS):
        log.info("Preview: %s", row.asDict())
    return claims


def claims_load_audit(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Run the full refresh and report the shape of its four output tables. Fails on an incomplete warehouse load."""
    tables = refresh_claims(spark, source, target).tables
    return union_by_name(
        run_concurrently(
            spark, [partial(table_shape, name, table) for name, table in tables.items()]
        )
    )


def table_shape(name: str, table: DataFrame) -> DataFrame:
    """Return a single row with the table's row count, distinct row count and column count."""
    counts = count_rows(table, together_by=table.columns[0])
    return counts.select(
        lit(name).alias("table_name"),
        "*",
        lit(len(table.columns)).alias("column_count"),
    )
