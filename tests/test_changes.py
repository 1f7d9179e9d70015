"""Test that target tables reach the same state regardless of how changes are batched or ordered."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from claimloom.jobs import JOBS
from claimloom.plans.changes import (
    cards_upsert,
    claims_incremental_refresh,
    claims_month_backfill,
)
from claimloom.sources.stores import FolderStore
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    append_source_file,
    file_mtimes,
    write_tables,
)


@pytest.mark.parametrize(
    "name, log",
    [
        ("invoices_merge_changes", "invoice_changes"),
        ("claims_incremental_refresh", "invoice_changes"),
        ("cards_upsert", "card_updates"),
    ],
)
def test_overlapping_out_of_order_batches_match_full_change_log(
    spark, awkward_source, tmp_path, target, name, log
):
    tables = make_edge_case_tables()
    for batch_id, batch in enumerate([tables[log][60:], tables[log][:80]]):
        result = JOBS[name](
            spark,
            write_tables(tmp_path / f"source-{batch_id}", **tables | {log: batch}),
            target,
        )
    assert_matches_definition(result, awkward_source, name)


def test_incremental_refresh_resumes_after_interruption_and_is_idempotent(
    spark, awkward_source, target, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    # Interrupt the refresh between its writes.
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr("claimloom.plans.changes.claims.claims_of", interrupt)
        claims_incremental_refresh(spark, awkward_source, target)
    mtimes_before = file_mtimes(Path(target, "claims_current"))

    result = claims_incremental_refresh(spark, awkward_source, target)
    assert_matches_definition(result, awkward_source, "claims_incremental_refresh")
    assert file_mtimes(Path(target, "claims_current")).items() > mtimes_before.items()
    (patch_path,) = Path(target, "claims_current").glob("*.patch")
    changed_invoice_ids = {
        change[4] for change in make_edge_case_tables()["invoice_changes"]
    }
    assert {
        row.invoiceid for row in spark.read.parquet(str(patch_path)).collect()
    } == changed_invoice_ids

    mtimes_after = file_mtimes(Path(target))
    claims_incremental_refresh(spark, awkward_source, target)
    assert file_mtimes(Path(target)) == mtimes_after


def test_upserts_late_arriving_source_card(spark, tmp_path, target):
    cards = [(1, 1, "ACTIVE", "CHIP")]
    updates = [(1, 1, "LOST", None, None)]
    source = write_tables(tmp_path / "source", cards=cards, card_updates=updates)
    cards_upsert(spark, source, target)
    append_source_file(source, "cards", [(2, 1, "ACTIVE", "VIRTUAL")])
    expected = [
        (1, 1, "LOST", None, None, "update"),
        (2, 1, "ACTIVE", "VIRTUAL", None, "cards"),
    ]
    assert_same_rows(cards_upsert(spark, source, target), expected)


def test_quarantines_cards_with_null_keys(spark, tmp_path, target):
    cards = [(1, 1, "ACTIVE", "CHIP"), (None, 2, "LOST", "CHIP")]
    updates = [(3, None, "LOST", None, None)]
    cards_upsert(
        spark,
        write_tables(tmp_path / "source", cards=cards, card_updates=updates),
        target,
    )
    quarantined_df = (
        FolderStore(spark, target)
        .load("cards_quarantine")
        .select("id", "beneficiary_id", "source")
    )
    assert_same_rows(quarantined_df, [(None, 2, "cards"), (3, None, "update")])


def test_backfill_clears_empty_month_and_preserves_other_partitions(
    spark, tmp_path, target
):
    tables = make_edge_case_tables() | {"invoice_changes": []}
    source = write_tables(tmp_path / "source", **tables)
    july = date(2024, 7, 1)

    def run_backfill() -> dict:
        return {
            row.month: row
            for row in claims_month_backfill(
                spark, source, target, months=["2024-07"]
            ).collect()
        }

    def get_other_partition_mtimes() -> list:
        partitions = sorted(Path(target, "claims_by_month").glob("month=*"))
        return [
            file_mtimes(partition)
            for partition in partitions
            if partition.name != f"month={july}"
        ]

    rows_by_month = run_backfill()
    mtimes_before = get_other_partition_mtimes()
    assert rows_by_month.pop(july).rebuilt
    now = datetime(2025, 1, 2)
    append_source_file(
        source,
        "invoice_changes",
        [(n, "D", now, now, n, *[None] * 6) for n, *_ in tables["invoices"]],
    )
    assert run_backfill() == rows_by_month
    assert get_other_partition_mtimes() == mtimes_before
