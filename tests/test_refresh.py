"""Test the output, logging and error handling of the refresh jobs and pre-refresh validation."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from claimloom.operators.frames import SchemaError
from claimloom.plans.audits import claims_join_losses, source_validation
from claimloom.plans.claims import CLAIM_COLUMNS, load_or_refresh_claims
from claimloom.plans.refresh import (
    claims_csv_export,
    claims_preview,
    claims_refresh_four_tables,
    claims_with_beneficiaries,
    provider_board_stage,
    relational_sources_ingest,
    stored_table_preview,
)
from claimloom.plans.refresh.full import refresh_claims
from claimloom.plans.refresh.staging import IncompleteLoadError
from claimloom.sources.board import BoardError
from claimloom.sources.stores import CatalogStore, FolderStore, JsonStore
from tests.awkward import board_body, board_entry
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    reference_rows,
    append_source_file,
    make_df,
    collect_rows,
    write_tables,
)


class LossyStore(FolderStore):
    """A store that keeps only one row of each table written to it."""

    def replace(self, name, rows):
        return super().replace(name, rows.limit(1))


@pytest.mark.parametrize("failure", [IncompleteLoadError, PySparkException])
@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_failed_refresh_preserves_previous_version_and_rerun_succeeds(
    spark, awkward_source, target, monkeypatch, kind, failure
):
    warehouse = (
        FolderStore(spark, target)
        if kind == "folder"
        else CatalogStore(spark, "default")
    )
    original_publish = warehouse.publish
    original_publish("warehouse_claims", spark.range(2))

    def failing_publish(name, rows, check):
        failing_df = rows.filter("assert_true(invoiceid < 50, 'stopped') IS NULL")
        return original_publish(
            name, rows.limit(1) if failure is IncompleteLoadError else failing_df, check
        )

    with monkeypatch.context() as patch, pytest.raises(failure):
        patch.setattr(warehouse, "publish", failing_publish)
        refresh_claims(spark, awkward_source, target, warehouse=warehouse)
    assert_same_rows(warehouse.load("warehouse_claims"), [(0,), (1,)])

    result = refresh_claims(spark, awkward_source, target, warehouse=warehouse)
    assert result.loaded_rows == len(reference_rows(awkward_source, "claims")) > 0
    assert_matches_definition(
        warehouse.load("warehouse_claims"), awkward_source, "claims"
    )


def test_missing_json_key_fails_before_warehouse_write(
    spark, awkward_source, target, tmp_path
):
    source_store = FolderStore(spark, awkward_source)
    json_store = JsonStore(spark, tmp_path / "landed")
    for name in ("invoices", "invoice_lines", "encounters", "cards", "board_responses"):
        json_store.replace(name, source_store.read(name).drop("encounter_id"))
    FolderStore(spark, target).publish("warehouse_claims", spark.range(1))
    for job in (refresh_claims, source_validation):
        with pytest.raises(SchemaError, match="encounter_id"):
            job(spark, json_store, target)
    assert_same_rows(FolderStore(spark, target).load("warehouse_claims"), [(0,)])


def test_ingest_preserves_extra_columns_and_exact_types(
    spark, empty_source, tmp_path, target
):
    source_store = FolderStore(spark, empty_source)
    database = FolderStore(spark, tmp_path / "database")
    for name in ("invoices", "encounters"):
        database.replace(name, source_store.read(name))
    schema = "id int, invoice_id long, provider long, name string, quantity float, price decimal(20,2), `a.b` string"
    lines_df = make_df(
        spark, schema, [(1, 2, 3, "Zinc", 1.0, Decimal("123456789012345678.91"), None)]
    )
    database.replace("invoice_lines", lines_df)
    assert ("invoice_lines", 1, 1, 1, 1, 1) in collect_rows(
        relational_sources_ingest(spark, database, target)
    )
    ingested_df = FolderStore(spark, target).load("invoice_lines")
    assert (ingested_df.dtypes, collect_rows(ingested_df)) == (
        lines_df.dtypes,
        collect_rows(lines_df),
    )


def test_table_preview_unpivots_first_rows_of_any_stored_table(spark, target):
    schema = "key string, `a.b` int, price double, day date"
    rows = [
        ("b", 3, 0.5, None),
        ("B", None, 1.5, date(2024, 3, 10)),
        ("c", 5, 2.5, None),
    ]
    FolderStore(spark, target).replace("any", make_df(spark, schema, rows))
    expected = [
        ("any", 1, 1, "key", "string", None, None, "B", None),
        ("any", 1, 2, "a.b", "int", None, None, None, None),
        ("any", 1, 3, "price", "double", None, 1.5, None, None),
        ("any", 1, 4, "day", "date", None, None, None, datetime(2024, 3, 10)),
        ("any", 2, 1, "key", "string", None, None, "b", None),
        ("any", 2, 2, "a.b", "int", 3, None, None, None),
        ("any", 2, 3, "price", "double", None, 0.5, None, None),
        ("any", 2, 4, "day", "date", None, None, None, None),
    ]
    assert_same_rows(
        stored_table_preview(spark, target, tables=["any"], rows=2), expected
    )
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        stored_table_preview(spark, target, tables=["claims"])


def test_preview_reads_stored_claims_without_source_data(
    spark, awkward_source, empty_source, target
):
    assert (
        claims_preview(spark, empty_source, target).count()
        == stored_table_preview(spark, empty_source).count()
        == 0
    )
    load_or_refresh_claims(spark, awkward_source, target)
    assert_matches_definition(
        claims_preview(spark, empty_source, target), awkward_source, "claims_preview"
    )


def test_ingest_raises_on_incomplete_load(spark, awkward_source, target):
    with pytest.raises(IncompleteLoadError):
        relational_sources_ingest(spark, awkward_source, LossyStore(spark, target))


def test_four_table_refresh_logs_staging_and_two_preview_rows(
    spark, awkward_source, caplog
):
    caplog.set_level("INFO", "claimloom")
    claims_refresh_four_tables(spark, awkward_source)
    assert [message.split()[0] for message in caplog.messages] == [
        "Staged",
        "Staging",
        "Preview:",
        "Preview:",
    ]


@pytest.mark.parametrize(
    "entry",
    [board_entry("5a", "B"), board_entry("5", "B", "x"), {"id": "2", "name": "5"}],
)
def test_strict_board_load_rejects_malformed_entry_and_preserves_table(
    spark, tmp_path, target, entry
):
    valid_entries = [board_entry("4", "A"), board_entry(" ", "Blank code", None)]
    source = write_tables(
        tmp_path / "source",
        board_responses=[(1, datetime(2024, 1, 1), board_body(valid_entries))],
    )
    provider_board_stage(spark, source, target, strict=True)
    append_source_file(
        source,
        "board_responses",
        [(2, datetime(2024, 1, 1), board_body([*valid_entries, entry]))],
    )
    with pytest.raises(BoardError):
        provider_board_stage(spark, source, target, strict=True)
    assert_same_rows(
        FolderStore(spark, target).load("providers"),
        [(1, 4, "A"), (None, None, "Blank code")],
    )


def test_csv_export_overwrites_previous_export(
    spark, awkward_source, empty_source, target
):
    claims_csv_export(spark, awkward_source, target)
    assert claims_csv_export(spark, empty_source, target).count() == 0
    assert {file.read_text() for file in Path(target, "claims_csv").glob("*.csv")} == {
        ",".join(CLAIM_COLUMNS) + "\n"
    }


def test_enriched_claims_include_all_columns(spark, awkward_source, target):
    claims_with_beneficiaries(spark, awkward_source, target)
    enriched_df = FolderStore(spark, target).load("enriched_claims")
    assert enriched_df.columns == [
        *CLAIM_COLUMNS,
        "doc_id",
        "name",
        "gender",
        "payer_code",
    ]
    assert_matches_definition(
        enriched_df.select(CLAIM_COLUMNS), awkward_source, "claims"
    )


def test_invalid_rows_are_quarantined_once_per_failed_rule(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source", invoice_lines=[(7, None, 1, "Zinc", 1.0, -2.0)]
    )
    source_validation(spark, source, target)
    quarantine_df = (
        FolderStore(spark, target).load("quarantine").select("rule", "invoice_lines.id")
    )
    assert_same_rows(
        quarantine_df, [("invoice_lines_no_invoice", 7), ("invoice_lines_bad_price", 7)]
    )


def test_join_losses_report_all_lines_missing_from_claims(
    spark, awkward_source, target
):
    claims_join_losses(spark, awkward_source, target)
    matched_ids = {
        row["invoice_linesid"] for row in reference_rows(awkward_source, "claims")
    }
    expected = [
        (row["id"],)
        for row in reference_rows(awkward_source, "valued_lines")
        if row["id"] not in matched_ids
    ]
    assert_same_rows(
        FolderStore(spark, target).load("lost_lines").select("id"), expected
    )


def test_large_csv_export_is_gzipped_unless_compression_is_disabled(
    spark, awkward_source, target, monkeypatch
):
    monkeypatch.setattr("claimloom.plans.refresh.derived.MAX_PLAIN_LINES", 10)
    export_dir = Path(target, "claims_csv")
    uncompressed_rows = collect_rows(
        claims_csv_export(spark, awkward_source, target, compression="none")
    )
    uncompressed_bytes = sum(file.stat().st_size for file in export_dir.glob("*.csv"))
    assert_same_rows(
        claims_csv_export(spark, awkward_source, target), uncompressed_rows
    )
    assert (
        0
        < sum(file.stat().st_size for file in export_dir.glob("*.csv.gz"))
        < uncompressed_bytes / 3
    )
    assert not list(export_dir.glob("*.csv"))
