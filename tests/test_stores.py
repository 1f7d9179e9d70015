"""Test table reads and overwrites in folder, JSON and catalog stores, plus scratch storage and session settings."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from claimloom.operators.frames import SchemaError
from claimloom.plans.beneficiaries import beneficiaries_csv_extract
from claimloom.scratch import materialize, release, get_shared_folder
from claimloom.session import (
    PARTITIONS_SETTING,
    apply_default_settings,
    tune_shuffle_partitions,
)
from claimloom.sources.schemas import SCHEMAS, conform_to_schema
from claimloom.sources.stores import (
    CatalogStore,
    FolderStore,
    JsonStore,
    open_target,
    open_target_folder,
)
from claimloom.streaming import stream_claims_enrichment
from tests.support import assert_matches_definition, assert_same_rows, make_df


def test_conform_to_schema_casts_compatible_types(spark):
    columns = "invoiced_amount decimal(9,2), id int, provider smallint, service_type string, diagnosed_date date"
    row = (
        Decimal("1.50"),
        1,
        2,
        "DENTAL",
        date(2024, 1, 2),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        3,
        "x",
    )
    raw_df = make_df(
        spark,
        f"{columns}, invoice_date timestamp, encounter_id bigint, extra string",
        [row],
    )
    invoices_df = conform_to_schema(raw_df, SCHEMAS["invoices"], "invoices")
    assert invoices_df.schema == SCHEMAS["invoices"]
    assert_same_rows(
        invoices_df,
        [(1, 2, "DENTAL", datetime(2024, 1, 2), datetime(2024, 3, 10, 2, 30), 3, 1.5)],
    )


@pytest.mark.parametrize(
    "columns, problem",
    [("doc_id string", "lacks"), ("doc_id string, doc int", "is int")],
)
def test_batch_and_stream_reads_reject_missing_or_mistyped_columns(
    spark, target, columns, problem
):
    store = FolderStore(spark, target)
    store.replace("beneficiaries", make_df(spark, columns, []))
    with pytest.raises(SchemaError, match=problem):
        store.read("beneficiaries")
    with pytest.raises(SchemaError, match=problem):
        store.stream("beneficiaries", files_per_batch=1)


def test_pandas_index_columns_are_dropped(spark, target):
    store = FolderStore(spark, target)
    store.replace(
        "table",
        make_df(
            spark, "a int, __index_level_0__ int, __index_level_12__ int", [(1, 0, 0)]
        ),
    )
    assert store.load("table").columns == ["a"]


def test_replace_rejects_folder_with_unrelated_files(spark, target):
    notes_path = Path(target, "cards.parquet", "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        FolderStore(spark, target).replace("cards", spark.range(1))
    assert notes_path.read_text() == "keep me"


def test_open_target_rejects_uri_equivalent_to_source_path(spark, awkward_source):
    with pytest.raises(ValueError, match="must differ"):
        open_target(spark, f"file://{awkward_source}/", awkward_source)


def test_open_target_folder_rejects_catalog_store(spark, awkward_source):
    with pytest.raises(TypeError, match="needs a folder"):
        open_target_folder(spark, CatalogStore(spark, "default"), awkward_source)


def test_json_sources_produce_same_claims(spark, awkward_source, target):
    source_store = FolderStore(spark, awkward_source)
    json_store = JsonStore(spark, target)
    for name in ("invoices", "invoice_lines", "encounters", "cards", "board_responses"):
        json_store.replace(name, source_store.read(name))
    assert_matches_definition(
        stream_claims_enrichment(spark, json_store), awkward_source, "claims"
    )


def test_extract_distinguishes_missing_and_null_nested_fields_in_any_collection(
    spark, tmp_path
):
    (tmp_path / "payers.json").write_text(
        '{"doc_id": "b", "doc": {"code": null}}\n{"doc_id": "a", "doc": {}}\n'
    )
    result_df = beneficiaries_csv_extract(
        spark, JsonStore(spark, tmp_path), collection="payers", fields=["code"]
    )
    assert_same_rows(result_df, [(1, "Null"), (2, "")])


def test_replace_creates_or_overwrites_catalog_table(spark):
    store = CatalogStore(spark, "default")
    store.replace("replaced", spark.range(5))
    store.replace("replaced", make_df(spark, "name string", [("new",)]))
    assert_same_rows(spark.sql("SELECT * FROM replaced"), [("new",)])


def test_orphaned_folders_from_interrupted_write_do_not_block_catalog_replace(spark):
    warehouse_dir = Path(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    )
    for orphaned_dir in ("stopped", "_versions/stopped/0000000001"):
        spark.range(9).write.parquet(str(warehouse_dir / orphaned_dir))
    assert_same_rows(
        CatalogStore(spark, "default").replace("stopped", spark.range(1)), [(0,)]
    )


def test_required_json_key_must_appear_in_at_least_one_record(spark, tmp_path):
    store = JsonStore(spark, tmp_path)
    json_path = tmp_path / "invoice_outcomes.json"
    json_path.write_text('{"invoice_id": 1}\n{"paid": true, "note": "x"}\n')
    for read in (store.read, partial(store.stream, files_per_batch=1)):
        with pytest.raises(SchemaError, match="decided_on"):
            read("invoice_outcomes")
    json_path.write_text(
        '{"invoice_id": 1}\n{"paid": true, "note": "x", "decided_on": null}\n'
    )
    assert_same_rows(
        store.read_whole("invoice_outcomes"),
        [(1, None, None, None), (None, None, True, "x")],
    )


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(3))
    scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(scratch_dir)))
    release(materialized_df)
    assert not scratch_dir.exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark, monkeypatch, target):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda self, key, default: {"spark.checkpoint.dir": target}.get(key),
    )
    assert all(
        file.startswith(f"file://{target}/")
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_defaults_do_not_override_user_settings(spark, configure):
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "9"})
    assert (
        apply_default_settings(spark).conf.get(
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
        )
        == "9"
    )


@pytest.mark.parametrize(
    "source_bytes, partitions", [(2**40, "8192"), (100 * 2**40, "100000")]
)
def test_shuffle_partitions_scale_with_source_size_unless_configured(
    spark, source_bytes, partitions
):
    session = spark.newSession()
    tune_shuffle_partitions(session, source_bytes)
    assert session.conf.get(PARTITIONS_SETTING, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, source_bytes)
    assert session.conf.get(PARTITIONS_SETTING) == partitions
