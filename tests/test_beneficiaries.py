"""Tests for extracting, paginating and staging the document collection. All personal data is synthetic."""

from __future__ import annotations

import csv
import io
import json
from pathlib import Path

import pytest

from claimloom.operators.frames import SchemaError
from claimloom.plans.beneficiaries import beneficiaries_stage, beneficiaries_typed_stage
from claimloom.plans.beneficiaries.extract import (
    ExtractLayout,
    ResumableExtract,
    extract_collection,
)
from claimloom.plans.beneficiaries.inspection import localize_date_fields
from claimloom.plans.beneficiaries.paging import (
    get_next_page,
    summarize_pages,
    take_pages_up_to_limit,
)
from claimloom.plans.beneficiaries.staging import flatten_collection
from claimloom.sinks.csv import read_extract
from claimloom.sinks.versioned import VersionedTable
from claimloom.sources.documents import read_documents
from claimloom.sources.stores import FolderStore
from tests.support import (
    assert_same_rows,
    reference_rows,
    file_mtimes,
    make_df,
    collect_rows,
    write_tables,
)

SKIPPED = {"TO_SKIP": None}


@pytest.fixture
def collection(spark):
    """Return a factory that builds a collection DataFrame with sequential IDs (0000, 0001, ...)."""

    def build(documents):
        rows = [
            (f"{n:04d}", json.dumps(document)) for n, document in enumerate(documents)
        ]
        return make_df(spark, "doc_id string, doc string", reversed(rows))

    return build


def read_extract_files(directory: str) -> list[str]:
    return [
        file.read_bytes().decode() for file in sorted(Path(directory).glob("part-*"))
    ]


def test_extract_matches_stdlib_csv_writer_output(
    spark, like_a_cluster, awkward_source, target
):
    records = sorted(
        tuple(row.values())
        for row in reference_rows(awkward_source, "beneficiaries_csv_extract")
    )
    expected = io.StringIO()
    csv.writer(expected).writerows(record[1:] for record in records)

    assert extract_collection(read_documents(spark, awkward_source), target) == len(
        records
    )
    files = read_extract_files(target)
    header = "name,gender,payer_code,id\r\n"
    assert len(files) > 1 and all(text.startswith(header) for text in files)
    assert "".join(text.removeprefix(header) for text in files) == expected.getvalue()


def test_extract_supports_doc_id_and_localized_timestamp_fields(collection, target):
    noon = {"_seconds": 1719835200, "_nanoseconds": 0}
    documents = collection(
        [{"ENROL_DATE": noon, "seen": noon}, {"ENROL_DATE": "soon"}, {"ENROL_DATE": 17}]
    )
    layout = ExtractLayout(
        ["doc_id", "ENROL_DATE", "seen"], header=False, zone="America/St_Johns"
    )
    extract_collection(documents, target, layout)
    assert "".join(read_extract_files(target)).splitlines() == [
        '0000,2024-07-01 09:30:00-02:30,"{""_seconds"":1719835200,""_nanoseconds"":0}"',
        "0001,soon,Null",
        "0002,17,Null",
    ]


def test_preserves_records_with_single_blank_field(spark, collection, target):
    extract_collection(
        collection([{"a": None}, {"a": "a"}, {"a": " "}, {"a": "#"}]),
        target,
        ExtractLayout(["a"]),
    )
    assert_same_rows(
        read_extract(spark, target, ["a"]), [("",), ("a",), (" ",), ("#",)]
    )


def test_empty_extract_overwrites_previous_output_with_header_only(collection, target):
    extract_collection(collection([{"a": 1}]), target, ExtractLayout(["a"]))
    assert (
        extract_collection(collection([SKIPPED]), target, ExtractLayout(["a", "b,c"]))
        == 0
    )
    assert read_extract_files(target) == ['a,"b,c"\r\n']


@pytest.mark.parametrize(
    "layout, options",
    [
        ({"fields": "name"}, {}),
        ({"fields": []}, {}),
        ({"fields": ["a", "a"]}, {}),
        ({"header": "yes"}, {}),
        ({"zone": "Nowhere/Special"}, {}),
        ({}, {"limit": 1.5}),
        ({}, {"page_size": 0}),
    ],
)
def test_invalid_arguments_raise_before_writing(collection, target, layout, options):
    with pytest.raises(ValueError):
        extract_collection(collection([{}]), target, ExtractLayout(**layout), **options)
    assert not Path(target).exists()


@pytest.mark.parametrize(
    "limit, fetched", [(-1, 25), (0, 10), (5, 10), (6, 20), (11, 25)]
)
def test_limit_is_checked_after_full_pages_and_excludes_skipped_documents(
    collection, limit, fetched
):
    documents = collection([SKIPPED if n % 2 else {} for n in range(25)])
    keys = take_pages_up_to_limit(documents, limit, page_size=10).select("doc_id")
    assert_same_rows(keys, [(f"{n:04d}",) for n in range(fetched)])


@pytest.mark.parametrize("skipped, fetched", [(0, 150), (2000, 2150)])
def test_limit_cutoff_is_found_within_or_beyond_leading_keys(
    collection, skipped, fetched
):
    documents = collection([SKIPPED] * skipped + [{}] * 1000)
    assert take_pages_up_to_limit(documents, 120, page_size=50).count() == fetched


def test_page_summary_has_no_trailing_empty_page(like_a_cluster, collection):
    documents = collection(
        [{}, SKIPPED, {"TO_SKIP": "VALUE_TO_SKIP"}, {}, {}, {"TO_SKIP": "no"}]
    )
    expected = [(0, "0000", "0002", 3, 1, 1, 1, 1), (1, "0003", "0005", 3, 3, 0, 0, 4)]
    assert_same_rows(summarize_pages(documents, page_size=3), expected)


def test_cursor_pagination_returns_each_document_once(like_a_cluster, collection):
    documents, visited = collection([{}] * 900), []
    while page := sorted(
        collect_rows(
            get_next_page(documents, visited[-1] if visited else None, page_size=250)
        )
    ):
        assert [position for position, _, _ in page] == list(
            range(1, min(250, 900 - len(visited)) + 1)
        )
        visited += [key for _, key, _ in page]
    assert visited == [f"{n:04d}" for n in range(900)]


def test_resumed_extract_discards_only_uncommitted_output(
    spark, collection, target, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    documents = collection([{"name": "Ada"}, SKIPPED, {"name": "Bo"}, {"name": "Cy"}])
    assert ResumableExtract(spark, target).run(documents, stop_before="0002") == 1
    first_run_mtimes = file_mtimes(Path(target, "run=000001"))

    with monkeypatch.context() as cursor_commit_patch, pytest.raises(InterruptedError):
        cursor_commit_patch.setattr(VersionedTable, "replace", raise_interrupted)
        ResumableExtract(spark, target).run(documents, stop_before="0003")
    extract = ResumableExtract(spark, target)
    assert extract.progress() == (1, "0001") and extract.read().count() == 1

    assert [extract.run(documents), extract.run(documents)] == [2, 0]
    assert_same_rows(
        extract.read().select("name", "run_no"), [("Ada", 1), ("Bo", 2), ("Cy", 2)]
    )
    assert file_mtimes(Path(target, "run=000001")) == first_run_mtimes


def test_keys_differing_in_case_or_punctuation_map_to_distinct_columns(collection):
    first_doc = {
        "name": "a",
        "Name": "b",
        "a.b": "c",
        "a b": "d",
        "a_b": "e",
        "doc_id": "f",
        "": "g",
    }
    flattened, field_to_column = flatten_collection(
        collection([first_doc, {"name": [1, None]}])
    )
    rows = {row.doc_id: row for row in flattened.collect()}
    assert {
        field: rows["0000"][column] for field, column in field_to_column.items()
    } == first_doc
    assert rows["0001"].name == "[1,null]"
    assert {
        flattened.schema[column].metadata["field"]: column
        for column in field_to_column.values()
    } == field_to_column


def test_staging_writes_all_columns_or_fails_above_max_columns(spark, tmp_path, target):
    document = json.dumps({f"key{n}": n for n in range(1099)} | {"always_null": None})
    source = write_tables(tmp_path / "source", beneficiaries=[("a", document)])
    staging = FolderStore(spark, target)
    with pytest.raises(SchemaError, match="more than 1099"):
        beneficiaries_stage(spark, source, staging, max_columns=1099)
    assert not staging.has("beneficiaries")
    assert beneficiaries_stage(spark, source, staging).first().filled_fields == 1099
    assert len(staging.load("beneficiaries").drop("doc_id").columns) == 1100


def test_infers_field_types_from_all_values(spark, tmp_path, target):
    documents = [
        (
            "a",
            '{"n": "x", "n": 1, "copay": 2, "big": 1, "ok": true, "code": 276, "tags": [1.50], "none": null}',
        ),
        (
            "b",
            '{"n": null, "copay": 0.5, "big": 9223372036854775808, "code": "276", "Code": "é\\n"}',
        ),
        ("c", '{"code": false, "cover": {"z": 1, "a": 2}}'),
        ("d", "[]"),
    ]
    cells = beneficiaries_typed_stage(
        spark, write_tables(tmp_path / "source", beneficiaries=documents), target
    )
    expected = [
        ("a", "n", "integer", "number", 1, None, None, None),
        ("a", "copay", "number", "number", None, 2.0, None, None),
        ("a", "big", "number", "number", None, 1.0, None, None),
        ("a", "ok", "boolean", "boolean", None, None, None, True),
        ("a", "code", "mixed", "number", None, 276.0, None, None),
        ("a", "tags", "array", "array", None, None, None, None),
        ("b", "copay", "number", "number", None, 0.5, None, None),
        ("b", "big", "number", "number", None, 2.0**63, None, None),
        ("b", "code", "mixed", "string", None, None, "276", None),
        ("b", "Code", "string", "string", None, None, "é\n", None),
        ("c", "code", "mixed", "boolean", None, None, None, False),
        ("c", "cover", "object", "object", None, None, None, None),
    ]
    assert_same_rows(cells, expected)
    stored = (
        FolderStore(spark, target)
        .load("beneficiaries_typed")
        .select("n", "copay", "ok", "tags", "none")
    )
    assert [dtype for _, dtype in stored.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert stored.count() == 4 and (1, 2.0, True, "[1.50]", None) in collect_rows(
        stored
    )


def test_typed_table_includes_every_non_null_value(spark, any_source):
    cells = reference_rows(any_source, "document_values")
    expected = [
        (cell["doc_id"], cell["field"]) for cell in cells if cell["value"] != "null"
    ]
    assert_same_rows(
        beneficiaries_typed_stage(spark, any_source).select("doc_id", "field"), expected
    )


def test_localizes_dates_to_given_time_zone(collection):
    documents = collection([{"DATE": {"_seconds": 0, "_nanoseconds": 0}}])
    assert localize_date_fields(documents, "Asia/Kolkata").first().offset_minutes == 330
