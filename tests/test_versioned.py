"""Test VersionedTable upserts, merges, key lookups and compaction."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from claimloom.sinks import versioned
from claimloom.sinks.versioned import VersionedTable
from tests.support import assert_same_rows, make_df, rows_scanned

COLUMNS = "key bigint, value bigint"


@pytest.fixture
def table(spark, target):
    return VersionedTable(spark, target, StructType.fromDDL(COLUMNS), ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COLUMNS, values)


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert_same_rows(table.read(), [])


def test_upsert_replaces_all_rows_per_key_including_null_keys(table, rows):
    table.replace(rows((1, 10), (1, 10), (2, 20), (3, 30), (None, 40)))
    table.upsert(rows((1, 11), (None, 41), (4, 50)), remove=rows((1, 0), (2, 0)))
    table.upsert(rows((4, 51), (4, 51)))
    assert_same_rows(table.read(), [(1, 11), (3, 30), (4, 51), (4, 51), (None, 41)])
    assert_same_rows(
        table.lookup(rows((2, 0), (3, 0), (3, 0), (None, 0))), [(3, 30), (None, 41)]
    )


def test_merge_keeps_greatest_row_per_key_across_batches_and_writes_only_changes(
    table, rows
):
    table.merge(rows((1, 5), (1, 7), (2, 1)), keep_greatest=["value"])
    assert_same_rows(
        table.merge(rows((1, 6), (2, 1), (3, 3)), keep_greatest=["value"]), [(3, 3)]
    )
    assert_same_rows(table.read(), [(1, 7), (2, 1), (3, 3)])


def test_ordered_table_lookup_scans_only_matching_key_ranges(
    spark, like_a_cluster, target, rows
):
    table = VersionedTable(
        spark, target, StructType.fromDDL(COLUMNS), ["key"], ordered=True
    )
    table.replace(
        spark.range(800_000).selectExpr("id * 7 % 800000 AS key", "id AS value")
    )
    result_df = table.lookup(rows((7, 0), (14, 0), (700_000, 0)))
    assert_same_rows(result_df, [(7, 1), (14, 2), (700_000, 100_000)])
    assert 0 < rows_scanned(result_df) <= 40_000


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, 10)))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(3).select(
                col("id").alias("key"), expr("bigint(raise_error('stopped')) value")
            )
        )
    assert_same_rows(table.read(), [(1, 10)])
    table.upsert(rows((2, 20)))
    assert_same_rows(table.read(), [(1, 10), (2, 20)])


@pytest.mark.parametrize(
    "share, live", [(100, ["full", "merged", "patch"]), (0, ["full", "patch"])]
)
def test_patches_are_compacted_when_count_or_size_exceeds_limit(
    table, rows, monkeypatch, share, live
):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 2)
    monkeypatch.setattr(versioned, "MAX_PATCH_SHARE", share)
    table.replace(rows(*[(key, 0) for key in range(6)]))
    for step in range(1, 5):
        table.upsert(rows((0, step)), remove=rows((step, 0)))
    assert_same_rows(table.read(), [(0, 4), (5, 0)])
    superseded = {Path(folder).name for folder in table.superseded()}
    assert [
        path.suffix[1:]
        for path in sorted(Path(table.folder).iterdir())
        if path.name not in superseded
    ] == live
