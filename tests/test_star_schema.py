"""Test the fact and dimension tables across repeated loads."""

from __future__ import annotations

import pytest

from claimloom.plans.dashboard import claims_star_schema
from claimloom.plans.dashboard.star import (
    DIMENSIONS,
    FACT_TABLE,
    DIMENSION_KEYS,
    MissingDimensionError,
    StarSchema,
)
from claimloom.sources.stores import FolderStore
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    explain_plan,
    collect_rows,
    write_tables,
)


def test_reloads_preserve_surrogate_keys_and_load_all_facts(
    spark, awkward_source, tmp_path, target
):
    tables = make_edge_case_tables()
    store = FolderStore(spark, target)

    def collect_dimensions() -> list[set]:
        return [set(collect_rows(store.load(name))) for name in DIMENSIONS]

    partial_source = write_tables(
        tmp_path / "early", **tables | {"invoices": tables["invoices"][9:40]}
    )
    claims_star_schema(spark, partial_source, target)
    initial_dimensions = collect_dimensions()
    facts_df = claims_star_schema(spark, awkward_source, target)
    assert_matches_definition(
        facts_df.drop(*DIMENSION_KEYS), awkward_source, "claim_facts"
    )
    assert collect_dimensions() == [
        set(collect_rows(facts_df.select(schema.names)))
        for schema in DIMENSIONS.values()
    ]
    for before, after in zip(initial_dimensions, collect_dimensions()):
        assert before and before <= after
        assert (
            len({row[0] for row in after})
            == len({row[1] for row in after})
            == len(after)
        )

    expected = collect_rows(facts_df)
    assert_same_rows(claims_star_schema(spark, awkward_source, target), expected)


def test_facts_are_not_published_when_dimension_rows_are_missing(
    spark, awkward_source, target, monkeypatch
):
    monkeypatch.setattr(
        StarSchema,
        "_extend",
        lambda self, name, rows: spark.createDataFrame([], DIMENSIONS[name]),
    )
    with pytest.raises(MissingDimensionError):
        claims_star_schema(spark, awkward_source, target)
    assert not FolderStore(spark, target).has(FACT_TABLE)


def test_empty_source_returns_no_facts(spark, empty_source):
    assert claims_star_schema(spark, empty_source).count() == 0


def test_small_dimension_joins_do_not_shuffle_facts(spark, configure, awkward_source):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "hashpartitioning" not in explain_plan(
        claims_star_schema(spark, awkward_source)
    )
