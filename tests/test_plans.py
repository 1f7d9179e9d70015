"""Test physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

from pyspark.sql.functions import spark_partition_id

from claimloom.operators.joins import join_summary
from claimloom.plans.claims import read_claims
from claimloom.plans.models.stacking import Tariff
from claimloom.plans.reports import claims_spend_rollup, top_items_per_provider
from claimloom.session import apply_default_settings
from claimloom.sources.schemas import JOIN_KEYS
from claimloom.sources.stores import CatalogStore, FolderStore
from tests.support import assert_matches_definition, explain_plan


def plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_claims_scans_use_predicate_pushdown_and_column_pruning(spark, small_source):
    plan = explain_plan(
        read_claims(spark, small_source).where("price > 500").select("status")
    )
    assert (
        "GreaterThan(price,500.0)" in plan
        and "struct<invoice_id:bigint,price:double>" in plan
    )


def test_claims_joins_broadcast_only_provider_board_and_shuffle_each_side_once(
    spark, like_a_cluster, small_source
):
    operators = plan_operators(read_claims(spark, small_source))
    assert [
        operators.count(name)
        for name in ("BroadcastExchange", "SortMergeJoin", "Exchange")
    ] == [1, 3, 6]


def test_bucketed_sources_are_not_reshuffled(spark, like_a_cluster, small_source):
    spark.sql("CREATE DATABASE bucketed")
    source_store = FolderStore(spark, small_source)
    bucketed_store = CatalogStore(spark, "bucketed", buckets=8)
    for name in [*JOIN_KEYS, "board_responses"]:
        bucketed_store.replace(name, source_store.read(name))
    claims_df = read_claims(spark, bucketed_store)
    assert plan_operators(claims_df).count("Exchange") == 2
    assert_matches_definition(claims_df, small_source, "claims")


def test_rollup_reads_only_invoice_id_from_invoice_lines(spark, small_source):
    plan = explain_plan(claims_spend_rollup(spark, small_source))
    assert (
        plan.count("invoice_lines.parquet") == 1
        and "ReadSchema: struct<invoice_id:bigint>" in plan
    )


def test_top_items_applies_partial_window_limit_before_shuffle(spark, small_source):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain_plan(top_items_per_provider(spark, small_source)),
    )


def test_join_summary_splits_skewed_key_across_tasks(spark, like_a_cluster, configure):
    size_settings = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    configure({f"spark.sql.adaptive.{name}": "20k" for name in size_settings})
    skewed_df = (
        apply_default_settings(spark)
        .range(90_000, numPartitions=12)
        .selectExpr("if(id % 3 = 0, -1, id % 997) key", "hash(id) n")
    )
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).withColumn("task", spark_partition_id())
    assert joined_df.toPandas().task.value_counts().max() < 90_000 / 6


def test_small_tariff_is_applied_without_shuffle(spark, like_a_cluster):
    columns = [
        "id % 9 invoice_linesname",
        "id % 4 mondayapi_name",
        "id + 1d price",
        "1 weight",
        "5d predicted_price",
    ]
    df = spark.range(100).selectExpr(*columns)
    assert "Exchange" not in plan_operators(Tariff.fit(df).correct(df))
