"""Test that estimates stay within their error bounds relative to the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime

import pytest

from claimloom.plans import estimates
from claimloom.plans.estimates.items import frequent_items
from tests.support import assert_same_rows, reference_rows, run_sql, write_tables

EXACT_MEMBERS = """
    SELECT provider, period, count(*), count(DISTINCT member_id)
    FROM (SELECT *, unnest([strftime(started_on, '%Y-%m'), strftime(started_on, '%Y'), 'all']) AS period
          FROM encounters WHERE provider IS NOT NULL AND member_id IS NOT NULL AND started_on IS NOT NULL)
    GROUP BY 1, 2
"""
SORTED_PRICES = """
    SELECT upper(trim(service_type, ' ')), CAST(date_trunc('month', invoice_date) AS DATE), list_sort(list(price))
    FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id WHERE isfinite(price) GROUP BY 1, 2
"""


def test_approx_member_counts_are_within_tolerance(spark, any_source):
    exact_counts = {
        (provider, period): counts
        for provider, period, *counts in run_sql(any_source, EXACT_MEMBERS)[1]
    }
    rows = estimates.approx_members_per_provider(spark, any_source).collect()
    assert len(rows) == len(exact_counts)
    for provider, period, encounters, members in rows:
        exact_encounters, exact_members = exact_counts[provider, period]
        assert encounters == exact_encounters and members == pytest.approx(
            exact_members, rel=0.03
        )


def test_approx_price_percentiles_are_within_rank_tolerance(spark, any_source):
    prices_by_group = {
        (service, month): prices
        for service, month, prices in run_sql(any_source, SORTED_PRICES)[1]
    }
    rows = estimates.approx_price_percentiles(spark, any_source).collect()
    assert len(rows) == len(prices_by_group)
    for service, month, line_count, *percentiles in rows:
        prices, tolerance = prices_by_group[service, month], 0.001 * line_count + 1
        assert line_count == len(prices)
        for q, price in zip([0.5, 0.9, 0.99], percentiles):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= q * line_count
                <= bisect_right(prices, price) + tolerance
            )


def assert_frequent(rows: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {row.item for row in rows} >= {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    }
    for name, count, total_lines in rows:
        assert (
            total_lines == total
            and exact_counts[name] >= 0.004 * total
            and abs(count - exact_counts[name]) <= 0.001 * total
        )


def test_approx_frequent_items_are_within_tolerance(spark, like_a_cluster, any_source):
    exact_counts = Counter(
        row["item"] for row in reference_rows(any_source, "valued_lines") if row["item"]
    )
    assert_frequent(
        estimates.approx_frequent_items(spark, any_source).collect(), exact_counts
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 200 = 1 THEN 'at the limit' WHEN id % 4 = 0 THEN 'hot' ELSE string(id) END AS name"
    lines_df = spark.range(400_000, numPartitions=4).selectExpr(name_expr)
    assert_frequent(
        frequent_items(lines_df, 0.005).collect(),
        Counter(lines_df.toArrow()["name"].to_pylist()),
    )


def test_reserve_applies_development_factors_from_prior_months(spark, tmp_path):
    encounters = [(month, 1, "VS", datetime(2024, month, 5), 1) for month in (1, 2, 3)]
    billing = [
        (1, 1, 100.0),
        (1, 2, 100.0),
        (1, 3, 20.0),
        (2, 2, 300.0),
        (2, 3, 100.0),
        (3, 3, 40.0),
        (3, 4, 999.0),
    ]
    invoices = [
        (n, 1, "DENTAL", None, datetime(2024, m, 9), encounter_id, amount)
        for n, (encounter_id, m, amount) in enumerate(billing)
    ]
    source = write_tables(tmp_path, encounters=encounters, invoices=invoices)
    assert_same_rows(
        estimates.unbilled_claims_reserve(spark, source, month="2024-03").drop(
            "service_type"
        ),
        [
            (date(2024, 1, 1), 220, 1.0, 0.0),
            (date(2024, 2, 1), 400, 1.1, 40.0),
            (date(2024, 3, 1), 40, 1.65, 26.0),
        ],
    )


def test_reserve_accounts_for_invoice_entered_fourteen_months_late(spark, tmp_path):
    encounters = [
        (1, 1, "VS", datetime(2023, 1, 5), 1),
        (2, 1, "VS", datetime(2023, 2, 5), 1),
    ]
    billing = [(1, 100.0), (1, 50.0), (2, 200.0)]
    invoices = [
        (n, 1, "DENTAL", None, datetime(2023, encounter_id, 9), encounter_id, amount)
        for n, (encounter_id, amount) in enumerate(billing)
    ]
    source = write_tables(
        tmp_path,
        encounters=encounters,
        invoices=invoices,
        invoice_entries=[(1, datetime(2024, 3, 1))],
    )
    assert_same_rows(
        estimates.unbilled_claims_reserve(spark, source, month="2024-03").drop(
            "service_type"
        ),
        [(date(2023, 1, 1), 150, 1.0, 0.0), (date(2023, 2, 1), 200, 1.5, 100.0)],
    )
