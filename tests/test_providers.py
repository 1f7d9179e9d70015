"""Test the iterative provider analyses against direct dense-matrix solutions."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from claimloom.functions.text import SERVICE_TYPES
from claimloom.plans.networks import provider_patient_flow_rank
from claimloom.plans.peers import provider_price_effects, provider_service_segments
from tests.support import reference_rows, run_sql, write_tables

VISITS_IN_ORDER = """
    SELECT member_id, provider FROM encounters
    WHERE member_id IS NOT NULL AND provider IS NOT NULL AND started_on IS NOT NULL ORDER BY member_id, started_on, id
"""


def test_flow_rank_matches_stationary_distribution(spark, any_source):
    visits = run_sql(any_source, VISITS_IN_ORDER)[1]
    provider_index = {
        provider: i
        for i, provider in enumerate(sorted({provider for _, provider in visits}))
    }
    adjacency = np.zeros((len(provider_index), len(provider_index)))
    for (member, src), (next_member, dst) in pairwise(visits):
        adjacency[provider_index[src], provider_index[dst]] += (
            member == next_member and src != dst
        )
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(provider_index)) - 0.85 * transition_matrix.T,
        np.ones(len(provider_index)),
    )

    actual = provider_patient_flow_rank(spark, any_source).orderBy("provider").collect()
    assert [row[:3] for row in actual] == list(
        zip(provider_index, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row.score for row in actual] == pytest.approx(
        [score / scores.sum() for score in scores], rel=1e-6
    )


@pytest.mark.parametrize("tables", ["awkward_source", "small_source"])
def test_price_effects_match_penalised_least_squares(spark, request, tables):
    source = request.getfixturevalue(tables)
    lines = pd.DataFrame(reference_rows(source, "valued_lines")).dropna(
        subset=["provider", "item"]
    )
    lines = lines[np.isfinite(lines.price) & (lines.price > 0)]
    provider_dummies, item_dummies = (
        pd.get_dummies(lines[name], dtype=float) for name in ("provider", "item")
    )
    design = np.hstack([provider_dummies, item_dummies])
    num_providers = provider_dummies.shape[1]
    penalty = np.diag(np.arange(design.shape[1]) < num_providers)
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(lines.price)
    )[:num_providers]

    actual = provider_price_effects(spark, source).orderBy("provider").collect()
    assert [row[:3] for row in actual] == list(
        lines.groupby("provider")["item"].agg(["size", "nunique"]).itertuples()
    )
    assert [row.price_index for row in actual] == pytest.approx(
        np.exp(effects), rel=1e-6
    )


def test_providers_are_assigned_to_nearest_centroid(spark, sample_source):
    actual = (
        provider_service_segments(spark, sample_source).orderBy("provider").toPandas()
    )
    shares = ", ".join(
        f"count(*) FILTER (upper(trim(service_type)) = '{name}') / count(*)"
        for name in SERVICE_TYPES
    )
    query = f"SELECT provider, count(*), {shares} FROM invoices WHERE provider IS NOT NULL GROUP BY 1 ORDER BY 1"
    points = np.stack(actual.shares)
    assert np.allclose(
        np.column_stack([actual.provider, actual.invoices, points]),
        run_sql(sample_source, query)[1],
    )

    centroids = np.stack(
        [points[actual.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == actual.segment).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_each_service_mix_gets_own_segment_when_few_are_distinct(spark, tmp_path):
    services = ["DENTAL", " dental", "OPTICAL", None]
    source = write_tables(
        tmp_path,
        invoices=[
            (i, i, name, None, None, None, 1.0) for i, name in enumerate(services)
        ],
    )
    segments = [
        row.segment
        for row in provider_service_segments(spark, source)
        .orderBy("provider")
        .collect()
    ]
    assert segments[0] == segments[1] and sorted(segments[1:]) == [0, 1, 2]


@pytest.mark.parametrize("job", [provider_price_effects, provider_service_segments])
def test_empty_source_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).count() == 0
