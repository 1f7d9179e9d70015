"""Test model accuracy on the holdout set and check for data leakage."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from claimloom.plans import models
from claimloom.plans.claims import ClaimInputs, load_or_refresh_claims
from claimloom.plans.models.payment import (
    calibration_table,
    predict_payment_probability,
)
from claimloom.sources.stores import FolderStore
from tests.awkward import make_learnable_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    reference_rows,
    is_held_out,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def learnable_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("learnable"), **make_learnable_tables())


@pytest.fixture(scope="module")
def claims(spark, awkward_source):
    return load_or_refresh_claims(spark, awkward_source, None)


def priced_claims(source: str) -> list[dict]:
    return [
        row
        for row in reference_rows(source, "claims")
        if row["price"] is not None and math.isfinite(row["price"])
    ]


def expected_baseline_metrics(train_rows: list[dict], test_rows: list[dict]) -> tuple:
    mean_price = fmean(row["price"] for row in train_rows)
    return (
        len(train_rows),
        len(test_rows),
        pytest.approx(fmean((row["price"] - mean_price) ** 2 for row in test_rows)),
    )


def test_stacked_model_outperforms_random_forest(spark, sample_source):
    predictions = models.price_stacked_model(spark, sample_source).toPandas()
    assert ((predictions.stacked_price - predictions.price) ** 2).mean() < 0.5 * (
        (predictions.forest_price - predictions.price) ** 2
    ).mean()


def test_stacked_model_scores_all_holdout_rows_in_edge_case_data(spark, awkward_source):
    predictions = collect_rows(models.price_stacked_model(spark, awkward_source))
    test_rows = [
        row
        for row in priced_claims(awkward_source)
        if is_held_out(row["invoice_linesid"])
    ]
    assert_same_rows(
        [row[:3] for row in predictions],
        [(r["invoice_linesid"], r["parquetsid"], r["price"]) for r in test_rows],
    )
    assert np.isfinite([row[3:] for row in predictions]).all()


@pytest.fixture
def fits(monkeypatch):
    """Record the tree count and weighted training row count of each random forest fit."""
    calls = []
    original_fit = RandomForestRegressor.fit

    def record_fit(estimator, train_df):
        calls.append(
            (estimator.getNumTrees(), train_df.agg(F.sum("weight")).first()[0])
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", record_fit)
    return calls


def test_payment_model_meets_holdout_auc_and_calibration_thresholds(
    spark, sample_source
):
    scored_df = models.invoice_payment_likelihood(spark, sample_source)
    holdout = scored_df.where("split = 'test' AND label IS NOT NULL").toPandas()
    paid_scores, denied_scores = (
        holdout.probability[holdout.label == label].to_numpy()
        for label in (True, False)
    )
    assert (paid_scores[:, None] > denied_scores).mean() > 0.75
    bins = calibration_table(scored_df).toPandas()
    assert bins.invoices.sum() == len(holdout)
    assert (
        np.average(abs(bins.paid_rate - bins.mean_probability), weights=bins.invoices)
        < 0.04
    )


def test_payment_model_learns_simple_rule_from_edge_case_data(spark, learnable_source):
    holdout = (
        models.invoice_payment_likelihood(spark, learnable_source)
        .where("split = 'test'")
        .toPandas()
    )
    assert (
        holdout.label.nunique() == 2
        and ((holdout.probability > 0.5) == holdout.label).all()
    )


@pytest.mark.parametrize(
    "decisions, probability", [("paid", 1.0), ("paid IS NULL", None)]
)
def test_payment_model_handles_fewer_than_two_classes(
    spark, awkward_source, decisions, probability
):
    outcomes_df = (
        FolderStore(spark, awkward_source).read("invoice_outcomes").where(decisions)
    )
    scored_df = predict_payment_probability(
        ClaimInputs.read(spark, awkward_source, providers=None), outcomes_df
    )
    assert {row.probability for row in scored_df.collect()} == {probability}


def test_every_member_year_has_spend_label_and_probability(spark, any_source):
    risk_df = models.member_high_cost_risk(spark, any_source)
    assert_matches_definition(
        risk_df.drop("split", "probability"), any_source, "member_year_spend"
    )
    for row in risk_df.collect():
        assert 0 <= row.probability <= 1 and (row.split == "test") == is_held_out(
            row.member_id
        )


def test_high_cost_model_uses_only_base_year_features(spark, tmp_path):
    def predict_risk(name: str, is_high_cost_next_year) -> dict:
        encounters = [
            (2 * member + n, 1, "V", datetime(2023 + n, 5, 1), member)
            for member in range(200)
            for n in (0, 1)
        ]
        high_cost = [
            is_high_cost_next_year(member) if day.year == 2024 else member % 4 == 0
            for *_, day, member in encounters
        ]
        invoices = [
            (n, 1, "INPATIENT", None, day, n, 60_000.0 if high_cost[n] else 90.0)
            for n, *_, day, _ in encounters
        ]
        risk_df = models.member_high_cost_risk(
            spark,
            write_tables(tmp_path / name, encounters=encounters, invoices=invoices),
        )
        return dict(
            collect_rows(
                risk_df.where("base_year = 2023 AND split = 'test'").select(
                    "member_id", "probability"
                )
            )
        )

    baseline = predict_risk("plain", lambda member: member % 4 == 0)
    assert all(
        (probability > 0.5) == (member % 4 == 0)
        for member, probability in baseline.items()
    )
    assert predict_risk(
        "other", lambda member: member % 4 == 0 or is_held_out(member)
    ) == pytest.approx(baseline)
