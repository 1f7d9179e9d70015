"""Stacked price model that combines a random forest with a tariff (a mean-price lookup).

A shallow forest cannot distinguish thousands of line names, and the tariff cannot price unseen ones.
Both base models are first fitted on 80% of the training lines. The 20% holdout determines the blend
weight of the tariff's correction, and both models are then refitted on the full training set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from claimloom.functions.money import is_finite, safe_divide
from claimloom.functions.numbers import clamp, weighted_mean
from claimloom.functions.splits import fold_of
from claimloom.operators.joins import broadcast_if_small
from claimloom.plans.claims import load_or_refresh_claims
from claimloom.plans.features.encoding import LINE_ID, TARGET, learn_codes, to_features
from claimloom.plans.features.holdout import side
from claimloom.plans.models.forest import (
    PREDICTION,
    ForestSettings,
    PriceForest,
    TrainPrices,
    as_examples,
    fit_forests,
)
from claimloom.plans.models.price import SCORE_KEYS
from claimloom.scratch import materialize, release
from claimloom.session import run_concurrently
from claimloom.sources.stores import Location

_NAME = "invoice_linesname"
_PROVIDER = "mondayapi_name"
_FOLDS = 5

# Smooth each provider's factor with _PRIOR_ROWS pseudo-observations at the mean price, and clamp
# each row's price ratio to [1 / _MAX_FACTOR, _MAX_FACTOR] to limit the influence of outliers.
_PRIOR_ROWS = 5
_MAX_FACTOR = 3.0

# Estimated broadcast size of one tariff row.
_ENTRY_BYTES = 48


def _broadcast_lookup_if_small(lookup: DataFrame) -> DataFrame:
    return broadcast_if_small(lookup, lookup.count() * _ENTRY_BYTES)


@dataclass(frozen=True)
class Tariff:
    """Lookup tables that price a line as the mean price for its name times a provider factor."""

    names: DataFrame
    providers: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Tariff:
        """Fit the tariff on weighted examples."""
        price = col(TARGET)
        mean_price = col("usual_price")
        weight = col("weight")
        name_stats = materialize(
            examples.groupBy(_NAME).agg(
                weighted_mean(price).alias("usual_price"), count("*").alias("seen")
            )
        )
        weighted_ratio_sum = F.sum(
            weight * clamp(price / mean_price, 1 / _MAX_FACTOR, _MAX_FACTOR)
        )
        provider_factors = (
            examples.join(
                _broadcast_lookup_if_small(name_stats).filter(mean_price > 0), _NAME
            )
            .groupBy(_PROVIDER)
            .agg(
                (
                    (weighted_ratio_sum + _PRIOR_ROWS) / (F.sum(weight) + _PRIOR_ROWS)
                ).alias("factor")
            )
        )
        return cls(name_stats, materialize(provider_factors))

    def correct(self, predictions: DataFrame) -> DataFrame:
        """Add `correction`: the tariff price minus the forest prediction, shrunk toward zero for rare names."""
        joined = predictions.join(
            _broadcast_lookup_if_small(self.names), _NAME, "left"
        ).join(_broadcast_lookup_if_small(self.providers), _PROVIDER, "left")
        price_diff = col("usual_price") * coalesce("factor", lit(1.0)) - col(PREDICTION)
        return joined.withColumn(
            "correction",
            coalesce(price_diff * col("seen") / (col("seen") + 1), lit(0.0)),
        )


def _fit_base_models(
    features: DataFrame, examples: DataFrame, settings: ForestSettings
) -> list:
    """Concurrently fit the forest on `features` and the tariff on `examples`. Both should be materialized."""
    tasks = [
        lambda: fit_forests(features, TrainPrices.of(features), [settings])[0],
        lambda: Tariff.fit(examples),
    ]
    return run_concurrently(features.sparkSession, tasks)


@dataclass(frozen=True)
class StackedModel:
    """Ensemble that adds the tariff's correction, weighted by `share`, to the forest prediction."""

    forest: PriceForest
    tariff: Tariff
    share: float

    @classmethod
    def fit(
        cls, features: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> StackedModel:
        """Find the blend weight in [0, 1] that minimizes holdout squared error, then refit on all priced rows."""
        train = materialize(features.filter(is_finite(TARGET)))
        is_holdout = fold_of(LINE_ID, _FOLDS) == 0
        examples = materialize(as_examples(train))
        forest, tariff = _fit_base_models(
            train.filter(~is_holdout), examples.filter(~is_holdout), settings
        )
        correction = col("correction")
        residual = col(TARGET) - col(PREDICTION)
        slope = safe_divide(
            F.sum(correction * residual), F.sum(correction * correction)
        )
        blend_weight = (
            tariff.correct(forest.predict(train.filter(is_holdout)))
            .agg(clamp(slope, 0.0, 1.0))
            .first()[0]
        )
        model = cls(*_fit_base_models(train, examples, settings), blend_weight)
        release(train, examples, tariff.names, tariff.providers)
        return model

    def predict(self, features: DataFrame) -> DataFrame:
        """Add `forest_price` and `stacked_price` to feature rows."""
        stacked_price = col(PREDICTION) + self.share * col("correction")
        return self.tariff.correct(self.forest.predict(features)).select(
            *features.columns,
            col(PREDICTION).alias("forest_price"),
            stacked_price.alias("stacked_price"),
        )


def price_stacked_model(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
    refresh: bool = True,
) -> DataFrame:
    """Fit the stacked model and return the forest and stacked predictions for each priced test row."""
    claims = load_or_refresh_claims(spark, source, target, refresh)
    features = to_features(
        claims.filter(is_finite(TARGET)), learn_codes(claims), SCORE_KEYS
    )
    model = StackedModel.fit(side(features, "train"), forest)
    return model.predict(side(features, "test")).select(
        *SCORE_KEYS, TARGET, "forest_price", "stacked_price"
    )
