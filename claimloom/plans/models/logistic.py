"""Logistic regression, fitted by Spark ML and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, lit


def cast_features_to_double(features: Mapping[str, Column]) -> list[Column]:
    """Cast each feature to a named double column, filling nulls with 0."""
    return [
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in features.items()
    ]


def fit_logistic_probability(df: DataFrame, features: list[str]) -> Column:
    """Fit on rows with a `lesson` label and return the positive-class probability. Both classes must be present."""
    training_df = df.dropna(subset="lesson").select(
        col("lesson").cast("double").alias("label"),
        array_to_vector(array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_df)
    terms = [
        col(name) * weight
        for name, weight in zip(features, model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
