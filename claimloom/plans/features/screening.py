"""Per-feature summary statistics and correlation with price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_samp, stddev, when

from claimloom.functions.money import is_finite, safe_divide
from claimloom.operators.frames import create_literal_df
from claimloom.plans.features.encoding import FEATURES, TARGET, claims_feature_table
from claimloom.sources.stores import Location


def price_correlations(features: DataFrame) -> DataFrame:
    """Compute each feature's mean, standard deviation and Pearson correlation with price, where both are finite."""
    pairs = (
        features.filter(is_finite(TARGET))
        .unpivot(TARGET, FEATURES, "feature", "value")
        .filter(is_finite("value"))
    )
    # Floating-point error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min("value") < F.max("value")) & (F.min(TARGET) < F.max(TARGET))
    correlation = safe_divide(
        covar_samp("value", TARGET), stddev("value") * stddev(TARGET)
    )
    stats = pairs.groupBy("feature").agg(
        count("*").alias("pairs"),
        avg("value").alias("mean"),
        stddev("value").alias("stddev"),
        when(both_vary, correlation).alias("correlation"),
    )
    all_features = create_literal_df(
        features.sparkSession, "feature string", [(name,) for name in FEATURES]
    )
    return all_features.join(stats, "feature", "left").fillna(0, "pairs")


def feature_price_correlations(spark: SparkSession, source: Location) -> DataFrame:
    """Screen the model's 13 features by standard deviation and linear correlation with price."""
    return price_correlations(claims_feature_table(spark, source))
