"""Segment providers by service mix using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, count, count_if, row_number

from claimloom.functions.text import SERVICE_TYPES, normalize_category
from claimloom.scratch import materialize, materialize_with_metrics
from claimloom.sources.stores import Location, open_store

# k-means can produce an empty cluster; if it does, retry with the next seed.
_SEEDS = range(42, 62)


def service_mix(invoices: DataFrame) -> DataFrame:
    """Return each provider's invoice count (`invoices`) and the proportion of each service type (`shares`)."""
    shares = [
        count_if(col("service_type") == name) / count("*") for name in SERVICE_TYPES
    ]
    normalized = invoices.dropna(subset="provider").withColumn(
        "service_type", normalize_category("service_type")
    )
    return normalized.groupBy("provider").agg(
        count("*").alias("invoices"), array(*shares).alias("shares")
    )


def _assign_clusters(mixes: DataFrame, segments: int) -> DataFrame:
    mixes = mixes.withColumn("features", array_to_vector(col("shares")))
    kmeans = KMeans(
        k=segments, weightCol="count", predictionCol="segment", tol=0.0, maxIter=300
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(mixes)
        if all(model.summary.clusterSizes):
            break
    return model.transform(mixes)


def service_segments(invoices: DataFrame, segments: int) -> DataFrame:
    """Return `service_mix` with a zero-based `segment` per provider, from k-means over the distinct mixes."""
    providers = materialize(service_mix(invoices))
    mixes, metrics = materialize_with_metrics(
        providers.groupBy("shares").count(), mixes=count("*")
    )
    if (metrics["mixes"] or 0) > segments:
        assignments = _assign_clusters(mixes, segments)
    else:
        assignments = mixes.withColumn(
            "segment", row_number().over(Window.orderBy("shares")) - 1
        )
    return providers.join(assignments, "shares").select(
        "provider", "invoices", "shares", "segment"
    )


def provider_service_segments(
    spark: SparkSession, source: Location, *, segments: int = 5
) -> DataFrame:
    """Cluster providers by service mix for peer comparison."""
    return service_segments(open_store(spark, source).read("invoices"), segments)
