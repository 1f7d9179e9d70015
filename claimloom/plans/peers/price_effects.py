"""Estimate provider price levels, adjusted for item mix.

The model is log(price) = item effect + provider effect. It is fitted by least squares with an L2
(ridge) penalty on the provider effects, which shrinks providers with few lines toward 0. The optimal
item effect is the item's mean log price after subtracting provider effects. Substituting it gives a
linear system in the provider effects alone, computed from one row per provider and item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log

from claimloom.operators.joins import join_summary
from claimloom.operators.linear import conjugate_gradient
from claimloom.plans.reports.items import priced_lines
from claimloom.scratch import materialize
from claimloom.sources.stores import Location, open_store

# The penalty keeps all eigenvalues >= 1, so the residual norm bounds the error of each effect.
TOLERANCE = 1e-6


def _item_means(provider_items: DataFrame, subtotal: Column) -> DataFrame:
    lines = F.sum("lines")
    return provider_items.groupBy("item").agg(
        lines.alias("item_lines"), (F.sum(subtotal) / lines).alias("item_mean")
    )


def estimate_price_effects(lines: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each provider's line count, item count and `price_index`, its multiplier on baseline item prices."""
    provider_items = materialize(
        priced_lines(lines.dropna(subset="provider"))
        .groupBy("provider", "item")
        .agg(count("*").alias("lines"), F.sum(log("price")).alias("log_total"))
    )
    line_count = col("lines")
    item_mean = col("item_mean")
    with_means = join_summary(
        provider_items, _item_means(provider_items, col("log_total")), ["item"]
    )
    # Items billed by a single provider carry no information about its effect, and free-text names create many of them.
    shared_items = materialize(
        with_means.filter(line_count < col("item_lines")).select(
            "provider", "item", "lines"
        )
    )

    def matvec(effects: DataFrame) -> DataFrame:
        with_effects = shared_items.join(effects, "provider")
        joined = join_summary(
            with_effects, _item_means(with_effects, line_count * col("value")), ["item"]
        )
        terms = joined.select(
            "provider", (line_count * (col("value") - item_mean)).alias("value")
        ).union(effects)
        return terms.groupBy("provider").agg(F.sum("value").alias("product"))

    equations = materialize(
        with_means.groupBy("provider").agg(
            F.sum(line_count).alias("lines"),
            count("*").alias("items"),
            F.sum(col("log_total") - line_count * item_mean).alias("right_side"),
            (F.sum(line_count * (1 - line_count / col("item_lines"))) + 1).alias(
                "diagonal"
            ),
        )
    )
    solution = conjugate_gradient(equations, "provider", matvec, tolerance)
    return solution.select(
        "provider", "lines", "items", exp("solution").alias("price_index")
    )


def provider_price_effects(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate each provider's price index, adjusted for item mix."""
    return estimate_price_effects(open_store(spark, source).read("invoice_lines"))
