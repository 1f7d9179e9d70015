"""Approximate price percentiles and frequent items using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from claimloom.functions.dates import month_of
from claimloom.functions.money import is_finite
from claimloom.functions.text import normalize_category
from claimloom.plans.reports.items import item_lines
from claimloom.scratch import materialize_with_metrics
from claimloom.sources.stores import Location, open_store

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# For n prices, a percentile's rank error is at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000

# Per-task sketches are merged into this many groups, whose counts are then summed by item, so no single
# task receives them all. A sketch of k items has a count error of at most _SKETCH_ERROR / k of its rows.
_MERGE_GROUPS = 256
_SKETCH_ERROR = 5.25


def price_percentiles(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines with a finite price and compute approximate price percentiles per service type and month."""
    invoice_groups = invoices.select(
        col("id").alias("invoice_id"),
        normalize_category("service_type").alias("service_type"),
        month_of("invoice_date").alias("month"),
    )
    percentiles = percentile_approx(
        "price", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        lines.filter(is_finite("price"))
        .join(invoice_groups, "invoice_id")
        .groupBy("service_type", "month")
        .agg(
            count("*").alias("lines"),
            *[percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )


def approx_price_percentiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the median and upper percentiles of unit prices per service type and month."""
    return price_percentiles(
        *open_store(spark, source).read_all("invoices", "invoice_lines")
    )


def frequent_items(lines: DataFrame, min_share: float) -> DataFrame:
    """Return all items that appear on at least `min_share` of the lines, and none below 0.8 * `min_share`.

    Each task builds a frequent-items sketch, so raw names are never shuffled, regardless of cardinality.
    Sketches are sized to limit the count error to `min_share` / 20 of the total line count.
    """
    if not 0.0002 <= min_share <= 1:
        raise ValueError(f"the share must lie between 0.0002 and 1, not {min_share!r}")
    sketch_size = lit(math.ceil(_SKETCH_ERROR / (min_share / 20)))
    top_items_by_group, metrics = materialize_with_metrics(
        item_lines(lines)
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function("approx_top_k", "item", sketch_size, sketch_size).alias(
                "top"
            ),
            count("*").alias("lines"),
        ),
        lines=F.sum("lines"),
    )
    total_lines = lit(metrics["lines"]).cast("bigint")
    return (
        top_items_by_group.select(inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("lines"), total_lines.alias("total_lines"))
        .filter(col("lines") >= 0.9 * min_share * total_lines)
    )


def approx_frequent_items(
    spark: SparkSession, source: Location, *, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequently billed items among high-cardinality free-text line names, with approximate counts."""
    return frequent_items(open_store(spark, source).read("invoice_lines"), min_share)
