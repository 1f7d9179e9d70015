"""Reports on billed items and their prices. An item is an invoice line's name, trimmed and case-normalized."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from claimloom.functions.money import round_to_cents, is_finite, line_value, safe_divide
from claimloom.functions.text import item
from claimloom.operators.baskets import find_frequent_pairs
from claimloom.operators.quantiles import (
    OCCURRENCES_COL,
    cumulative_histogram,
    histogram_mean,
    quantile,
)
from claimloom.scratch import materialize
from claimloom.sources.stores import Location, open_store

_HALF_CENT = 0.005


def item_lines(lines: DataFrame) -> DataFrame:
    """Add the normalized `item` column and drop lines where it is null."""
    return lines.withColumn("item", item()).dropna(subset="item")


def priced_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a non-null `item` and a finite, positive price."""
    return item_lines(lines).filter(is_finite("price") & (col("price") > 0))


def top_items(lines: DataFrame, top: int) -> DataFrame:
    """Return each provider's `top` items by value. Spark applies the limit per task before the shuffle."""
    item_totals = (
        item_lines(lines.dropna(subset="provider"))
        .groupBy("provider", "item")
        .agg(count("*").alias("lines"), F.sum(line_value()).alias("line_value"))
    )
    rank = row_number().over(
        Window.partitionBy("provider").orderBy(desc("line_value"), "item")
    )
    return item_totals.select(
        "provider", rank.alias("rank"), "item", "lines", "line_value"
    ).filter(col("rank") <= top)


def top_items_per_provider(
    spark: SparkSession, source: Location, *, top: int = 10
) -> DataFrame:
    """List each provider's top items by billed value."""
    return top_items(open_store(spark, source).read("invoice_lines"), top)


def price_distribution(lines: DataFrame) -> DataFrame:
    """Compute the range, exact quartiles and mean of each item's unit price, plus its distinct provider count."""
    priced = priced_lines(lines)
    counts = priced.groupBy("item").agg(
        count("*").alias("lines"), count_distinct("provider").alias("providers")
    )
    histogram = cumulative_histogram(priced, ["item"], "price")
    price_stats = histogram.groupBy("item").agg(
        F.min("price").alias("min_price"),
        quantile("price", Fraction(1, 4)).alias("p25"),
        quantile("price", Fraction(1, 2)).alias("median"),
        quantile("price", Fraction(3, 4)).alias("p75"),
        F.max("price").alias("max_price"),
        histogram_mean("price").alias("mean_price"),
    )
    return counts.join(price_stats, "item")


def item_price_distribution(spark: SparkSession, source: Location) -> DataFrame:
    """Report the exact unit price distribution of each billed item, for use as a pricing benchmark."""
    return price_distribution(open_store(spark, source).read("invoice_lines"))


def find_overpriced_lines(lines: DataFrame, factor: int, min_lines: int) -> DataFrame:
    """Return lines priced above `factor` times their item's median, for items with at least `min_lines` lines.

    Prices are compared after rounding to cents. Rounding is monotonic, so it is only applied to the medians
    and to lines near or above the threshold.
    """
    priced = priced_lines(lines).filter(col("price") >= _HALF_CENT)
    medians = (
        cumulative_histogram(priced, ["item"], "price")
        .groupBy("item")
        .agg(
            F.sum(OCCURRENCES_COL).alias("lines"),
            quantile("price", Fraction(1, 2)).alias("median_price"),
        )
        .filter(col("lines") >= min_lines)
        .select("item", round_to_cents("median_price").alias("median_price"))
        .withColumn(
            "near_limit", (col("median_price") * factor).cast("double") - _HALF_CENT
        )
    )
    price = col("price")
    median = col("median_price")
    return (
        priced.join(materialize(medians), "item")
        .filter(price >= col("near_limit"))
        .withColumn("price", round_to_cents("price"))
        .filter(price > median * factor)
        .select(
            col("id").alias("line_id"), "invoice_id", "provider", "item", price, median
        )
        .withColumn("ratio", safe_divide(price, median))
    )


def overpriced_lines(
    spark: SparkSession, source: Location, *, factor: int = 3, min_lines: int = 20
) -> DataFrame:
    """Flag invoice lines priced far above their item's median price."""
    return find_overpriced_lines(
        open_store(spark, source).read("invoice_lines"), factor, min_lines
    )


def find_frequent_item_pairs(lines: DataFrame, min_invoices: int) -> DataFrame:
    """Return item pairs that co-occur on at least `min_invoices` invoices, with their lift."""
    basket_items = item_lines(lines.dropna(subset="invoice_id")).select(
        col("invoice_id").alias("basket"), "item"
    )
    pairs = find_frequent_pairs(basket_items, min_invoices)
    return pairs.withColumnsRenamed(
        {"baskets_a": "invoices_a", "baskets_b": "invoices_b"}
    )


def items_billed_together(
    spark: SparkSession, source: Location, *, min_invoices: int = 5
) -> DataFrame:
    """Find item pairs frequently billed on the same invoice and report their lift."""
    return find_frequent_item_pairs(
        open_store(spark, source).read("invoice_lines"), min_invoices
    )
