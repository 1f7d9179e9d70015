"""Decompose quarter-over-quarter billing growth into price, volume, and new or dropped items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, trunc, when

from claimloom.functions.dates import day_of
from claimloom.functions.money import is_finite, safe_divide, total
from claimloom.functions.text import normalize_category, item
from claimloom.sources.stores import Location, open_store

_PERIOD = ("service_type", "quarter_start")


def item_quarters(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum `value` and `quantity` by service type, quarter and item, over lines with positive price and quantity."""
    price = col("price")
    quantity = col("quantity")
    valid_lines = lines.filter(
        is_finite("price") & is_finite("quantity") & (price > 0) & (quantity > 0)
    )
    items = valid_lines.select(
        col("invoice_id").alias("id"), item().alias("item"), price, quantity
    ).dropna(subset="item")
    quarter = trunc(day_of("invoice_date"), "quarter").alias("quarter_start")
    invoice_quarters = invoices.select(
        "id", normalize_category("service_type").alias("service_type"), quarter
    )
    by_item = items.join(invoice_quarters.dropna(subset="quarter_start"), "id").groupBy(
        *_PERIOD, "item"
    )
    return by_item.agg(
        F.sum(price * quantity).alias("value"), F.sum(quantity).alias("quantity")
    )


def growth_drivers(item_totals: DataFrame) -> DataFrame:
    """Compute each quarter's current and previous value, new and dropped item value, and price and volume indexes.

    For items billed in both quarters, `price_index` (Paasche) times `volume_index` (Laspeyres) is the growth ratio.
    """
    # Duplicate each row into the next quarter as its previous-quarter record to avoid a self-join.
    exploded = item_totals.withColumn("is_past", explode(lit([False, True])))
    is_past = col("is_past")
    shifted = exploded.withColumn(
        "quarter_start", add_months("quarter_start", 3 * is_past.cast("int"))
    )
    items = shifted.groupBy(*_PERIOD, "item").agg(
        *[
            F.max(when(~is_past, col(name))).alias(name)
            for name in ("value", "quantity")
        ],
        *[
            F.max(when(is_past, col(name))).alias(f"past_{name}")
            for name in ("value", "quantity")
        ],
    )
    value = col("value")
    past_value = col("past_value")

    def sum_matched_items(metric: Column) -> Column:
        return F.sum(when(value.isNotNull() & past_value.isNotNull(), metric))

    value_at_past_prices = sum_matched_items(
        col("quantity") * (past_value / col("past_quantity"))
    )
    quarters = items.groupBy(*_PERIOD).agg(
        F.sum(value).alias("line_value"),
        total(past_value).alias("previous_value"),
        total(when(past_value.isNull(), value)).alias("new_value"),
        total(when(value.isNull(), past_value)).alias("dropped_value"),
        safe_divide(sum_matched_items(value), value_at_past_prices).alias(
            "price_index"
        ),
        safe_divide(value_at_past_prices, sum_matched_items(past_value)).alias(
            "volume_index"
        ),
    )
    return quarters.filter(col("line_value").isNotNull())


def spend_growth_drivers(spark: SparkSession, source: Location) -> DataFrame:
    """Attribute quarterly billing changes per service type to price, volume, and new or dropped items."""
    return growth_drivers(
        item_quarters(*open_store(spark, source).read_all("invoices", "invoice_lines"))
    )
