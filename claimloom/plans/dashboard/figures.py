"""Dashboard panel definitions and their metrics.

Each invoice and line is counted once, under its member's highest-ranked card, so no panel overstates amounts.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    dayname,
    desc,
    format_string,
    get,
    inline,
    lit,
    map_from_arrays,
    row_number,
    struct,
    substring,
    translate,
    unix_date,
    weekday,
    when,
)

from claimloom.functions.dates import day_of, days_between, month_of
from claimloom.functions.money import (
    LINE_VALUE_TYPE,
    MONEY_TYPE,
    round_to_cents,
    line_value,
    safe_divide,
    total,
)
from claimloom.functions.text import normalize_category, item, null_if_empty
from claimloom.operators.frames import union_by_name
from claimloom.plans.audits.claims import classify_join_outcomes
from claimloom.plans.claims import ClaimInputs
from claimloom.plans.dashboard.page import render_page
from claimloom.plans.refresh.derived import deduplicate_headers
from claimloom.scratch import materialize
from claimloom.sinks.folders import write_file
from claimloom.sources.stores import Location, open_target_folder

log = logging.getLogger(__name__)

PANEL_QUESTIONS = {
    "month": "How does spending develop from month to month?",
    "service": "Which services does the money go to?",
    "size": "How much of the money is in large invoices?",
    "provider": "Which providers bill the most?",
    "item": "Which items cost the most in all?",
    "card": "What is the status of the member's best card?",
    "lag": "How long after the visit are invoices dated?",
    "weekday": "On which days do the billed visits start?",
    "lost": "Which invoices never reach claims, and why?",
}

# Top-N limits per panel. The remaining values are rolled up into one extra bar to preserve the total.
BARS, MONTHS = 10, 36
OTHERS, UNKNOWN = "All others", "Unknown"

# Inclusive lower bound of each band.
SIZE_BANDS = {
    "100,000 or more": 100_000,
    "10,000 to 100,000": 10_000,
    "1,000 to 10,000": 1000,
    "Below 1,000": 0,
}
LAG_BANDS = {"Over 30 days": 31, "8 to 30 days": 8, "1 to 7 days": 1, "Same day": 0}


def _bar_key(panel: str, label: Column, sort_order: Column | None = None) -> Column:
    """Build the grouping key for a row's bar. Bars without a `sort_order` are sorted by descending amount."""
    return struct(
        lit(panel).alias("panel"),
        coalesce(null_if_empty(label), lit(UNKNOWN)).alias("label"),
        lit(sort_order).cast("int").alias("order"),
    )


def _band_bar_key(
    panel: str, value: Column, bands: dict[str, int], negative_label: str
) -> Column:
    band_index = sum(
        (value < lower_bound).cast("int") for lower_bound in bands.values()
    )
    return _bar_key(panel, get(lit([*bands, negative_label]), band_index), band_index)


def _invoice_bar_keys() -> list[Column]:
    month = month_of("invoice_date")
    visit_day = day_of("started_on")
    provider = format_string(
        "%s (%d)", coalesce("mondayapi_name", lit(UNKNOWN)), "invoiceprovider"
    )
    return [
        _bar_key(
            "month",
            substring(month.cast("string"), 1, len("yyyy-mm")),
            -unix_date(month),
        ),
        _bar_key("service", normalize_category("service_type")),
        _band_bar_key("size", col("amount"), SIZE_BANDS, "Credit note"),
        _bar_key("provider", provider),
        _bar_key("card", normalize_category("status")),
        _band_bar_key(
            "lag",
            days_between("started_on", "invoice_date"),
            LAG_BANDS,
            "Before the visit",
        ),
        _bar_key("weekday", dayname(visit_day), weekday(visit_day)),
    ]


def aggregate_bars(inputs: ClaimInputs) -> DataFrame:
    """Aggregate `records` and `amount` by `panel` and `label`. The item panel counts lines; others count invoices."""

    def aggregate_by_keys(
        df: DataFrame, amount: Column, *bar_keys: Column
    ) -> DataFrame:
        exploded = df.withColumn("amount", amount).select(
            "amount", inline(array(*bar_keys))
        )
        aggregates = count("*").alias("records"), total("amount").cast(
            LINE_VALUE_TYPE
        ).alias("amount")
        return exploded.groupBy("panel", "label", "order").agg(*aggregates)

    headers = materialize(
        deduplicate_headers(inputs).join(inputs.line_counts, "invoiceid", "left")
    )
    invoiced_amount = round_to_cents("invoiced_amount")
    has_lines = col("lines").isNotNull()
    without_lines = headers.filter(~has_lines).select(
        "invoiced_amount", lit("no_lines").alias("outcome")
    )
    unmatched = union_by_name(
        [classify_join_outcomes(inputs).filter(col("outcome") != "kept"), without_lines]
    )
    lines = inputs.line_rows.join(headers, "invoiceid", "left_semi")
    return union_by_name(
        [
            aggregate_by_keys(
                headers.filter(has_lines), invoiced_amount, *_invoice_bar_keys()
            ),
            aggregate_by_keys(
                lines, line_value(), _bar_key("item", item("invoice_linesname"))
            ),
            aggregate_by_keys(
                unmatched,
                invoiced_amount,
                _bar_key("lost", translate("outcome", "_", " ")),
            ),
        ]
    )


def build_dashboard_figures(inputs: ClaimInputs) -> DataFrame:
    """Return the bars to display per panel, with their 1-based `position` and `share` of the panel's total amount."""
    bars = materialize(aggregate_bars(inputs))
    panel = col("panel")
    panel_window = Window.partitionBy(panel)
    position = row_number().over(
        panel_window.orderBy(asc_nulls_last("order"), desc("amount"), "label")
    )
    # A constant limit on the row number lets each task keep only its local top N before the shuffle.
    top_bars = bars.withColumn("position", position).filter(col("position") <= MONTHS)
    visible_bars = top_bars.filter(
        (panel == "month") | (col("position") <= BARS)
    ).select(panel, "label", "position")

    label = when(col("position").isNull(), OTHERS).otherwise(col("label"))
    others_position = when(panel == "month", MONTHS).otherwise(BARS) + 1
    return (
        bars.join(broadcast(visible_bars), ["panel", "label"], "left")
        .groupBy(
            panel,
            coalesce("position", others_position).alias("position"),
            label.alias("label"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.sum("amount").cast(MONEY_TYPE).alias("amount"),
        )
        .select(
            panel,
            map_from_arrays(
                lit(list(PANEL_QUESTIONS)), lit(list(PANEL_QUESTIONS.values()))
            )[panel].alias("question"),
            "position",
            "label",
            "records",
            "amount",
            safe_divide(col("amount"), F.sum("amount").over(panel_window)).alias(
                "share"
            ),
        )
    )


def claims_dashboard(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Publish `dashboard.html`, and replace and return `dashboard_figures`, the table of what it shows."""
    output = open_target_folder(spark, target, source)
    stored = output.replace(
        "dashboard_figures", build_dashboard_figures(ClaimInputs.read(spark, source))
    )
    figures = stored.orderBy("panel", "position")
    bars = figures.collect()
    panels = {
        question: [bar for bar in bars if bar.panel == panel]
        for panel, question in PANEL_QUESTIONS.items()
    }
    write_file(
        spark, output.path("dashboard.html"), render_page(panels).encode("utf-8")
    )
    log.info("Published %s.", output.path("dashboard.html"))
    return figures
