"""Provider board history: when each provider was listed and under which name.

Window functions here run over fetches, so their size scales with the fetch schedule, not with claim volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    trunc,
)

from claimloom.functions.dates import month_of
from claimloom.functions.money import invoiced_total
from claimloom.scratch import materialize
from claimloom.sources.board import (
    FETCH_ORDER,
    explode_entries,
    broadcast_provider_lookup_if_small,
)
from claimloom.sources.stores import Location, open_store


def extract_listings(responses: DataFrame) -> DataFrame:
    """Return the first entry's name per usable response and code, materialized so bodies are parsed once.

    Rows with a null code are placeholders that retain responses containing no provider codes.
    """
    entries = explode_entries(responses).filter("usable")
    listings = entries.groupBy(*FETCH_ORDER, "mondayapi_code").agg(
        min_by("mondayapi_name", "entry_no").alias("mondayapi_name")
    )
    return materialize(listings)


def build_validity_periods(listings: DataFrame) -> DataFrame:
    """Number the usable responses in fetch order and add the time at which each was superseded."""
    fetch_window = Window.orderBy(*FETCH_ORDER)
    return (
        listings.select(*FETCH_ORDER)
        .distinct()
        .withColumns(
            {
                "response_no": row_number().over(fetch_window),
                "replaced_at": lead("fetched_at").over(fetch_window),
            }
        )
    )


def build_name_history(responses: DataFrame) -> DataFrame:
    """Return one row per run of consecutive usable responses that list a code under the same name."""
    listings = extract_listings(responses)
    listing_periods = listings.filter(col("mondayapi_code").isNotNull()).join(
        build_validity_periods(listings), list(FETCH_ORDER)
    )
    # Gaps and islands: both numbers increase by one per response within a run, so their difference identifies it.
    listing_no = row_number().over(
        Window.partitionBy("mondayapi_code", "mondayapi_name").orderBy("response_no")
    )
    runs = listing_periods.withColumn("run", col("response_no") - listing_no).groupBy(
        "mondayapi_code", "mondayapi_name", "run"
    )
    return runs.agg(
        min_by("fetch_id", "response_no").alias("first_fetch_id"),
        F.min("fetched_at").alias("valid_from"),
        max_by("replaced_at", "response_no").alias("valid_to"),
        count("*").cast("int").alias("responses"),
    ).select(
        "mondayapi_code",
        "first_fetch_id",
        "mondayapi_name",
        "valid_from",
        "valid_to",
        "responses",
    )


def provider_name_history(spark: SparkSession, source: Location) -> DataFrame:
    """Build an SCD Type 2 history of each provider code's name from the board snapshots."""
    return build_name_history(open_store(spark, source).read("board_responses"))


def _months_covered(start: str, end: Column) -> Column:
    return sequence(
        month_of(start), trunc(end.cast("date"), "month"), expr("INTERVAL 1 MONTH")
    )


def join_providers_as_of(invoices: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each invoice to the latest usable response as of its invoice date and look up the provider name.

    The as-of join runs as an equi-join on month: each response is exploded to every month in its validity
    period, and invoices dated after the last fetch use that fetch's month as the join key.
    """
    listings = extract_listings(responses)
    periods = build_validity_periods(listings).select(
        "fetch_id",
        "fetched_at",
        "replaced_at",
        explode(
            _months_covered("fetched_at", coalesce("replaced_at", "fetched_at"))
        ).alias("period_month"),
    )
    periods = materialize(periods)
    last_month = periods.agg(F.max("period_month")).first()[0]

    invoice_date = col("invoice_date")
    join_conditions = [
        least(month_of("invoice_date"), lit(last_month).cast("date"))
        == col("period_month"),
        invoice_date >= col("fetched_at"),
        col("replaced_at").isNull() | (invoice_date < col("replaced_at")),
    ]
    provider_names = listings.select(
        "fetch_id",
        col("mondayapi_code").alias("provider"),
        lit(True).alias("listed"),
        "mondayapi_name",
    )
    return (
        invoices.join(periods, join_conditions, "left")
        .join(provider_names, ["fetch_id", "provider"], "left")
        .select(
            col("id").alias("invoice_id"),
            "provider",
            "fetch_id",
            col("listed").isNotNull().alias("listed"),
            "mondayapi_name",
        )
    )


def invoices_provider_as_of(spark: SparkSession, source: Location) -> DataFrame:
    """Look up each invoice's provider name on the board as of its invoice date."""
    return join_providers_as_of(
        *open_store(spark, source).read_all("invoices", "board_responses")
    )


def summarize_unlisted_billing(invoices: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate billing per provider code missing from the current board, with the time it was last listed."""
    provider_code = col("mondayapi_code").alias("provider")
    billing = (
        invoices.join(
            broadcast_provider_lookup_if_small(responses).select(provider_code),
            "provider",
            "left_anti",
        )
        .groupBy("provider")
        .agg(
            count("*").alias("invoices"),
            invoiced_total(),
            F.min("invoice_date").alias("first_invoice"),
            F.max("invoice_date").alias("last_invoice"),
        )
    )
    last_listed = (
        explode_entries(responses)
        .groupBy(provider_code)
        .agg(F.max("fetched_at").alias("last_listed_at"))
    )
    return billing.join(last_listed, "provider", "left")


def unlisted_providers(spark: SparkSession, source: Location) -> DataFrame:
    """List provider codes that have invoices but are missing from the board and are therefore dropped from claims."""
    return summarize_unlisted_billing(
        *open_store(spark, source).read_all("invoices", "board_responses")
    )
