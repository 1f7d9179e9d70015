"""Reports on member visits and spending over time.

The data can be arbitrarily skewed by member; the placeholder for walk-in patients is one such hot key.
Rows are therefore pre-aggregated by member and day or period before window functions are applied,
so the size of each window partition is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    lag,
    lit,
    unix_date,
)

from claimloom.functions.dates import (
    SECONDS_PER_DAY,
    WEEKDAYS,
    day_of,
    month_of,
    seconds_between,
)
from claimloom.functions.money import invoiced_total, safe_divide, total
from claimloom.operators.joins import join_summary
from claimloom.operators.ordered import with_row_number
from claimloom.plans.invoices import member_invoices, with_invoice_totals
from claimloom.scratch import materialize
from claimloom.sources.stores import Location, open_store

COVER_YEAR_DAYS = 365
EPISODE_GAP_DAYS = 30


def visits_by_weekday(encounters: DataFrame) -> DataFrame:
    """Count each month's visits by weekday, along with total visits and distinct members."""
    weekday = F.weekday(day_of("started_on"))
    weekday_counts = [
        count_if(weekday == index).alias(name) for index, name in enumerate(WEEKDAYS)
    ]
    return (
        encounters.dropna(subset="started_on")
        .groupBy(month_of("started_on").alias("month"))
        .agg(
            *weekday_counts,
            count("*").alias("total"),
            count_distinct("member_id").alias("members"),
        )
    )


def encounter_weekday_calendar(spark: SparkSession, source: Location) -> DataFrame:
    """Pivot visit counts by month and weekday to show seasonal and weekly load."""
    return visits_by_weekday(open_store(spark, source).read("encounters"))


def spend_deciles(invoices: DataFrame, encounters: DataFrame) -> DataFrame:
    """Group members into deciles by descending spend, with each decile's cumulative share of total spend."""
    by_member = member_invoices(invoices, encounters).groupBy("member_id")
    member_totals = by_member.agg(count("*").alias("invoices"), invoiced_total())
    ranked = with_row_number(
        member_totals,
        [desc("invoiced_total"), "member_id"],
        "rank",
        out_of="all_members",
    )
    deciles = ranked.groupBy(
        expr("int(1 + 10 * (rank - 1) div all_members)").alias("decile")
    ).agg(
        count("*").alias("members"),
        F.sum("invoices").alias("invoices"),
        F.min("invoiced_total").alias("min_spend"),
        F.max("invoiced_total").alias("max_spend"),
        F.sum("invoiced_total").alias("total_spend"),
    )
    decile_window = Window.orderBy("decile")
    running_total = F.sum("total_spend").over(decile_window)
    grand_total = F.sum("total_spend").over(
        decile_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return deciles.withColumn(
        "cumulative_share", safe_divide(running_total, grand_total)
    )


def member_spend_deciles(spark: SparkSession, source: Location) -> DataFrame:
    """Report how concentrated spending is among the highest-cost members."""
    return spend_deciles(*open_store(spark, source).read_all("invoices", "encounters"))


def rolling_spend(
    invoices: DataFrame, encounters: DataFrame, days: int = COVER_YEAR_DAYS
) -> DataFrame:
    """Return each invoice with its member's invoice count and spend over the `days` days ending on its date."""
    member_day_keys = ["member_id", "invoice_day"]
    dated_invoices = materialize(
        member_invoices(invoices.dropna(subset="invoice_date"), encounters).select(
            col("id").alias("invoice_id"),
            "member_id",
            day_of("invoice_date").alias("invoice_day"),
            "invoiced_amount",
        )
    )
    rolling_window = (
        Window.partitionBy("member_id")
        .orderBy(unix_date("invoice_day"))
        .rangeBetween(1 - days, 0)
    )
    totals = dated_invoices.groupBy(member_day_keys).agg(
        F.sum(count("*")).over(rolling_window).alias("year_invoices"),
        F.sum(invoiced_total()).over(rolling_window).alias("year_amount"),
    )
    return join_summary(dated_invoices, totals, member_day_keys).select(
        "invoice_id", *member_day_keys, "year_invoices", "year_amount"
    )


def member_rolling_year_spend(
    spark: SparkSession, source: Location, *, days: int = COVER_YEAR_DAYS
) -> DataFrame:
    """Report the member's trailing-year spend as of each invoice, for checks against annual coverage."""
    return rolling_spend(
        *open_store(spark, source).read_all("invoices", "encounters"), days
    )


def _visit_aggregates() -> list:
    sums = [
        total(name).alias(name) for name in ("encounters", "invoices", "invoiced_total")
    ]
    return [
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        *sums,
    ]


def care_episodes(
    invoices: DataFrame, encounters: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize each member's visits into episodes with gaps of at most `gap_days`, totaling invoices and cost.

    Visits are bucketed into periods of `gap_days` days. Visits in the same period always belong to the same
    episode, so only the gaps between a member's periods need to be checked.
    """
    visits = with_invoice_totals(
        encounters.dropna(subset=["member_id", "started_on"]), invoices
    ).withColumns(
        {
            "period": floor(unix_date(day_of("started_on")) / gap_days),
            "first_visit": col("started_on"),
            "last_visit": col("started_on"),
            "encounters": lit(1),
        }
    )
    visit_totals = materialize(
        visits.groupBy("member_id", "period", "provider").agg(*_visit_aggregates())
    )

    window = Window.partitionBy("member_id").orderBy("period")
    gap_seconds = seconds_between(
        lag(F.max("last_visit")).over(window), F.min("first_visit")
    )
    is_new_episode = col("gap").isNull() | (col("gap") > gap_days * SECONDS_PER_DAY)
    gaps = visit_totals.groupBy("member_id", "period").agg(gap_seconds.alias("gap"))
    numbered = gaps.select(
        "member_id",
        "period",
        count_if(is_new_episode).over(window).cast("int").alias("episode_no"),
    )

    by_episode = join_summary(visit_totals, numbered, ["member_id", "period"]).groupBy(
        "member_id", "episode_no"
    )
    return by_episode.agg(
        *_visit_aggregates(), count_distinct("provider").alias("providers")
    ).select(
        "member_id",
        "episode_no",
        "first_visit",
        "last_visit",
        "encounters",
        "providers",
        "invoices",
        "invoiced_total",
    )


def member_care_episodes(
    spark: SparkSession, source: Location, *, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Group each member's visits into episodes of care and report the cost of each episode."""
    return care_episodes(
        *open_store(spark, source).read_all("invoices", "encounters"), gap_days
    )
