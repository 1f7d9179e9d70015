"""Predict next year's high-cost members with logistic regression on this year's visits and invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    month,
    size,
    when,
    zeroifnull,
)

from claimloom.functions.dates import day_of
from claimloom.functions.money import MONEY_TYPE, round_to_cents, total
from claimloom.functions.splits import split_of
from claimloom.functions.text import SERVICE_TYPES, normalize_category
from claimloom.operators.frames import union_by_name
from claimloom.plans.invoices import with_encounter
from claimloom.plans.models.logistic import (
    cast_features_to_double,
    fit_logistic_probability,
)
from claimloom.scratch import materialize_with_metrics
from claimloom.sources.stores import Location, open_store


def member_years(invoices: DataFrame, encounters: DataFrame) -> DataFrame:
    """Aggregate visits, `spend`, `next_spend` and features as of year end per member and calendar year.

    An invoice dated before the year of its visit counts toward spend but is excluded from the features.
    """
    visit_date = day_of("started_on")
    invoice_year = F.year(day_of("invoice_date"))
    known_by_year_end = F.year(visit_date) <= invoice_year
    visits = encounters.select(
        "member_id",
        F.year(visit_date).alias("year"),
        month(visit_date).alias("visit_month"),
    )
    member_invoices = with_encounter(invoices, encounters).select(
        "member_id",
        invoice_year.alias("year"),
        round_to_cents("invoiced_amount").alias("amount"),
        when(known_by_year_end, round_to_cents("invoiced_amount")).alias(
            "known_amount"
        ),
        when(known_by_year_end, normalize_category("service_type")).alias("service"),
    )
    grouped = (
        union_by_name([visits, member_invoices])
        .dropna(subset=["member_id", "year"])
        .groupBy("member_id", "year")
    )
    yearly_stats = grouped.agg(
        total("amount").cast(MONEY_TYPE).alias("spend"),
        count("visit_month").alias("visits"),
        size(collect_set("visit_month")).alias("visit_months"),
        F.max("visit_month").alias("last_month"),
        F.sum("known_amount").alias("known_spend"),
        F.max("known_amount").alias("largest_invoice"),
        *[
            count_if(col("service") == name).alias(name.lower())
            for name in SERVICE_TYPES
        ],
    )
    next_year_window = (
        Window.partitionBy("member_id").orderBy("year").rangeBetween(1, 1)
    )
    return yearly_stats.withColumn(
        "next_spend", zeroifnull(F.sum("spend").over(next_year_window))
    )


def _features() -> dict[str, Column]:
    columns_to_log = [
        "visits",
        "known_spend",
        "largest_invoice",
        *map(str.lower, SERVICE_TYPES),
    ]
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in columns_to_log
    }
    return log_features | {name: col(name) for name in ("visit_months", "last_month")}


def predict_high_cost_risk(
    invoices: DataFrame, encounters: DataFrame, year: int, high_cost: int
) -> DataFrame:
    """Predict the `probability` of high next-year spend for members with a visit in `year` or `year - 1`.

    The model is fitted on the training split of `year - 1`, the only one of the two with a known `label`.
    """
    features = _features()
    split = split_of("member_id")
    label = when(col("year") < year, col("next_spend") >= high_cost)
    members, metrics = materialize_with_metrics(
        member_years(invoices, encounters)
        .filter(col("year").between(year - 1, year) & (col("visits") > 0))
        .select(
            "member_id",
            col("year").alias("base_year"),
            split.alias("split"),
            "spend",
            label.alias("label"),
            when(split == "train", label).alias("lesson"),
            *cast_features_to_double(features),
        ),
        rate=avg(col("lesson").cast("int")),
    )
    skip_fit = metrics["rate"] in (None, 0.0, 1.0)
    probability = (
        lit(metrics["rate"]).cast("double")
        if skip_fit
        else fit_logistic_probability(members, list(features))
    )
    return members.select(
        "member_id",
        "base_year",
        "split",
        "spend",
        "label",
        probability.alias("probability"),
    )


def member_high_cost_risk(
    spark: SparkSession, source: Location, *, year: int = 2024, high_cost: int = 50_000
) -> DataFrame:
    """Predict from a year of visits and invoices which members will cost `high_cost` or more in the following year."""
    return predict_high_cost_risk(
        *open_store(spark, source).read_all("invoices", "encounters"), year, high_cost
    )
