"""Breakdowns of claims spend that count each invoice and line exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    trim,
    when,
)

from claimloom.functions.dates import month_of
from claimloom.functions.money import invoiced_total, total
from claimloom.functions.text import normalize_category, null_if_empty
from claimloom.operators.frames import create_literal_df, union_by_name
from claimloom.operators.joins import join_summary
from claimloom.plans.claims import ClaimInputs, claimed_invoices
from claimloom.plans.invoices import member_coverage, member_invoices
from claimloom.sources.documents import member_profiles, read_documents
from claimloom.sources.stores import Location, open_store


def spend_rollup(inputs: ClaimInputs) -> DataFrame:
    """Roll up totals by month, service type and provider; `level` is the number of grouping columns for each row."""
    group_cols = ["month", "service_type", "provider"]
    claimed = claimed_invoices(inputs).withColumnRenamed("invoiceprovider", "provider")
    invoices = claimed.withColumns(
        {
            "month": month_of("invoice_date"),
            "service_type": normalize_category("service_type"),
        }
    )
    totals = invoices.rollup(group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("level"),
        count("*").alias("invoices"),
        F.sum("lines").alias("lines"),
        count_distinct("member_id").alias("members"),
        invoiced_total(),
    )
    # A rollup of empty input returns no rows, so add a row to guarantee a grand total.
    grand_total = create_literal_df(invoices.sparkSession, "level int", [(0,)])
    metrics = [
        total(name).alias(name)
        for name in ("invoices", "lines", "members", "invoiced_total")
    ]
    return (
        union_by_name([totals, grand_total]).groupBy("level", *group_cols).agg(*metrics)
    )


def claims_spend_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate invoices, lines, members and spend by month, service type and provider, with subtotals."""
    return spend_rollup(ClaimInputs.read(spark, source))


def spend_by_card(inputs: ClaimInputs) -> DataFrame:
    """Aggregate claimed value by card type and status, allocating each line equally across its claims rows.

    All of a member's lines join to the same cards, so the allocation is done per member rather than per line.
    """
    member_totals = (
        claimed_invoices(inputs)
        .groupBy("member_id", "holdings")
        .agg(
            F.sum(col("lines") * col("listings")).alias("rows_per_card"),
            F.sum("line_total").alias("value"),
        )
    )
    return (
        join_summary(inputs.card_rows, member_totals, ["member_id"])
        .groupBy(
            normalize_category("card_type").alias("card_type"),
            normalize_category("status").alias("status"),
        )
        .agg(
            F.sum("rows_per_card").alias("claims_rows"),
            count_distinct("parquetsid").alias("cards"),
            count_distinct("member_id").alias("members"),
            F.sum(col("value").cast("double") / col("holdings")).alias("shared_value"),
        )
    )


def card_type_spend(spark: SparkSession, source: Location) -> DataFrame:
    """Break down claimed value by card type and status, allocating each line across its cards."""
    return spend_by_card(ClaimInputs.read(spark, source))


def _gender_code() -> Column:
    gender = normalize_category("gender")
    return (
        when(gender.isin("F", "FEMALE"), "F")
        .when(gender.isin("M", "MALE"), "M")
        .otherwise("U")
    )


def spend_by_payer_and_gender(inputs: ClaimInputs, documents: DataFrame) -> DataFrame:
    """Aggregate claimed invoices by the payer and gender (F, M or U for unknown) in the member's document."""
    totals = (
        claimed_invoices(inputs)
        .groupBy("member_id")
        .agg(count("*").alias("invoices"), invoiced_total())
    )
    return (
        totals.join(member_profiles(documents), "member_id", "left")
        .groupBy(
            null_if_empty(trim("payer_code")).alias("payer_code"),
            _gender_code().alias("gender"),
        )
        .agg(
            count("*").alias("members"),
            F.sum("invoices").alias("invoices"),
            F.sum("invoiced_total").alias("invoiced_total"),
        )
    )


def payer_gender_spend(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate claims by the member's payer and gender, as recorded in the beneficiary collection."""
    return spend_by_payer_and_gender(
        ClaimInputs.read(spark, source), read_documents(spark, source)
    )


def uncovered_spend(
    invoices: DataFrame, encounters: DataFrame, cards: DataFrame
) -> DataFrame:
    """Compute each provider's billing and invoice share for members whose `cover` is 'inactive' or 'no_card'."""
    has_active_card = col("active_card")
    coverage_status = (
        when(has_active_card, "active")
        .when(~has_active_card, "inactive")
        .otherwise("no_card")
    )
    billing = (
        join_summary(
            member_invoices(invoices, encounters),
            member_coverage(cards),
            ["member_id"],
            "left",
        )
        .groupBy("provider", coverage_status.alias("cover"))
        .agg(
            count_distinct("member_id").alias("members"),
            count("*").alias("invoices"),
            invoiced_total(),
        )
    )
    share = col("invoices") / F.sum("invoices").over(Window.partitionBy("provider"))
    return billing.withColumn("provider_share", share).filter(col("cover") != "active")


def spend_without_active_card(spark: SparkSession, source: Location) -> DataFrame:
    """Report how much each provider billed for members without an active card."""
    return uncovered_spend(
        *open_store(spark, source).read_all("invoices", "encounters", "cards")
    )
