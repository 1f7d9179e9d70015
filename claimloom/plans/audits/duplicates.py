"""Audits for duplicate invoice lines and encounters recorded under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimloom.functions.dates import day_of
from claimloom.functions.money import LINE_VALUE_TYPE, round_to_cents, total
from claimloom.functions.text import item
from claimloom.plans.invoices import with_invoice_totals
from claimloom.sources.stores import Location, open_store


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return groups of lines with the same invoice, item, quantity and price, and the value of the duplicates."""
    charges = lines.select(
        "id",
        "invoice_id",
        item().alias("item"),
        round_to_cents("quantity").alias("quantity"),
        round_to_cents("price").alias("price"),
    )
    excess_value = (col("price") * col("quantity") * (col("lines") - 1)).cast(
        LINE_VALUE_TYPE
    )
    return (
        charges.dropna()
        .groupBy("invoice_id", "item", "quantity", "price")
        .agg(F.min("id").alias("first_line_id"), count("*").alias("lines"))
        .filter(col("lines") > 1)
        .withColumn("excess_value", excess_value)
    )


def lines_billed_twice(spark: SparkSession, source: Location) -> DataFrame:
    """Find duplicate charges on the same invoice and the excess amount billed."""
    return find_duplicate_lines(open_store(spark, source).read("invoice_lines"))


def find_duplicate_visits(encounters: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return groups of encounters with the same member, provider, code and day, and how many were billed."""
    visit_keys = ["member_id", "provider", "encounter_code", "day"]
    candidates = encounters.withColumn("day", day_of("started_on")).dropna(
        subset=visit_keys
    )
    return (
        with_invoice_totals(candidates.filter(col("encounter_code") != ""), invoices)
        .groupBy(visit_keys)
        .agg(
            F.min("id").alias("first_encounter_id"),
            count("*").alias("encounters"),
            count("invoices").alias("billed_encounters"),
            total("invoiced_total").alias("invoiced_total"),
        )
        .filter(col("encounters") > 1)
    )


def encounters_registered_twice(spark: SparkSession, source: Location) -> DataFrame:
    """Find visits that were registered more than once, and report how many of the registrations were billed."""
    return find_duplicate_visits(
        *open_store(spark, source).read_all("encounters", "invoices")
    )
