"""Claims audits: rows dropped by joins, join fan-out and column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from claimloom.functions.money import LINE_VALUE_TYPE, total
from claimloom.operators.frames import create_literal_df, union_by_name
from claimloom.operators.joins import join_summary
from claimloom.operators.profile import column_profile
from claimloom.operators.rules import first_matching_rule
from claimloom.plans.claims import (
    CLAIM_COLUMNS,
    ClaimInputs,
    build_claims,
    build_claim_headers,
    claimed_invoices,
    weighted_claim_parts,
)
from claimloom.plans.invoices import line_totals
from claimloom.scratch import materialize
from claimloom.sources.stores import Location, open_target

OUTCOMES = ("no_invoice", "no_encounter", "no_card", "no_provider", "kept")


def classify_join_outcomes(inputs: ClaimInputs) -> DataFrame:
    """Return each `invoice_id` with its amount and `outcome`: the first join that would drop its lines, or 'kept'."""
    cardholders = inputs.card_rows.select(
        "member_id", lit(True).alias("has_card")
    ).distinct()
    known_providers = inputs.provider_rows.select(
        "invoiceprovider", lit(True).alias("listed")
    ).distinct()
    invoices = join_summary(
        inputs.invoice_rows, known_providers, ["invoiceprovider"], "left"
    )
    joined = join_summary(
        invoices.join(inputs.encounter_rows, "encounter_id", "left"),
        cardholders,
        ["member_id"],
        "left",
    )
    outcome = first_matching_rule(
        {
            "no_encounter": col("encountersid").isNull(),
            "no_card": col("has_card").isNull(),
            "no_provider": col("listed").isNull(),
            "kept": lit(True),
        }
    )
    return joined.select(
        col("invoiceid").alias("invoice_id"),
        "invoiced_amount",
        outcome.alias("outcome"),
    )


def claims_join_losses(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Summarize lines and value by claims join outcome, and overwrite `lost_lines` with the dropped lines."""
    inputs = ClaimInputs.read(spark, source)
    outcomes = materialize(classify_join_outcomes(inputs).drop("invoiced_amount"))
    filled_outcome = {"outcome": coalesce("outcome", lit("no_invoice"))}

    lines = inputs.lines.join(outcomes, "invoice_id", "left").withColumns(
        filled_outcome
    )
    dropped_lines = lines.filter(col("outcome") != "kept").select(
        *inputs.lines.columns, "outcome"
    )
    open_target(spark, target, source).replace("lost_lines", dropped_lines)

    invoice_totals = (
        line_totals(inputs.lines)
        .join(outcomes, "invoice_id", "left")
        .withColumns(filled_outcome)
    )
    all_outcomes = create_literal_df(
        spark, "outcome string", [(name,) for name in OUTCOMES]
    )
    by_outcome = union_by_name([invoice_totals, all_outcomes]).groupBy("outcome")
    return by_outcome.agg(
        total("lines").alias("lines"),
        count("invoice_id").alias("invoices"),
        total("line_total").alias("line_value"),
    )


def summarize_fanout(inputs: ClaimInputs) -> DataFrame:
    """Aggregate lines by their fan-out factor in claims, with their true value and the excess from duplication."""
    by_fanout = claimed_invoices(inputs).groupBy("copies")
    fanout_totals = by_fanout.agg(
        F.sum("lines").alias("lines"),
        count_distinct("member_id").alias("members"),
        F.sum("line_total").alias("true_value"),
    )
    return fanout_totals.select(
        "copies",
        "lines",
        "members",
        (col("copies") * col("lines")).alias("claims_rows"),
        "true_value",
        (col("true_value") * (col("copies") - 1))
        .cast(LINE_VALUE_TYPE)
        .alias("excess_value"),
    )


def claims_fanout_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Measure how much multiple cards per member and duplicate provider codes inflate claims rows and amounts."""
    return summarize_fanout(ClaimInputs.read(spark, source))


def profile_claims(inputs: ClaimInputs) -> DataFrame:
    """Return each claims column's position, data type, null count, distinct count and top value frequency."""
    dtypes = build_claims(inputs).dtypes
    schema_df = create_literal_df(
        inputs.lines.sparkSession,
        "column_name string, position int, data_type string",
        [
            (name, position, data_type)
            for position, (name, data_type) in enumerate(dtypes, start=1)
        ],
    )
    parts = weighted_claim_parts(
        inputs, materialize(build_claim_headers(inputs)), CLAIM_COLUMNS
    )
    column_stats = union_by_name(
        column_profile(part, columns, col("weight")) for part, columns in parts
    )
    return schema_df.join(column_stats, "column_name", "left").fillna(0)


def claims_column_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Profile each claims column before modelling: data type, null count, cardinality and skew."""
    return profile_claims(ClaimInputs.read(spark, source))
