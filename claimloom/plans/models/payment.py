"""Predict invoice payment probability with logistic regression on the insurer's past decisions.

The features mirror a claims handler's checks: service type, invoice amount, mismatch with the line
total, billing lag, duplicate submission, member coverage and the payment rate of the provider's
other invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from claimloom.functions.dates import days_between
from claimloom.functions.money import round_to_cents
from claimloom.functions.splits import fold_of, split_of
from claimloom.functions.text import SERVICE_TYPES, normalize_category
from claimloom.operators.joins import join_summary
from claimloom.plans.audits.billing import find_duplicate_invoices
from claimloom.plans.claims import ClaimInputs
from claimloom.plans.invoices import (
    line_totals,
    member_coverage,
    with_outcome,
    with_encounter,
)
from claimloom.plans.models.logistic import (
    cast_features_to_double,
    fit_logistic_probability,
)
from claimloom.scratch import materialize, materialize_with_metrics
from claimloom.sources.stores import Location, open_store

_FOLDS = 10

# Smooth each provider's target encoding with this many pseudo-observations at the global paid rate.
_PRIOR_DECISIONS = 20


def invoice_facts(inputs: ClaimInputs) -> DataFrame:
    """Enrich each invoice with its encounter, member coverage, line totals and, for duplicates, the original's ID."""
    duplicates = find_duplicate_invoices(inputs.invoices).select(
        col("invoice_id").alias("id"), "original_id"
    )
    invoice_encounters = with_encounter(inputs.invoices, inputs.encounters, "left")
    with_coverage = join_summary(
        invoice_encounters, member_coverage(inputs.cards), ["member_id"], "left"
    )
    return with_coverage.join(line_totals(inputs.lines, "id"), "id", "left").join(
        duplicates, "id", "left"
    )


def invoice_features() -> dict[str, Column]:
    """Return feature expressions over `invoice_facts`, keyed by feature name."""
    amount = round_to_cents("invoiced_amount").cast("double")
    lag_days = days_between("started_on", "invoice_date")
    log_amount = log1p(greatest(amount, lit(0)))
    amount_diff = amount - col("line_total")
    return {
        **{
            f"is_{name.lower()}": normalize_category("service_type") == name
            for name in SERVICE_TYPES
        },
        "size": log_amount,
        "size_squared": log_amount * log_amount,
        "no_charge": amount.isNull() | (amount <= 0),
        "length": log1p("lines"),
        "no_lines": col("lines").isNull(),
        "above_lines": amount_diff > 1,
        "below_lines": amount_diff < -1,
        "delay": sqrt(greatest(lag_days, lit(0))),
        "late": lag_days > 30,
        "sent_before": col("original_id").isNotNull(),
        "no_member": col("member_id").isNull(),
        "no_card": col("active_card").isNull(),
        "inactive_card": ~col("active_card"),
        "other_provider": col("provider") != col("encounter_provider"),
    }


def target_encode_providers(invoices: DataFrame, paid_rate: float) -> DataFrame:
    """Compute the smoothed out-of-fold deviation from the global paid rate per `provider` and `fold`.

    Uses the training label `lesson`. Excluding an invoice's own fold prevents target leakage.
    """

    def out_of_fold_sum(fold_total: Column) -> Column:
        return F.sum(fold_total).over(Window.partitionBy("provider")) - fold_total

    labeled_count = out_of_fold_sum(count("lesson"))
    paid_count = out_of_fold_sum(count_if("lesson"))
    encoding = (paid_count - paid_rate * labeled_count) / (
        labeled_count + _PRIOR_DECISIONS
    )
    return invoices.groupBy("provider", "fold").agg(encoding.alias("record"))


def predict_payment_probability(inputs: ClaimInputs, outcomes: DataFrame) -> DataFrame:
    """Return each invoice's `split`, known outcome (`label`) and predicted payment `probability`."""
    features = invoice_features()
    split = split_of("id")
    invoices, metrics = materialize_with_metrics(
        with_outcome(invoice_facts(inputs), outcomes).select(
            col("id").alias("invoice_id"),
            split.alias("split"),
            col("paid").alias("label"),
            when(split == "train", col("paid")).alias("lesson"),
            "provider",
            fold_of("id", _FOLDS).alias("fold"),
            *cast_features_to_double(features),
        ),
        paid_rate=avg(col("lesson").cast("int")),
    )
    output_columns = ["invoice_id", "split", "label"]
    paid_rate = metrics["paid_rate"]
    if paid_rate in (None, 0.0, 1.0):
        return invoices.select(
            *output_columns, lit(paid_rate).cast("double").alias("probability")
        )

    provider_encodings = materialize(target_encode_providers(invoices, paid_rate))
    encoded = invoices.join(provider_encodings, ["provider", "fold"], "left").fillna(
        0.0, "record"
    )
    return encoded.select(
        *output_columns,
        fit_logistic_probability(encoded, [*features, "record"]).alias("probability"),
    )


def invoice_payment_likelihood(spark: SparkSession, source: Location) -> DataFrame:
    """Fit on the training split's outcomes and predict the payment probability of every invoice."""
    outcomes = open_store(spark, source).read("invoice_outcomes")
    return predict_payment_probability(
        ClaimInputs.read(spark, source, providers=None), outcomes
    )


def calibration_table(predictions: DataFrame) -> DataFrame:
    """Group labeled test invoices into ten probability bins and compare predicted and observed paid rates."""
    probability = col("probability")
    label = col("label").cast("double")
    return (
        predictions.filter((col("split") == "test") & label.isNotNull())
        .groupBy(least(floor(10 * probability), lit(9)).cast("int").alias("band"))
        .agg(
            count("*").alias("invoices"),
            avg(probability).alias("mean_probability"),
            avg(label).alias("paid_rate"),
            avg((label - probability) ** 2).alias("mse"),
        )
    )


def payment_model_calibration(spark: SparkSession, source: Location) -> DataFrame:
    """Evaluate the payment model's calibration on held-out invoices."""
    return calibration_table(invoice_payment_likelihood(spark, source))
