"""Measure feature drift between newer claims and those a model was trained on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, least, length, lit, signum, when

from claimloom.functions.dates import day_of
from claimloom.functions.money import round_to_cents, safe_divide, total
from claimloom.plans.claims import read_claims
from claimloom.plans.features.encoding import CATEGORIES, TARGET
from claimloom.scratch import materialize_with_metrics
from claimloom.sources.stores import Location

NUMERIC_COLUMNS = ("invoiced_amount", "quantity", TARGET)


def _magnitude_bucket(column: str) -> Column:
    """Bucket a numeric column by its sign and the bit length of its integer part."""
    bit_length = length(
        F.bin(least(floor(F.abs(round_to_cents(column))), lit(2**62)).cast("bigint"))
    )
    return (signum(round_to_cents(column)) * bit_length).cast("int").cast("string")


def compute_drift(claims: DataFrame, since: date) -> DataFrame:
    """Compare each column's distribution in claims dated on or after `since` with that in earlier claims.

    `distance` is the total variation distance between the two distributions. `unseen_share` is the
    fraction of newer rows whose value does not occur in any earlier row. Numeric columns are bucketed by
    order of magnitude.
    """
    columns = [*CATEGORIES, *NUMERIC_COLUMNS]
    is_newer = col("is_newer")
    bucketed = claims.dropna(subset="invoice_date").withColumns(
        {"is_newer": day_of("invoice_date") >= since}
        | {name: _magnitude_bucket(name) for name in NUMERIC_COLUMNS}
    )
    value_counts, row_counts = materialize_with_metrics(
        bucketed.unpivot("is_newer", columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count_if(~is_newer).alias("earlier"), count_if(is_newer).alias("newer"))
        .drop("value"),
        **{
            period: F.sum(when(col("column_name") == TARGET, col(period)))
            for period in ("earlier", "newer")
        },
    )
    earlier_share, newer_share = (
        safe_divide(col(period), lit(row_counts[period]))
        for period in ("earlier", "newer")
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("earlier").alias("earlier_rows"),
        F.sum("newer").alias("newer_rows"),
        (F.sum(F.abs(newer_share - earlier_share)) / 2).alias("distance"),
        total(when(col("earlier") == 0, newer_share)).alias("unseen_share"),
    )


def claims_feature_drift(
    spark: SparkSession, source: Location, *, since: str = "2024-07-01"
) -> DataFrame:
    """Measure feature drift since a given date to help decide when the model needs retraining."""
    return compute_drift(read_claims(spark, source), date.fromisoformat(since))
