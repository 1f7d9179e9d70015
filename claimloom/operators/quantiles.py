"""Exact per-group quantiles, without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from claimloom.operators.ordered import group_sum, running_sum, scan

OCCURRENCES_COL = "occurrences"


def cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], value_col: str, *, few_values: bool = False
) -> DataFrame:
    """Return each group's distinct values with their `occurrences` and cumulative counts, for use with `quantile`.

    Set `few_values` for low-cardinality columns, such as days, where a standard window is sufficient.
    """
    histogram = df.groupBy(*group_by, value_col).agg(
        F.count("*").alias(OCCURRENCES_COL)
    )
    if few_values:
        window = Window.partitionBy(*group_by)
        count = F.sum(OCCURRENCES_COL)
        return histogram.withColumns(
            {
                "_up_to": count.over(window.orderBy(value_col)),
                "_all": count.over(window),
            }
        )
    return scan(
        histogram,
        group_by,
        [value_col],
        _up_to=running_sum(col(OCCURRENCES_COL)),
        _all=group_sum(col(OCCURRENCES_COL)),
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank quantile: the value at rank ceil(`probability` * n)."""
    return F.min(
        when(
            col("_up_to") * probability.denominator
            >= col("_all") * probability.numerator,
            col(value_col),
        )
    )


def histogram_mean(value_col: str) -> Column:
    """Aggregate a cumulative histogram to the mean of its values, weighted by `occurrences`."""
    return F.sum(col(value_col).cast("double") * col(OCCURRENCES_COL)) / F.sum(
        OCCURRENCES_COL
    )
