"""Helpers for validating, creating, combining and deduplicating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, max_by, min_by, struct
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `SchemaError` for missing columns, which Spark would silently ignore in `drop` or read as all null."""
    existing_columns = set(df.columns)
    missing = [name for name in columns if name not in existing_columns]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {missing}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few rows of literal values, such as metrics computed by a job."""
    fields = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, fields)
    structs = [
        struct(*[lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` value per key, plus any aggregates in `aggs`. Nulls sort lowest."""
    return _select_one_per_key(min_by, df, keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` value per key, plus any aggregates in `aggs`. Nulls sort lowest."""
    return _select_one_per_key(max_by, df, keys, order_by, aggs)


def _select_one_per_key(
    agg_func,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    aggs: Sequence[Column],
) -> DataFrame:
    # An aggregate, unlike a window, reduces a hot key to one row per task before the shuffle.
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"), *aggs
    )
    return deduplicated.select(*keys, "_row.*", *deduplicated.columns[len(keys) + 1 :])
