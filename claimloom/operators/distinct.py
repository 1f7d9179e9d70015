"""Exact distinct row counts for wide tables, without shuffling most of the rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nanvl, when, xxhash64

from claimloom.operators.joins import broadcast_if_small
from claimloom.scratch import materialize
from claimloom.shipping import ship_package

# Estimated broadcast size of one key.
_KEY_BYTES = 32


def _normalize_floats(name: str, dtype: str) -> Column:
    """Normalize signed zeros and NaNs to match Spark's equality semantics, since Arrow compares floats bitwise."""
    return (
        nanvl(col(name) + 0.0, lit(float("nan")))
        if dtype in ("float", "double")
        else col(name)
    )


def _count_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_counts = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        key_counts = row_counts.group_by("_key", use_threads=False).aggregate(
            [("count_all", "sum"), ("count_all", "count")]
        )
        yield from key_counts.rename_columns(
            {"count_all_sum": "rows", "count_all_count": "different"}
        ).to_batches()


def count_rows(df: DataFrame, together_by: str) -> DataFrame:
    """Return a single row with the `row_count` and `distinct_rows` of a stored table. Nulls compare equal.

    Rows sharing a `together_by` value are deduplicated locally if they are all read in the same batch. Only rows
    whose key spans batches are shuffled. Counts are exact in any row order, and cheapest to compute when the
    files are sorted by that column.
    """
    ship_package(df.sparkSession)
    keyed = df.withColumn("_key", xxhash64(together_by))
    value_cols = [
        _normalize_floats(name, dtype).alias(f"value_{n}")
        for n, (name, dtype) in enumerate(df.dtypes)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("rows", "different")]
    by_batch = keyed.select("_key", *value_cols).mapInArrow(
        _count_by_batch, "_key long, rows long, different long"
    )
    by_key = by_batch.groupBy("_key").agg(count("*").alias("batches"), *sum_exprs)
    counts = materialize(
        by_key.groupBy(when(col("batches") > 1, col("_key")).alias("_key")).agg(
            *sum_exprs
        )
    )

    local_counts = counts.filter(col("_key").isNull()).drop("_key")
    shuffle_keys = counts.select("_key").dropna()
    shuffle_rows = keyed.join(
        broadcast_if_small(shuffle_keys, shuffle_keys.count() * _KEY_BYTES),
        "_key",
        "left_semi",
    )
    row_counts = shuffle_rows.groupBy(df.columns).agg(count("*").alias("_copies"))
    return local_counts.union(row_counts.select("_copies", lit(1))).agg(
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        coalesce(F.sum("different"), lit(0)).alias("distinct_rows"),
    )
