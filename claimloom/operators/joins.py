"""Skew-tolerant join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise leave `df` to be shuffled."""
    return broadcast(df) if size_in_bytes <= BROADCAST_LIMIT_BYTES else df


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join `df` to a `summary` that has just been aggregated by the join key.

    Spark would normally reuse the aggregate's partitioning, which stops adaptive query execution
    (AQE) from splitting skewed keys in `df`. Wrapping the summary's keys in a no-op expression hides
    that partitioning and forces a shuffle on both sides. AQE can then split skewed partitions,
    measure the summary's actual size, and broadcast it if it is small.
    """
    summary = summary.withColumns({key: greatest(key, key) for key in on})
    if not nulls_equal:
        return df.join(summary, list(on), how)
    key_aliases = {key: f"_summary_{key}" for key in on}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
