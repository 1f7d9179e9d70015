"""Approximate key filtering to prune a large table before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count_if, expr, lit

# Number of buckets the key range is split into, and the maximum number of covering ranges.
_CELLS = 1024
_MAX_RANGES = 64

# Maximum number of 64-bit words in the key hash bitset, which bounds its broadcast size.
_SET_WORDS = 1 << 18


def _compute_covering_ranges(
    keys: DataFrame, min_key: int, max_key: int
) -> list[tuple[int, int]]:
    """Return a bounded list of ranges that cover all keys and exclude the widest gaps between them."""
    bucket_width = (max_key - min_key) // _CELLS + 1
    buckets = (
        keys.dropna()
        .groupBy(expr(f"key div {bucket_width}"))
        .agg(F.min("key"), F.max("key"))
    )
    spans = sorted(row[1:] for row in buckets.collect())
    gaps = sorted(
        ((right[0] - left[1], left[1], right[0]) for left, right in pairwise(spans)),
        reverse=True,
    )
    bounds = sorted(
        bound
        for size, *ends in gaps[: _MAX_RANGES - 1]
        if size > 2 * bucket_width
        for bound in ends
    )
    return list(zip([min_key, *bounds[1::2]], [*bounds[::2], max_key]))


def _build_range_predicate(column: str, ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary-searches sorted ranges and can be pushed down to a Parquet scan."""
    if len(ranges) == 1:
        return f"`{column}` >= {ranges[0][0]}L AND `{column}` <= {ranges[0][1]}L"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (
        f"(`{column}` < {upper[0][0]}L AND {_build_range_predicate(column, lower)}"
        f" OR `{column}` >= {upper[0][0]}L AND {_build_range_predicate(column, upper)})"
    )


def _bitset_position(column: str) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key's hash."""
    hash_sql = f"xxhash64(bigint(`{column}`))"
    return expr(f"pmod(shiftright({hash_sql}, 6), {_SET_WORDS})"), expr(
        f"shiftleft(1L, int({hash_sql} & 63))"
    )


@dataclass(frozen=True)
class KeyFilter:
    """A bounded-size membership filter for integer keys, with no false negatives and few false positives."""

    ranges: list[tuple[int, int]]
    has_null: bool
    hash_set: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str) -> KeyFilter:
        """Build a filter from a key column. `df` is read three times, so it should be materialized or cached."""
        keys = df.select(col(column).alias("key"))
        min_key, max_key, null_count = keys.agg(
            F.min("key"), F.max("key"), count_if(col("key").isNull())
        ).first()
        word_index, bit_mask = _bitset_position("key")
        hash_set = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        return cls(
            [] if min_key is None else _compute_covering_ranges(keys, min_key, max_key),
            null_count > 0,
            hash_set,
        )

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Keep rows whose `column` may match a key. If the table is sorted by it, only the key ranges are read."""
        in_ranges = (
            expr(_build_range_predicate(column, self.ranges))
            if self.ranges
            else lit(False)
        )
        word_index, bit_mask = _bitset_position(column)
        in_bitset = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(col("_bits")) != 0
        )
        pruned = df.filter(in_ranges | col(column).isNull() & self.has_null)
        return pruned.join(broadcast(self.hash_set), in_bitset, "left_semi")
