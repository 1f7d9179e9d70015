"""Skew-tolerant row numbers, running totals and lag/lead over sorted data.

A window function processes each group in a single task. Here, rows are range-partitioned into
slices of similar size, so a large group spans many tasks. Each slice is computed independently, then
adjusted with a few carry values from the group's other slices. Slices are materialized first because
range boundaries are sampled and would change on recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from claimloom.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id() stores the partition id in its upper bits and the row index in these lower bits.
_ROW_BITS = 33
_ROW_ID_COL = "_row_id"
_SLICE_COL = "_slice"
_PART_COL = "_part"

# A group runs in a single task unless it exceeds both this row count and this fraction of all rows.
GROUP_ROWS = 1_000_000
_GROUP_SHARE = 1e-5


def index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def _assign_slices(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int, int]:
    """Range-partition and materialize `df`; return it with slice ids, plus the row count and last slice id."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    slice_id = shiftright(_ROW_ID_COL, _ROW_BITS).cast("int")
    materialized, metrics = materialize_with_metrics(
        sorted_df.withColumn(_ROW_ID_COL, monotonically_increasing_id()),
        rows=count("*"),
        last=F.max(slice_id),
    )
    return (
        materialized.withColumn(_SLICE_COL, slice_id),
        metrics["rows"] or 0,
        metrics["last"] or 0,
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    out_of: str | None = None,
) -> DataFrame:
    """Prepend a global 1-based row number as column `name`; `out_of` optionally names a total row count column.

    Collects one count per slice to the driver.
    """
    sliced, row_count, last_slice = _assign_slices(df, order_by)
    slice_sizes = (
        dict(sliced.groupBy(_SLICE_COL).count().collect()) if last_slice else {}
    )
    offsets = accumulate(
        (slice_sizes.get(slice_id, 0) for slice_id in range(last_slice)), initial=1
    )
    slice_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col(_SLICE_COL)
    ]
    row_number = slice_offset + col(_ROW_ID_COL).bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = sliced.select(row_number.alias(name), "*").drop(_ROW_ID_COL, _SLICE_COL)
    return numbered.withColumn(out_of, lit(row_count)) if out_of else numbered


@dataclass(frozen=True)
class ScanStep:
    """A window function split into per-part and cross-part stages. A part is one group's rows in one slice."""

    within_part: Callable[[WindowSpec], Column]
    part_summary: Column
    across_parts: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def _coalesce_with_carry(own: Column, carried: Column) -> Column:
    return coalesce(own, carried)["value"]


def running_sum(value: Column) -> ScanStep:
    """Sum a non-null value over the group, up to and including the current row."""
    return ScanStep(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        _add_carry,
    )


def group_sum(value: Column) -> ScanStep:
    """Sum a non-null value over the whole group."""
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    return ScanStep(
        lambda window: F.sum(value).over(window.rowsBetween(*unbounded)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(*unbounded))
        - summary,
        _add_carry,
    )


def lag(column: str) -> ScanStep:
    """Get the column's value from the previous row in the group, or null for the first row."""
    wrapped = struct(col(column).alias("value"))
    return ScanStep(
        F.lag(wrapped).over,
        max_by(wrapped, _ROW_ID_COL),
        lambda s, window: F.lag(s).over(window),
        _coalesce_with_carry,
    )


def lead(column: str) -> ScanStep:
    """Get the column's value from the next row in the group, or null for the last row."""
    wrapped = struct(col(column).alias("value"))
    return ScanStep(
        F.lead(wrapped).over,
        min_by(wrapped, _ROW_ID_COL),
        lambda s, window: F.lead(s).over(window),
        _coalesce_with_carry,
    )


def _scan_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence,
    steps: dict[str, ScanStep],
) -> DataFrame:
    group_window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumns(
        {
            name: step.combine(step.within_part(group_window), lit(None))
            for name, step in steps.items()
        }
    )


def _scan_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence,
    steps: dict[str, ScanStep],
) -> DataFrame:
    sliced, _, last_slice = _assign_slices(df, [*group_by, *order_by])
    if not last_slice:
        return _scan_groups(sliced, [_SLICE_COL, *group_by], [_ROW_ID_COL], steps).drop(
            _SLICE_COL, _ROW_ID_COL
        )

    part_window = Window.partitionBy(_SLICE_COL, *group_by).orderBy(_ROW_ID_COL)
    partial_results = sliced.withColumns(
        {_PART_COL: first(_ROW_ID_COL).over(part_window)}
        | {name: step.within_part(part_window) for name, step in steps.items()}
    )
    part_summaries = sliced.groupBy(_SLICE_COL, *group_by).agg(
        F.min(_ROW_ID_COL).alias(_PART_COL),
        *[step.part_summary.alias(name) for name, step in steps.items()],
    )
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE_COL)
    carry_values = part_summaries.select(
        _PART_COL,
        coalesce(
            F.lag(_SLICE_COL).over(group_window), F.lead(_SLICE_COL).over(group_window)
        ).alias("_neighbour"),
        *[
            step.across_parts(col(name), group_window).alias(f"_carried_{name}")
            for name, step in steps.items()
        ],
    ).filter(col("_neighbour").isNotNull())

    # Only a slice's first and last groups can cross its boundaries, so at most two rows per slice are broadcast.
    return partial_results.join(broadcast(carry_values), _PART_COL, "left").select(
        *df.columns,
        *[
            step.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, step in steps.items()
        ],
    )


def scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **steps: ScanStep,
) -> DataFrame:
    """Add one column per step, computed within each `group_by` group. `order_by` must have no ties.

    Normal-sized groups use a standard window with a single shuffle. Only oversized groups are sliced.
    """
    if not group_by:
        return _scan_slices(df, group_by, order_by, steps)
    materialized, metrics = materialize_with_metrics(df, rows=count("*"))
    if (metrics["rows"] or 0) <= GROUP_ROWS:
        return _scan_groups(materialized, group_by, order_by, steps)

    group_sizes = materialized.groupBy(struct(*group_by).alias("_group")).count()
    skewed_keys = materialize(
        group_sizes.filter(
            col("count") > max(GROUP_ROWS, _GROUP_SHARE * metrics["rows"])
        )
    )
    is_skewed = struct(*group_by) == col("_group")
    regular_df, skewed_df = (
        materialized.join(broadcast(skewed_keys), is_skewed, how)
        for how in ("left_anti", "left_semi")
    )
    return _scan_groups(regular_df, group_by, order_by, steps).unionByName(
        _scan_slices(skewed_df, group_by, order_by, steps)
    )
