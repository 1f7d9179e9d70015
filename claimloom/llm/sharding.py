"""Assign documents to shards balanced by bytes, tokens and rows using vector bin packing.

Identical texts form a group, which is never split across shards. Groups are processed in descending order of
their largest share in any dimension. Among the shards with enough byte capacity left, each group goes to the one
that maximizes the dot product of its demand and the residual capacity (Panigrahy et al., 2011).

This heuristic is sequential. To parallelize it, the few heavy groups are assigned first and the rest are
hash-partitioned into bounded-size buckets (the `lane` column). Each bucket is packed independently into a
proportional share of every shard's capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from claimloom.llm.tasks import ship_package
from claimloom.operators.ordered import with_row_number
from claimloom.scratch import materialize, materialize_with_metrics, release

_MEASURES = ("bytes", "tokens", "rows")

# A group is heavy if it takes more than 1 / _HEAVY_PARTS of a shard's capacity in any dimension.
_HEAVY_PARTS = 32
_MIN_LANE_GROUPS = 20_000
_LANE_GROUPS_PER_SHARD = 100


def pack_groups(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of `demands` to a shard, given one `capacity` row per shard. The first dimension must fit.

    A group that fits nowhere goes to the shard with the most capacity left in that dimension.
    Ties go to the earlier row and shard.
    """
    residual = capacity.copy()
    assignments = np.zeros(len(demands), np.int32)
    free_space = residual[:, 0]
    for group in np.argsort(-demands.max(axis=1), kind="stable"):
        demand = demands[group]
        shard = np.where(free_space >= demand[0], residual @ demand, -np.inf).argmax()
        assignments[group] = shard = (
            shard if free_space[shard] >= demand[0] else free_space.argmax()
        )
        residual[shard] -= demand
    return assignments


def _balance_capacity(loads: np.ndarray) -> np.ndarray:
    """Return the load to add to each shard, by water-filling, so that each dimension's total load is 1."""
    remaining = (1 - loads.sum(axis=0)).clip(min=0)
    levels = (remaining + np.cumsum(np.sort(loads, axis=0), axis=0)) / np.arange(
        1, len(loads) + 1
    )[:, None]
    return (levels.min(axis=0) - loads).clip(min=0)


def _to_demand_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _MEASURES])


def assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign a `shard` to each integer `group`, given one row per group with its `bytes`, `tokens` and `rows`."""
    spark = groups.sparkSession
    ship_package(spark)
    groups, metrics = materialize_with_metrics(
        groups, count=count("*"), **{name: F.sum(name) for name in _MEASURES}
    )
    shares = groups.select(
        "group", *[(col(name) / (metrics[name] or 1)).alias(name) for name in _MEASURES]
    )

    # Shares sum to 1, so fewer than 3 * `_HEAVY_PARTS` groups per shard are collected to the driver.
    is_heavy = greatest(*_MEASURES) > 1 / (_HEAVY_PARTS * num_shards)
    heavy_groups = shares.filter(is_heavy).toArrow().sort_by("group")
    heavy_shards = pack_groups(
        _to_demand_matrix(heavy_groups),
        np.full((num_shards, len(_MEASURES)), 1 / num_shards),
    )
    loads = np.zeros((num_shards, len(_MEASURES)))
    np.add.at(loads, heavy_shards, _to_demand_matrix(heavy_groups))
    capacity = _balance_capacity(loads)
    fractions = capacity / capacity.sum(axis=0).clip(min=1e-300)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        demands = _to_demand_matrix(bucket)
        # Rotate the shard order per bucket so that tie-breaking does not skew the load toward one shard.
        order = np.roll(
            np.arange(num_shards, dtype=np.int32), bucket["lane"][0].as_py()
        )
        return pa.table(
            {
                "group": bucket["group"],
                "shard": order[
                    pack_groups(demands, fractions[order] * demands.sum(axis=0))
                ],
            }
        )

    num_buckets = math.ceil(
        (metrics["count"] or 1)
        / max(_MIN_LANE_GROUPS, _LANE_GROUPS_PER_SHARD * num_shards)
    )
    light_groups = shares.filter(~is_heavy).withColumn(
        "lane", pmod(xxhash64("group"), num_buckets)
    )
    assigned = light_groups.groupBy("lane").applyInArrow(
        pack_bucket, "group long, shard int"
    )
    return assigned.union(
        spark.createDataFrame(
            pa.table({"group": heavy_groups["group"], "shard": heavy_shards})
        )
    )


def assign_shards(
    documents: DataFrame, num_shards: int, **extra_columns: Column
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `tokens`, `shard`, `slot` and any `extra_columns`.

    Shards are zero-based, and `slot` is a consecutive zero-based position within the shard. `size` is the text's
    UTF-8 byte length plus 1, and `tokens` counts whitespace-separated words; null text is treated as empty.
    Every row gets a slot, including duplicates and rows with a null id, ordered by a hash of the id.
    A group larger than a shard's share gets its own shard, and the rest is balanced across the other shards.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards!r}")
    text = coalesce("text", lit(""))
    doc_stats = documents.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        regexp_count(text, lit(r"\S+")).cast("long").alias("tokens"),
        xxhash64(text).alias("group"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )
    rows = materialize(doc_stats)
    totals = [
        F.sum("size").alias("bytes"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    ]
    assigned = materialize(
        rows.join(
            assign_groups_to_shards(rows.groupBy("group").agg(*totals), num_shards),
            "group",
        )
    )

    counts = dict(assigned.groupBy("shard").count().collect())
    shard_offsets = lit(
        np.cumsum([1, *(counts.get(shard, 0) for shard in range(num_shards))])
    )
    numbered = with_row_number(
        assigned, ["shard", xxhash64("doc_id"), "group"], "position"
    )
    release(rows, assigned)
    slot = (col("position") - shard_offsets[col("shard")]).alias("slot")
    return numbered.select("doc_id", "size", "tokens", "shard", slot, *extra_columns)


def write_shards(documents: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write each row as a `document` struct with its `slot` to a new Parquet directory partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order.
    """
    assigned = assign_shards(documents, num_shards, document=struct("*")).select(
        "shard", "slot", "document"
    )
    assigned.orderBy("shard", "slot").write.parquet(output_dir, partitionBy="shard")
