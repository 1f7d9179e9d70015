"""Exact co-occurrence counts of frequent item pairs for market basket analysis.

Generating every pair in a basket is quadratic in its size. Three optimizations handle large baskets
without affecting the result:

- Support pruning: items in fewer than `min_support` baskets are dropped, since none of their pairs can qualify.
- Prefix filtering, as in set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006): an item's
  `min_support - 1` largest baskets form its suffix (`rests_in`), and two items are never paired in a
  basket that is in both suffixes. A qualifying pair still co-occurs in some other basket, and the shared
  suffix baskets are added to its count afterwards. A basket far larger than the others therefore
  generates no pairs at all.
- Salting: the remaining work for a large basket is split into bounded-size buckets (`lane`), which go to
  different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

from claimloom.operators.joins import join_summary
from claimloom.scratch import materialize

LANE_SIZE = 256


def _find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return frequent items with a surrogate key (`item_no`), support (`baskets`) and suffix baskets (`rests_in`)."""
    support = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    largest_baskets = basket_items.withColumn("by_size", size_rank).filter(
        col("by_size") < min_support
    )
    suffixes = largest_baskets.groupBy("item").agg(
        collect_list("basket").alias("rests_in")
    )
    items = support.join(suffixes, "item", "left").withColumn(
        "rests_in", coalesce("rests_in", array())
    )
    return items.withColumn("item_no", monotonically_increasing_id())


def count_cooccurrences(
    basket_items: DataFrame, items: DataFrame, lane_size: int
) -> DataFrame:
    """Count the baskets shared by each `item_no` pair as `met`, excluding baskets in both items' suffixes."""
    entries = basket_items.join(items, "item").select(
        "basket",
        "item_no",
        array_contains("rests_in", col("basket")).alias("resting"),
        ceil(col("size") / lane_size).alias("lanes"),
    )
    prefix_entries = entries.filter(~col("resting")).select(
        "basket",
        col("item_no").alias("active_no"),
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
    )
    salted_entries = entries.withColumn("lane", pmod(F.hash("item_no"), col("lanes")))
    return (
        prefix_entries.join(salted_entries, ["basket", "lane"])
        .filter(col("resting") | (col("active_no") < col("item_no")))
        .groupBy(
            least("active_no", "item_no").alias("one_no"),
            greatest("active_no", "item_no").alias("other_no"),
        )
        .agg(count("*").alias("met"))
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, lane_size: int = LANE_SIZE
) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_support` baskets, given `basket` and `item` rows.

    `item_a` sorts before `item_b`, and `baskets_a` and `baskets_b` are their support counts. `together` is the
    co-occurrence count, and `lift` is its ratio to the count expected if the items were independent.
    """
    basket_items = basket_items.select("basket", "item").distinct()
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    basket_items = materialize(join_summary(basket_items, basket_sizes, ["basket"]))
    items = materialize(_find_frequent_items(basket_items, min_support))

    pairs = count_cooccurrences(basket_items, items, lane_size)
    for side in ("one", "other"):
        item_struct = struct("item", "baskets", "rests_in").alias(side)
        pairs = pairs.join(
            items.select(col("item_no").alias(f"{side}_no"), item_struct), f"{side}_no"
        )

    a = least("one", "other")
    b = greatest("one", "other")
    pair_counts = pairs.select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        (col("met") + size(array_intersect("one.rests_in", "other.rests_in"))).alias(
            "together"
        ),
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
    )
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift = (
        col("together")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pair_counts.filter(col("together") >= min_support).withColumn("lift", lift)
