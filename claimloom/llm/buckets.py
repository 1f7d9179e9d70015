"""Cluster sets that collide in buckets by exact Jaccard similarity, without an all-pairs comparison.

Each bucket member is first compared with the bucket's most central member, which resolves most buckets. Buckets
that still span several components go through an exact prefix filter (Xiao et al., 2008) that generates only
cross-component candidate pairs. The result connects every pair that an all-pairs comparison per bucket would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    max_by,
    row_number,
    struct,
)

from claimloom.llm.components import find_connected_components
from claimloom.operators.joins import join_summary
from claimloom.scratch import materialize, release

# Floating-point tolerance, so that rounding does not drop a similarity exactly at the threshold.
_EPSILON = 1e-9


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the (`key`, `other`) pairs whose sets have a Jaccard similarity of at least `threshold`."""
    other_sets = sets.select(
        col("key").alias("other"), col("elements").alias("other_elements")
    )
    joined = (
        pairs.select("key", "other")
        .distinct()
        .join(sets.select("key", "elements"), "key")
        .join(other_sets, "other")
    )
    overlap = F.size(array_intersect("elements", "other_elements"))
    min_overlap = (
        threshold / (1 + threshold) * (F.size("elements") + F.size("other_elements"))
    )
    return joined.filter(overlap >= min_overlap - _EPSILON).select("key", "other")


def _pair_with_bucket_leaders(sets: DataFrame) -> DataFrame:
    members = sets.select("key", "centrality", explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        max_by("key", struct("centrality", "key")).alias("other")
    )
    return join_summary(members, leaders, ["bucket"]).filter(col("key") != col("other"))


def with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add each set's `component`, defaulting to its own key if it has no match in `components`."""
    joined = sets.join(components.toDF("key", "component"), "key", "left")
    return joined.withColumn("component", coalesce("component", "key"))


def _find_unresolved_sets(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the sets, with their `component`, from buckets where some pair is neither compared nor connected."""
    members = with_component(sets, components).select(
        "key", "component", explode("buckets").alias("bucket")
    )
    is_unresolved = (F.min("component") != F.max("component")) & (count("*") > 2)
    buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("mixed")).filter("mixed")
    )
    unresolved = (
        join_summary(members, buckets, ["bucket"])
        .groupBy("key")
        .agg(F.min("component").alias("component"))
    )
    return unresolved.join(sets, "key")


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of prefixes: the elements that could be the rarest one shared with a similar set.

    Each posting has a `shape` struct: `size` is the set size, and `rest` counts the set's elements from this
    one onward in rarest-first order.
    """
    postings = sets.select(
        "key",
        "component",
        F.size("elements").alias("size"),
        explode("elements").alias("element"),
    )
    shared_counts = postings.groupBy("element").count().filter(col("count") > 1)
    remaining = row_number().over(
        Window.partitionBy("key").orderBy(desc("count"), "element")
    )
    ranked = join_summary(postings, shared_counts, ["element"]).withColumn(
        "rest", remaining
    )
    prefixes = ranked.filter(col("rest") >= threshold * col("size") - _EPSILON)
    return prefixes.select(
        "key", "component", "element", struct("size", "rest").alias("shape")
    )


def _find_cross_component_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Find cross-component candidate pairs that share a prefix element and pass the positional filter.

    Sets in an element's most common component are indexed but do not probe. `shape` is part of the join key,
    so pairs with too few remaining elements to reach the threshold are never generated.
    """
    shape_counts = prefixes.groupBy("element", "component", "shape").count()
    summary = shape_counts.groupBy("element").agg(
        max_by("component", struct("count", "component")).alias("commonest"),
        collect_set("shape").alias("shapes"),
    )
    probes = join_summary(prefixes, summary, ["element"]).filter(
        col("component") != col("commonest")
    )
    size = col("shape.size")
    remaining = col("shape.rest")
    overlap_ratio = threshold / (1 + threshold)
    candidate_shapes = F.filter(
        "shapes",
        lambda other: least(remaining, other["rest"])
        >= overlap_ratio * (size + other["size"]) - _EPSILON,
    )
    probe_keys = probes.select(
        "key",
        col("component").alias("own"),
        "element",
        explode(candidate_shapes).alias("shape"),
    )
    candidates = probe_keys.join(
        prefixes.withColumnRenamed("key", "other"), ["element", "shape"]
    )
    return candidates.filter(col("own") != col("component"))


def cluster_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Cluster sets into connected components, linking pairs with a Jaccard similarity of at least `threshold`.

    Return a materialized table mapping each key (`node`) to the lowest key in its `component`; that lowest key has
    no row of its own. `sets` must be materialized, with one row per `key`: its distinct `elements`, the `buckets`
    it shares with other sets, and a `centrality` score that is highest for sets likely to resemble the most others.
    """
    initial_components = find_connected_components(
        _filter_similar_pairs(_pair_with_bucket_leaders(sets), sets, threshold)
    )
    prefixes = materialize(
        _build_prefix_index(_find_unresolved_sets(sets, initial_components), threshold)
    )
    cross_edges = _filter_similar_pairs(
        _find_cross_component_pairs(prefixes, threshold), sets, threshold
    )
    components = (
        initial_components
        if prefixes.isEmpty()
        else find_connected_components(initial_components.union(cross_edges))
    )
    release(prefixes)
    return components
