"""Test the generic operators against brute-force implementations on skewed data with one hot key."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit
from claimloom.operators.baskets import find_frequent_pairs
from claimloom.operators.frames import first_per_key, last_per_key
from claimloom.operators.graph import connected_components
from claimloom.operators.keys import KeyFilter
from claimloom.operators.linear import conjugate_gradient
from claimloom.operators.ordered import (
    lead,
    group_sum,
    lag,
    running_sum,
    scan,
    with_row_number,
)
from claimloom.operators.quantiles import cumulative_histogram, quantile
from claimloom.scratch import get_shared_folder
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture
def readings(spark):
    rng = Random(3)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, None]), n, rng.choice([-2, 0, 5, 7, None]))
        for n in range(300)
    ]
    return make_df(
        spark, "key bigint, n bigint, value bigint", rng.sample(rows, len(rows))
    )


@pytest.mark.parametrize(
    "one_slice, group_rows",
    [("true", 0), ("false", 0), ("false", 100), ("false", 1000)],
)
def test_scan_matches_window_functions(
    configure, monkeypatch, readings, one_slice, group_rows
):
    monkeypatch.setattr("claimloom.operators.ordered.GROUP_ROWS", group_rows)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": one_slice})
    value = coalesce("value", lit(0))
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("n")
    scan_ops = dict(
        so_far=running_sum(value),
        whole=group_sum(value),
        last=lag("value"),
        next=lead("value"),
    )
    window_sums = [F.sum(value).over(ordered_window), F.sum(value).over(key_window)]
    expected = readings.select(
        "*",
        *window_sums,
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
    )
    assert_same_rows(scan(readings, ["key"], ["n"], **scan_ops), collect_rows(expected))


@pytest.mark.parametrize("one_slice", ["true", "false"])
def test_row_numbers_are_consecutive_across_partitions(configure, readings, one_slice):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": one_slice})
    numbered_df = with_row_number(readings, [desc("n")], "position", out_of="rows")
    assert_same_rows(
        numbered_df.select("position", "n", "rows"),
        [(300 - n, n, 300) for n in range(300)],
    )


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_are_exact(like_a_cluster, readings, few_values):
    non_null_df = readings.dropna(subset="value")
    probabilities = [Fraction(1, 100), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
    groups = defaultdict(list)
    for key, _, value in collect_rows(non_null_df):
        groups[key].append(value)
    expected = [
        (key, *[sorted(values)[math.ceil(q * len(values)) - 1] for q in probabilities])
        for key, values in groups.items()
    ]
    histogram_df = cumulative_histogram(
        non_null_df, ["key"], "value", few_values=few_values
    )
    assert_same_rows(
        histogram_df.groupBy("key").agg(*[quantile("value", q) for q in probabilities]),
        expected,
    )


@pytest.mark.parametrize(
    "keys",
    [[], [None, 5], [-(2**63), 0, 2**63 - 1], [n * n - 9000 for n in range(150)]],
)
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, keys):
    df = make_df(spark, "id bigint", zip({*range(-10_000, 20_000), None, *keys}))
    key_filter = KeyFilter.of(make_df(spark, "key bigint", zip(keys)), "key")
    matched_keys = {key for (key,) in collect_rows(key_filter.narrow(df, "id"))}
    assert matched_keys >= set(keys) and len(matched_keys) <= len(keys) + 2


def test_iteration_keeps_only_final_checkpoint_in_scratch_folder(spark):
    scratch_dir = Path(get_shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    connected_components(spark.range(30).selectExpr("id", "id + 1"))
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


def test_first_and_last_per_key_sort_nulls_first(spark):
    df = make_df(
        spark,
        "key int, rank int, text string",
        [(1, 2, "b"), (1, None, "a"), (None, 5, "c")],
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["rank"]), [(1, None, "a"), (None, 5, "c")]
    )
    result = last_per_key(df, ["key"], ["rank"], F.count("*").alias("rows"))
    assert_same_rows(result, [(1, 2, "b", 2), (None, 5, "c", 1)])


@pytest.mark.parametrize("min_together", [1, 4])
def test_frequent_pairs_match_brute_force_counts(spark, like_a_cluster, min_together):
    rng = Random(5)
    baskets = [
        {0, *rng.sample(range(40), size)} for size in [40, 39, 25, 12, *[3] * 60]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_together
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = find_frequent_pairs(
        make_df(spark, "basket bigint, item int", basket_items * 2),
        min_together,
        lane_size=4,
    )
    assert_same_rows(result, expected)


def test_connected_components_handles_long_shuffled_chain_and_star_graph(spark):
    chain = Random(7).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(-5, 50)],
        (900, 900),
        (chain[1], chain[0]),
    ]
    expected = [(node, 100) for node in range(101, 400)] + [
        (node, -5) for node in range(-4, 51)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_conjugate_gradient_solves_positive_definite_system(spark):
    matrix = np.array([[40.0, 1, -2], [1, 3, 1], [-2, 1, 5]])
    rhs = [1.0, -2.0, 3.0]
    matrix_df = make_df(
        spark,
        "row int, n int, cell double",
        [(*index, value) for index, value in np.ndenumerate(matrix)],
    )
    equations_df = make_df(
        spark,
        "n int, right_side double, diagonal double",
        zip(range(3), rhs, np.diag(matrix)),
    )

    def multiply(vector_df):
        return (
            matrix_df.join(vector_df, "n")
            .groupBy(col("row").alias("n"))
            .agg(expr("sum(cell * value) AS product"))
        )

    solution_df = conjugate_gradient(equations_df, "n", multiply, tolerance=1e-12)
    assert_same_rows(
        solution_df.select("n", "solution"),
        enumerate(np.linalg.solve(matrix, rhs).tolist()),
    )
