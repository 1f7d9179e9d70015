"""Tests for block-pruned vector search against a brute-force reference."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, transform, when

from claimloom.llm.jobs import nearest_embeddings
from claimloom.llm.search import BlockIndex, quantize
from tests.llm.corpus import table, write_corpus
from tests.support import assert_matches_definition, assert_same_rows, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_search(vectors: list[list[int]], k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in enumerate(vectors):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in enumerate(vectors)
            if n != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), 1 - 2**63), n) for score, n in scores
        )
        neighbors += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(ranked[:k], start=1)
        ]
    return neighbors


def test_job_matches_sql_definition(spark, small_source, tmp_path):
    assert_matches_definition(
        nearest_embeddings(spark, small_source), small_source, "nearest_embeddings"
    )
    edge_cases = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [0.0, 0.0],
        [-0.001, 0.5],
        [-0.001, 0.5],
        [1.0, -1.0],
    ]
    source = write_corpus(
        spark,
        tmp_path,
        embeddings=[(10 * n, vector) for n, vector in enumerate(edge_cases)],
    )
    assert_matches_definition(
        nearest_embeddings(spark, source), source, "nearest_embeddings"
    )


@pytest.mark.parametrize(
    "vectors",
    [
        np.random.default_rng(1).integers(-2, 3, (150, 3)).tolist(),
        [[1, 1]] * 40,
        [[], [3], [-1, 2, 5], [4, 4], [0, 0, -7]],
        [[2**30 + 1, 1], [2**30, 3], [2**30, 2], [2**62, 0], [-(2**63), 0]],
    ],
    ids=["ties", "copies", "ragged", "huge"],
)
def test_search_is_exact_across_blocks_segments_and_batches(spark, vectors):
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors))
    neighbors = BlockIndex.build(vectors_df, block_size=3, segment_blocks=20).search(
        vectors_df, 5, batch_size=40
    )
    assert_same_rows(neighbors, reference_search(vectors, 5))


def test_prunes_blocks_with_low_upper_bound(spark):
    index = BlockIndex.build(
        make_df(spark, VECTOR_SCHEMA, [(n, [n]) for n in range(64)]), block_size=8
    )
    # Inflate the vectors in blocks that should be pruned, so they would rank first if scored.
    inflated = transform(
        "entries", lambda entry: entry.withField("vector", array(lit(10**10)))
    )
    blocks = index.blocks.withColumn(
        "entries", when(col("maxima")[0] < 56, inflated).otherwise(col("entries"))
    )
    neighbors = replace(index, blocks=blocks).search(
        make_df(spark, VECTOR_SCHEMA, [(63, [1])]), 2, skip_own=False
    )
    assert_same_rows(neighbors, [(63, 1, 63, 63), (63, 2, 62, 62)])


def test_quantize_drops_duplicates_and_null_ids(spark):
    embeddings = table(
        spark, "embeddings", [(1, [-0.01, 0.5])] * 2 + [(None, [1.0, 1.0])]
    )
    assert_same_rows(quantize(embeddings, 64), [(1, [-1, 32])])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        nearest_embeddings(spark, write_corpus(spark, tmp_path, embeddings=[])).count()
        == 0
    )
