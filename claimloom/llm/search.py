"""Exact top-k inner product search with block-at-a-time pruning (Mallia et al., 2024).

The index sorts integer vectors by id and splits them into blocks. Each block stores a forward index of its
vectors and the maximum and minimum of every term. Summing these extrema, weighted by the query, gives an upper
bound on the block's scores. Each query scans blocks in descending bound order and stops once a bound falls below
its k-th score. Each task searches one segment of blocks for one batch of queries, so neither side must fit in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from claimloom.llm.tasks import ship_package
from claimloom.llm.words import find_run_bounds
from claimloom.operators.ordered import with_row_number
from claimloom.scratch import materialize_with_metrics

_MAX_SCORE = (1 << 63) - 1
_HITS_PER_BATCH = 1 << 19


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and an integer `vector` for each `embedding`, multiplying by `scale` and rounding down.

    Drops rows with a null id, a null vector, or a null or non-finite component.
    Rows that share an id are deduplicated by keeping the lexicographically smallest vector.
    """
    values = col("embedding").cast("array<double>")
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & forall(values, lambda x: F.abs(x) < math.inf)
    )
    return valid_rows.groupBy("vec_id").agg(
        F.min(transform(values, lambda x: floor(x * scale))).alias("vector")
    )


def _elementwise_extrema(vectors: Column, extremum_fn) -> Column:
    def merge(acc: Column, vector: Column) -> Column:
        return zip_with(
            acc, vector, lambda a, b: extremum_fn(zeroifnull(a), zeroifnull(b))
        )

    return aggregate(vectors, vectors[0], merge)


def _to_padded_matrices(*columns: pa.Array) -> list[np.ndarray]:
    """Convert integer list columns to zero-padded matrices of equal width, with a dtype that keeps products exact."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    values = [column.flatten().to_numpy() for column in columns]
    width = max(int(length.max()) for length in lengths)
    max_abs = max(
        max(int(col_values.max(initial=0)), -int(col_values.min(initial=0)))
        for col_values in values
    )
    matrices = [
        np.zeros(
            (len(column), width), float if max_abs**2 * width < 1 << 53 else object
        )
        for column in columns
    ]
    for matrix, length, col_values in zip(matrices, lengths, values):
        matrix[np.arange(width) < length[:, None]] = col_values
    return matrices


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-_MAX_SCORE, _MAX_SCORE) if scores.dtype == object else scores
    ).astype(np.int64)


class _TopKHits:
    """Tracks each query's running top `k` hits, as (query, id, score) columns, and its `kth` score."""

    def __init__(self, k: int, queries: int):
        self.k = k
        self.kth = np.full(queries, -_MAX_SCORE)
        self._kth_id = np.full(queries, np.iinfo(np.int64).max)
        self._hits = [np.empty((3, 0), np.int64)]
        self._unsorted = 0

    def would_enter(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-id mask of the scores that rank at or above the query's current k-th hit."""
        kth = self.kth[queries, None]
        return (scores > kth) | (scores == kth) & (ids <= self._kth_id[queries, None])

    def add(self, hits: np.ndarray) -> None:
        self._hits.append(hits)
        self._unsorted += hits.shape[1]
        if self._unsorted > _HITS_PER_BATCH:
            self.settle()

    def settle(self) -> np.ndarray:
        hits = np.hstack(self._hits)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        queries, ids, scores = hits[:, rank == self.k - 1]
        self._kth_id[queries], self.kth[queries] = ids, scores
        self._hits, self._unsorted = [hits[:, rank < self.k]], 0
        return self._hits[0]


def _search_segment(
    k: int, skip_own: bool, queries: pa.Table, blocks: pa.Table
) -> pa.Table:
    if not len(queries) or not len(blocks):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    query_ids = queries["query_id"].to_numpy()
    entries = blocks["entries"].combine_chunks()
    ids = entries.flatten().field("vec_id").to_numpy()
    offsets = np.append(0, np.cumsum(entries.value_lengths()))
    weights, maxima, minima, forward_index = _to_padded_matrices(
        *(
            column.combine_chunks()
            for column in (queries["vector"], blocks["maxima"], blocks["minima"])
        ),
        entries.flatten().field("vector"),
    )
    upper_bounds = _clip_to_int64(
        weights.clip(min=0) @ maxima.T + weights.clip(max=0) @ minima.T
    )
    block_order = np.argsort(-upper_bounds, axis=1)
    top_k = _TopKHits(k, len(queries))

    def score_block(block: int, query_idx: np.ndarray) -> None:
        rows = slice(offsets[block], offsets[block + 1])
        scores = _clip_to_int64(weights[query_idx] @ forward_index[rows].T)
        is_self_match = skip_own & (query_ids[query_idx, None] == ids[rows])
        query, entry = np.nonzero(
            top_k.would_enter(query_idx, ids[rows], scores) & ~is_self_match
        )
        top_k.add(np.stack([query_idx[query], ids[rows][entry], scores[query, entry]]))

    # Advance all queries by 1, 2, 4, ... blocks per round, so queries that need the same block are scored together.
    for round_idx in range(len(blocks).bit_length()):
        next_blocks = block_order[:, (1 << round_idx) - 1 : (2 << round_idx) - 1]
        query_idx, block_pos = np.nonzero(
            np.take_along_axis(upper_bounds, next_blocks, axis=1) >= top_k.kth[:, None]
        )
        if not len(query_idx):
            break
        by_block = np.argsort(next_blocks[query_idx, block_pos])
        query_idx, block_idx = (
            query_idx[by_block],
            next_blocks[query_idx, block_pos][by_block],
        )
        for first, last in zip(*find_run_bounds(block_idx)):
            score_block(block_idx[first], query_idx[first : last + 1])
        top_hits = top_k.settle()
    return pa.table(
        {
            "query_id": query_ids[top_hits[0]],
            "vec_id": top_hits[1],
            "score": top_hits[2],
        }
    )


@dataclass(frozen=True)
class BlockIndex:
    """A materialized table of blocks with the columns `segment`, `entries`, `maxima` and `minima`."""

    blocks: DataFrame
    segments: int

    @classmethod
    def build(
        cls, vectors: DataFrame, *, block_size: int = 64, segment_blocks: int = 256
    ) -> BlockIndex:
        """Build an index from rows with a unique `vec_id` and an integer `vector`, as returned by `quantize`.

        Pruning works best when adjacent ids have similar vectors or the vectors are sparse.
        """
        entries = vectors.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>")
        )
        block = expr(f"(position - 1) div {block_size:d}").alias("block")
        by_block = with_row_number(entries, ["vec_id"], "position").groupBy(block)
        block_entries = by_block.agg(
            sort_array(collect_list(struct("vec_id", "vector"))).alias("entries")
        )
        blocks = block_entries.select(
            expr(f"block div {segment_blocks:d}").alias("segment"),
            "entries",
            _elementwise_extrema(col("entries.vector"), greatest).alias("maxima"),
            _elementwise_extrema(col("entries.vector"), least).alias("minima"),
        )
        materialized, metrics = materialize_with_metrics(blocks, last=F.max("segment"))
        return cls(materialized, (metrics["last"] or 0) + 1)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own: bool = True,
        batch_size: int = 4096,
    ) -> DataFrame:
        """Return up to `k` top-scoring hits per query as `query_id`, one-based `rank`, `vec_id` and `score`.

        Queries have the same schema as the indexed rows. Ties go to the lower id, and `skip_own` excludes
        self-matches. Shorter vectors are zero-padded. Scores are clipped to the 64-bit range.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k!r}")
        ship_package(queries.sparkSession)
        queries = queries.select(
            col("vec_id").cast("long").alias("query_id"),
            col("vector").cast("array<long>"),
        )
        queries, metrics = materialize_with_metrics(queries, rows=F.count("*"))
        num_batches = math.ceil((metrics["rows"] or 1) / batch_size)

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(count - 1)))

        query_groups = queries.withColumn(
            "batch", pmod(xxhash64("query_id"), num_batches)
        )
        query_groups = query_groups.withColumn(
            "segment", explode_range(self.segments)
        ).groupBy("segment", "batch")
        block_groups = self.blocks.withColumn(
            "batch", explode_range(num_batches)
        ).groupBy("segment", "batch")
        search = partial(_search_segment, k, skip_own)
        hits = query_groups.cogroup(block_groups).applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )
