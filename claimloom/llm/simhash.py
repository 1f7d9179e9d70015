"""Detect near-duplicate documents with SimHash, matching fingerprints by meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance d if and only if some variant is within ceil(d / 2) bits of one and
floor(d / 2) bits of the other. Each fingerprint therefore emits all variants within half the radius, the variants
are shuffled, and pairs that collide on a variant are deduplicated and verified.

At d = 3 there are 2,081 variants per fingerprint. They are partitioned by cell, an XOR-folded hash of the variant.
A fingerprint's variants fall into only a few dozen cells, so one row per cell is shuffled and the variants are
enumerated after the shuffle. Fingerprints that share a variant are linked to a single hub rather than pairwise,
and each task contracts its edges before emitting them, so the full set of pairs is never produced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from claimloom.llm.components import contract, find_connected_components
from claimloom.llm.selection import replicate_documents
from claimloom.llm.tasks import Arrays, map_slices, ship_package, rebatch_by_key
from claimloom.llm.words import HashIndex, ranges, mix64
from claimloom.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MAX_SUPPORTED_DISTANCE = 6
_MIN_CELL_BITS = 10
_VARIANTS_PER_CELL = 1 << 22
_VARIANTS_PER_BATCH = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view("<i8")[0]


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and 64-bit `fingerprint`: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` is a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Arrays:
        texts = batch["text"].fill_null("").cast(pa.large_binary()).to_pylist()
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": np.array(
                [_compute_simhash(t, shingle_words) for t in texts]
            ),
        }

    return map_slices(
        documents.select("doc_id", "text"),
        fingerprint_batch,
        "doc_id long, fingerprint long",
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most `radius` bits set."""
    bits = [1 << position for position in range(64)]
    return np.array(
        [
            sum(subset)
            for count in range(radius + 1)
            for subset in combinations(bits, count)
        ],
        np.uint64,
    )


def _compute_cell_ids(values: np.ndarray, cell_bits: int) -> np.ndarray:
    return (
        reduce(np.bitwise_xor, (values >> shift for shift in range(0, 64, cell_bits)))
        & (1 << cell_bits) - 1
    )


def _cell_id_column(column: str, cell_bits: int) -> Column:
    folded = reduce(
        lambda a, b: a.bitwiseXOR(b),
        (shiftrightunsigned(column, n) for n in range(0, 64, cell_bits)),
    )
    return folded.bitwiseAND((1 << cell_bits) - 1)


class _HammingBall:
    """Bit-flip masks within a Hamming radius, sorted by the XOR delta that each applies to the cell id."""

    def __init__(self, radius: int, cell_bits: int):
        masks = _bit_flip_masks(radius)
        self.flips = masks[np.argsort(_compute_cell_ids(masks, cell_bits))]
        self.steps = _compute_cell_ids(self.flips, cell_bits)

    def variants(
        self, fingerprints: np.ndarray, cell_deltas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate each fingerprint's variants at its given cell delta. Return (fingerprint indices, variants)."""
        starts = np.searchsorted(self.steps, cell_deltas)
        counts = np.searchsorted(self.steps, cell_deltas, "right") - starts
        source_idx = np.repeat(np.arange(len(fingerprints)), counts)
        return source_idx, fingerprints[source_idx] ^ self.flips[ranges(starts, counts)]


def _find_collisions(
    max_distance: int, cell_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    outer = _HammingBall((max_distance + 1) // 2, cell_bits)
    inner = _HammingBall(max_distance // 2, cell_bits)
    rows_per_batch = (
        _VARIANTS_PER_BATCH * len(np.unique(outer.steps)) // len(outer.flips)
    )
    for cell in rebatch_by_key(batches, "cell"):
        cell = cell.sort_by("node")
        nodes = cell["node"].to_numpy()
        fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
        cell_deltas = (
            _compute_cell_ids(fingerprints, cell_bits) ^ cell["cell"][0].as_py()
        )

        # A variant's hub is the lowest node whose inner ball contains it, so any match is within `max_distance` of the hub.
        source_idx, variants = inner.variants(fingerprints, cell_deltas)
        unique_variants, first_idx = np.unique(variants, return_index=True)
        hubs = source_idx[first_idx]
        index = HashIndex(mix64(unique_variants))

        pairs = []
        for start in range(0, len(nodes), rows_per_batch):
            rows = slice(start, start + rows_per_batch)
            source_idx, variants = outer.variants(fingerprints[rows], cell_deltas[rows])
            matched, variant_idx = index.find(mix64(variants))
            left = source_idx[matched] + start
            right = hubs[variant_idx]
            pairs.append(
                (np.maximum(left, right) << 32 | np.minimum(left, right))[left != right]
            )
        left, right = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        within_distance = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield pa.record_batch(
            {
                "node": nodes[left[within_distance]],
                "neighbour": nodes[right[within_distance]],
            }
        )


def find_near_duplicate_edges(
    nodes: DataFrame, num_nodes: int, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return a sparse edge list with the same connected components as linking all pairs within `max_distance` bits.

    `nodes` has `num_nodes` rows, each with a unique `node` and `fingerprint`. `num_nodes` only sets the cell count.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits, not {max_distance!r}"
        )
    ship_package(nodes.sparkSession)
    masks = _bit_flip_masks((max_distance + 1) // 2)
    cell_bits = max(
        _MIN_CELL_BITS, (num_nodes * len(masks) // _VARIANTS_PER_CELL).bit_length()
    )
    cell_deltas = lit(np.unique(_compute_cell_ids(masks, cell_bits)).astype(np.int64))
    base_cells = nodes.select(
        "node", "fingerprint", _cell_id_column("fingerprint", cell_bits).alias("home")
    )
    exploded = base_cells.withColumn("step", explode(cell_deltas))
    node_cells = exploded.select(
        "node", "fingerprint", col("home").bitwiseXOR(col("step")).alias("cell")
    )
    by_cell = node_cells.repartition("cell").sortWithinPartitions("cell")
    find_edges = partial(_find_collisions, max_distance, cell_bits)
    return by_cell.mapInArrow(
        lambda batches: contract(find_edges(batches)), "node long, component long"
    ).distinct()


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its near-duplicate component.

    Null and empty texts share fingerprint 0, which is matched like any other. Duplicate rows are preserved.
    A row with a null id adds no edges, and gets a component only if a row with an id shares its fingerprint.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    rows_with_id = fingerprints.filter(col("doc_id").isNotNull())
    nodes, metrics = materialize_with_metrics(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        rows=F.count("*"),
    )
    components = find_connected_components(
        find_near_duplicate_edges(nodes, metrics["rows"] or 0, max_distance)
    )
    joined = fingerprints.join(
        nodes.join(components, "node", "left"), "fingerprint", "left"
    )
    return joined.select(
        "doc_id", "fingerprint", coalesce("component", "node").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, the one with the lowest `doc_id`. Rows with a null id are kept."""
    groups = group_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    is_canonical = col("leads")
    row_count = col("rows")
    by_id = groups.filter(col("doc_id").isNotNull()).groupBy("doc_id")
    id_stats = by_id.agg(
        bool_or(col("doc_id") == col("component_id")).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicates, metrics = materialize_with_metrics(
        id_stats.filter(~is_canonical | (row_count > 1)),
        repeated_leaders=count_if(is_canonical),
    )
    deduplicated = replicate_documents(
        documents, duplicates.select("doc_id", lit(0).alias("copies"))
    )
    if not metrics["repeated_leaders"]:
        return deduplicated
    nested = documents.select("doc_id", "text", struct("*").alias("row"))
    canonical_rows = nested.join(duplicates.filter(is_canonical), "doc_id", "left_semi")
    return deduplicated.union(
        canonical_rows.groupBy("doc_id")
        .agg(min_by("row", struct("text")).alias("row"))
        .select("row.*")
    )
