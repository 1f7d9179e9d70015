"""Detect benchmark contamination in documents, including items with altered numbers, names and units.

Items and documents are normalized into templates, split into token windows (n-grams) and joined on the window
hash. Matches at the same offset form one occurrence of an item. An occurrence counts if its slots are consistent:
equal values in the item are equal in the document, and distinct values stay distinct. Windows of the untemplated
words are joined too, so verbatim copies match case-insensitively.

A bounded-size Bloom filter drops nearly all document windows before the shuffle. It is only an optimization and
does not limit the benchmark size. To avoid join fan-out, stock phrases shared by many items are looked up only
for document-item pairs that already match on a rarer window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    least,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.selection import replicate_documents
from claimloom.llm.tasks import Arrays, map_slices
from claimloom.llm.templates import Tokens
from claimloom.llm.words import SpanHasher, Words, ranges
from claimloom.operators.joins import join_summary
from claimloom.scratch import materialize, materialize_with_metrics, release

# Log2 of the maximum number of 64-bit cells in the Bloom filter, which caps it at 16 MB.
_MAX_FILTER_BITS = 21

_WINDOWS_SCHEMA = "id long, hash long, verbatim boolean, width int, position int, first int, last int, words int, values array<long>"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for reporting a benchmark leak.

    Windows span `window` tokens, or the whole item if it is shorter, and expand until they contain `min_literals`
    non-placeholder tokens; items with fewer are too generic to match. A document contains an item if matching
    windows cover at least `min_words` of the item's words, or a `min_coverage` fraction of them. Each occurrence
    must reach `min_consistency`: the smaller side's distinct slot value count divided by the distinct pair count.
    """

    window: int = 8
    min_literals: int = 4
    min_words: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.85

    def suffices(self, matched_words: Column, total_words: Column) -> Column:
        """Return whether `matched_words` out of an item's `total_words` meets either leak threshold."""
        return (matched_words >= self.min_words) | (
            matched_words / total_words >= self.min_coverage
        )


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits that each hash sets in its Bloom filter cell."""
    return (
        np.uint64(1) << (hashes & 63)
        | np.uint64(1) << (hashes >> 6 & 63)
        | np.uint64(1) << (hashes >> 12 & 63)
    )


@dataclass(frozen=True)
class _WindowFilter:
    """Bloom filter over the benchmark's window hashes, with the minimum and maximum window width."""

    narrowest: int
    widest: int
    cells: np.ndarray
    shift: int

    @classmethod
    def build(
        cls, windows: DataFrame, num_windows: int, min_width: int, max_width: int
    ) -> _WindowFilter:
        shift = 64 - min(num_windows.bit_length() + 3, _MAX_FILTER_BITS)
        by_cell = windows.groupBy(shiftrightunsigned("hash", shift).alias("cell"))
        cell_masks = by_cell.agg(bit_or("marks").alias("marks")).toArrow()
        cells = np.zeros(1 << 64 - shift, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["marks"].to_numpy()
        return cls(min_width, max_width, cells.view(np.uint64), shift)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the benchmark."""
        cells = self.cells[(hashes >> self.shift).view(np.int64)]
        candidates = np.flatnonzero(cells != 0)
        masks = _bloom_masks(hashes[candidates])
        return candidates[cells[candidates] & masks == masks]


def _expand_windows(
    is_slot: np.ndarray, rules: MatchRules
) -> tuple[np.ndarray, np.ndarray]:
    """Expand windows to `min_literals` literals, forward and backward separately, and return their bounds."""
    literals = np.flatnonzero(~is_slot)
    literals_before = np.append(0, np.cumsum(~is_slot))
    starts = np.flatnonzero(
        literals_before[rules.window :] - literals_before[: -rules.window]
        < rules.min_literals
    )
    ends = starts + rules.window
    last = literals_before[starts] + rules.min_literals - 1
    first = literals_before[ends] - rules.min_literals
    # Expanding backward from a literal would duplicate a window that was expanded forward to it.
    expand_forward = last < len(literals)
    expand_backward = (first >= 0) & is_slot[ends - 1]
    return (
        np.append(starts[expand_forward], literals[first[expand_backward]]),
        np.append(literals[last[expand_forward]] + 1, ends[expand_backward]),
    )


def _candidate_window_bounds(
    tokens: Tokens,
    lengths: np.ndarray,
    rules: MatchRules,
    bloom_filter: _WindowFilter | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate window starts and ends for texts of `lengths` tokens. Windows may cross text boundaries."""
    for width in range(bloom_filter.narrowest if bloom_filter else 1, rules.window + 1):
        starts = np.arange(max(len(tokens.hashes) - width + 1, 0))
        if not bloom_filter:
            starts = starts[
                np.repeat(lengths.clip(max=rules.window), lengths)[starts] == width
            ]
        yield starts, starts + width
    starts, ends = _expand_windows(tokens.is_slot, rules)
    within_max_width = ends - starts <= (
        bloom_filter.widest if bloom_filter else lengths.max()
    )
    yield starts[within_max_width], ends[within_max_width]


def _extract_windows(
    batch: pa.RecordBatch, rules: MatchRules, bloom_filter: _WindowFilter | None = None
) -> Arrays:
    """Extract benchmark item windows or, given the benchmark's `bloom_filter`, the document windows that pass it."""
    words, window_batches = Words(batch["text"]), []
    word_offsets = np.cumsum(words.counts) - words.counts
    for verbatim, tokens in (
        (True, Tokens.verbatim(words)),
        (False, Tokens.template(words)),
    ):
        hash_tokens = SpanHasher(tokens.hashes)
        token_rows = words.owners[tokens.edges[:-1]]
        slots_before = np.append(0, np.cumsum(tokens.is_slot))
        token_offsets = np.searchsorted(token_rows, np.arange(len(batch) + 1))
        for starts, ends in _candidate_window_bounds(
            tokens, np.diff(token_offsets), rules, bloom_filter
        ):
            if bloom_filter:
                hits = bloom_filter.passing(hash_tokens(starts, ends))
                starts, ends = starts[hits], ends[hits]
            slot_counts = slots_before[ends] - slots_before[starts]
            is_informative = (ends - starts - slot_counts >= rules.min_literals) & (
                verbatim | (slot_counts > 0)
            )
            is_valid = is_informative & (token_rows[starts] == token_rows[ends - 1])
            starts, ends = starts[is_valid], ends[is_valid]

            window_rows = token_rows[starts]
            hashes = hash_tokens(starts, ends)
            widths = ends - starts
            values = tokens.values[ranges(starts, widths)].view(np.int64)
            offsets = np.append(0, np.cumsum(widths)).astype(np.int32)
            columns = {
                "id": batch["id"].take(window_rows),
                "hash": hashes.view(np.int64),
                "marks": _bloom_masks(hashes).view(np.int64),
                "verbatim": np.full(len(starts), verbatim),
                "width": widths,
                "position": starts - token_offsets[window_rows],
                "first": tokens.edges[starts] - word_offsets[window_rows],
                "last": tokens.edges[ends] - 1 - word_offsets[window_rows],
                "words": words.counts[window_rows],
                "values": pa.ListArray.from_arrays(offsets, values),
            }
            window_batches.append(pa.record_batch(columns))
    merged = pa.concat_batches(window_batches)
    return dict(zip(merged.column_names, merged.columns))


def _collect_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _flag_stock_phrases(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Flag each item's most frequent windows as `stock` while their combined coverage is below the leak thresholds."""
    frequencies = windows.groupBy("hash").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("id").orderBy(
        desc("frequency"), "position", "verbatim", "width"
    )
    # Each word yields at most three windows, so a full frame always covers `min_words` and the lookback can be bounded.
    frame = by_frequency.rowsBetween(-3 * rules.min_words, Window.currentRow)
    covered_words = size(
        array_distinct(flatten(collect_list(sequence("first", "last")).over(frame)))
    )
    is_stock = (col("frequency") > 1) & ~rules.suffices(covered_words, col("words"))
    return (
        join_summary(windows, frequencies, ["hash"])
        .withColumn("stock", is_stock)
        .drop("frequency")
    )


def _index_benchmark(
    benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, _WindowFilter]:
    """Deduplicate the benchmark items and return their materialized windows and Bloom filter."""
    items = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("id", xxhash64("text"))
    )
    extracted = map_slices(
        items,
        lambda batch: _extract_windows(batch, rules),
        f"{_WINDOWS_SCHEMA}, marks long",
    )
    windows, metrics = materialize_with_metrics(
        extracted.join(items.select("id", "item_id"), "id"),
        rows=count("*"),
        narrowest=F.min("width"),
        widest=F.max("width"),
    )
    item_windows = materialize(_flag_stock_phrases(windows, rules))
    release(windows)
    min_width, max_width = (
        metrics[name] or rules.window for name in ("narrowest", "widest")
    )
    return item_windows, _WindowFilter.build(
        item_windows, metrics["rows"] or 0, min_width, max_width
    )


def find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each matched item window with the `doc_id`, position (`found_at`) and `found_values` of the match.

    Document-item pairs that share only stock phrases are excluded. All other pairs keep every match.
    """
    item_windows, bloom_filter = _index_benchmark(benchmark, rules)
    texts = documents.select(col("doc_id").alias("id"), "text").filter(
        col("id").isNotNull()
    )
    prefiltered = map_slices(
        texts,
        lambda batch: _extract_windows(batch, rules, bloom_filter),
        _WINDOWS_SCHEMA,
    )
    renames = {"id": "doc_id", "position": "found_at", "values": "found_values"}
    doc_windows = materialize(
        prefiltered.select("hash", *renames).withColumnsRenamed(renames)
    )

    rare_matches = doc_windows.join(item_windows.filter(~col("stock")), "hash")
    candidates = rare_matches.select("doc_id", "id").distinct()
    return rare_matches.unionByName(
        candidates.join(item_windows.filter("stock"), "id").join(
            doc_windows, ["doc_id", "hash"]
        )
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where the document contains the benchmark item's `text`.

    `matched_words` and `coverage` measure how much of the item matched; `reworded` is true if any part matched
    only as a template. Items are deduplicated by text, keeping the lowest id. Null, empty and very short texts
    never match, rows with a null `doc_id` are skipped, and duplicate rows do not affect the result.
    """
    offset = when(~col("verbatim"), col("found_at") - col("position")).alias("offset")
    slot_pairs = F.filter(
        arrays_zip("values", "found_values"), lambda pair: pair["values"] != 0
    )
    group_keys = ["doc_id", "id", "item_id", "words"]
    occurrences = (
        find_matching_windows(documents, benchmark, rules)
        .groupBy(*group_keys, "verbatim", offset)
        .agg(
            _collect_union(sequence("first", "last")).alias("covered"),
            _collect_union(slot_pairs).alias("pairings"),
        )
    )
    distinct_counts = [
        size(array_distinct(f"pairings.{side}")) for side in ("values", "found_values")
    ]
    consistent = occurrences.filter(
        least(*distinct_counts) >= rules.min_consistency * size("pairings")
    )

    covered = col("covered")
    num_matched = size(_collect_union(covered))
    num_verbatim = size(_collect_union(when(col("verbatim"), covered)))
    pairs = consistent.groupBy(*group_keys).agg(
        num_matched.alias("matched_words"),
        (num_matched > num_verbatim).alias("reworded"),
    )
    coverage = col("matched_words") / col("words")
    leaks = pairs.filter(rules.suffices(col("matched_words"), col("words")))
    return leaks.select(
        "doc_id", "item_id", "matched_words", coverage.alias("coverage"), "reworded"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leaked item count and the leak with the most matched words.

    Ties are broken by lowest `item_id`. Uncontaminated rows get a null item and zero metrics.
    """
    leak = struct("item_id", "matched_words", "coverage", "reworded")
    top_leak = min_by(leak, struct(-col("matched_words"), leak)).alias("worst")
    summary = (
        find_leaks(documents, benchmark, rules)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), top_leak)
    )
    joined = join_summary(documents.select("doc_id"), summary, ["doc_id"], "left")
    flagged = joined.select(
        "doc_id", col("n_items").isNotNull().alias("contaminated"), "n_items", "worst.*"
    )
    return flagged.fillna(
        {"n_items": 0, "matched_words": 0, "coverage": 0.0, "reworded": False}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents reported by `find_leaks` and return the remaining rows unchanged."""
    contaminated_ids = (
        find_leaks(documents, benchmark, rules).select("doc_id").distinct()
    )
    return replicate_documents(documents, contaminated_ids.withColumn("copies", lit(0)))
