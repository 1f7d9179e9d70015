"""Expand removal spans to the exact boundaries of a duplicate passage.

The chunks that identify a passage may stop a few words short of its boundaries. The words around the outermost
chunks (their margins) are read from the document that retains the passage, and each removal span is expanded
while its own document matches them. Each margin is read once, regardless of the number of duplicates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from claimloom.llm.tasks import Arrays, map_slices
from claimloom.llm.words import Words
from claimloom.operators.joins import join_summary
from claimloom.scratch import materialize, release

_PADDING_HASH = np.uint64(0)


def _hash_margins(
    words: Words, first_words: np.ndarray, last_words: np.ndarray, width: int
) -> np.ndarray:
    """Return the hashes of the `width` words on either side of each span, nearest first."""
    distances = np.arange(1, width + 1)
    positions = np.stack(
        [first_words[:, None] - distances, last_words[:, None] + distances], axis=1
    ).clip(-1, len(words))
    row_indices = np.append(words.owners, -1)
    hashes = np.append(words.hashes, _PADDING_HASH)
    return np.where(
        row_indices[positions] == row_indices[first_words, None, None],
        hashes[positions],
        _PADDING_HASH,
    )


def _extract_margins(width: int, batch: pa.RecordBatch) -> Arrays:
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    row_indices = batch["spans"].value_parent_indices().to_numpy()
    first_words, last_words = words.within(
        row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    offsets = np.arange(len(spans) + 1, dtype=np.int32) * 2 * width
    hashes = _hash_margins(words, first_words, last_words, width).ravel().view(np.int64)
    return {
        "key": spans.field("key"),
        "margins": pa.ListArray.from_arrays(offsets, hashes),
    }


def _select_boundary_spans(spans: DataFrame) -> DataFrame:
    """Select the spans that start or end a run of overlapping chunks or of overlapping paragraphs."""
    doc_window = Window.partitionBy("doc_id", col("lines") > 0).rangeBetween(
        Window.unboundedPreceding, -1
    )
    overlaps_prev = F.max("end").over(doc_window.orderBy("start")) > col("start")
    overlaps_next = F.min("start").over(doc_window.orderBy(desc("end"))) < col("end")
    return spans.withColumn("inner", overlaps_prev & overlaps_next).filter(
        ~col("inner").eqNullSafe(True)
    )


def with_kept_margins(spans: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add `margins` to the spans that start or end a removal, looked up by `key` in the `kept_in` document.

    `spans` should be materialized. Other spans may have null margins. If a document retains a key more than once,
    the first occurrence is used.
    """
    is_kept = col("doc_id") == col("kept_in")
    boundary_keys = (
        _select_boundary_spans(spans.filter(~is_kept)).select("key").distinct()
    )
    originals = (
        spans.filter(is_kept).join(boundary_keys, "key").groupBy("doc_id", "key")
    )
    first_spans = originals.agg(
        F.min("start").alias("start"), F.min("end").alias("end")
    )
    doc_spans = materialize(
        first_spans.groupBy("doc_id").agg(
            collect_list(struct("key", "start", "end")).alias("spans")
        )
    )
    margins = map_slices(
        texts.join(doc_spans, "doc_id"),
        partial(_extract_margins, width),
        "key long, margins array<long>",
    )
    materialized_margins = materialize(margins)
    release(doc_spans)
    return join_summary(
        spans, materialized_margins.dropDuplicates(["key"]), ["key"], "left"
    )


def expand_spans(
    texts: pa.Array, row_indices: np.ndarray, spans: pa.StructArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's `start` and `end`, expanded over the adjacent words that match its `margins`, if any."""
    start, end = (
        spans.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
    )
    span_indices = np.flatnonzero(spans.field("margins").is_valid())
    unique_rows, inverse = np.unique(row_indices[span_indices], return_inverse=True)
    words = Words(texts.take(unique_rows))
    first_words, last_words = words.within(
        inverse, start[span_indices], end[span_indices]
    )
    # If different texts share an id, a span from one may contain no words in another.
    span_indices, first_words, last_words = (
        values[first_words <= last_words]
        for values in (span_indices, first_words, last_words)
    )

    margins = _hash_margins(words, first_words, last_words, width)
    kept_margins = (
        spans.field("margins")
        .take(span_indices)
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(margins.shape)
    )
    num_before, num_after = (
        np.cumprod((margins == kept_margins) & (margins != _PADDING_HASH), axis=2)
        .sum(axis=2)
        .T
    )
    start[span_indices], end[span_indices] = words.punctuated_spans(
        first_words - num_before, last_words + num_after
    )
    return start, end
