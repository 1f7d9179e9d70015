"""Remove passages duplicated across documents using MinHash LSH on paragraphs.

A paragraph is a line of any length, or a run of adjacent short lines, so a short text is also a paragraph.
Identical paragraphs are deduplicated, and each distinct paragraph's MinHash signature is split into bands.
Paragraphs that collide in a band are verified by the exact Jaccard similarity of their shingles and clustered
into connected components. Each component is kept in the document with the lowest id and removed from all others.

Paragraph matching misses passages that are embedded in a longer paragraph or span several. To catch these, texts
are also split into overlapping, content-defined chunks (winnowing; Schleimer et al., 2003), and identical chunks
are clustered like identical paragraphs. Matched spans are then expanded to the passage's first and last word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    struct,
    when,
)

from claimloom.llm.buckets import cluster_similar_sets, with_component
from claimloom.llm.margins import expand_spans, with_kept_margins
from claimloom.llm.tasks import Arrays, to_list_array, map_slices
from claimloom.llm.words import SpanHasher, Words, ranges, find_run_bounds, mix64
from claimloom.operators.joins import broadcast_if_small, join_summary
from claimloom.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    short_lived_shuffles,
)

# Band keys for short lines are larger than the text itself, so limit how many bands are shuffled at a time.
_BANDS_PER_BATCH = 5


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 64
) -> tuple[int, int]:
    """Return the band count and rows per band that achieve `recall` for sets with similarity `threshold`.

    Picks the configuration within `max_hashes` that has the most rows per band, to minimize false positives.
    """
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class PassageRules:
    """Settings for duplicate passage detection. Matching ignores case and punctuation.

    Paragraphs are duplicates if their shingle similarity is at least `threshold`; a pair at the threshold is found
    with probability `recall`. Adjacent lines each shorter than `min_words`, the chunk width, are also compared as one
    paragraph. A verbatim passage of at least `sure_words` is always detected, regardless of position. An isolated
    duplicate of at most `stock_words`, such as a heading or footer, is kept unless it is the entire text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    min_words: int = 40
    sure_words: int = 50
    stock_words: int = 15

    def __post_init__(self):
        if not (
            1
            <= self.shingle_words
            <= self.min_words
            <= self.sure_words
            <= 2 * self.min_words - 1
        ):
            raise ValueError(
                "shingle_words, min_words and sure_words must rise, the last to below twice min_words"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold!r}"
            )

    @property
    def margin(self) -> int:
        """Maximum number of words at either end of a passage that its chunks may leave uncovered."""
        return self.sure_words - self.min_words


class _PassageSplitter:
    """Splits a batch of documents into paragraphs and chunks, represented by their first and last word indices."""

    def __init__(self, batch: pa.RecordBatch, rules: PassageRules):
        self.batch, self.rules = batch, rules
        self.words = Words(batch["text"])
        self.hash_words = SpanHasher(self.words.hashes)
        self.line_of = self.words.sections(r"\n")

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of each line, and of each run of adjacent lines in a text that are all under `min_words`."""
        firsts, lasts = find_run_bounds(self.line_of)
        is_short = lasts - firsts + 1 < self.rules.min_words
        first_lines, last_lines = find_run_bounds(is_short, self.words.owners[firsts])
        should_merge = is_short[first_lines] & (first_lines < last_lines)
        return np.append(firsts, firsts[first_lines[should_merge]]), np.append(
            lasts, lasts[last_lines[should_merge]]
        )

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the chunks selected by winnowing.

        Selects the `min_words` window with the lowest hash in every `sure_words` window, plus each text's first and last.
        """
        width = self.rules.min_words
        num_candidates = self.rules.margin + 1
        starts = self.words.windows(width)
        hashes = np.full(len(self.words) + 2 * num_candidates, np.iinfo(np.uint64).max)
        hashes[starts + num_candidates] = self.hash_words(starts, starts + width)
        min_offsets = np.lib.stride_tricks.sliding_window_view(
            hashes, num_candidates
        ).argmin(axis=1)
        is_selected = np.zeros(len(hashes), bool)
        is_selected[min_offsets + np.arange(len(min_offsets))] = True
        is_selected[
            starts[np.concatenate(find_run_bounds(self.words.owners[starts]))]
            + num_candidates
        ] = True
        firsts = starts[is_selected[starts + num_candidates]]
        return firsts, firsts + width - 1

    def shingles(
        self, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle hashes and the offsets that delimit each paragraph.

        A paragraph shorter than the shingle width is treated as a single shingle.
        """
        widths = np.minimum(lasts - firsts + 1, self.rules.shingle_words)
        counts = lasts - firsts + 2 - widths
        starts = ranges(firsts, counts)
        return self.hash_words(starts, starts + np.repeat(widths, counts)), np.append(
            0, np.cumsum(counts)
        )

    def band_keys(
        self, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened LSH band keys and the offsets that delimit each paragraph."""
        num_bands, rows_per_band = tune_bands(self.rules.threshold, self.rules.recall)
        shingles, offsets = self.shingles(firsts, lasts)
        multipliers = (
            mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)).reshape(
                num_bands, rows_per_band
            )
            | 1
        )
        keys = np.zeros((num_bands, len(firsts)), np.uint64)
        for band, row in np.ndindex(num_bands, rows_per_band):
            keys[band] = mix64(
                keys[band]
                ^ np.minimum.reduceat(shingles * multipliers[band, row], offsets[:-1])
            )

        # If one extra shingle drops the similarity below the threshold, only identical sets match, so one band is enough.
        counts = np.diff(offsets)
        bands_needed = np.where(
            counts / (counts + 1) < self.rules.threshold, 1, num_bands
        )
        return keys.T[np.arange(num_bands) < bands_needed[:, None]], np.append(
            0, np.cumsum(bands_needed)
        )

    def units(self) -> Arrays:
        """Return all paragraphs (with band keys) and chunks (without). Spans include trailing punctuation."""
        words, paragraphs = self.words, self.paragraphs()
        firsts, lasts = (
            np.concatenate(bounds) for bounds in zip(paragraphs, self.pieces())
        )
        start, end = words.punctuated_spans(firsts, lasts)
        keys, offsets = self.band_keys(*paragraphs)
        num_chunks = len(firsts) - len(paragraphs[0])
        offsets = np.pad(offsets, (0, num_chunks), "edge").astype(np.int32)
        return {
            "doc_id": self.batch["doc_id"].take(words.owners[firsts]),
            "start": start,
            "end": end,
            "key": self.hash_words(firsts, lasts + 1).view(np.int64),
            "lines": np.pad(
                self.line_of[paragraphs[1]] - self.line_of[paragraphs[0]] + 1,
                (0, num_chunks),
            ),
            "bands": pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
        }

    def wanted_shingles(self) -> Arrays:
        """Return the paragraphs in the batch's `wanted` column with their shingles, deduplicated by key."""
        (firsts, lasts), requested = self.paragraphs(), self.batch["wanted"].flatten()
        keys = self.hash_words(firsts, lasts + 1).view(np.int64)
        _, paragraph_idx, requested_idx = np.intersect1d(
            keys, requested.field("key").to_numpy(), return_indices=True
        )
        shingles, offsets = self.shingles(firsts[paragraph_idx], lasts[paragraph_idx])
        elements = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        return {"paragraph": requested.take(requested_idx), "elements": elements}


def _find_bucket_collisions(paragraphs: DataFrame, rules: PassageRules) -> DataFrame:
    """Materialize the members of each `bucket` that has multiple paragraphs, with the bucket size as `count`.

    A run of lines is similar to its own lines, so a bucket confined to one document needs at least two single lines.
    """
    has_collision = (F.min("first") != F.max("last")) | (count_if("is_line") > 1)
    parts = []
    for band in range(
        0, tune_bands(rules.threshold, rules.recall)[0], _BANDS_PER_BATCH
    ):
        bucket = explode(F.slice("bands", band + 1, _BANDS_PER_BATCH)).alias("bucket")
        members = paragraphs.select("key", "first", "last", "is_line", bucket)
        buckets = members.groupBy("bucket").agg(
            when(has_collision, count("*")).alias("count")
        )
        collisions, metrics = materialize_with_metrics(
            buckets.filter(col("count") > 1), rows=count("*")
        )
        parts.append(
            materialize(
                members.join(
                    broadcast_if_small(collisions, 16 * (metrics["rows"] or 0)),
                    "bucket",
                )
            )
        )
        release(collisions)
    result = materialize(reduce(DataFrame.union, parts))
    release(*parts)
    return result


def _find_candidate_paragraphs(
    texts: DataFrame, units: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the distinct paragraphs that collide in a band, with their shingles and first and last document ids."""
    id_bounds = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    is_line = (F.min("lines") == 1).alias("is_line")
    paragraphs = materialize(
        units.filter(col("lines") > 0).groupBy("key", "bands").agg(*id_bounds, is_line)
    )
    members = _find_bucket_collisions(paragraphs, rules)
    release(paragraphs)
    by_paragraph = members.groupBy("key", "first", "last")
    candidates = by_paragraph.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )

    # Storing shingles would double the size of `units`, so recompute them for the few candidates from their first document.
    by_document = candidates.groupBy(col("first").alias("doc_id"))
    requested = materialize(by_document.agg(collect_list(struct("*")).alias("wanted")))
    schema = f"paragraph {candidates.schema.simpleString()}, elements array<long>"
    shingled = map_slices(
        texts.join(requested, "doc_id"),
        lambda batch: _PassageSplitter(batch, rules).wanted_shingles(),
        schema,
    )
    shingle_sets = materialize(
        shingled.select(
            "paragraph.*", array_distinct("elements").alias("elements")
        ).distinct()
    )
    release(members, requested)
    return shingle_sets


def find_repeated_spans(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return every paragraph and chunk whose cluster occurs in multiple documents. Spans may overlap.

    The columns are `doc_id`, `start` and `end` (zero-based code point offsets), `key` (a hash of the words),
    `lines` (the line count, 0 for a chunk) and `kept_in` (the cluster's lowest document id). Repetition within
    a single document, rows with a null id and duplicate rows do not count as matches.
    """
    texts = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    schema = "doc_id long, start int, end int, key long, lines int, bands array<long>"
    with short_lived_shuffles(documents.sparkSession):
        units = materialize(
            map_slices(
                texts, lambda batch: _PassageSplitter(batch, rules).units(), schema
            )
        )
        candidates = _find_candidate_paragraphs(texts, units, rules)
        components = cluster_similar_sets(candidates, rules.threshold)

        # Treat each paragraph as also occurring in the first and last document of its component.
        clustered = with_component(candidates, components)
        component_bounds = clustered.groupBy("component").agg(
            array(F.min("first"), F.max("last")).alias("ends")
        )
        propagated_ids = join_summary(
            clustered, component_bounds, ["component"]
        ).select("key", explode("ends"))
        by_key = units.select("key", "doc_id").union(propagated_ids).groupBy("key")
        id_bounds = by_key.agg(
            F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")
        )
        repeated_keys = id_bounds.filter(col("kept_in") != col("last"))
        matched = join_summary(units, repeated_keys, ["key"])
        spans = materialize(
            matched.select("doc_id", "start", "end", "key", "lines", "kept_in")
        )
        release(units, candidates, components)
    return spans


def _merge_spans(
    doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or are at most one character apart. Return each group's first index and end."""
    running_end = np.maximum.accumulate(doc_idx << 32 | end)
    firsts = np.flatnonzero(
        (doc_idx << 32 | start) > np.append(-1, running_end + 1)[:-1]
    )
    return firsts, np.maximum.reduceat(end, firsts)


class _RepeatedSpans:
    """Repeated spans in a batch of texts, represented as word index ranges."""

    def __init__(self, texts: pa.Array, doc_idx: np.ndarray, spans: pa.StructArray):
        affected_docs, text_idx = np.unique(doc_idx, return_inverse=True)
        self.words = Words(texts.take(affected_docs))
        # If different texts share an id, a span from one may extend past the end of another.
        lengths = np.diff(self.words.text_starts)[text_idx] - 1
        start, end = (
            np.minimum(spans.field(name).to_numpy(), lengths)
            for name in ("start", "end")
        )
        self.firsts, self.lasts = self.words.within(text_idx, start, end)

    def covered(self, span_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any span selected by `span_mask`."""
        count_per_word = partial(np.bincount, minlength=len(self.words) + 1)
        return (
            np.cumsum(
                count_per_word(self.firsts[span_mask])
                - count_per_word(self.lasts[span_mask] + 1)
            )[:-1]
            > 0
        )

    def passages(self, span_mask: np.ndarray, max_boilerplate_words: int) -> np.ndarray:
        """Return a mask of the selected spans that qualify as passages.

        A span qualifies if it exceeds `max_boilerplate_words`, or adds words to a contiguous covered run that
        exceeds that limit or makes up an entire text.
        """
        words = self.words
        covered = self.covered(span_mask)
        firsts, lasts = find_run_bounds(covered, words.owners)
        lengths = lasts - firsts + 1
        is_passage = covered[firsts] & (
            (lengths > max_boilerplate_words)
            | (lengths == words.counts[words.owners[firsts]])
        )
        is_long = span_mask & (self.lasts - self.firsts + 1 > max_boilerplate_words)
        added_cumsum = np.append(
            0, np.cumsum(np.repeat(is_passage, lengths) & ~self.covered(is_long))
        )
        return is_long | (
            span_mask & (added_cumsum[self.lasts + 1] > added_cumsum[self.firsts])
        )


def _remove_spans(rules: PassageRules, batch: pa.RecordBatch) -> Arrays:
    spans = batch["spans"].flatten()
    doc_idx = batch["spans"].value_parent_indices().to_numpy()
    kept_in = spans.field("kept_in").to_numpy()
    word_spans = _RepeatedSpans(batch["text"], doc_idx, spans)
    should_remove = word_spans.passages(
        kept_in != batch["doc_id"].take(doc_idx).to_numpy(), rules.stock_words
    )
    is_shared = should_remove | word_spans.passages(
        np.ones(len(spans), bool), rules.stock_words
    )

    start, end = expand_spans(batch["text"], doc_idx, spans, rules.margin)
    order = np.lexsort((start, doc_idx))
    shared_idx = order[is_shared[order]]
    removed_idx = order[should_remove[order]]
    firsts, ends = _merge_spans(doc_idx[shared_idx], start[shared_idx], end[shared_idx])
    shared_chars = np.bincount(
        doc_idx[shared_idx[firsts]], ends - start[shared_idx[firsts]], len(batch)
    )

    doc_idx, start, end, kept_in = (
        doc_idx[removed_idx],
        start[removed_idx],
        end[removed_idx],
        kept_in[removed_idx],
    )
    firsts, end = _merge_spans(doc_idx, start, end)
    doc_idx, start, kept_in = (
        doc_idx[firsts],
        start[firsts],
        np.minimum.reduceat(kept_in, firsts),
    )

    texts = batch["text"].to_pylist()
    for first, last in zip(*find_run_bounds(doc_idx)):
        text, removals = texts[doc_idx[first]], slice(first, last + 1)
        texts[doc_idx[first]] = text and "".join(
            text[a:b] for a, b in zip([0, *end[removals]], [*start[removals], None])
        )
    return {
        "doc_id": batch["doc_id"],
        "text": pa.array(texts, pa.large_string()),
        "shared_chars": shared_chars,
        "removed_chars": np.bincount(doc_idx, end - start, len(batch)),
        "removed": to_list_array(
            doc_idx, len(batch), start=start, end=end, kept_in=kept_in
        ),
    }


def remove_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each row's `doc_id` and `text`, removing passages that also occur in a document with a lower id.

    `removed` lists the removed spans as offsets into the original text, with `kept_in` as the lowest id that keeps
    part of each span. `removed_chars` is their total length; `shared_chars` also counts duplicates kept in this
    document. Each end of a span is extended while its words match the document that keeps that end. Texts without
    words and rows with a null id are returned unchanged. Duplicate rows are preserved and get the same result.
    """
    texts = documents.select("doc_id", "text")
    with short_lived_shuffles(documents.sparkSession):
        repeated_spans = with_kept_margins(
            find_repeated_spans(documents, rules), texts, rules.margin
        )
    spans = repeated_spans.groupBy("doc_id").agg(
        collect_set(struct("start", "end", "kept_in", "margins")).alias("spans")
    )
    schema = (
        "doc_id long, text string, shared_chars long, removed_chars long, "
        "removed array<struct<start: int, end: int, kept_in: long>>"
    )
    return map_slices(
        join_summary(texts, spans, ["doc_id"], "left"),
        partial(_remove_spans, rules),
        schema,
    )
