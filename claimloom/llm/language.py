"""Span-level language identification.

A word's candidate languages are those that used its script in the training data, and are scored by character
n-grams. Viterbi decoding with a language-switch penalty then segments each text into monolingual spans, so a
loanword does not split a span but a quoted sentence gets its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.sampling import count_by_class, sample_classes
from claimloom.llm.tasks import (
    Arrays,
    to_list_array,
    map_slices,
    slice_by_bytes,
    make_text_udf,
)
from claimloom.llm.words import (
    Words,
    character_class,
    character_hashes,
    ranges,
    find_run_bounds,
)

UNDETERMINED = "und"

# Recognized Unicode scripts, in code point order. All other scripts share one extra category.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada "
    "Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Hiragana Katakana Han"
).split()

_WORD_CHARACTER = r"[\p{L}\p{M}]"
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.03
# Weight for interpolating each language's n-gram distribution with the mean across languages.
_SMOOTHING = 0.02
# Cap on the log-odds penalty one word can give a candidate language; a script mismatch excludes the language.
_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e4
# Batch size limit for Viterbi decoding, measured as text bytes times the number of languages.
_TRELLIS_BYTES = 1 << 24


@cache
def _build_script_lookup() -> np.ndarray:
    """Map each code point to its 1-based index in `SCRIPTS`, or 0 for any other script."""
    return sum(
        character_class(rf"\p{{{script}}}") * np.uint8(index)
        for index, script in enumerate(SCRIPTS, 1)
    )


def _extract_features(
    words: Words, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield (features, count per word, weight) for the words at `indices`, then for their character 1- to 3-grams."""
    lengths = (words.ends - words.starts)[indices]
    char_hashes = character_hashes()[
        words.codes[ranges(words.starts[indices], lengths)]
    ]
    prev_hashes = np.roll(char_hashes, 1)
    next_hashes = np.roll(char_hashes, -1)
    prev_hashes[np.cumsum(lengths) - lengths] = next_hashes[np.cumsum(lengths) - 1] = (
        character_hashes()[ord(" ")]
    )

    shift = np.uint64(64 - _FEATURE_BITS)
    yield (words.hashes[indices] >> shift).view(np.int64), np.ones_like(lengths), 1.0
    for hashes in (
        char_hashes,
        char_hashes + 3 * prev_hashes,
        char_hashes + 5 * prev_hashes + 7 * next_hashes,
    ):
        yield (hashes >> shift).view(np.int64), lengths, 1 / 3


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's state on its text's best path, given state-by-word `scores` and the text `lengths`.

    To vectorize each step across all texts, words are reordered by position, longest text first.
    """
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    offsets = np.append(0, np.cumsum(batch_sizes))
    rank = np.argsort(np.argsort(-lengths))
    packed_indices = offsets[ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        rank, lengths
    )
    trellis = np.empty_like(scores)
    trellis[:, packed_indices] = scores

    # Each step pairs the words at one position with their predecessors.
    steps = [
        (slice(a, a + c - b), slice(b, c))
        for (a, b), (_, c) in pairwise(pairwise(offsets.tolist()))
    ]
    for prev, curr in steps:
        prev_scores = trellis[:, prev]
        trellis[:, curr] += np.maximum(prev_scores - prev_scores.max(axis=0), -penalty)

    path = trellis.argmax(axis=0)
    keep_state = trellis >= trellis.max(axis=0) - penalty
    columns = np.arange(len(path))
    for prev, curr in reversed(steps):
        np.copyto(path[prev], path[curr], where=keep_state[path[curr], columns[prev]])
    return path[packed_indices]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-odds of each hashed feature, with a mask of the scripts each language uses."""

    languages: list[str]
    odds: np.ndarray
    uses_script: np.ndarray

    def _score_words(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return per-word language scores, starts, ends and letter counts, plus the word count of each text."""
        words = Words(texts, _WORD_CHARACTER)
        _, unique_indices, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        scores = np.zeros((len(self.languages), len(unique_indices)), np.float32)
        for features, counts, weight in _extract_features(words, unique_indices):
            offsets = np.cumsum(counts) - counts
            for score, log_odds in zip(scores, self.odds):
                score += weight * np.add.reduceat(log_odds[features], offsets)

        candidates = self.uses_script[
            :, _build_script_lookup()[words.codes[words.starts[unique_indices]]]
        ]
        best = np.where(candidates, scores, _EXCLUDED_SCORE).max(axis=0)
        scores = np.where(
            candidates, (scores - best).clip(-_WORD_EVIDENCE, 0), _EXCLUDED_SCORE
        ) * candidates.any(axis=0)
        cumulative_letters = np.cumsum(
            character_class(r"\p{L}")[words.codes], dtype=np.int32
        )
        letter_counts = (
            cumulative_letters[words.ends - 1] - cumulative_letters[words.starts - 1]
        )
        start, end = words.spans(np.arange(len(words)), np.arange(len(words)))
        return scores.take(inverse, axis=1), start, end, letter_counts, words.counts

    def label(self, texts: pa.Array, switch_penalty: float) -> Arrays:
        """Predict each text's primary language, score and language spans."""
        parts = zip(*(self._score_words(texts[rows]) for rows in slice_by_bytes(texts)))
        scores, start, end, letter_counts, lengths = (
            np.concatenate(part, axis=-1) for part in parts
        )
        path = viterbi_decode(scores, lengths, switch_penalty)
        row_indices = np.repeat(np.arange(len(texts)), lengths)
        first_words, last_words = find_run_bounds(row_indices, path)
        row_indices = row_indices[first_words]
        lang_ids = path[first_words]
        letter_counts = np.add.reduceat(letter_counts, first_words)

        span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=float)
        likelihood = np.exp(span_scores - span_scores.max(axis=0))
        confidence = likelihood[lang_ids, np.arange(len(first_words))] / likelihood.sum(
            axis=0
        )
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(weighted_counts, (row_indices, lang_ids), letter_counts * confidence)
        total_letters = np.bincount(row_indices, letter_counts, len(texts))

        labels = pa.array([*self.languages, UNDETERMINED])
        has_letters = letter_counts > 0
        spans = {
            "start": start[first_words[has_letters]],
            "end": end[last_words[has_letters]],
            "lang": labels.take(lang_ids[has_letters]),
        }
        return {
            "lang_pred": labels.take(
                np.where(
                    total_letters > 0,
                    weighted_counts.argmax(axis=1),
                    len(self.languages),
                )
            ),
            "score": (weighted_counts.max(axis=1) / total_letters.clip(min=1)).clip(
                max=1
            ),
            "spans": to_list_array(row_indices[has_letters], len(texts), **spans),
        }


def _count_features(batch: pa.RecordBatch) -> Arrays:
    """Count feature occurrences per language. Scripts are extra features, indexed after the hashed ones."""
    words = Words(batch["text"], _WORD_CHARACTER)
    lang_prefix = batch["class_no"].to_numpy().astype(np.int64)[words.owners] << 32
    keys = [
        lang_prefix
        | _build_script_lookup()[words.codes[words.starts]].astype(np.int64)
        + _NUM_FEATURES
    ]
    keys += [
        np.repeat(lang_prefix, counts) | features
        for features, counts, _ in _extract_features(words, np.arange(len(words)))
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return {"class_no": keys >> 32, "feature": keys & 0xFFFFFFFF, "count": counts}


def train_language_model(
    documents: DataFrame, *, examples_per_language: int = 5000
) -> LanguageModel:
    """Train on the `text` of about `examples_per_language` rows per non-null `lang`, sampled by `doc_id`.

    Only the count table, which has a fixed size per language, is collected to the driver. With no training
    examples, the model's only language is `und`.
    """
    class_counts = count_by_class(documents, "lang") or {UNDETERMINED: 1}
    examples = sample_classes(documents, "lang", class_counts, examples_per_language)
    partial_counts = map_slices(
        examples, _count_features, "class_no short, feature int, count double"
    )
    totals = (
        partial_counts.groupBy("class_no", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(class_counts), _NUM_FEATURES + len(SCRIPTS) + 1))
    counts[totals["class_no"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    probs, script_probs = (
        part / part.sum(axis=1)[:, None].clip(min=1)
        for part in np.hsplit(counts, [_NUM_FEATURES])
    )
    ratios = np.divide(
        probs, probs.mean(axis=0), out=np.ones_like(probs), where=probs.any(axis=0)
    )
    log_odds = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING).astype(np.float32)
    return LanguageModel(
        list(class_counts), log_odds, script_probs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, switch_penalty: float = 12.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for every row, including duplicates and null ids.

    Predictions depend only on the text. Spans have `start`, `end` (0-based code point offsets) and `lang`.
    A language's score is the fraction of the text's letters in its spans, weighted by span confidence. The
    top-scoring language is predicted, with ties broken by name. Words in a script that no language uses contribute
    no evidence. Null texts and texts without letters are labelled `und`, with score 0 and no spans.
    """
    schema = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    max_bytes = _TRELLIS_BYTES // max(len(model.languages), 4)
    label_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: model.label(texts, switch_penalty),
        schema,
        max_bytes,
    )
    return documents.select("doc_id", label_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
