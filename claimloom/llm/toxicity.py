"""Toxicity classification with multiple-instance learning: train a sentence-level model on document labels.

Cues are the words and word stems used as model features. A sentence is toxic with probability
sigmoid(bias + sum of its cue weights), or 0 if it has no cues. A document's score is the noisy-OR of its
sentence scores and a small `leak` term for unmodeled causes: 1 - (1 - leak) * product(1 - sentence score).
Training maximizes the likelihood of the labels under this model. An L1 penalty keeps the weights of benign
words in toxic documents at zero, because the toxic words already explain the label.

Some rare words appear only in toxic examples by chance, so the minimum evidence (log-likelihood ratio) for a
cue is selected by cross-validation on the training examples.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    when,
    xxhash64,
    zeroifnull,
)

from claimloom.llm.tasks import Arrays, to_list_array, map_slices, make_text_udf
from claimloom.llm.words import HashIndex, Words, find_run_bounds, mix64
from claimloom.scratch import materialize, release

log = logging.getLogger(__name__)

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5

_SENTENCE_END = r"[.!?\n。！？]"
_STEM_LETTERS = range(3, 9)
# Minimum ratio of a cue's occurrence rate in toxic examples to its rate in clean examples.
_MIN_LIFT = 9

# Candidate thresholds for a cue's log-likelihood ratio.
_EVIDENCE_LEVELS = (4.0, 6.0, 8.0, 12.0)
_NUM_FOLDS = 4

_PENALTY = 0.02
_TRAINING_STEPS = 300
_INITIAL_BIAS = -4.0
# The bias alone must not explain a label, because zero-weight cues are pruned from the model.
_MAX_BIAS = -1.0


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every word and stem feature."""
    word_idx = [np.arange(len(words))]
    hashes = [words.hashes]
    lengths = words.ends - words.starts
    for stem_length in _STEM_LETTERS:
        word_idx.append(np.flatnonzero(lengths >= stem_length))
        starts = words.starts[word_idx[-1]]
        hashes.append(~words.hash_characters(starts, starts + stem_length))
    return np.concatenate(word_idx), np.concatenate(hashes)


def _cues_by_sentence(
    words: Words, sentence_ids: np.ndarray, cues: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence, cue) index pairs, sorted by sentence."""
    word_idx, hashes = _extract_features(words)
    matched_idx, cue_idx = cues.find(hashes)
    pairs = np.unique(sentence_ids[word_idx[matched_idx]] << 32 | cue_idx)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _hazard(logits: np.ndarray | float) -> np.ndarray:
    """Compute -log(1 - sigmoid(logits)), which turns a noisy-OR into a sum."""
    return np.logaddexp(0.0, logits)


def _probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: cue hashes and weights, plus the sentence bias and leak as logits."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def assess(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with the document `score` and the spans of its `offending` sentences.

        Spans are zero-based code point offsets. Texts without cues, including null or empty ones, get the leak
        probability as their score and have no offending sentences.
        """
        fields = (
            "score double, offending array<struct<start: int, end: int, score: double>>"
        )
        return make_text_udf(spark, self._assess, fields)(text)

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.cues)

    def _assess(self, texts: pa.Array) -> Arrays:
        words = Words(texts)
        sentence_ids = words.sections(_SENTENCE_END)
        sentence_idx, cue_idx = _cues_by_sentence(words, sentence_ids, self._index)
        candidate_sentences, candidate_idx = np.unique(
            sentence_idx, return_inverse=True
        )
        sentence_hazards = _hazard(
            self.bias + np.bincount(candidate_idx, self.weights[cue_idx])
        )
        first_words, last_words = (
            bounds[candidate_sentences] for bounds in find_run_bounds(sentence_ids)
        )
        doc_hazards = _hazard(self.leak) + np.bincount(
            words.owners[first_words], sentence_hazards, len(texts)
        )

        scores = _probability(sentence_hazards)
        is_toxic = scores >= SENTENCE_THRESHOLD
        start, end = words.spans(first_words[is_toxic], last_words[is_toxic])
        offending = to_list_array(
            words.owners[first_words[is_toxic]],
            len(texts),
            start=start,
            end=end,
            score=scores[is_toxic],
        )
        return {"score": _probability(doc_hazards), "offending": offending}


def _count_features(batch: pa.RecordBatch) -> Arrays:
    """Compute each feature's document frequency within the batch, by fold and label."""
    words = Words(batch["text"])
    word_idx, hashes = _extract_features(words)
    doc_idx = words.owners[word_idx]
    unique_idx = np.unique(
        hashes ^ mix64(doc_idx.astype(np.uint64)), return_index=True
    )[1]
    hashes = hashes[unique_idx]
    doc_idx = doc_idx[unique_idx]
    fold = (batch["bag"].to_numpy() % _NUM_FOLDS)[doc_idx]
    toxic = batch["toxic"].to_numpy()[doc_idx]
    group_hashes = mix64((2 * fold + toxic).astype(np.uint64))
    _, first, doc_counts = np.unique(
        hashes ^ group_hashes, return_index=True, return_counts=True
    )
    return {
        "feature": hashes[first].view(np.int64),
        "fold": fold[first],
        "toxic": toxic[first],
        "documents": doc_counts,
    }


def _select_candidate_cues(
    examples: DataFrame, base_rate: float, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity and their log-likelihood ratios against the base rate.

    Each feature has one ratio per fold, computed with that fold held out, and a final ratio over all examples.
    """
    if not 0 < base_rate < 1:
        return np.empty(0, np.uint64), np.empty((0, _NUM_FOLDS + 1))

    def compute_evidence(held_out_fold: int) -> Column:
        doc_count = when(col("fold") != held_out_fold, col("documents"))
        n_toxic = F.sum(doc_count * col("toxic"))
        n_clean = F.sum(doc_count * (1 - col("toxic")))
        rate = n_toxic / (n_toxic + n_clean)
        llr = n_toxic * F.log(rate / base_rate) + zeroifnull(
            n_clean * F.log((1 - rate) / (1 - base_rate))
        )
        is_candidate = (n_toxic >= 2) & (
            n_toxic * (1 - base_rate) > _MIN_LIFT * n_clean * base_rate
        )
        return when(is_candidate, llr).otherwise(0.0)

    counts = map_slices(
        examples, _count_features, "feature long, fold byte, toxic byte, documents int"
    )
    scored = counts.groupBy("feature").agg(
        array(*map(compute_evidence, range(_NUM_FOLDS + 1))).alias("evidence")
    )
    max_evidence = array_max("evidence")
    best = (
        scored.filter(max_evidence > 0)
        .orderBy(max_evidence.desc(), "feature")
        .limit(max_cues)
        .toArrow()
    )
    return best["feature"].to_numpy().view(np.uint64), np.reshape(
        best["evidence"].to_pylist(), (-1, _NUM_FOLDS + 1)
    )


def _extract_cue_occurrences(cues: HashIndex, batch: pa.RecordBatch) -> Arrays:
    """Return one row per distinct cue in each sentence, identifying sentences by bag and start offset."""
    words = Words(batch["text"])
    sentence_ids = words.sections(_SENTENCE_END)
    sentence_idx, cue_idx = _cues_by_sentence(words, sentence_ids, cues)
    first_words = find_run_bounds(sentence_ids)[0][sentence_idx]
    return {
        "bag": batch["bag"].take(words.owners[first_words]),
        "start": words.spans(first_words, first_words)[0],
        "cue": cue_idx,
    }


class _SentenceBags:
    """Training examples as bags of sentences, built from sorted (bag index, sentence start, cue) occurrences.

    The parameter vector `params` holds all cue weights, followed by the bias and the leak.
    """

    def __init__(
        self, toxic: np.ndarray, bag: np.ndarray, start: np.ndarray, cue: np.ndarray
    ):
        first_idx, last_idx = find_run_bounds(bag, start)
        self.toxic = toxic
        self.cue = cue
        self.bag_of_sentence = bag[first_idx]
        self.sentence = np.repeat(np.arange(len(first_idx)), last_idx - first_idx + 1)

    def only(self, bag_mask: np.ndarray, cues: np.ndarray) -> _SentenceBags:
        """Return the subset selected by boolean masks over the bags and the cues."""
        bag = self.bag_of_sentence[self.sentence]
        mask = bag_mask[bag] & cues[self.cue]
        return _SentenceBags(
            self.toxic[bag_mask],
            (np.cumsum(bag_mask) - 1)[bag[mask]],
            self.sentence[mask],
            self.cue[mask],
        )

    def _hazards(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hazards = _hazard(params[-2] + np.bincount(self.sentence, params[self.cue]))
        return hazards, _hazard(params[-1]) + np.bincount(
            self.bag_of_sentence, hazards, len(self.toxic)
        )

    def squared_errors(self, params: np.ndarray) -> np.ndarray:
        """Return each bag's squared error. Unlike log loss, this caps the cost of a mislabeled example at 1."""
        return np.square(_probability(self._hazards(params)[1]) - self.toxic)

    def fit(self, evidence: np.ndarray) -> np.ndarray:
        """Maximize the penalized likelihood with full-batch Adam, keeping the weights non-negative.

        Each cue's learning rate is proportional to its `evidence`, so strong cues explain a label before weak ones.
        """
        params = np.append(np.zeros(len(evidence)), [_INITIAL_BIAS, _INITIAL_BIAS])
        lr = 0.5 * np.append(evidence / evidence.max(initial=1), [1, 1])
        moment1 = np.zeros_like(params)
        moment2 = np.zeros_like(params)
        for step in range(1, _TRAINING_STEPS + 1):
            sentence_hazards, bag_hazards = self._hazards(params)
            bag_grad = 1 - self.toxic / _probability(bag_hazards)
            leak = _probability(_hazard(params[-1]))
            sentence_grad = bag_grad[self.bag_of_sentence] * _probability(
                sentence_hazards
            )
            weight_grad = (
                np.bincount(self.cue, sentence_grad[self.sentence], len(evidence))
                + _PENALTY
            )
            # Pseudocounts of 1 clean and 0.1 toxic examples keep the leak bounded.
            gradient = np.append(
                weight_grad, [sentence_grad.sum(), (bag_grad.sum() + 1.1) * leak - 0.1]
            )

            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            params -= (
                lr
                * (1 - step / _TRAINING_STEPS)
                * moment1
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
            )
            params[:-2], params[-2] = params[:-2].clip(min=0), min(
                params[-2], _MAX_BIAS
            )
        return params


def _fit_with_cross_validation(
    bags: _SentenceBags, folds: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Select the evidence threshold by cross-validation, then return the parameters refit on all bags."""

    def fit_excluding_fold(fold: int, level: float) -> np.ndarray:
        return bags.only(folds != fold, evidence[:, fold] >= level).fit(
            evidence[:, fold]
        )

    def evaluate_fold(fold: int, level: float) -> np.ndarray:
        params = fit_excluding_fold(fold, level)
        return bags.only(folds == fold, params[:-2] > 0).squared_errors(params)

    errors = np.block(
        [
            [evaluate_fold(fold, level) for fold in range(_NUM_FOLDS)]
            for level in _EVIDENCE_LEVELS
        ]
    )
    # Reject a threshold only if it is worse than the best by both two standard errors and one full misclassification.
    # Otherwise noise in a small training set could leave the model without cues.
    excess = errors - errors[errors.sum(axis=1).argmin()]
    min_evidence = _EVIDENCE_LEVELS[
        np.argmax(
            excess.sum(axis=1) <= np.maximum(2 * np.linalg.norm(excess, axis=1), 1)
        )
    ]
    log.info(
        "Cues need an evidence of %s; the levels' cross-validated errors are %s.",
        min_evidence,
        errors.sum(axis=1),
    )
    return fit_excluding_fold(_NUM_FOLDS, min_evidence)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Train on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1; other labels are ignored.

    Up to `max_examples` documents are sampled by ID hash, then deduplicated by text and label. A document with
    multiple labels gets the highest. Feature counting runs in Spark, and only occurrences of the top `max_cues`
    features are collected to the driver. The model has no cues unless both classes are present.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled = (
        doc_labels.join(documents, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = materialize(
        texts.select(xxhash64("text", "toxic").alias("bag"), "toxic", "text").distinct()
    )
    keys, toxic = (
        column.to_numpy()
        for column in examples.select("bag", "toxic").toArrow().sort_by("bag").columns
    )
    cues, evidence = _select_candidate_cues(
        examples, int(toxic.sum()) / max(len(toxic), 1), max_cues
    )
    occurrences = map_slices(
        examples,
        partial(_extract_cue_occurrences, HashIndex(cues)),
        "bag long, start int, cue int",
    ).toArrow()
    release(examples)

    sorted_occurrences = occurrences.sort_by(
        [(name, "ascending") for name in occurrences.column_names]
    )
    key, start, cue = (
        column.to_numpy().astype(np.int64) for column in sorted_occurrences.columns
    )
    params = _fit_with_cross_validation(
        _SentenceBags(toxic, np.searchsorted(keys, key), start, cue),
        keys % _NUM_FOLDS,
        evidence,
    )
    has_weight = params[:-2] > 0
    return ToxicityModel(
        cues[has_weight], params[:-2][has_weight], float(params[-2]), float(params[-1])
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every row, including duplicates and rows with a null ID.

    Returns `doc_id`, `score`, `predicted` (1 if the score is at least `threshold`) and `offending`.
    """
    scored = documents.select(
        "doc_id", model.assess(documents.sparkSession, "text").alias("assessed")
    )
    predicted = (col("assessed.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "assessed.score", predicted, "assessed.offending")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, unchanged."""
    return documents.filter(
        model.assess(documents.sparkSession, "text")["score"] < threshold
    )
