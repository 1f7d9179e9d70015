"""Resample a corpus to target domain weights under soft domain membership, using only Spark SQL.

A classifier trained on a labelled table gives each document a posterior per domain. A document sampled `rate`
times contributes rate * tokens * posterior to a domain's expected token count. Projected gradient descent fits
non-negative rates that minimize the squared error against the targets, with one full aggregation per step.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    floor,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    split,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from claimloom.llm.sampling import count_by_class, sample_classes, uniform
from claimloom.scratch import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)

# Words are hashed into this many buckets, which bounds the classifier's broadcast table.
_NUM_BUCKETS = 1 << 15
# Weight for interpolating each domain's word distribution with the mean across domains.
_SMOOTHING = 0.05
# Words are not independent evidence, so cap a text's effective word count to keep memberships soft.
_EVIDENCE_WORDS = 10

_STEPS_PER_TABLE = 8


def _hash_words_to_buckets(df: DataFrame, key: str) -> DataFrame:
    """Return `key` and a hash `bucket` per whitespace-delimited word. A text without words gets one null bucket."""
    words = df.select(
        key, explode_outer(array_remove(split("text", r"\s+"), "")).alias("word")
    )
    return words.select(
        key,
        when(col("word").isNotNull(), pmod(F.hash("word"), _NUM_BUCKETS)).alias(
            "bucket"
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words, holding example counts per domain and log-odds per word `bucket`."""

    sizes: dict[str, int]
    evidence: DataFrame

    @classmethod
    def train(
        cls, labelled: DataFrame, *, examples_per_domain: int = 2000
    ) -> DomainClassifier:
        """Train on the `text` of about `examples_per_domain` rows per non-null `domain`, sampled by `doc_id`.

        With no training examples, all documents are assigned to a single `unknown` domain.
        """
        class_counts = count_by_class(labelled, "domain") or {"unknown": 1}
        words = _hash_words_to_buckets(
            sample_classes(labelled, "domain", class_counts, examples_per_domain),
            "class_no",
        )
        domain_counts = array(
            *[count_if(col("class_no") == i) for i in range(len(class_counts))]
        )
        counts, totals = materialize_with_metrics(
            words.filter(col("bucket").isNotNull())
            .groupBy("bucket")
            .agg(domain_counts.alias("counts")),
            **{f"words_{i}": F.sum(col("counts")[i]) for i in range(len(class_counts))},
        )
        probs = zip_with(
            "counts",
            lit([float(total or 1) for total in totals.values()]),
            lambda n, denom: n / denom,
        )
        pooled = counts.select(
            "bucket",
            probs.alias("shares"),
            (_array_sum(probs) / len(class_counts)).alias("mean"),
        )
        log_odds = transform(
            "shares",
            lambda prob: F.log((1 - _SMOOTHING) * prob / col("mean") + _SMOOTHING),
        )
        return cls(class_counts, pooled.select("bucket", log_odds.alias("odds")))

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return the word count (`tokens`) and domain `posteriors`, ordered as in `sizes`, for each `doc_id`.

        Rows with the same id, including null, are treated as one document. Null or empty texts get the priors.
        """
        scored = _hash_words_to_buckets(documents, "doc_id").join(
            broadcast(self.evidence), "bucket", "left"
        )
        log_odds_sums = array(
            *[zeroifnull(F.sum(col("odds")[i])) for i in range(len(self.sizes))]
        )
        doc_scores = scored.groupBy("doc_id").agg(
            count("bucket").alias("tokens"), log_odds_sums.alias("sums")
        )

        evidence_scale = _EVIDENCE_WORDS / greatest("tokens", lit(_EVIDENCE_WORDS))
        log_priors = lit([math.log(size) for size in self.sizes.values()])
        weights = zip_with(
            "sums",
            log_priors,
            lambda log_odds, log_prior: exp(evidence_scale * log_odds + log_prior),
        )
        weighted = doc_scores.withColumn("weights", weights).withColumn(
            "total", _array_sum(col("weights"))
        )
        posteriors = transform("weights", lambda weight: weight / col("total"))
        return weighted.select("doc_id", "tokens", posteriors.alias("posteriors"))


def _sum_domain_tokens(weight: Column, num_domains: int) -> Column:
    """Build an aggregate expression that sums `weight` * tokens * posterior for each domain."""
    contributions = [
        weight * col("tokens") * col("posteriors")[i] for i in range(num_domains)
    ]
    return array(*[zeroifnull(F.sum(contribution)) for contribution in contributions])


def fit_sampling_rates(
    memberships: DataFrame,
    targets: list[float],
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Add a non-negative `rate` to materialized `memberships` so each domain's expected tokens match `targets`.

    Rates start uniform and change as little as possible. Errors are preconditioned by the inverse domain overlap
    matrix, so similar domains do not slow convergence and a unit step never overshoots.
    Iteration stops when no total is off target, or still changing, by more than `tolerance` * sum(`targets`).
    For infeasible targets, log a warning and return the closest fit.
    """
    num_domains = len(targets)
    abs_tolerance = tolerance * sum(targets)
    by_domain = memberships.select(
        "*", posexplode("posteriors").alias("domain", "share")
    ).groupBy("domain")
    overlap = np.array(
        [
            row
            for _, row in sorted(
                by_domain.agg(_sum_domain_tokens(col("share"), num_domains)).collect()
            )
        ]
    )
    if not overlap.sum():
        return memberships.withColumn("rate", lit(1.0))
    preconditioner = np.linalg.pinv(overlap, rtol=1e-9, hermitian=True)

    base_rate = sum(targets) / overlap.sum()
    rates = memberships.withColumn("rate", lit(float(base_rate)))
    totals = base_rate * overlap.sum(axis=1)
    checkpoints = []
    for step in range(1, max_steps + 1):
        scaled_errors = lit((preconditioner @ (totals - targets)).tolist())
        gradient = _array_sum(
            zip_with(
                "posteriors", scaled_errors, lambda posterior, error: posterior * error
            )
        )
        rates = rates.withColumn("rate", greatest(col("rate") - gradient, lit(0.0)))
        if step % _STEPS_PER_TABLE == 0:
            rates = materialize(rates)
            release(*checkpoints)
            checkpoints = [rates]
        prev_totals = totals
        totals = np.array(
            rates.agg(_sum_domain_tokens(col("rate"), num_domains)).first()[0]
        )
        if (
            min(
                np.abs(totals - targets).max(),
                np.abs(totals - prev_totals).max() * max_steps,
            )
            <= abs_tolerance
        ):
            break
    if np.abs(totals - targets).max() > abs_tolerance:
        log.warning(
            "the domains get %s tokens instead of %s", totals.round(), np.round(targets)
        )
    return rates


def plan_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    other_weight: float = 0.0,
    tokens: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return `tokens`, `posteriors` by domain, sampling `rate` and integer `copies` for each `doc_id`.

    The `tokens` budget defaults to the corpus size and is split across the classifier's domains in proportion
    to `weights`; unlisted domains get `other_weight`. `copies` is the rate, stochastically rounded using a hash
    of the id so that it equals the rate in expectation. If the corpus has no words, every rate is 1.
    """
    domains = list(classifier.sizes)
    target_weights = [weights.get(domain, other_weight) for domain in domains]
    if min(target_weights) < 0 or not sum(target_weights):
        raise ValueError(
            f"the weights of the domains {domains} must not be negative or all zero"
        )
    memberships, metrics = materialize_with_metrics(
        classifier.memberships(documents), tokens=F.sum("tokens")
    )
    budget = (metrics["tokens"] or 0) if tokens is None else tokens
    rates = fit_sampling_rates(
        memberships,
        [budget * weight / sum(target_weights) for weight in target_weights],
    )
    return rates.select(
        "doc_id",
        "tokens",
        map_from_arrays(lit(domains), "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + uniform("doc_id", seed)).alias("copies"),
    )
