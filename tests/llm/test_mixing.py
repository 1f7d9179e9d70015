"""Tests for soft-membership mixing: classifying unseen texts and fitting sampling rates to targets."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from claimloom.llm.jobs import mixture_rates
from claimloom.llm.mixing import DomainClassifier, fit_sampling_rates, plan_mixture
from claimloom.llm.selection import replicate_documents
from tests.llm.corpus import SYLLABLES, make_documents_df, table, write_corpus
from tests.support import assert_same_rows, make_df, explain_plan, collect_rows

WEIGHTS = {"en": 2, "de": 5, "fr": 3}


def random_syllable_text(rng: Random, lang: str) -> str:
    return " ".join(rng.choices(SYLLABLES[lang], k=rng.randint(5, 60)))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(5)
    rows = [
        (n, random_syllable_text(rng, lang), lang)
        for n, lang in enumerate([*WEIGHTS] * 30)
    ]
    rows += [(90, None, "de"), (91, "x", None)]
    labelled_df = table(spark, "documents", rows).withColumnRenamed("lang", "domain")
    return DomainClassifier.train(labelled_df, examples_per_domain=15)


def fitted(
    spark, tokens: np.ndarray, posteriors: np.ndarray, targets: list[float]
) -> np.ndarray:
    rows = zip(range(len(tokens)), tokens.tolist(), posteriors.tolist())
    rates_df = fit_sampling_rates(
        make_df(spark, "doc_id long, tokens long, posteriors array<double>", rows),
        targets,
    )
    return np.array([row.rate for row in rates_df.orderBy("doc_id").collect()])


def test_mixes_imbalanced_corpus_to_target_weights_without_python_udfs(
    spark, classifier
):
    rng = Random(6)
    langs = rng.choices(["en", "de", "fr"], [7, 2, 1], k=1500)
    rows = [(n, random_syllable_text(rng, lang)) for n, lang in enumerate(langs)]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "the ing sch ung " * 5),
        (None, "the"),
        rows[0],
    ]
    plan_df = plan_mixture(
        make_documents_df(spark, rows + edge_cases), classifier, WEIGHTS
    )
    assert "Python" not in explain_plan(plan_df) + explain_plan(
        classifier.memberships(make_documents_df(spark, rows))
    )

    rows_by_id = {row.doc_id: row for row in plan_df.collect()}
    assert all(rows_by_id[n].posteriors[lang] > 0.99 for n, lang in enumerate(langs))
    priors = {"en": 30 / 91, "de": 31 / 91, "fr": 30 / 91}
    assert (
        rows_by_id[-1].posteriors == rows_by_id[-2].posteriors == pytest.approx(priors)
    )
    assert rows_by_id[-3].posteriors == pytest.approx(
        {"en": 0.5, "de": 0.5, "fr": 0}, abs=0.01
    )
    total_tokens = sum(len((text or "").split()) for _, text in rows + edge_cases)
    for lang, weight in WEIGHTS.items():
        shares = {
            doc_id: row.tokens * row.posteriors[lang] / total_tokens
            for doc_id, row in rows_by_id.items()
        }
        assert sum(
            share * rows_by_id[n].rate for n, share in shares.items()
        ) == pytest.approx(weight / 10, abs=1e-4)
        assert sum(
            share * rows_by_id[n].copies for n, share in shares.items()
        ) == pytest.approx(weight / 10, abs=0.03)


def test_mixture_rates_supports_custom_domain_column_and_weights(spark, tmp_path):
    rng = Random(8)
    lang_by_domain = {"web": "en", "books": "de"}
    domains = rng.choices(list(lang_by_domain), [9, 1], k=300)
    rows = [
        (n, random_syllable_text(rng, lang_by_domain[domain]), domain)
        for n, domain in enumerate(domains)
    ]
    make_df(spark, "doc_id long, text string, source string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_dir = write_corpus(spark, tmp_path, labels=[(n, 1, 0) for n in range(150)])
    plan_rows = mixture_rates(
        spark, corpus_dir, domain="source", weights=["books=3"], other_weight=1
    ).collect()
    book_tokens = sum(
        row.tokens * row.rate for row in plan_rows if domains[row.doc_id] == "books"
    )
    assert book_tokens / sum(row.tokens for row in plan_rows) == pytest.approx(
        0.75, abs=0.01
    )


def test_long_text_is_not_truncated(spark, classifier):
    row = classifier.memberships(
        make_documents_df(spark, [(1, "the " * 100_000 + "sch " * 200_000)])
    ).first()
    assert row.tokens == 300_000 and row.posteriors[0] > 0.99


def test_overlapping_domains_meet_targets_with_some_zero_rates(spark):
    rng = np.random.default_rng(7)
    tokens = rng.integers(1, 100, 300)
    posteriors = rng.dirichlet([1, 1, 1], 300)
    rates = fitted(spark, tokens, posteriors, [5500.0, 3000.0, 1500.0])
    assert rates.min() == 0 and (rates * tokens) @ posteriors == pytest.approx(
        [5500, 3000, 1500], abs=1
    )


def test_infeasible_targets_return_closest_rates_and_log_warning(spark, caplog):
    rates = fitted(
        spark, np.array([10, 10]), np.array([[0.5, 0.5], [0.5, 0.5]]), [18.0, 2.0]
    )
    assert rates == pytest.approx([1, 1]) and "instead of" in caplog.text


def test_mixing_is_noop_without_labels_or_documents(spark, classifier):
    empty_classifier = DomainClassifier.train(
        make_documents_df(spark, []).withColumnRenamed("lang", "domain")
    )
    plan_df = plan_mixture(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        empty_classifier,
        WEIGHTS,
        other_weight=1,
    )
    assert_same_rows(plan_df.select("doc_id", "copies"), [(1, 1), (2, 1)])
    assert plan_mixture(make_documents_df(spark, []), classifier, WEIGHTS).count() == 0
    with pytest.raises(ValueError, match="all zero"):
        plan_mixture(make_documents_df(spark, []), classifier, {"es": 1})


@pytest.mark.parametrize("broadcast_limit", [0, 2**24])
def test_replicate_documents_drops_and_duplicates_rows(
    spark, like_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "claimloom.operators.joins.BROADCAST_LIMIT_BYTES", broadcast_limit
    )
    documents_df = make_documents_df(
        spark, [(1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    mixed_df = replicate_documents(
        documents_df,
        make_df(spark, "doc_id long, copies long", [(1, 0), (2, 2), (None, 0)]),
    )
    assert ("Broadcast" in explain_plan(mixed_df)) == bool(broadcast_limit)
    assert_same_rows(
        mixed_df,
        collect_rows(
            make_documents_df(spark, [(2, None), (2, None), (3, "c"), (None, "d")])
        ),
    )
