"""Tests for decontamination when many benchmark items share a boilerplate phrase. All texts are synthetic."""

from __future__ import annotations

from random import Random

from claimloom.llm.decontamination import MatchRules, find_leaks, find_matching_windows
from tests.llm.corpus import make_documents_df, random_text, table
from tests.support import assert_same_rows

RULES = MatchRules()


def count_matched_words(item: str, document: str) -> int:
    """Count the item's words covered by an n-gram that appears verbatim in the document."""
    words, width = item.split(), RULES.window
    starts = [
        n
        for n in range(len(words) - width + 1)
        if f" {' '.join(words[n : n + width])} " in f" {document} "
    ]
    return len({pos for start in starts for pos in range(start, start + width)})


def test_boilerplate_creates_no_candidate_pairs_but_counts_towards_leaks(
    spark, like_a_cluster
):
    rng = Random(1)
    phrase = random_text(rng, 12)
    suffixes = [random_text(rng, 20) for _ in range(200)]
    benchmark = table(
        spark,
        "benchmark",
        [(n, f"{phrase} own{n} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    documents = make_documents_df(
        spark, [*((n, f"{phrase} other") for n in range(200)), (200, f"{phrase} own7")]
    )
    assert_same_rows(
        find_matching_windows(documents, benchmark).select("doc_id", "item_id"),
        [(200, 7)] * 6,
    )
    assert_same_rows(
        find_leaks(documents, benchmark).select("doc_id", "item_id", "matched_words"),
        [(200, 7, 13)],
    )


def test_leaks_match_brute_force(spark):
    rng = Random(2)
    phrases = [random_text(rng, length) for length in (8, 8, 9, 9, 10, 11, 12, 14)]
    items = sorted(
        {" ".join(rng.choices(phrases, k=rng.randint(1, 7))) for _ in range(40)}
    )
    texts = [
        " ".join(rng.choices([*phrases, random_text(rng, 5)], k=rng.randint(1, 3)))
        for _ in range(60)
    ]
    expected = [
        (doc_id, item_id, matched_words)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (matched_words := count_matched_words(item, text))
        >= min(RULES.min_words, RULES.min_coverage * len(item.split()))
    ]
    assert 0 < len(expected) < len(items) * len(texts) / 1.5
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        table(spark, "benchmark", enumerate(items)),
    )
    assert_same_rows(leaks.select("doc_id", "item_id", "matched_words"), expected)
