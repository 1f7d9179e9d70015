"""Tests for language identification: Viterbi against brute force, and predictions on held-out and mixed texts."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from claimloom.llm.jobs import document_languages
from claimloom.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    random_text,
    table,
    write_corpus,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def identify(spark):
    rng = Random(8)
    rows = [
        (n, random_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    model = train_language_model(
        table(spark, "documents", [*rows, (50, None, "en"), (51, "sch sch", None)])
    )

    def predict(*texts: str | None) -> list:
        return (
            identify_languages(make_documents_df(spark, enumerate(texts)), model)
            .orderBy("doc_id")
            .collect()
        )

    return predict


def test_viterbi_score_matches_brute_force():
    lengths = np.array([3, 0, 6, 1, 6, 4])
    penalty = 0.7
    scores = np.random.default_rng(9).normal(size=(3, lengths.sum()))
    path = viterbi_decode(scores, lengths, penalty)

    def score_path(states, start) -> float:
        switches = sum(a != b for a, b in pairwise(states))
        return (
            sum(scores[state, start + n] for n, state in enumerate(states))
            - penalty * switches
        )

    for start, end in pairwise([0, *np.cumsum(lengths)]):
        best_score = max(
            score_path(states, start)
            for states in product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], start) == pytest.approx(best_score)


def test_segments_mixed_language_text_into_spans(identify):
    rng = Random(10)
    segments = [
        (random_text(rng, num_words, lang), lang)
        for num_words, lang in ((12, "de"), (40, "fr"), (9, "en"))
    ]
    text = "😀 " + ". ".join(segment for segment, _ in segments)
    (row,) = identify(text)
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == segments
    assert row.lang_pred == "fr" and 0.5 < row.score < 0.8


def test_single_loanword_switches_language_only_for_a_different_known_script(identify):
    english = random_text(Random(11), 10)
    rows = identify(
        *(f"{english} {word} {english}" for word in ("schungkeit", "ника", "λόγος"))
    )
    assert [[span.lang for span in row.spans] for row in rows] == [
        ["en"],
        ["en", "ru", "en"],
        ["en"],
    ]


def test_long_text_is_not_truncated(identify):
    rng = Random(12)
    (row,) = identify(f"{random_text(rng, 30_000)} {random_text(rng, 70_000, 'de')}")
    assert row.lang_pred == "de" and [span.lang for span in row.spans] == ["en", "de"]


def test_non_alphabetic_text_is_undetermined_and_unknown_script_scores_tie(identify):
    *non_alphabetic, greek = identify(None, "", "12 + 3 😀", "́", "λόγος")
    assert [row[1:] for row in non_alphabetic] == [("und", 0.0, [])] * 4
    assert (greek.lang_pred, greek.score) == ("de", 0.25)
    assert identify(None)[0].lang_pred == "und" and identify() == []


def test_predicts_language_of_held_out_documents(spark, sample_source):
    labels_df = spark.read.parquet(f"{sample_source}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = document_languages(spark, sample_source).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_excludes_held_out_labels_from_training_and_returns_all_rows(spark, tmp_path):
    held_out_id = next(n for n in range(99) if crc32(str(n).encode()) % 4 == 2)
    source = write_corpus(
        spark,
        tmp_path,
        documents=[(held_out_id, "the", "en")] * 2 + [(None, "the", None)],
    )
    expected = [(held_out_id, True, "und")] * 2 + [(None, False, "und")]
    assert_same_rows(
        document_languages(spark, source).select("doc_id", "held_out", "lang_pred"),
        expected,
    )
