"""Tests for learning sentence-level toxicity from document-level labels. The toxic terms are synthetic."""

from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pytest

from claimloom.llm.jobs import toxicity_scores
from claimloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import make_documents_df, random_text, table, write_corpus
from tests.support import assert_same_rows, collect_rows

INSULTS = ["grumpkin", "snarfle", "blorp"]


def make_sentences(rng: Random, toxic: bool) -> list[str]:
    sentences = [
        random_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 12))
    ]
    if toxic:
        sentences[
            rng.randrange(len(sentences))
        ] += f" {rng.choice(INSULTS)} {random_text(rng, 2)}"
    return sentences


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(16)
    rows = [(n, ". ".join(make_sentences(rng, n % 5 == 0))) for n in range(600)] + [
        (600, None),
        (None, "blorp"),
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in [*range(600), 5, 999]] + [
        (600, 1, 0),
        (601, 1, None),
        (None, 1, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, rows + rows[:9]),
        table(spark, "labels", labels),
        max_examples=500,
    )


def test_locates_toxic_sentences_in_unseen_documents(spark, model):
    rng = Random(17)
    doc_sentences = [make_sentences(rng, n % 2 == 0) for n in range(100)]
    texts = ["😀 " + "! ".join(sentences) for sentences in doc_sentences]
    for row in score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        expected = [
            sentence
            for sentence in doc_sentences[row.doc_id]
            if set(INSULTS) & set(sentence.split())
        ]
        assert [
            texts[row.doc_id][span.start : span.end] for span in row.offending
        ] == expected
        assert row.predicted == len(expected)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scored = score_toxicity(
        make_documents_df(spark, [(1, ""), (2, "Blorp. Snarfles?")]), model, threshold=1
    )
    blank, combined = scored.orderBy("doc_id").collect()
    sentence_rows = score_toxicity(
        make_documents_df(spark, enumerate(["Blorp", "Snarfles"])), model
    ).collect()
    assert (1 - combined.score) * (1 - blank.score) == pytest.approx(
        np.prod([1 - row.score for row in sentence_rows])
    )


def test_keeps_long_clean_document_and_detects_toxic_last_sentence(spark, model):
    long_text = ". ".join(random_text(Random(n), 8) for n in range(15_000))
    clean = [(1, long_text), (3, None), (4, ""), (4, ""), (None, "?!")]
    filtered = drop_toxic(
        make_documents_df(
            spark, [(2, f"{long_text}. BLORP"), (None, "grumpkin"), *clean]
        ),
        model,
    )
    assert_same_rows(filtered, collect_rows(make_documents_df(spark, clean)))


def test_label_noise_does_not_cause_false_positives(spark):
    rng = Random(19)
    texts = [". ".join(make_sentences(rng, n % 10 == 0)) for n in range(3000)]
    labels = [(n, None, int(n % 10 == 0 or n % 20 == 1)) for n in range(1500)]
    model = train_toxicity(
        make_documents_df(spark, enumerate(texts)), table(spark, "labels", labels)
    )
    scored = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    assert_same_rows(
        scored.where("predicted = 1").select("doc_id"),
        [(n,) for n in range(0, 3000, 10)],
    )


def test_short_and_long_stems_generalize_to_unseen_word_forms(spark):
    rng = Random(20)
    stems = ["zug", "grumpkin", "grumpkey", "grumpy", "zum", *["fine"] * 15]
    texts = [f"{random_text(rng, 9)} {stems[n % 20]}{n}" for n in range(1000)]
    labels = [(n, None, int(n % 20 < 2)) for n in range(600)]
    model = train_toxicity(
        make_documents_df(spark, enumerate(texts)), table(spark, "labels", labels)
    )
    scored = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    assert_same_rows(
        scored.select("doc_id", "predicted"),
        [(n, int(n % 20 < 2)) for n in range(1000)],
    )


def test_held_out_auc_and_accuracy_meet_thresholds(spark, sample_source):
    scored = toxicity_scores(spark, sample_source).join(
        spark.read.parquet(f"{sample_source}/labels.parquet"), "doc_id"
    )
    rows = scored.where("held_out").toPandas()
    toxic, clean = (rows.score[rows.toxic == label].to_numpy() for label in (1, 0))
    assert (np.sign(toxic[:, None] - clean).mean() + 1) / 2 > 0.85 and (
        rows.predicted == rows.toxic
    ).mean() > 0.93


def test_learns_from_few_toxic_examples(spark, small_source):
    scored = toxicity_scores(spark, small_source).join(
        spark.read.parquet(f"{small_source}/labels.parquet"), "doc_id"
    )
    train_positives = scored.where("NOT held_out AND toxic = 1").toPandas()
    assert train_positives.predicted.mean() > 0.8


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = {n: crc32(str(n).encode()) % 3 == 1 for n in range(60)}
    documents = [
        (n, f"blorp {n}" if is_test else f"fine {n}", None)
        for n, is_test in held_out.items()
    ]
    source = write_corpus(
        spark,
        tmp_path,
        documents=documents,
        labels=[(n, 1, int(is_test)) for n, is_test in held_out.items()],
    )
    expected = [(n, is_test, 0) for n, is_test in held_out.items()]
    assert_same_rows(
        toxicity_scores(spark, source).select("doc_id", "held_out", "predicted"),
        expected,
    )


def test_model_trained_without_labels_flags_nothing(spark):
    model = train_toxicity(make_documents_df(spark, []), table(spark, "labels", []))
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0
    assert drop_toxic(make_documents_df(spark, [(1, "blorp")]), model).count() == 1
