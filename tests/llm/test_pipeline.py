"""End-to-end tests for the corpus pipeline. The toxic term and benchmark question are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from claimloom.scratch import materialize
from tests.llm.corpus import SYLLABLES, random_text, write_corpus
from tests.support import collect_rows


def test_each_stage_filters_expected_rows_without_modifying_any(spark, tmp_path):
    rng = Random(18)
    question = random_text(rng, 20)
    clean = [
        (n, " ".join(rng.choices(SYLLABLES[lang], k=40)), lang)
        for n, lang in enumerate(["en", "de"] * 200)
    ]
    clean += [
        (400, None, None),
        (401, random_text(rng, 100), None),
        (None, random_text(rng, 40), "en"),
    ]
    toxic = [(n, f"{random_text(rng, 30)} grumpkin", "en") for n in range(500, 530)]
    duplicates = [(600 + n, clean[0][1].upper(), "en") for n in range(200)] + [
        clean[1],
        (900, "", "en"),
    ]
    leaks = [(901, f"{random_text(rng, 30)} {question}", "en")]
    labels = [(n, 1, 0) for n in range(200)] + [(n, 0, 1) for n in range(500, 520)]
    rows = clean + leaks + duplicates + toxic
    source = write_corpus(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )

    results = [spark.read.parquet(f"{source}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], source)))
    documents, *stage_dfs, manifest = results
    assert all(
        df.dtypes == documents.dtypes
        and set(collect_rows(df)) <= set(collect_rows(documents))
        for df in stage_dfs
    )
    *filtered, mixed = (
        Counter(row[:3] for row in collect_rows(df)) for df in stage_dfs
    )
    assert filtered == [
        Counter(clean + leaks + duplicates),
        Counter(clean + leaks),
        Counter(clean),
    ]
    assert sum(
        lang == "de" for *_, lang in mixed.elements()
    ) / mixed.total() == pytest.approx(0.18 / 0.68, abs=0.04)
    assert Counter(row.doc_id for row in manifest.collect()) == Counter(
        row[0] for row in mixed.elements()
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    source = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, source).count() == 0
