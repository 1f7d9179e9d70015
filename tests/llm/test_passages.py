"""Tests for repeated passage removal, using brute-force clustering and injected duplicates as references."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from claimloom.llm.buckets import cluster_similar_sets
from claimloom.llm.passages import PassageRules, remove_repeated_passages, tune_bands
from claimloom.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    connected_components,
    random_text,
)
from tests.support import assert_same_rows, make_df, collect_rows

RANDOM = Random(3)
PARAGRAPHS = [random_text(RANDOM, 60) for _ in range(40)]
PASSAGE = random_text(RANDOM, 50)
COPIED = "\n".join(f"{random_text(RANDOM, 12)}." for _ in range(9))
FOOTER = random_text(RANDOM, 15)


def replace_words_at(text: str, *positions: int) -> str:
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(text.split())
    )


def pad_with_random_text(text: str, separator: str) -> str:
    return separator.join(
        [
            random_text(RANDOM, RANDOM.randint(1, 200)),
            text,
            random_text(RANDOM, RANDOM.randint(1, 200)),
        ]
    )


ROWS = [
    (0, "\n".join(PARAGRAPHS)),
    # Replacing the middle word gives a similarity of 0.84 with no exact 40-word match; replacing two words gives 0.70.
    *(
        (100 + n, pad_with_random_text(replace_words_at(text, 30).upper(), "\n"))
        for n, text in enumerate(PARAGRAPHS[:30])
    ),
    *(
        (200 + n, pad_with_random_text(replace_words_at(text, 20, 40), "\n"))
        for n, text in enumerate(PARAGRAPHS[30:])
    ),
    *((300 + n, pad_with_random_text(PASSAGE, " ")) for n in range(20)),
    (320, f"{random_text(RANDOM, 120_000)} {PASSAGE}"),
    *((400 + n, COPIED) for n in [*range(50), 0, 1]),
    *((500 + n, f"{random_text(RANDOM, 70)}\n{FOOTER}") for n in range(5)),
    (600, "\n".join([random_text(RANDOM, 60)] * 2)),
    (601, None),
    (602, ""),
    (None, COPIED),
]


@pytest.fixture(scope="module")
def cleaned(spark) -> dict:
    rows = remove_repeated_passages(make_documents_df(spark, ROWS)).collect()
    assert len(rows) == len(ROWS)
    return {row.doc_id: row for row in rows}


def test_removes_near_duplicate_paragraphs_from_later_documents(cleaned):
    for doc_id in range(100, 130):
        before, _, after = dict(ROWS)[doc_id].split("\n")
        assert (
            cleaned[doc_id].text == f"{before}\n\n{after}"
            and cleaned[doc_id].removed[0].kept_in == 0
        )


def test_removes_passage_embedded_in_paragraphs_of_any_length(cleaned):
    for doc_id in range(301, 321):
        (span,) = cleaned[doc_id].removed
        assert (dict(ROWS)[doc_id][span.start : span.end], span.kept_in) == (
            PASSAGE,
            300,
        )


def test_removed_spans_match_exact_duplicate_boundaries(spark, like_a_cluster):
    rng = Random(5)
    passages = [f"{random_text(rng, length, 'ru')}." for length in range(50, 90)]
    contexts = ["{} und {}", "davor {} danach {}", "{1} é {0}"]
    originals = [
        (n, f"{random_text(rng, 30)} before {text} after {random_text(rng, n)}")
        for n, text in enumerate(passages)
    ]
    templates = {
        100 + n: contexts[n % 3].format("{}", random_text(rng, n, "de"))
        for n in range(120)
    }
    duplicates = [
        (doc_id, template.format(passages[doc_id % 40]))
        for doc_id, template in templates.items()
    ]
    reused_id_rows = [(0, "short"), (101, None)]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, originals + duplicates + reused_id_rows)
    )
    expected = [(doc_id, template.format("")) for doc_id, template in templates.items()]
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), originals + expected + reused_id_rows
    )


def test_exact_duplicates_are_emptied(cleaned):
    assert {(cleaned[n].text, cleaned[n].removed_chars) for n in range(401, 450)} == {
        ("", len(COPIED))
    }


def test_preserves_first_occurrences_and_unmatched_documents(cleaned):
    first_ids = [0, 300, 400]
    unmatched_ids = [*range(200, 210), *range(500, 505), 600, 601, 602, None]
    for doc_id in first_ids + unmatched_ids:
        row = cleaned[doc_id]
        assert (row.text, row.removed, row.shared_chars > 0) == (
            dict(ROWS)[doc_id],
            [],
            doc_id in first_ids,
        )


def test_large_bucket_clusters_match_brute_force(spark, like_a_cluster):
    rng = Random(4)
    texts = [" ".join(map(str, range(40)))]
    for _ in range(150):
        words = replace_random_words(rng, rng.choice(texts), rng.randint(1, 6)).split()
        texts.append(" ".join(words[rng.randrange(2) :]))
    sets = [{int(word.lstrip("x")) for word in text.split()} for text in texts]
    sets += [{-1, -2, -3, -4}, {-1, -2, -3, -4, -5}]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    expected = connected_components(range(len(sets)), edges)
    assert 10 < len(set(expected.values())) < 100

    schema = "key long, elements array<long>, buckets array<long>, centrality long"
    sets_df = materialize(
        make_df(
            spark,
            schema,
            [(key, list(values), [7], 1) for key, values in enumerate(sets)],
        )
    )
    assert {key: key for key in expected} | dict(
        collect_rows(cluster_similar_sets(sets_df, 0.8))
    ) == expected


def test_tunes_bands_to_target_recall():
    assert tune_bands(0.8, 0.999) == (14, 4) and tune_bands(0.8, 0.99) == (12, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, 0.999)
    with pytest.raises(ValueError, match="must rise"):
        PassageRules(min_words=3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
