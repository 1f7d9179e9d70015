"""Tests for detecting benchmark contamination, verbatim or with substituted parameters. All questions are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from claimloom.llm.decontamination import drop_contaminated, flag_contaminated
from claimloom.llm.jobs import benchmark_contamination
from tests.llm.corpus import make_documents_df, random_text, table
from tests.support import assert_same_rows, collect_rows

QUESTION = (
    "{} walks {} to the market with {} every morning. After a short rest {} walks back alone, while {} takes "
    "the bus for {}. How far does {} walk in total?"
)
ORIGINAL = QUESTION.format(
    "Alice", "3 miles", "Bob", "Alice", "Bob", "2 dollars", "she"
)
REWORDED = QUESTION.format(
    "Mary Ann", "1,200.5 km", "Zoë", "Mary Ann", "Zoë", "seven euros", "he"
)
FILLER = random_text(Random(13), 40)
BENCHMARK = [
    (5, ORIGINAL),
    (9, ORIGINAL),
    (6, "name the largest moon there is"),
    (7, "Why?"),
    (8, None),
    (None, ""),
]

# Each case is (text, expected benchmark item ID, whether it is a template match).
CASES = [
    (f"{FILLER} {ORIGINAL} {FILLER}", 5, False),
    (ORIGINAL.upper().replace(" ", " |\n"), 5, False),
    (ORIGINAL.lower()[:90], 5, False),
    (f"{random_text(Random(14), 100_000)} {ORIGINAL}", 5, False),
    (f"Question: {REWORDED} {FILLER}", 5, True),
    (
        QUESTION.format("Bob", "2 miles", "Alice", "Bob", "Alice", "3 tokens", "he"),
        5,
        True,
    ),
    ("Quiz: Name the largest moon there is!", 6, False),
    (
        QUESTION.format("Carl", "4 km", "Dana", "Emil", "Finn", "5 euros", "he"),
        None,
        False,
    ),
    (
        QUESTION.format("Carl", "4 km", "Carl", "Carl", "Carl", "4 km", "he"),
        None,
        False,
    ),
    ("Carl walks 4 km to the market with Dana on Sundays.", None, False),
    ("Why? 1 2 3 Alice Bob 4 5 6 miles", None, False),
    (FILLER, None, False),
    ("", None, False),
    (None, None, False),
]


@pytest.mark.parametrize("filter_bits", [1, 21])
def test_flags_verbatim_and_template_matches_regardless_of_filter_size(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr("claimloom.llm.decontamination._MAX_FILTER_BITS", filter_bits)
    indexed_cases = [*enumerate(CASES), (0, CASES[0]), (None, (ORIGINAL, None, False))]
    documents_df = make_documents_df(
        spark, [(n, text) for n, (text, *_) in indexed_cases]
    )
    flagged_df = flag_contaminated(documents_df, table(spark, "benchmark", BENCHMARK))
    expected = [
        (n, item_id is not None, item_id, reworded)
        for n, (_, item_id, reworded) in indexed_cases
    ]
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "item_id", "reworded"), expected
    )


def test_number_heavy_questions_fully_match_with_substituted_parameters(spark):
    goods = "{} apples, {} pears, {} plums and {} figs for {} dollars"
    templates = [
        f"{{name}} buys {goods}. What does {{name}} pay per fruit?",
        f"Find the mean price if {{name}} sells {goods}.",
        f"Sort the list {', '.join(['{}'] * 40)} by size.",
    ]
    items = [template.format(*range(3, 43), name="Tom") for template in templates]
    reworded = [template.format(*range(50, 90), name="Ida") for template in templates]
    inconsistent = [template.format(*[7] * 40, name="Ida") for template in templates]
    texts = [
        *reworded,
        *(f"{FILLER}. {text} {FILLER}" for text in reworded),
        *inconsistent,
        goods.format(*range(5)),
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)),
        table(spark, "benchmark", enumerate(items)),
    )
    expected = [(n, n % 3, 1.0, True) for n in range(6)] + [
        (n, None, 0.0, False) for n in range(6, 10)
    ]
    assert_same_rows(
        flagged_df.select("doc_id", "item_id", "coverage", "reworded"), expected
    )


def test_flags_only_sample_documents_containing_benchmark_items(
    spark, like_a_cluster, sample_source
):
    items = [
        row.text
        for row in spark.read.parquet(f"{sample_source}/benchmark.parquet").collect()
    ]
    documents = spark.read.parquet(f"{sample_source}/documents.parquet").collect()
    expected = [
        (row.doc_id, 1.0)
        for row in documents
        if any(item in row.text for item in items)
    ]
    assert expected
    assert_same_rows(
        benchmark_contamination(spark, sample_source).filter("contaminated")[
            "doc_id", "coverage"
        ],
        expected,
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(2, FILLER), (2, FILLER), (3, None)]
    documents_df = make_documents_df(spark, [(1, REWORDED), (1, REWORDED), *clean_rows])
    decontaminated_df = drop_contaminated(
        documents_df, table(spark, "benchmark", BENCHMARK)
    )
    assert_same_rows(
        decontaminated_df, collect_rows(make_documents_df(spark, clean_rows))
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, ORIGINAL)]), table(spark, "benchmark", [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), table(spark, "benchmark", BENCHMARK)
        ).count()
        == 0
    )
