"""Tests for deduplicating short texts and passages made of short lines. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from claimloom.llm.passages import remove_repeated_passages
from tests.llm.corpus import make_documents_df, random_text

RANDOM = Random(7)
PASSAGE, POEM, VERSES, LINE, OWN, NOTICE = (
    random_text(RANDOM, num_words) for num_words in (60, 60, 60, 20, 45, 6)
)
SHORT_TEXTS = [f"{random_text(RANDOM, num_words)}." for num_words in (1, 4, 5, 12, 39)]


def wrap_lines(text: str, width: int, changed: int | None = None) -> str:
    words = [
        "other" if pos == changed else word for pos, word in enumerate(text.split())
    ]
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


TEXTS = {
    0: f"{random_text(RANDOM, 45)}\n{NOTICE}",
    1: PASSAGE,
    2: wrap_lines(POEM, 3),
    3: wrap_lines(VERSES, 6),
    4: f"{random_text(RANDOM, 45)}\n{LINE}",
    5: f"{OWN}\n{NOTICE}",
    11: wrap_lines(PASSAGE, 30, changed=30),
    12: wrap_lines(POEM, 4, changed=30),
    13: "\n".join(
        [
            random_text(RANDOM, 30),
            wrap_lines(VERSES, 6, changed=32),
            random_text(RANDOM, 30),
        ]
    ),
    14: "\n".join(
        [
            random_text(RANDOM, 30),
            wrap_lines(LINE, 20, changed=19),
            random_text(RANDOM, 30),
        ]
    ),
    15: f"{OWN}\n{NOTICE}",
    **{100 * copy + n: text for copy in (1, 2) for n, text in enumerate(SHORT_TEXTS)},
    **{300 + n: wrap_lines(text.upper(), 2) for n, text in enumerate(SHORT_TEXTS)},
}


@pytest.fixture(scope="module")
def cleaned(spark) -> dict:
    return {
        row.doc_id: row
        for row in remove_repeated_passages(
            make_documents_df(spark, TEXTS.items())
        ).collect()
    }


def test_removes_near_duplicates_regardless_of_line_breaks(cleaned):
    assert [
        (cleaned[n].text, [span.kept_in for span in cleaned[n].removed])
        for n in (11, 12)
    ] == [("", [1]), ("", [2])]


def test_removes_repeated_short_lines_and_keeps_surrounding_lines(cleaned):
    for doc_id, remaining in ((13, ["other"]), (14, [])):
        before, *_, after = TEXTS[doc_id].split("\n")
        assert cleaned[doc_id].text.split() == [
            *before.split(),
            *remaining,
            *after.split(),
        ]


def test_duplicate_short_texts_are_emptied(cleaned):
    for n, text in enumerate(SHORT_TEXTS):
        assert (cleaned[100 + n].text, cleaned[100 + n].shared_chars) == (
            text,
            len(text),
        )
        for duplicate in (cleaned[200 + n], cleaned[300 + n]):
            assert (duplicate.text, duplicate.removed[0].kept_in) == ("", 100 + n)


def test_isolated_boilerplate_line_is_kept_and_does_not_mask_duplicate_source(cleaned):
    assert [cleaned[n].text for n in range(6)] == [TEXTS[n] for n in range(6)]
    assert (
        cleaned[0].shared_chars,
        cleaned[15].text,
        cleaned[15].removed[0].kept_in,
    ) == (0, "", 5)
