"""Tests for the vectorized array helpers against pure Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.tasks import slice_by_bytes, rebatch_by_key
from claimloom.llm.words import HashIndex, SpanHasher, Words

TEXTS = st.lists(st.none() | st.text("aAbé1 .\n中😀", max_size=12), max_size=5)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_spans_match_regex_tokenization(texts):
    words = Words(pa.array(texts, pa.string()))
    matches = [
        (n, match)
        for n, text in enumerate(texts)
        for match in regex.finditer("中|[aAbé1]+", text or "")
    ]
    indices = np.arange(len(words))
    assert list(zip(words.owners, *words.spans(indices, indices))) == [
        (n, *match.span()) for n, match in matches
    ]
    lowercased = [match[0].lower() for _, match in matches]
    assert (
        len(set(zip(lowercased, words.hashes)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


def test_span_hash_is_independent_of_offset():
    def hash_span(values, start, end):
        return SpanHasher(np.array(values, np.uint64))(
            np.array([start]), np.array([end])
        )[0]

    assert (
        hash_span([1, 2, 3], 0, 3)
        == hash_span([9, 9, 1, 2, 3, 9], 2, 5)
        != hash_span([1, 3, 2], 0, 3)
    )


def test_hash_index_finds_only_indexed_hashes():
    query_indices, entry_indices = HashIndex(np.array([7, 2**63, 3], np.uint64)).find(
        np.array([3, 4, 2**64 - 1, 2**63], np.uint64)
    )
    assert (list(query_indices), list(entry_indices)) == ([0, 3], [2, 1])
    assert len(HashIndex(np.empty(0, np.uint64)).find(np.array([1], np.uint64))[0]) == 0


@given(TEXTS)
@settings(deadline=None, database=None)
def test_slices_cover_all_rows_and_exceed_byte_limit_by_at_most_one_text(texts):
    chunks = [
        texts[row_slice]
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), limit=8)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(filter(None, chunk[:-1])).encode()) <= 8 for chunk in chunks)


def test_rebatch_merges_key_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 3])
    ]
    assert [
        group["key"].to_pylist() for group in rebatch_by_key(iter(batches), "key")
    ] == [[1], [2, 2, 2], [3, 3]]
