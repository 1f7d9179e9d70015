"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from claimloom.llm.components import find_connected_components
from claimloom.llm.jobs import near_duplicates
from claimloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    connected_components,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def test_fingerprints_and_groups_match_reference(spark, like_a_cluster, tmp_path):
    rng = Random(1)
    originals = [random_text(rng, 300), random_text(rng, 400)]
    texts = [
        replace_random_words(rng, original, edits)
        for original in originals
        for edits in [0, 1, 2] * 9
    ]
    texts += [
        None,
        "",
        " \t\x0b",
        "One",
        "one TWO",
        "É b c",
        "é b c",
        "a\xa0b c d",
        "a b c d",
        random_text(rng, 60_000),
    ]
    rows = [(n - 3, text, None) for n, text in enumerate(texts)]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text, _ in rows}
    groups = reference_groups(fingerprints, 3)
    assert len(set(groups.values())) < len(set(fingerprints.values()))

    rows += rows[:2]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id, *_ in rows
    ]
    assert_same_rows(
        near_duplicates(spark, write_corpus(spark, tmp_path, documents=rows)), expected
    )


@pytest.mark.parametrize(
    "distance, count", [(0, 1), (1, 1), (2, 1), (3, 1), (3, 10**7), (4, 1)]
)
def test_edges_connect_fingerprints_within_hamming_distance_for_any_cell_count(
    spark, distance, count
):
    rng, values = Random(distance), set()
    for num_flips in [*range(1, 6)] * 8:
        base = rng.getrandbits(64)
        values |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)),
        }
    fingerprints = dict(enumerate(values))
    nodes = make_df(
        spark,
        "node long, fingerprint long",
        [(n, v - (v >> 63 << 64)) for n, v in fingerprints.items()],
    )
    assert connected_components(
        fingerprints, collect_rows(find_near_duplicate_edges(nodes, count, distance))
    ) == reference_groups(fingerprints, distance)


def test_connects_dense_group_without_emitting_all_pairs(spark):
    nodes = make_df(
        spark,
        "node long, fingerprint long",
        [(0, 0), *((bit + 1, 1 << bit) for bit in range(63))],
    )
    edges = collect_rows(find_near_duplicate_edges(nodes, 64))
    assert (
        set(connected_components(range(64), edges).values()) == {0}
        and len(edges) < 64 * 63 / 4
    )


def test_components_match_reference_when_edges_are_contracted_in_many_partitions(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("claimloom.llm.components.LINKS_AT_ONCE", 50)
    rng = Random(19)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    components = find_connected_components(
        make_df(spark, "a long, b long", edges).repartition(4)
    )
    assert_same_rows(
        components,
        [
            pair
            for pair in connected_components(range(300), edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rng = Random(2)
    a, b = random_text(rng, 30), random_text(rng, 30)
    documents = make_documents_df(
        spark, [(5, a), (2, a), (2, a), (9, b), (7, None), (8, ""), (None, a)]
    )
    expected = make_documents_df(spark, [(2, a), (9, b), (7, None), (None, a)])
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_same_rows(deduplicated, collect_rows(expected))


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
