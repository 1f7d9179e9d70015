"""Tests for sharding: hand-computed bin packing cases, and corpus-level balance, grouping and slot assignment."""

from __future__ import annotations

from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimloom.llm.jobs import build_shard_manifest
from claimloom.llm.sharding import assign_shards, pack_groups, write_shards
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, collect_rows


def varied_texts(count: int) -> list[str]:
    """Generate texts whose byte size is a poor predictor of token count."""
    rng = Random(15)
    return [
        f"{n} " + f"{'é' * rng.choice([1, 12])} " * int(rng.lognormvariate(3, 1))
        for n in range(count)
    ]


def relative_range(values) -> float:
    return (values.max() - values.min()) / values.mean()


def test_packs_group_into_feasible_shard_with_highest_dot_product():
    capacity = np.array([[10.0, 1.0], [8.0, 9.0], [1.0, 99.0]])
    assert list(pack_groups(np.array([[2.0, 0.0], [2.0, 3.0]]), capacity)) == [0, 1]
    assert list(pack_groups(np.array([[11.0, 50.0], [1.0, 1.0]]), capacity)) == [0, 2]


@pytest.mark.parametrize("lane_groups", [1000, 20_000])
def test_balances_bytes_tokens_and_rows(
    spark, like_a_cluster, monkeypatch, lane_groups
):
    monkeypatch.setattr("claimloom.llm.sharding._MIN_LANE_GROUPS", lane_groups)
    texts = varied_texts(4000)
    texts += texts[:20] * 9
    rows = assign_shards(make_documents_df(spark, enumerate(texts)), 8).toPandas()
    by_shard = rows.groupby("shard")
    assert sorted(rows.doc_id) == [*range(len(texts))] and [*by_shard.groups] == [
        *range(8)
    ]
    assert (
        relative_range(by_shard["size"].sum()) < 0.002
        and relative_range(by_shard.tokens.sum()) < 0.05
    )
    assert relative_range(by_shard.size()) < 0.05
    assert all(sorted(shard.slot) == [*range(len(shard))] for _, shard in by_shard)
    assert rows.groupby(rows.doc_id.map(texts.__getitem__)).shard.nunique().max() == 1


@pytest.mark.parametrize("hot_text, even_shards", [(None, 8), ("hot " * 100, 7)])
def test_skewed_group_is_not_split_and_bytes_stay_balanced(
    spark, hot_text, even_shards
):
    rows = assign_shards(
        make_documents_df(spark, enumerate([hot_text] * 1000 + varied_texts(2000))), 8
    ).toPandas()
    assert rows[rows.doc_id < 1000].shard.nunique() == 1
    assert (
        relative_range(rows.groupby("shard")["size"].sum().nsmallest(even_shards))
        < 0.002
    )


def test_edge_case_rows_get_unique_slots_independent_of_input_order(spark):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "b"), (4, "long " * 400_000)]
    manifest = build_shard_manifest(make_documents_df(spark, rows))
    expected = [
        (n, len(raw := (text or "").encode()) + 1, crc32(raw), "bytes", None)
        for n, text in rows
    ]
    assert_same_rows(
        manifest.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert manifest.select("shard", "slot").distinct().count() == len(rows)
    assert_same_rows(
        build_shard_manifest(make_documents_df(spark, rows[::-1]).repartition(3)),
        collect_rows(manifest),
    )


def test_writes_every_document_in_slot_order(spark, like_a_cluster, target):
    documents = make_documents_df(spark, enumerate(varied_texts(60)))
    write_shards(documents, 3, target)
    assert_same_rows(
        spark.read.parquet(target).select("document.*"), collect_rows(documents)
    )
    for shard_dir in Path(target).glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == [*range(len(slots))]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 8).count() == 0
