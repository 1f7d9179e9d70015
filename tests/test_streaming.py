"""Test that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from claimloom.functions.money import is_finite
from claimloom.sources.schemas import SCHEMAS
from claimloom.streaming import (
    stream_beneficiaries_load,
    stream_claims_enrichment,
    stream_price_scoring,
)
from claimloom.streaming.change_log import deduplicate_changes
from claimloom.streaming.runs import StreamRun
from tests.awkward import make_edge_case_tables, make_learnable_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    append_source_file,
    make_df,
    is_held_out,
    write_tables,
)

STREAMED_TABLES = {
    "stream_beneficiaries_load": ["beneficiaries"],
    "stream_change_delay_monitor": ["invoice_changes"],
    "stream_claims_enrichment": ["invoice_lines"],
    "stream_invoice_encounter_match": ["invoices", "encounters"],
    "stream_invoice_upserts": ["invoice_changes"],
    "stream_provider_daily_totals": ["invoices"],
}


def drop_last_commit(target: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commit = max(
        Path(target).glob("progress/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(spark, job, streamed_tables: list[str], source: Path, target: str):
    """Feed the job each streamed table in three chunks, in reverse order, simulating a crash after the first chunk."""
    tables = make_edge_case_tables()

    def get_chunk(table: str, index: int) -> list:
        return tables[table][
            index * len(tables[table]) // 3 : (index + 1) * len(tables[table]) // 3
        ]

    job(
        spark,
        write_tables(
            source, **tables | {table: get_chunk(table, 2) for table in streamed_tables}
        ),
        target,
    )
    drop_last_commit(target)
    for table in streamed_tables:
        append_source_file(source, table, get_chunk(table, 1))
        os.utime(append_source_file(source, table, get_chunk(table, 0)), (10**9, 10**9))
    return job(spark, str(source), target, files_per_batch=1)


def test_stream_scoring_trains_initial_model_on_empty_source(spark, empty_source):
    assert stream_price_scoring(spark, empty_source).count() == 0


def test_initial_scoring_model_beats_mean_price_baseline(spark, tmp_path):
    source = write_tables(tmp_path, **make_learnable_tables())
    predictions = (
        stream_price_scoring(spark, source).where(is_finite("price")).toPandas()
    )
    holdout_mask = predictions.invoice_linesid.map(is_held_out)
    test = predictions[holdout_mask]
    mean_price = predictions.price[~holdout_mask].mean()
    assert ((test.predicted_price - test.price) ** 2).mean() < 0.4 * (
        (mean_price - test.price) ** 2
    ).mean()


def test_enrichment_skips_materializing_headers_without_new_lines(
    spark, awkward_source, target, monkeypatch
):
    stream_claims_enrichment(spark, awkward_source, target)
    monkeypatch.setattr("claimloom.streaming.claims.materialize", None)
    assert_matches_definition(
        stream_claims_enrichment(spark, awkward_source, target),
        awkward_source,
        "claims",
    )


def test_deduplicate_changes_handles_many_duplicates(spark):
    changes = [
        (n, "D", datetime(2025, 1, 1), datetime(2025, 1, 2), 9, *[None] * 6)
        for n in (1, 2)
    ]
    duplicated_df = make_df(
        spark, SCHEMAS["invoice_changes"].toDDL(), changes[:1] * 25_000 + changes
    )
    assert_same_rows(deduplicate_changes(duplicated_df), changes)


def test_stateless_stream_batches_enable_aqe_for_skew_handling(spark, awkward_source):
    run = StreamRun(spark, awkward_source, None, "unused")
    aqe_values = []
    conf_key = "spark.sql.adaptive.enabled"
    run.for_each_batch(
        run.read("invoices"),
        lambda df: aqe_values.append(df.sparkSession.conf.get(conf_key)),
    )
    assert aqe_values == ["true"]


def test_stream_starts_on_empty_folder_and_runs_until_stopped(spark, tmp_path, target):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(
            target, f"progress/beneficiaries_live/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    source = str(tmp_path / "source")
    Path(source, "beneficiaries.parquet").mkdir(parents=True)
    assert stream_beneficiaries_load(spark, source, target).count() == 0
    append_source_file(source, "beneficiaries", [("a", "{}")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_beneficiaries_load,
            spark,
            source,
            target,
            interval="200 milliseconds",
        )
        try:
            wait_for_batch(0)
            append_source_file(source, "beneficiaries", [("b", '{"new key": 1}')])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result().select("doc_id", "other_keys"), [("a", []), ("b", ["new key"])]
    )
