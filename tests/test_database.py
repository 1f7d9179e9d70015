"""Test the JDBC requests that JdbcStore passes to Spark, using in-process DuckDB instead of a database server."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from claimloom.operators.frames import union_by_name
from claimloom.sources.database import JdbcStore
from tests.support import assert_same_rows

# Dummy connection settings for these tests.
CONNECTION = {
    "url": "jdbc:postgresql://database.invalid/claims",
    "user": "loader",
    "password": "made-up",
}
KEYS = ["a", "b", "c", "d", "o'e", "o'f", "x", "y", None]


@pytest.fixture
def requests(spark, monkeypatch):
    """Record the options of each JDBC request to two mock tables: invoices (IDs 10-19) and documents (string keys)."""
    calls, database = [], duckdb.connect()
    database.execute("CREATE TABLE invoices AS FROM range(10, 20) ids(id)")
    database.execute("CREATE TABLE documents AS SELECT unnest(?) AS doc_id", [KEYS])

    def record_options(self, **options):
        calls.append(options)
        return self

    def run_query(query):
        return spark.createDataFrame(database.sql(query).to_arrow_table())

    def fake_load(self):
        return run_query(calls[-1].get("query") or f"FROM {calls[-1]['dbtable']}")

    def fake_jdbc(self, url, table, predicates, properties):
        calls.append({"predicates": predicates, **properties})
        return union_by_name(
            run_query(f"FROM {table} WHERE {predicate}") for predicate in predicates
        )

    monkeypatch.setattr(DataFrameReader, "options", record_options)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    monkeypatch.setattr(DataFrameWriter, "options", record_options)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: None)
    with database:
        yield calls


def test_read_is_range_partitioned_by_id(spark, requests, caplog):
    caplog.set_level("DEBUG", "claimloom")
    store = JdbcStore(spark, CONNECTION, connections=4)
    assert store.has("Invoices") and not store.has("claims")
    store.load("invoices")
    partition_options = dict(
        dbtable="invoices",
        partitioncolumn="id",
        lowerbound="10",
        upperbound="19",
        numpartitions="4",
    )
    assert requests[-1].items() >= (CONNECTION | partition_options).items()
    assert CONNECTION["password"] not in f"{caplog.text} {store!r} {store.address}"


def test_string_key_predicates_read_each_row_exactly_once(spark, requests):
    assert_same_rows(
        JdbcStore(spark, CONNECTION, connections=4).load("documents"), zip(KEYS)
    )
    assert len(requests[-1]["predicates"]) == 3


def test_caller_options_override_defaults(spark, requests):
    store = JdbcStore(
        spark,
        CONNECTION
        | {"numPartitions": "7", "partitionColumn": "id", "upperBound": "99"},
    )
    store.replace("invoices", spark.range(3))
    assert requests[0]["numpartitions"] == "7" and "partitioncolumn" not in requests[0]
    assert (
        requests[-1].items()
        >= dict(numpartitions="7", lowerbound="10", upperbound="99").items()
    )


def test_write_uses_batch_size_and_connection_limit(spark, requests):
    JdbcStore(spark, CONNECTION | {"batchsize": "500"}, connections=4).replace(
        "invoices", spark.range(3)
    )
    assert (
        requests[0].items()
        >= dict(dbtable="invoices", batchsize="500", numpartitions="4").items()
    )
