"""Claims star schema for BI tools: a fact table with one row per invoice line, and three dimensions.

Surrogate keys are also persisted separately and never deleted, so they are stable across reloads and interrupted runs.
Keys are looked up on invoices and lines before the two are joined, so no dimension join shuffles the wide rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

from claimloom.functions.dates import day_of
from claimloom.functions.text import item
from claimloom.operators.joins import broadcast_if_small, join_summary
from claimloom.operators.ordered import with_row_number
from claimloom.plans.claims import ClaimInputs
from claimloom.plans.refresh.derived import deduplicate_headers
from claimloom.scratch import materialize, release
from claimloom.session import run_concurrently
from claimloom.sinks.versioned import VersionedTable
from claimloom.sources.documents import member_profiles, read_documents
from claimloom.sources.schemas import ID, TEXT, schema_of
from claimloom.sources.stores import (
    FolderStore,
    Location,
    Store,
    open_store,
    open_target_folder,
)

FACT_TABLE = "claim_facts"
MEASURES = (
    "invoice_linesid",
    "invoiceid",
    "invoice_date",
    "service_type",
    "quantity",
    "price",
)

# Column order in each dimension: surrogate key, natural key, then attributes.
DIMENSIONS = {
    "provider_dimension": schema_of(provider_key=ID, provider=ID, mondayapi_name=TEXT),
    "member_dimension": schema_of(
        member_key=ID, member_id=ID, gender=TEXT, payer_code=TEXT
    ),
    "item_dimension": schema_of(item_key=ID, item=TEXT),
}
DIMENSION_KEYS = [schema.names[0] for schema in DIMENSIONS.values()]

# Per-row overhead of a broadcast dimension, excluding its string data.
_ENTRY_BYTES = 48


class MissingDimensionError(RuntimeError):
    """A fact row references a provider, member or item that is missing from its dimension."""


def _check_dimension_keys(facts: DataFrame) -> None:
    if not facts.filter(
        " OR ".join(f"{key} IS NULL" for key in DIMENSION_KEYS)
    ).isEmpty():
        raise MissingDimensionError(
            f"{FACT_TABLE} has rows without a key in every dimension"
        )


def _broadcast_dimension_if_small(dimension: DataFrame) -> DataFrame:
    size_bytes = F.sum(
        octet_length(concat_ws("", *dimension.columns[1:])) + _ENTRY_BYTES
    )
    return broadcast_if_small(dimension, dimension.agg(size_bytes).first()[0] or 0)


def _with_surrogate_key(df: DataFrame, dimension: DataFrame) -> DataFrame:
    surrogate_key, natural_key = dimension.columns[:2]
    return join_summary(
        df,
        _broadcast_dimension_if_small(dimension.select(surrogate_key, natural_key)),
        [natural_key],
        "left",
        nulls_equal=True,
    )


@dataclass(frozen=True)
class StarSchema:
    """The fact and dimension tables in `dataset`. Assigned surrogate keys are stored under `dimension_keys` in `home`."""

    home: FolderStore
    dataset: Store

    def load(self, invoices: DataFrame, lines: DataFrame) -> None:
        """Upsert the dimensions, then publish the `lines` of the materialized, billed `invoices` as the fact table."""
        new_item_lines = _with_surrogate_key(
            lines, self._keys("item_dimension").read()
        ).filter(col("item_key").isNull())
        sources = [
            invoices,
            invoices,
            new_item_lines.join(invoices, "invoiceid", "left_semi"),
        ]
        tasks = [
            partial(self._extend, name, df) for name, df in zip(DIMENSIONS, sources)
        ]
        providers, members, items = run_concurrently(self.home.spark, tasks)
        facts = _with_surrogate_key(lines, items).join(
            _with_surrogate_key(_with_surrogate_key(invoices, providers), members),
            "invoiceid",
        )
        self.dataset.publish(
            FACT_TABLE, facts.select(*MEASURES, *DIMENSION_KEYS), _check_dimension_keys
        )

    def read(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        df = self.dataset.load(FACT_TABLE)
        # The member dimension is the most likely to need a shuffle, so join it while the rows are still narrow.
        for name in ("member_dimension", "item_dimension", "provider_dimension"):
            df = df.join(
                _broadcast_dimension_if_small(self.dataset.load(name)),
                DIMENSIONS[name].names[0],
            )
        return df.select(
            *MEASURES,
            *DIMENSION_KEYS,
            *[name for schema in DIMENSIONS.values() for name in schema.names[1:]],
        )

    def _keys(self, name: str) -> VersionedTable:
        schema = DIMENSIONS[name]
        return VersionedTable(
            self.home.spark,
            self.home.path(f"dimension_keys/{name}"),
            schema,
            [schema.names[1]],
        )

    def _extend(self, name: str, df: DataFrame) -> DataFrame:
        """Upsert `df` (SCD Type 1), assigning sequential surrogate keys to new rows, and publish the full dimension."""
        surrogate_key, natural_key, *attributes = DIMENSIONS[name].names
        table = self._keys(name)
        existing = table.read()
        changes = materialize(
            _with_surrogate_key(
                df.select(natural_key, *attributes).subtract(
                    existing.drop(surrogate_key)
                ),
                existing,
            )
        )
        if not changes.isEmpty():
            max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
            inserts = with_row_number(
                changes.filter(col(surrogate_key).isNull()).drop(surrogate_key),
                [natural_key],
                surrogate_key,
            )
            table.upsert(
                changes.dropna(subset=surrogate_key).unionByName(
                    inserts.withColumn(surrogate_key, col(surrogate_key) + max_key)
                )
            )
        release(changes)
        return self.dataset.publish(name, table.read())


def prepare_star_inputs(
    inputs: ClaimInputs, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the invoices in claims, materialized with provider and member attributes, and all lines with their `item`."""
    headers = join_summary(
        deduplicate_headers(inputs), member_profiles(documents), ["member_id"], "left"
    )
    dimension_columns = [
        "provider",
        "mondayapi_name",
        "member_id",
        "gender",
        "payer_code",
    ]
    invoices = headers.withColumnRenamed("invoiceprovider", "provider")
    lines = inputs.line_rows.withColumn("item", item("invoice_linesname"))
    billed_invoices = join_summary(
        invoices, lines.select("invoiceid").distinct(), ["invoiceid"], "left_semi"
    )
    return (
        materialize(
            billed_invoices.select(
                "invoiceid", "invoice_date", "service_type", *dimension_columns
            )
        ),
        lines,
    )


def claims_star_schema(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    warehouse: Location | None = None,
    history_before: str = "2024-07-01",
) -> DataFrame:
    """Publish `claim_facts` and provider, member and item dimensions with stable surrogate keys; return them joined.

    Tables are written to `warehouse` if set, otherwise to the target. If the fact table does not exist yet,
    invoices dated before `history_before` are backfilled first, so dashboards have data during the full load.
    """
    target_store = open_target_folder(spark, target, source)
    star = StarSchema(target_store, open_store(spark, warehouse or target_store))
    invoices, lines = prepare_star_inputs(
        ClaimInputs.read(spark, source), read_documents(spark, source)
    )
    if not star.dataset.has(FACT_TABLE):
        star.load(
            invoices.filter(
                day_of("invoice_date") < date.fromisoformat(history_before)
            ),
            lines,
        )
    star.load(invoices, lines)
    return star.read()
