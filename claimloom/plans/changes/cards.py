"""The current cards table: one row per card and beneficiary, maintained by upserting update batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.operators.frames import union_by_name
from claimloom.sinks.versioned import VersionedTable
from claimloom.sources.schemas import CARD_COLUMNS, TEXT, TIME, schema_of
from claimloom.sources.stores import (
    FolderStore,
    Location,
    open_store,
    open_target_folder,
)

CARD_KEY = ("id", "beneficiary_id")
CURRENT_CARDS_SCHEMA = schema_of(**CARD_COLUMNS, updated_at=TIME, source=TEXT)


def has_card_key() -> Column:
    """Check that both the card ID and the beneficiary ID are non-null."""
    return col("id").isNotNull() & col("beneficiary_id").isNotNull()


def to_current_schema(df: DataFrame, source: str) -> DataFrame:
    """Conform rows from the card file ('cards') or an update batch ('update') to the current cards schema."""
    updated_at = col("updated_at") if source == "update" else lit(None).cast(TIME)
    return df.select(
        *CARD_COLUMNS, updated_at.alias("updated_at"), lit(source).alias("source")
    )


class CurrentCards:
    """The stored cards table. A fixed row precedence makes upserts idempotent and independent of batch order."""

    def __init__(self, target: FolderStore):
        self.table = VersionedTable(
            target.spark,
            target.path("cards_current"),
            CURRENT_CARDS_SCHEMA,
            CARD_KEY,
            ordered=True,
        )

    def upsert(self, batch: DataFrame) -> None:
        """Upsert a batch. Prefer updates over the card file, then the latest, then the greatest status and type."""
        precedence = [col("source") == "update", "updated_at", "status", "card_type"]
        self.table.merge(batch.filter(has_card_key()), keep_greatest=precedence)


def cards_upsert(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Upsert the card file and its updates into the cards table; write rows with null keys to `cards_quarantine`."""
    source_store = open_store(spark, source)
    target_store = open_target_folder(spark, target, source)
    batch = union_by_name(
        [
            to_current_schema(source_store.read("cards"), "cards"),
            to_current_schema(source_store.read("card_updates"), "update"),
        ]
    )
    target_store.replace("cards_quarantine", batch.filter(~has_card_key()))

    current_cards = CurrentCards(target_store)
    current_cards.upsert(batch)
    return current_cards.table.read()
