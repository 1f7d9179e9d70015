"""Ingest beneficiary documents as their export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, map_keys, sort_array

from claimloom.functions.documents import STANDARD_FIELDS
from claimloom.sources.documents import filter_skipped_documents
from claimloom.sources.stores import Location
from claimloom.streaming.runs import FILES_PER_BATCH, StreamRun


def normalize_documents(documents: DataFrame) -> DataFrame:
    """Extract the standard fields of non-skipped documents, listing extra keys in `other_keys` to keep the schema stable."""
    fields = col("fields")
    other_keys = sort_array(array_except(map_keys(fields), lit(list(STANDARD_FIELDS))))
    standard_columns = [fields[name].alias(name) for name in STANDARD_FIELDS]
    return filter_skipped_documents(documents).select(
        "doc_id", *standard_columns, other_keys.alias("other_keys")
    )


def stream_beneficiaries_load(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming documents to `beneficiaries_live`, so that loading them does not block the refresh."""
    run = StreamRun(
        spark, source, target, "beneficiaries_live", files_per_batch, interval
    )
    return run.append(normalize_documents(run.read("beneficiaries")))
