"""Corpus tables and their expected schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.sources.schemas import ID, TEXT, schema_of
from claimloom.sources.stores import Location, open_store

CORPUS_SCHEMAS = {
    "documents": schema_of(doc_id=ID, text=TEXT),
    "labels": schema_of(doc_id=ID, quality=ID, toxic=ID),
    "benchmark": schema_of(item_id=ID, text=TEXT),
    "pages": schema_of(page_id=ID, url=TEXT, html=TEXT),
    "conversations": schema_of(conv_id=ID, turn=ID, role=TEXT, text=TEXT),
}


def read_table(
    spark: SparkSession, source: Location, name: str, *text_columns: str
) -> DataFrame:
    """Read a corpus table, validating and selecting its expected columns plus any extra `text_columns`."""
    extra_schema = schema_of(**dict.fromkeys(text_columns, TEXT))
    return open_store(spark, source).read(
        name, StructType([*CORPUS_SCHEMAS[name], *extra_schema])
    )
