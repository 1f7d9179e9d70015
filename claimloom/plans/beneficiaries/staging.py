"""Flatten a document collection into a staging table with one string or typed column per field."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    lit,
    map_keys,
    parse_json,
    posexplode,
    schema_of_variant,
    size,
    to_json,
    when,
)

from claimloom.functions.documents import STANDARD_FIELDS
from claimloom.functions.json_text import json_type
from claimloom.operators.frames import SchemaError
from claimloom.sources.documents import (
    explode_fields,
    read_documents,
    with_fields,
    with_typed_fields,
)
from claimloom.sources.stores import Location, Store, open_target

log = logging.getLogger(__name__)

# Collections with more distinct keys are rejected before anything is written. Databases allow far fewer columns.
MAX_COLUMNS = 100_000

# Spark SQL types for the inferred field types that are not stored as strings.
_STORED_TYPES = {"integer": "bigint", "number": "double", "boolean": "boolean"}


def _collect_fields(fields: DataFrame, max_columns: int) -> list[Row]:
    rows = fields.take(max_columns + 1)
    if len(rows) > max_columns:
        raise SchemaError(
            f"the documents have more than {max_columns} different keys, and each needs a column"
        )
    return rows


def column_names(fields: Iterable[str]) -> dict[str, str]:
    """Map each field to a sanitized, case-insensitively unique column name that any table format accepts."""
    used_names, column_map = {"doc_id"}, {}
    # Sort to keep names stable across loads and to give already-valid lowercase names priority in a collision.
    for field in sorted(
        fields, key=lambda field: (not re.fullmatch("[a-z0-9_]+", field), field)
    ):
        base_name = re.sub("[^A-Za-z0-9_]", "_", field) or "_"
        candidates = (base_name if n == 1 else f"{base_name}_{n}" for n in count(1))
        column_map[field] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(column_map[field].lower())
    return column_map


def flatten_collection(
    documents: DataFrame, max_columns: int = MAX_COLUMNS
) -> tuple[DataFrame, dict[str, str]]:
    """Flatten documents to one column per distinct key; return the table and the key-to-column mapping.

    All columns are strings to allow mixed types: strings are unchanged and other values are serialized as
    compact JSON. Each column's metadata stores the original key under `field`.
    """
    keys = (
        with_fields(documents)
        .select(explode(map_keys("fields")).alias("field"))
        .distinct()
    )
    column_map = column_names(row.field for row in _collect_fields(keys, max_columns))
    columns = [
        col("fields")[field].alias(name, metadata={"field": field})
        for field, name in column_map.items()
    ]
    return with_fields(documents).select("doc_id", *columns), column_map


def _stage_table(target: Store, table_name: str, df: DataFrame) -> DataFrame:
    staged = target.replace(table_name, df)
    log.info(
        "Loaded %d documents into %d columns.", staged.count(), len(staged.columns)
    )
    return staged


def beneficiaries_stage(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Overwrite the staged `beneficiaries`; return each document's standard fields and non-null field count."""
    flattened, column_map = flatten_collection(
        read_documents(spark, source), max_columns
    )
    staged = _stage_table(
        open_target(spark, target, source), "beneficiaries", flattened
    )

    def get_column_or_null(field: str) -> Column:
        return (
            col(column_map[field]) if field in column_map else lit(None).cast("string")
        ).alias(field)

    non_null_count = size(array_compact(array(*column_map.values())))
    return staged.select(
        "doc_id",
        *map(get_column_or_null, STANDARD_FIELDS),
        non_null_count.alias("filled_fields"),
    )


def infer_field_types(
    documents: DataFrame, max_columns: int = MAX_COLUMNS
) -> dict[str, str]:
    """Infer each field's type from its non-null values: `integer` (64-bit), their JSON type, or `mixed`."""
    value = col("value")
    value_type = when(schema_of_variant(value) == "BIGINT", "integer").otherwise(
        json_type(value)
    )
    types_by_field = (
        explode_fields(documents).groupBy("field").agg(collect_set(value_type))
    )

    def resolve_common_type(types: set[str]) -> str:
        if types == {"integer", "number"}:
            return "number"
        return "mixed" if len(types) > 1 else next(iter(types), "string")

    return {
        field: resolve_common_type(set(types) - {"null"})
        for field, types in _collect_fields(types_by_field, max_columns)
    }


def build_typed_table(documents: DataFrame, field_types: dict[str, str]) -> DataFrame:
    """Flatten documents to one typed column per field, storing `field` and `type` in the column metadata.

    Arrays, objects and mixed-type fields are serialized as JSON, so strings in them keep their quotes.
    """

    def cast_field(field: str) -> Column:
        text = col("fields")[field]
        variant = col("typed_fields")[field]
        if field_types[field] == "mixed":
            return when(
                schema_of_variant(variant) == "STRING", to_json(variant)
            ).otherwise(text)
        return text.cast(_STORED_TYPES.get(field_types[field], "string"))

    column_map = column_names(field_types)
    columns = [
        cast_field(key).alias(name, metadata={"field": key, "type": field_types[key]})
        for key, name in column_map.items()
    ]
    return with_typed_fields(with_fields(documents)).select("doc_id", *columns)


def unpivot_typed_table(typed_df: DataFrame, field_types: dict[str, str]) -> DataFrame:
    """Unpivot `build_typed_table` output to one row per non-null cell, with its types and a value column per type."""
    column_map = column_names(field_types)
    cell_values = array(
        *[col(name).cast("string") for name in column_map.values()]
    ).cast("array<string>")
    column_index = col("place")
    text = col("text")
    column_type = col("column_type")
    value_type = col("json_type")
    cells = typed_df.select(
        "doc_id", posexplode(cell_values).alias("place", "text")
    ).filter(text.isNotNull())
    annotated_cells = cells.withColumns(
        {
            "field": lit(list(column_map)).cast("array<string>")[column_index],
            "column_type": lit([field_types[field] for field in column_map]).cast(
                "array<string>"
            )[column_index],
        }
    )
    is_mixed = column_type == "mixed"
    is_integer = column_type == "integer"
    resolved_type = (
        when(is_mixed, json_type(parse_json(text)))
        .when(is_integer, "number")
        .otherwise(column_type)
    )
    string_value = when(is_mixed, parse_json(text).cast("string")).otherwise(text)
    return annotated_cells.withColumn("json_type", resolved_type).select(
        "doc_id",
        "field",
        column_type,
        value_type,
        when(is_integer, text.cast("bigint")).alias("integer_value"),
        when(~is_integer & (value_type == "number"), text.cast("double")).alias(
            "number_value"
        ),
        when(value_type == "string", string_value).alias("text_value"),
        when(value_type == "boolean", text == "true").alias("boolean_value"),
    )


def beneficiaries_typed_stage(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Overwrite `beneficiaries_typed` using inferred types so numbers stay numeric; return its non-null cells."""
    documents = read_documents(spark, source)
    field_types = infer_field_types(documents, max_columns)
    staged = _stage_table(
        open_target(spark, target, source),
        "beneficiaries_typed",
        build_typed_table(documents, field_types),
    )
    return unpivot_typed_table(staged, field_types)
