"""Preview the claims table or any stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from claimloom.functions.dates import utc_from_micros
from claimloom.operators.frames import union_by_name
from claimloom.plans.claims import CLAIM_COLUMNS, ClaimInputs, claims_of
from claimloom.scratch import materialize_with_metrics
from claimloom.sources.stores import Location, open_store

# Maps each preview column to (input types, output type). Unlisted types fall back to `text_value`.
_VALUE_COLUMNS = {
    "integer_value": (IntegralType, "bigint"),
    "number_value": ((FloatType, DoubleType), "double"),
    "text_value": ((), "string"),
    "time_value": ((DateType, TimestampNTZType, TimestampType), "timestamp_ntz"),
}

# Number of recent invoices to try per requested row before falling back to all invoices.
_INVOICES_PER_ROW = 10


def _cell_struct(position: int, field: StructField) -> Column:
    value = col(f"column_{position}")
    if isinstance(field.dataType, TimestampType):
        value = utc_from_micros(unix_micros(value))
    value_col = next(
        (
            name
            for name, (types, _) in _VALUE_COLUMNS.items()
            if isinstance(field.dataType, types)
        ),
        "text_value",
    )
    return struct(
        lit(position).alias("position"),
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("data_type"),
        *[
            (value if name == value_col else lit(None)).cast(dtype).alias(name)
            for name, (_, dtype) in _VALUE_COLUMNS.items()
        ],
    )


def preview_cells(df: DataFrame, rows: int) -> DataFrame:
    """Unpivot the first `rows` rows, ordered by the first column, into one row per cell with column name and type."""
    renamed = df.toDF(
        *[f"column_{position}" for position in range(1, len(df.columns) + 1)]
    )
    order = asc_nulls_last("column_1")
    cells = array(
        *[
            _cell_struct(position, field)
            for position, field in enumerate(df.schema, start=1)
        ]
    )
    row_no = row_number().over(Window.orderBy(order)).alias("row_no")
    return (
        renamed.orderBy(order)
        .limit(rows)
        .select(row_no, cells.alias("cells"))
        .select("row_no", inline("cells"))
    )


def stored_table_preview(
    spark: SparkSession,
    source: Location,
    *,
    tables: Sequence[str] = (
        "invoices",
        "invoice_lines",
        "encounters",
        "beneficiaries",
    ),
    rows: int = 5,
) -> DataFrame:
    """Preview the schema and first rows of any stored `tables`, such as `claims`, without reading other tables."""
    store = open_store(spark, source)
    return union_by_name(
        preview_cells(store.load(name), rows).select(lit(name).alias("table_name"), "*")
        for name in tables
    )


def _newest(claims: DataFrame, rows: int) -> DataFrame:
    return claims.orderBy(desc("invoice_date"), *CLAIM_COLUMNS).limit(rows)


def claims_preview(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    rows: int = 5,
) -> DataFrame:
    """Return the latest claims by invoice date from the target's `claims` table, or build them if it is missing.

    When building, only the latest invoices are joined, unless they yield too few claims rows.
    """
    if target is not None and (store := open_store(spark, target)).has("claims"):
        return _newest(store.load("claims"), rows)
    inputs = ClaimInputs.read(spark, source)
    latest_invoices = inputs.invoices.orderBy(desc("invoice_date"), "id").limit(
        _INVOICES_PER_ROW * rows
    )
    preview, metrics = materialize_with_metrics(
        _newest(claims_of(latest_invoices, inputs), rows), rows=count("*")
    )
    return (
        preview
        if metrics["rows"] == rows
        else _newest(claims_of(inputs.invoices, inputs), rows)
    )
