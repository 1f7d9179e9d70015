"""Expected source table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from claimloom.functions.dates import utc_from_micros
from claimloom.operators.frames import SchemaError, require_columns

ID = LongType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVOICE_VALUES = dict(
    provider=ID,
    service_type=TEXT,
    diagnosed_date=TIME,
    invoice_date=TIME,
    encounter_id=ID,
    invoiced_amount=NUMBER,
)
CARD_COLUMNS = dict(id=ID, beneficiary_id=ID, status=TEXT, card_type=TEXT)

SCHEMAS = {
    "invoices": schema_of(id=ID, **INVOICE_VALUES),
    "invoice_lines": schema_of(
        id=ID, invoice_id=ID, provider=ID, name=TEXT, quantity=NUMBER, price=NUMBER
    ),
    "encounters": schema_of(
        id=ID, provider=ID, encounter_code=TEXT, started_on=TIME, member_id=ID
    ),
    "cards": schema_of(**CARD_COLUMNS),
    "card_updates": schema_of(**CARD_COLUMNS, updated_at=TIME),
    "beneficiaries": schema_of(doc_id=TEXT, doc=TEXT),
    "board_responses": schema_of(fetch_id=ID, fetched_at=TIME, body=TEXT),
    "invoice_changes": schema_of(
        change_id=ID,
        op=TEXT,
        changed_at=TIME,
        received_at=TIME,
        id=ID,
        **INVOICE_VALUES,
    ),
    "invoice_outcomes": schema_of(invoice_id=ID, decided_on=TIME, paid=FLAG),
    "invoice_entries": schema_of(invoice_id=ID, entered_at=TIME),
}

# Each table's join key in the claims join.
JOIN_KEYS = {
    "invoices": "encounter_id",
    "invoice_lines": "invoice_id",
    "encounters": "id",
    "cards": "beneficiary_id",
}

# Alternative types produced by databases and file writers that can be cast to each expected type.
_COMPATIBLE_TYPES = {
    ID: IntegralType,
    NUMBER: NumericType,
    TEXT: (CharType, VarcharType),
    TIME: DateType,
}


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select, order and cast columns to match `schema`. Raise if a column is missing or has an incompatible type."""
    require_columns(df, schema.names, table_name)
    actual_schema = df.schema
    if actual_schema == schema:
        return df
    return df.select(
        [
            _cast_column(actual_schema[field.name], field.dataType, table_name)
            for field in schema
        ]
    )


def _cast_column(
    field: StructField, expected_type: DataType, table_name: str
) -> Column:
    column = col(field.name)
    if field.dataType == expected_type:
        return column
    if expected_type == TIME and isinstance(field.dataType, TimestampType):
        return utc_from_micros(unix_micros(column)).alias(field.name)
    if isinstance(field.dataType, (NullType, _COMPATIBLE_TYPES.get(expected_type, ()))):
        return column.cast(expected_type)
    raise SchemaError(
        f"{table_name}.{field.name} is {field.dataType.simpleString()}, not {expected_type.simpleString()}"
    )
