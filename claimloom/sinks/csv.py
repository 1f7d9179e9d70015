"""CSV output: typed exports that round-trip, and sorted text extracts."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    input_file_name,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from claimloom.operators.frames import create_literal_df
from claimloom.operators.ordered import index_in_partition
from claimloom.scratch import materialize, materialize_with_metrics
from claimloom.sinks.folders import overwrite_writer

_RECORD_SEPARATOR = "\r\n"

# Override Spark's defaults: escape quotes by doubling, and preserve spaces, line breaks and NULs in fields.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_STRICT_READ_OPTIONS = {"multiLine": "true", "mode": "FAILFAST"}


def export_table(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Overwrite `folder` with `df` as CSV. Nulls and empty strings are both written as empty fields."""
    overwrite_writer(df, folder).options(
        **_EXPORT_OPTIONS, emptyValue="", compression=compression
    ).csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any header or record that doesn't match `schema`."""
    return (
        spark.read.schema(schema)
        .options(**_EXPORT_OPTIONS, **_STRICT_READ_OPTIONS, enforceSchema="false")
        .csv(folder)
    )


def write_extract(
    df: DataFrame,
    sort_col: str,
    fields: dict[str, Column],
    folder: str,
    header: bool = True,
) -> int:
    """Overwrite `folder` with CSV files of `fields`, globally sorted by `sort_col` when read in filename order.

    Records end in CRLF, and each file starts with the header if enabled. Returns the number of records.
    Spark's CSV writer would also convert line feeds inside fields to CRLF, so the records are
    formatted with a column expression and written as text.
    """
    # Sorting scans its input twice, so materialize the records first to format them only once.
    formatted = df.select(
        col(sort_col).alias("key"),
        _format_record(list(fields.values())).alias("record"),
    )
    records, metrics = materialize_with_metrics(formatted, count=count("*"))
    header_line = _format_header(list(fields)) if header else ""
    if header and not metrics["count"]:
        lines = create_literal_df(
            df.sparkSession,
            "line string",
            [(header_line.removesuffix(_RECORD_SEPARATOR),)],
        )
    else:
        ordered = records.repartitionByRange("key").sortWithinPartitions("key")
        lines = ordered.select(
            concat(when(index_in_partition() == 0, header_line).otherwise(""), "record")
        )
    overwrite_writer(lines, folder).options(
        lineSep=_RECORD_SEPARATOR, maxRecordsPerFile=0
    ).text(folder)
    return metrics["count"] or 0


def read_extract(
    spark: SparkSession, folder: str, fields: Sequence[str], header: bool = True
) -> DataFrame:
    """Read an extract as string columns, returning empty fields as empty strings."""
    schema = StructType(
        [StructField(f"_{index}", StringType()) for index in range(len(fields))]
    )
    options = {**_DIALECT, **_STRICT_READ_OPTIONS, "lineSep": _RECORD_SEPARATOR}
    records = spark.read.schema(schema).options(**options, header=header).csv(folder)
    return records.select(
        [
            coalesce(raw_col, lit("")).alias(field)
            for raw_col, field in zip(schema.names, fields)
        ]
    )


def read_numbered_extract(
    spark: SparkSession, folder: str, fields: Sequence[str], header: bool = True
) -> DataFrame:
    """Read an extract and add `record_no`, a 1-based row number across its files in filename order."""
    position_cols = {
        "_file": input_file_name(),
        "_place": monotonically_increasing_id(),
    }
    records = materialize(
        read_extract(spark, folder, fields, header).withColumns(position_cols)
    )
    # Each file is read by one task, so its row IDs are consecutive and need only one offset. There is at
    # most one file per shuffle partition, which bounds the size of this window and broadcast.
    offset = F.sum(count("*")).over(Window.orderBy("_file")) - F.max("_place")
    joined = records.join(
        broadcast(records.groupBy("_file").agg(offset.alias("_shift"))), "_file"
    )
    return joined.select((col("_place") + col("_shift")).alias("record_no"), "*").drop(
        *position_cols, "_shift"
    )


def _format_record(values: list[Column]) -> Column:
    # Also quote a record that consists of a single empty field; otherwise it would be a blank line.
    quoting_pattern = '[,"\r\n]' if len(values) > 1 else '[,"\r\n]|\\A\\z'
    quote = lit('"')

    def format_field(value: Column) -> Column:
        quoted = concat(quote, replace(value, quote, lit('""')), quote)
        return when(value.rlike(quoting_pattern), quoted).otherwise(value)

    return concat_ws(",", *map(format_field, values))


def _format_header(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=_RECORD_SEPARATOR).writerow(fields)
    return buffer.getvalue()
