"""Test helpers for writing source tables and comparing results with their SQL definitions."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.definitions import get_definition_sql
from claimloom.sources.schemas import SCHEMAS

# Disable partition coalescing and automatic broadcast joins so that small tables behave like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def _arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def append_source_file(
    source: Path | str, table: str, rows: Iterable[Sequence]
) -> Path:
    """Atomically add a Parquet file to a source table, so a running stream never reads a partial file."""
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[table], rows), table_dir / "_arriving")
    return (table_dir / "_arriving").rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def is_held_out(key: int) -> bool:
    """Return whether an ID belongs to the test split."""
    return int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % 100 < 20


def write_tables(source: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows to a source directory. Omitted tables are created empty."""
    for table in SCHEMAS:
        append_source_file(source, table, tables.get(table, []))
    return str(source)


def run_sql(source: str, statement: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB statement over a source directory and return its column-to-Spark-type mapping and rows."""
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return dict(zip(result.columns, types)), result.fetchall()


def reference_rows(source: str, name: str) -> list[dict]:
    """Run an SQL definition and return its rows as dicts keyed by column name."""
    columns, rows = run_sql(source, get_definition_sql(name))
    return [dict(zip(columns, row)) for row in rows]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def explain_plan(df: DataFrame) -> str:
    """Return the query plan that `explain("formatted")` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows read by Parquet scans. The DataFrame must already have been collected."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def _sort_key(row: Sequence) -> list:
    def value_key(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2,)
        return 1, float(f"{value:.9g}") if isinstance(value, float) else value

    return [value_key(value) for value in row]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    found = sorted(
        collect_rows(found) if isinstance(found, DataFrame) else found, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_definition(result: DataFrame, source: str, name: str) -> None:
    """Assert that a result matches the columns, types and rows of the SQL definition `name`."""
    columns, expected = run_sql(source, get_definition_sql(name))
    assert result.dtypes == [
        *columns.items()
    ], f"found the columns {result.dtypes}, expected {columns}"
    assert_same_rows(result, expected)
