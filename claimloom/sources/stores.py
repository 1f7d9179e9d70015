"""Storage backends for named tables: a folder of Parquet or JSON files, or a catalog database.

Jobs accept their source and target as either a store or a path, which is opened as a `FolderStore`.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, json_object_keys, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from claimloom.operators.frames import SchemaError
from claimloom.scratch import create_scratch_folder
from claimloom.session import apply_default_settings, run_concurrently
from claimloom.sinks.folders import (
    check_replaceable,
    exists,
    has_files,
    move,
    next_version_path,
    qualify_path,
    overwrite_parquet,
    overwrite_writer,
)
from claimloom.sources.schemas import JOIN_KEYS, SCHEMAS, conform_to_schema

# Matches the index columns that pandas adds to Parquet files.
_INDEX_COLUMN = re.compile(r"__index_level_[0-9]+__")

# A validation callback that receives the table as read back and raises if it is invalid.
Check = Callable[[DataFrame], None]


def accept_any(table: DataFrame) -> None:
    """Accept any table without validation."""


class Store(ABC):
    """A collection of named tables."""

    def __init__(self, spark: SparkSession):
        self.spark = apply_default_settings(spark)

    @property
    @abstractmethod
    def address(self) -> object:
        """An identifier that compares equal for stores that point to the same tables."""

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def load(self, name: str) -> DataFrame:
        """Load the table with all of its columns."""

    @abstractmethod
    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite the table and return it as read back."""

    @abstractmethod
    def publish(
        self, name: str, rows: DataFrame, check: Check = accept_any
    ) -> DataFrame:
        """Like `replace`, but keep the old table live until the new version is written and has passed `check`."""

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a source table and conform it to its expected schema, or to `schema` if given, dropping extra columns."""
        return conform_to_schema(self.load(name), schema or SCHEMAS[name], name)

    def read_whole(self, name: str) -> DataFrame:
        """Read a source table and validate it against its expected schema, keeping all original columns and types."""
        df = self.load(name)
        conform_to_schema(df, SCHEMAS[name], name)
        return df

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several source tables, running file listing and schema validation concurrently."""
        return run_concurrently(
            self.spark, [partial(self.read, name) for name in names]
        )


class FolderStore(Store):
    """Tables stored as `<folder>/<name>.parquet`, each a single file or a folder of files, on any file system.

    Publishing stages the new version under `<folder>/_versions` and archives the old one there. Nothing is deleted.
    """

    _EXTENSION = "parquet"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def address(self) -> str:
        return qualify_path(self.spark, self.folder)

    def path(self, name: str) -> str:
        """Return the path of an artifact in this folder that is not a plain table."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return exists(self.spark, self._table_path(name))

    def load(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self._table_path(name))
        return df.drop(*filter(_INDEX_COLUMN.fullmatch, df.columns))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        return overwrite_parquet(rows, self._table_path(name))

    def publish(
        self, name: str, rows: DataFrame, check: Check = accept_any
    ) -> DataFrame:
        table_path = self._table_path(name)
        check_replaceable(self.spark, table_path)
        staging_store = type(self)(
            self.spark, next_version_path(self.spark, self.path(f"_versions/{name}"))
        )
        check(staging_store.replace(name, rows))
        if self.has(name):
            move(self.spark, table_path, staging_store.path("replaced"))
        move(self.spark, staging_store._table_path(name), table_path)
        return self._read_as(name, rows.schema)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Like `read`, but stream existing and newly arriving files. The folder may initially be empty."""
        table_path = self._table_path(name)
        schema = (
            self.load(name).schema
            if has_files(self.spark, table_path)
            else SCHEMAS[name]
        )
        # Use a glob so that the path can be either a single file or a folder.
        stream_df = (
            self._arrivals(files_per_batch)
            .schema(schema)
            .parquet(self._table_path(f"{{{name}}}"))
        )
        return conform_to_schema(stream_df, SCHEMAS[name], name)

    def _table_path(self, name: str) -> str:
        return self.path(f"{name}.{self._EXTENSION}")

    def _read_as(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._table_path(name))

    def _arrivals(self, files_per_batch: int) -> DataStreamReader:
        # By default, Spark ignores new files with a timestamp more than a week older than the latest file's.
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )


class JsonStore(FolderStore):
    """Tables stored as JSON Lines in `<folder>/<name>.json`, the landing format for exports and API responses.

    A `doc` or `body` may be raw nested JSON and is read as a string. Missing keys become null. The job fails
    if a key is missing from every record or a record does not match the table's types.
    """

    _EXTENSION = "json"
    _OPTIONS = {
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    }

    def load(self, name: str) -> DataFrame:
        return self.spark.read.options(**self._OPTIONS).json(self._table_path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        self._require_keys(name, schema or SCHEMAS[name])
        return self._read_as(name, schema or SCHEMAS[name])

    def read_whole(self, name: str) -> DataFrame:
        extra_fields = [
            field
            for field in self.load(name).schema
            if field.name not in SCHEMAS[name].names
        ]
        return self.read(name, StructType([*SCHEMAS[name], *extra_fields]))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        table_path = self._table_path(name)
        overwrite_writer(rows, table_path).options(**self._OPTIONS).json(
            table_path, ignoreNullFields=False
        )
        return self._read_as(name, rows.schema)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        self._require_keys(name, SCHEMAS[name])
        reader = self._arrivals(files_per_batch).options(**self._OPTIONS)
        return reader.json(self._table_path(f"{{{name}}}"), SCHEMAS[name])

    def _read_as(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.options(**self._OPTIONS).json(
            self._table_path(name), schema
        )

    def _require_keys(self, name: str, schema: StructType) -> None:
        """Raise if a key is missing from every record of a non-empty table. Each scan stops at its first match."""
        keys_df = (
            self.spark.read.text(self._table_path(name))
            .select(json_object_keys("value").alias("keys"))
            .dropna()
        )
        missing_keys = set(schema.names)
        row = keys_df.first()
        while row and (missing_keys := missing_keys - set(row["keys"])):
            row = keys_df.where(arrays_overlap("keys", lit(list(missing_keys)))).first()
            if not row:
                raise SchemaError(f"{name} lacks the columns {sorted(missing_keys)}")


class CatalogStore(Store):
    """Tables in one database of the session catalog, where SQL and BI tools can query them by name.

    With `buckets`, source tables are bucketed by their join key so that downstream jobs avoid a shuffle.
    Buckets cannot be split, so use this only for sources without key skew.

    Every write goes to a new folder under `_versions` in the database location, and the table name is then
    repointed to it. Folders from earlier and interrupted writes are retained.
    """

    def __init__(self, spark: SparkSession, database: str, buckets: int | None = None):
        super().__init__(spark)
        self.database = database
        self.buckets = buckets

    @property
    def address(self) -> tuple[str, str]:
        return "catalog", self.database.lower()

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def load(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        return self.publish(name, rows)

    def publish(
        self, name: str, rows: DataFrame, check: Check = accept_any
    ) -> DataFrame:
        writer, join_key = rows.write, JOIN_KEYS.get(name)
        if self.buckets and join_key:
            writer = (
                rows.repartition(self.buckets, join_key)
                .write.bucketBy(self.buckets, join_key)
                .sortBy(join_key)
            )
        target_table = f"{self.database}.{name}"
        staging_table = f"{self.database}.{name}__incoming"
        versions_path = f"{self.spark.catalog.getDatabase(self.database).locationUri}/_versions/{name}"
        writer.saveAsTable(
            staging_table,
            mode="overwrite",
            path=next_version_path(self.spark, versions_path),
        )
        check(self.spark.table(staging_table))
        self.spark.sql(f"DROP TABLE IF EXISTS {target_table}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")
        return self.load(name)


Location = str | Store


def open_store(spark: SparkSession, location: Location) -> Store:
    """Return `location` if it is already a store, otherwise open it as a `FolderStore`."""
    return location if isinstance(location, Store) else FolderStore(spark, location)


def open_target(
    spark: SparkSession, target: Location | None, source: Location
) -> Store:
    """Open a job's output store, defaulting to a session-scoped scratch folder."""
    if target is None:
        return FolderStore(spark, create_scratch_folder(spark))
    store = open_store(spark, target)
    if store.address == open_store(spark, source).address:
        raise ValueError(
            "the target must differ from the source, whose tables it would replace"
        )
    return store


def require_folder_store(store: Store) -> FolderStore:
    """Return `store`, or raise if it is not a `FolderStore`. Jobs that read or write files cannot use a database."""
    if not isinstance(store, FolderStore):
        raise TypeError(f"this job needs a folder, not a {type(store).__name__}")
    return store


def open_target_folder(
    spark: SparkSession, target: Location | None, source: Location
) -> FolderStore:
    """Like `open_target`, for jobs that write files."""
    return require_folder_store(open_target(spark, target, source))
