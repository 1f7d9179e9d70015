"""A versioned Parquet table that supports upserts by key and remains readable during writes.

Every write goes to a new numbered folder and is committed only once Spark writes its `_SUCCESS`
marker, so an interrupted job leaves the previous state intact. A `full` folder is a snapshot of the
table. A `patch` folder holds only the changed keys, which keeps write cost proportional to the size
of the change, and a `merged` folder compacts all earlier patches. This module never deletes files;
`superseded` lists the folders a retention job may expire. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from claimloom.operators.frames import create_empty_df, last_per_key, union_by_name
from claimloom.operators.joins import join_summary
from claimloom.operators.keys import KeyFilter
from claimloom.sinks.folders import (
    find,
    success_marker_writer,
    next_version_path,
    size_in_bytes,
)

# Patches are merged on read, so they are compacted once there are more than MAX_PATCHES. Compaction
# rewrites the full snapshot only if the patches exceed MAX_PATCH_SHARE of its size.
MAX_PATCHES = 16
MAX_PATCH_SHARE = 0.25

_REMOVED = "_removed"
_STORED = "_stored"
_VERSION = "_version"


class VersionedTable:
    """A versioned table stored under `folder`. Rows that share a `key` are replaced together.

    An `ordered` table is sorted by key, which adds a sort to each write but enables data skipping on lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        ordered: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.ordered = ordered

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        return self._current(lambda df: df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df` on whichever key columns it contains.

        `keys_df` must include the first key column, an integer. Rows are filtered on it at scan time, before any shuffle.
        """
        if not self.exists():
            return self.read()
        join_keys = [name for name in self.key if name in keys_df.columns]
        key_filter = KeyFilter.of(keys_df, self.key[0])
        keys_df = keys_df.select(join_keys).distinct()
        candidates_df = self._current(lambda df: key_filter.narrow(df, self.key[0]))
        return join_summary(
            candidates_df, keys_df, join_keys, "left_semi", nulls_equal=True
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the written rows."""
        return self._write(rows.select(self.schema.names), "full")

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> DataFrame:
        """Upsert `rows` by key and return the written rows. Keys in `remove` are deleted unless also in `rows`."""
        if not self.exists():
            return self.replace(rows)
        change_dfs = [rows.select(*self.schema.names, lit(False).alias(_REMOVED))]
        if remove is not None:
            change_dfs.append(remove.select(*self.key, lit(True).alias(_REMOVED)))
        patch_df = self._write(union_by_name(change_dfs), "patch")
        self._limit_patches()
        return patch_df.filter(~col(_REMOVED)).drop(_REMOVED)

    def improvements(
        self, rows: DataFrame, keep_greatest: Sequence[Column | str]
    ) -> DataFrame:
        """Return the greatest of `rows` per key by `keep_greatest`, unless a stored row is greater or equal."""
        if not self.exists():
            return last_per_key(rows, self.key, keep_greatest)
        union_df = union_by_name(
            [
                rows.withColumn(_STORED, lit(False)),
                self.lookup(rows).withColumn(_STORED, lit(True)),
            ]
        )
        return (
            last_per_key(union_df, self.key, [*keep_greatest, _STORED])
            .filter(~col(_STORED))
            .drop(_STORED)
        )

    def merge(
        self, rows: DataFrame, keep_greatest: Sequence[Column | str]
    ) -> DataFrame:
        """Upsert the rows selected by `improvements` and return the written rows."""
        return self.upsert(self.improvements(rows, keep_greatest))

    def superseded(self) -> list[str]:
        """List the folders that new readers don't need: old versions, and incomplete writes before the latest commit."""
        live_versions = self._live_versions()
        folders = find(self.spark, f"{self.folder}/[0-9]*")
        return [
            folder
            for folder in folders
            if live_versions
            and folder < live_versions[-1]
            and folder not in live_versions
        ]

    def _live_versions(self) -> list[str]:
        versions = []
        for marker in find(self.spark, f"{self.folder}/[0-9]*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            retained_versions = {"full": [], "merged": versions[:1], "patch": versions}[
                folder.rpartition(".")[2]
            ]
            versions = [*retained_versions, folder]
        return versions

    def _current(self, scan_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        versions = self._live_versions()
        if not versions:
            return create_empty_df(self.spark, self.schema)
        snapshot_df = scan_filter(
            self.spark.read.schema(self.schema).parquet(versions[0])
        )
        if len(versions) == 1:
            return snapshot_df
        changes_df = self._newest(
            [scan_filter(self._patch(folder)) for folder in versions[1:]]
        )
        unchanged_df = join_summary(
            snapshot_df,
            changes_df.select(self.key).distinct(),
            self.key,
            "left_anti",
            nulls_equal=True,
        )
        return union_by_name([unchanged_df, changes_df.filter(~col(_REMOVED))]).select(
            self.schema.names
        )

    def _patch(self, folder: str) -> DataFrame:
        return self.spark.read.schema(
            StructType(list(self.schema)).add(_REMOVED, "boolean")
        ).parquet(folder)

    def _newest(self, patches: list[DataFrame]) -> DataFrame:
        """Return each key's rows from the latest patch that contains the key."""
        if len(patches) == 1:
            return patches[0]
        changes_df = union_by_name(
            patch.withColumn(_VERSION, lit(version))
            for version, patch in enumerate(patches)
        )
        latest_versions_df = changes_df.groupBy(self.key).agg(
            F.max(_VERSION).alias(_VERSION)
        )
        return join_summary(
            changes_df,
            latest_versions_df,
            [*self.key, _VERSION],
            "left_semi",
            nulls_equal=True,
        ).drop(_VERSION)

    def _limit_patches(self) -> None:
        snapshot_folder, *patch_folders = self._live_versions()
        if len(patch_folders) <= MAX_PATCHES:
            return
        patch_bytes = sum(size_in_bytes(self.spark, folder) for folder in patch_folders)
        if patch_bytes > MAX_PATCH_SHARE * size_in_bytes(self.spark, snapshot_folder):
            self.replace(self.read())
        else:
            self._write(
                self._newest([self._patch(folder) for folder in patch_folders]),
                "merged",
            )

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        folder = f"{next_version_path(self.spark, self.folder)}.{kind}"
        success_marker_writer(rows.orderBy(self.key) if self.ordered else rows).parquet(
            folder
        )
        return self.spark.read.schema(rows.schema).parquet(folder)
