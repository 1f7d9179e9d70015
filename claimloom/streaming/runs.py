"""Shared streaming utilities: file ingestion, checkpointing and exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from claimloom.operators.frames import create_empty_df
from claimloom.sinks.folders import (
    exists,
    find,
    success_marker_writer,
    next_version_path,
)
from claimloom.sinks.versioned import VersionedTable
from claimloom.sources.stores import (
    Location,
    require_folder_store,
    open_store,
    open_target_folder,
)

# Maximum files per micro-batch, so an interruption while processing a backlog loses at most one batch of work.
FILES_PER_BATCH = 10_000


class StreamRun:
    """A run of the streaming query that writes `table` to the target, checkpointed in `progress/<table>`."""

    def __init__(
        self,
        spark: SparkSession,
        source: Location,
        target: Location | None,
        table: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ):
        self.spark = spark
        self.source = require_folder_store(open_store(spark, source))
        self.target = open_target_folder(spark, target, source)
        self.folder = self.target.path(table)
        self._progress = self.target.path(f"progress/{table}")
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def read(self, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return self.source.stream(table, self._files_per_batch)

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append the stream to a Parquet table and return the table. The sink's log hides uncommitted batches."""
        self._run(stream_df.writeStream.format("parquet").option("path", self.folder))
        return self.spark.read.schema(stream_df.schema).parquet(self.folder)

    def append_batches(
        self,
        stream_df: DataFrame,
        func: Callable[[DataFrame], DataFrame],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each cached micro-batch, write the result to `<batch>/<attempt>`, and return the table.

        Only attempts with a `_SUCCESS` marker are read, and a batch that already has one is skipped on replay.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_path = f"{self.folder}/{batch_id:010d}"
            if exists(self.spark, f"{batch_path}/*/_SUCCESS"):
                return
            try:
                success_marker_writer(func(batch_df.persist())).parquet(
                    next_version_path(self.spark, batch_path)
                )
            finally:
                batch_df.unpersist()

        self._run(stream_df.writeStream.foreachBatch(write_batch))
        committed = [
            marker.removesuffix("/_SUCCESS")
            for marker in find(self.spark, f"{self.folder}/*/*/_SUCCESS")
        ]
        return (
            self.spark.read.schema(schema).parquet(*committed)
            if committed
            else create_empty_df(self.spark, schema)
        )

    def upsert(self, aggregated_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Upsert the updated groups of a streaming aggregation into a table and return the table.

        Rows hold totals rather than increments, so replaying a batch after a restart is idempotent.
        """
        table = VersionedTable(
            self.spark, self.folder, aggregated_df.schema, key_columns
        )
        self.for_each_batch(aggregated_df, table.upsert)
        return table.read()

    def for_each_batch(
        self, stream_df: DataFrame, func: Callable[[DataFrame], object]
    ) -> None:
        """Call `func` on each micro-batch's new or updated rows. The last batch may be replayed after a restart."""
        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: func(batch_df)
            )
        )

    def _run(self, writer: DataStreamWriter) -> None:
        query = (
            writer.option("checkpointLocation", self._progress)
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
