"""Utilities for output folders on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches what Spark writes to an output folder: data files, markers, checksums, and staging and partition folders.
_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc,.spark-staging-*,*=*}"


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _glob_status(spark: SparkSession, pattern: str):
    file_system, path = hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    return len(_glob_status(spark, pattern)) > 0


def has_files(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file or contains one at any depth. The location must exist."""
    file_system, path = hadoop_path(spark, location)
    return file_system.listFiles(path, True).hasNext()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder."""
    file_system, path = hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version's path in `folder`, numbered after all existing versions, including incomplete ones."""
    names = [path.rpartition("/")[2] for path in find(spark, f"{folder}/[0-9]*")]
    next_version = max((int(name.partition(".")[0]) for name in names), default=0) + 1
    return f"{folder}/{next_version:010d}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, so equivalent paths compare equal."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Move a file or folder within one file system. The destination must not exist."""
    file_system, path = hadoop_path(spark, location)
    if exists(spark, destination) or not file_system.rename(
        path, hadoop_path(spark, destination)[1]
    ):
        raise OSError(f"cannot move {location} to {destination}")


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless `folder` is missing or holds only Spark output, so a mistyped path can't delete unrelated files."""
    file_system, path = hadoop_path(spark, folder)
    has_other_files = len(_glob_status(spark, f"{folder}/*")) > len(
        _glob_status(spark, f"{folder}/{_SPARK_OUTPUT_GLOB}")
    )
    if has_other_files or file_system.isFile(path):
        raise FileExistsError(
            f"{folder} holds files that are not earlier output; refusing to replace it"
        )


def overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites previous output in `folder` and writes a _SUCCESS marker."""
    check_replaceable(df.sparkSession, folder)
    return (
        success_marker_writer(df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )


def success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that writes a _SUCCESS marker once all output is committed."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def overwrite_parquet(
    df: DataFrame, folder: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table in `folder` and return a DataFrame that reads from it."""
    overwrite_writer(df, folder).parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write one small file, such as a report page."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
