"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.shipping import ship_package

# Target text size per slice. Limits memory use, since intermediate arrays take tens of bytes per character.
SLICE_BYTES = 1 << 19

# Return type of a task function: equal-length NumPy or Arrow arrays, keyed by column name.
Arrays = dict[str, np.ndarray | pa.Array]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from `arrays` with the columns and types of `schema`."""
    return pa.record_batch({name: arrays[name] for name in schema.names}).cast(schema)


def to_list_array(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group structs into `count` lists. `parent_indices` maps each struct to its list and must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of at most `limit` bytes plus one text each. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[1]
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Arrays], output_ddl: str
) -> DataFrame:
    """Apply `func` to each slice of a DataFrame with a `text` column. `func` may return any number of rows."""
    ship_package(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                yield to_record_batch(func(batch[rows]), schema)

    return df.mapInArrow(process_batches, output_ddl)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Arrays],
    fields: str,
    limit: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap `func` in an Arrow UDF that returns one struct per text."""
    ship_package(spark)
    schema = arrow_schema(fields)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            to_record_batch(func(texts[rows]), schema)
            for rows in slice_by_bytes(texts, limit)
        ]
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(process_texts, StructType.fromDDL(fields))


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by the integer column `key` into one batch per key value."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.unique(batch[key].to_numpy(), return_index=True)[1]
        for start, end in pairwise([*group_starts, len(batch)]):
            if pending and pending[0][key][0] != batch[key][start]:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:end])
    if pending:
        yield pa.concat_batches(pending)
