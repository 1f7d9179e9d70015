"""Deterministic sampling by row key, reproducible across runs and after executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    crc32,
    lit,
    nullifzero,
    shiftrightunsigned,
    xxhash64,
)

# Capped because every task holds one row of model weights per class.
MAX_CLASSES = 256


def uniform(key: Column | str, seed: int | str) -> Column:
    """Hash `key` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(key, lit(seed)), 11) / float(1 << 53)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def count_by_class(examples: DataFrame, label_col: str) -> dict:
    """Count rows per non-null label, sorted by label. Raise if there are more than `MAX_CLASSES` labels."""
    class_counts = (
        examples.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    return dict(sorted(class_counts))


def encode_label(labels: list, label_col: str) -> Column:
    """Return the zero-based index of each row's label in `labels`, or null if it is absent."""
    if not labels:
        return lit(None).cast("int")
    return (nullifzero(array_position(lit(labels), col(label_col))) - 1).cast("int")


def sample_classes(
    examples: DataFrame, label_col: str, class_counts: dict, rows_per_class: int
) -> DataFrame:
    """Return a stratified sample of `text` and `class_no`.

    Samples about `rows_per_class` rows from each class in `class_counts`. Smaller classes are kept in full.
    """
    class_no = encode_label(list(class_counts), label_col)
    fractions = lit([rows_per_class / count for count in class_counts.values()]).cast(
        "array<double>"
    )
    return examples.filter(uniform("doc_id", label_col) < fractions[class_no]).select(
        "text", class_no.alias("class_no")
    )
