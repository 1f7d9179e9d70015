"""Drop or replicate documents according to decisions keyed by `doc_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from claimloom.operators.joins import broadcast_if_small
from claimloom.scratch import materialize_with_metrics

# Size of one (doc_id, copies) row in a broadcast table.
_DECISION_BYTES = 48


def replicate_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Repeat each row according to the `copies` value for its `doc_id`, leaving all columns unchanged.

    `decisions` must have at most one row per id. Documents with no decision or a null id are kept once.
    Texts are shuffled only if the decisions with `copies` other than 1 are too large to broadcast.
    """
    changes = decisions.filter(col("copies") != 1).select(
        "doc_id", col("copies").cast("int")
    )
    changes, metrics = materialize_with_metrics(
        changes.hint("rebalance"), rows=count("*")
    )
    nested = documents.select("doc_id", struct("*").alias("row"))
    joined = nested.join(
        broadcast_if_small(changes, (metrics["rows"] or 0) * _DECISION_BYTES),
        "doc_id",
        "left",
    )
    return joined.select(
        "row", explode(array_repeat(lit(0), coalesce("copies", lit(1))))
    ).select("row.*")
