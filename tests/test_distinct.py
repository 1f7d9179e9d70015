"""Test that distinct row counts are exact regardless of how duplicates are distributed."""

from __future__ import annotations

import math
import re
from itertools import product

import pytest

from claimloom.plans.refresh.full import table_shape
from claimloom.scratch import materialize
from tests.support import make_df


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_detects_duplicates_within_and_across_batches(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rows = list(
        product(
            [None, 1, 2], [None, "", "a", "A"], [None, 0.0, -0.0, math.nan, -math.nan]
        )
    )
    df = make_df(
        spark, "id bigint, name string, price double", [(3, "a", 1.0)] * 2 + rows * 2
    )
    assert tuple(table_shape("lines", materialize(df.coalesce(1))).first()) == (
        "lines",
        122,
        37,
        3,
    )


def test_colocated_rows_are_not_shuffled(spark):
    df = materialize(
        spark.range(30_000, numPartitions=2).selectExpr(
            "id div 6 id", "string(id div 2) name"
        )
    )
    shape_df = table_shape("lines", df)
    assert [tuple(row) for row in shape_df.collect()] == [("lines", 30_000, 15_000, 2)]
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    execution_id = status_store.executionsList().last().executionId()
    plan = status_store.planGraph(execution_id).makeDotFile(
        status_store.executionMetrics(execution_id)
    )
    assert (
        0
        < sum(
            int(n.replace(",", ""))
            for n in re.findall(r"shuffle records written: ([\d,]+)", plan)
        )
        < 100
    )
