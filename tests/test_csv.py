"""Test exact CSV round trips using synthetic strings of special characters."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import cycle, product

from pyspark.sql.functions import col

from claimloom.sinks.csv import (
    export_table,
    read_export,
    read_numbered_extract,
    write_extract,
)
from tests.support import assert_same_rows, make_df, collect_rows

TEXTS = ["".join(chars) for chars in product(["", *'",\\\r\n \t#\0\ufeffé'], repeat=3)]
NUMBERS = [0.1, 1 / 3, 1e300, 5e-324, -0.0, math.nan, -math.inf, None]
TIMES = [
    datetime.min,
    datetime.max,
    datetime(1582, 10, 10),
    datetime(2024, 3, 10, 2, 30),
    None,
]


def test_export_round_trip_preserves_values_except_empty_strings(spark, target):
    rows = list(zip(TEXTS, cycle(NUMBERS), cycle(TIMES), reversed(TEXTS)))
    df = make_df(
        spark, "first string, number double, time timestamp_ntz, last string", rows
    )
    export_table(df, target)
    expected = [
        (first or None, number, time, last or None)
        for first, number, time, last in rows
    ]
    assert sorted(
        map(repr, collect_rows(read_export(spark, target, df.schema)))
    ) == sorted(map(repr, expected))


def test_extract_preserves_row_order_across_files(spark, like_a_cluster, target):
    rows = [
        (row_number, *texts)
        for row_number, texts in enumerate(zip(TEXTS, reversed(TEXTS)), start=1)
    ]
    df = make_df(spark, "key bigint, first string, last string", reversed(rows))
    fields = ["first", "last"]
    assert write_extract(
        df, "key", {name: col(name) for name in fields}, target
    ) == len(rows)
    assert_same_rows(read_numbered_extract(spark, target, fields), rows)
