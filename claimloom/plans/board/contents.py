"""Flatten provider board responses and check for entries that would break or corrupt a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, posexplode

from claimloom.functions.text import is_blank
from claimloom.operators.rules import matching_rule_names
from claimloom.sources.board import (
    parse_boards,
    explode_entries,
    strict_error_conditions,
)
from claimloom.sources.stores import Location, open_store


def extract_board_cells(responses: DataFrame) -> DataFrame:
    """Explode each response to one row per board, entry and column value."""
    boards = responses.select(
        "fetch_id", posexplode(parse_boards()).alias("board_no", "board")
    )
    entries = boards.select(
        "fetch_id", "board_no", posexplode("board.items").alias("entry_no", "entry")
    )
    cells = entries.select(
        "*", posexplode("entry.column_values").alias("cell_no", "cell")
    )
    return cells.select(
        "fetch_id",
        "board_no",
        "entry_no",
        "cell_no",
        col("entry.id").alias("entry_id"),
        col("entry.name").alias("entry_name"),
        col("cell.id").alias("cell_id"),
        col("cell.title").alias("title"),
        col("cell.type").alias("cell_type"),
        col("cell.text").alias("cell_text"),
    )


def provider_board_cells(spark: SparkSession, source: Location) -> DataFrame:
    """Flatten every landed response to its column values so that all board columns can be queried."""
    return extract_board_cells(open_store(spark, source).read("board_responses"))


def find_board_errors(responses: DataFrame) -> DataFrame:
    """Return one row per unusable response (`entry_no` -1) and one per entry and error in usable responses."""
    # Each window partition is bounded by one response body, which already fit in a single value.
    first_entry_no = F.min("entry_no").over(
        Window.partitionBy("fetch_id", "mondayapi_code")
    )
    entries = explode_entries(responses).withColumn("first_with_code", first_entry_no)
    error_conditions = strict_error_conditions() | {
        "blank_code": is_blank(col("entry.name")),
        "repeated_code": col("mondayapi_code").isNotNull()
        & (col("entry_no") > col("first_with_code")),
    }
    entry_rules = {
        name: col("entry_no").isNotNull() & condition
        for name, condition in error_conditions.items()
    }
    return entries.select(
        "fetch_id",
        coalesce("entry_no", lit(-1)).alias("entry_no"),
        explode(matching_rule_names(entry_rules | {"unusable": ~col("usable")})).alias(
            "fault"
        ),
    )


def provider_board_faults(spark: SparkSession, source: Location) -> DataFrame:
    """List the responses and entries that would fail a strict lookup load or cause join fan-out in claims."""
    return find_board_errors(open_store(spark, source).read("board_responses"))
