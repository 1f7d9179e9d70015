"""Parse landed provider board API responses and build the provider lookup.

A response is usable if its body is valid JSON with an array at `data.boards[0].items`. Each entry
of that array is a provider: its `name` is the provider code, and the `text` of its first column
value is the provider's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    get,
    octet_length,
    posexplode_outer,
    size,
    try_variant_get,
)

from claimloom.functions.json_text import parse_json_strict
from claimloom.functions.text import is_blank, parse_integer
from claimloom.operators.joins import broadcast_if_small

CELL_SCHEMA = "struct<id:string, text:string, title:string, type:string>"
ENTRY_SCHEMA = f"struct<id:string, name:string, column_values:array<{CELL_SCHEMA}>>"
BOARDS_SCHEMA = f"array<struct<items:array<{ENTRY_SCHEMA}>>>"

FETCH_ORDER = ("fetched_at", "fetch_id")
LOOKUP_COLUMNS = ("mondayapi_id", "mondayapi_code", "mondayapi_name")

# One of the latest few responses is almost always usable, so check them first to avoid parsing older ones.
_RECENT_FETCHES = 3


class BoardError(ValueError):
    """Raised when a strict load encounters a malformed board entry."""


def parse_boards(body_column: str = "body") -> Column:
    """Parse all boards in a response. Values that don't match the schema become null without affecting the rest."""
    return try_variant_get(
        parse_json_strict(col(body_column), "variant"), "$.data.boards", BOARDS_SCHEMA
    )


def with_entries(responses: DataFrame) -> DataFrame:
    """Return the `entries` of each response's first board, or null for an unusable response."""
    return responses.select(
        *FETCH_ORDER, get(parse_boards(), 0)["items"].alias("entries")
    )


def explode_entries(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per entry, with the lookup columns and a zero-based `entry_no`.

    A response without entries yields one row with a null `entry_no`, so no response is dropped;
    `usable` distinguishes an empty board from a malformed response.
    """
    entries_df = with_entries(responses).select(
        *FETCH_ORDER,
        col("entries").isNotNull().alias("usable"),
        posexplode_outer("entries").alias("entry_no", "entry"),
    )
    entry = col("entry")
    return entries_df.withColumns(
        {
            "mondayapi_id": parse_integer(entry["id"], signed=True),
            "mondayapi_code": parse_integer(entry["name"], signed=True),
            "mondayapi_name": get(entry["column_values"], 0)["text"],
        }
    )


def strict_error_conditions() -> dict[str, Column]:
    """Return the named conditions that fail a strict load, evaluated on the output of `explode_entries`."""
    entry = col("entry")
    return {
        "bad_id": col("mondayapi_id").isNull() & ~is_blank(entry["id"]),
        "bad_code": col("mondayapi_code").isNull() & ~is_blank(entry["name"]),
        "no_cell": entry["column_values"].isNull()
        | (size(entry["column_values"]) == 0),
    }


def _get_latest_valid_response(responses: DataFrame) -> tuple[DataFrame, int]:
    """Return the latest usable response, if any, and its body size in bytes."""
    newest_first = [desc(column) for column in FETCH_ORDER]
    is_usable = get(parse_boards(), 0)["items"].isNotNull()
    for candidates_df in (
        responses.orderBy(newest_first).limit(_RECENT_FETCHES),
        responses,
    ):
        latest_row = (
            candidates_df.filter(is_usable)
            .orderBy(newest_first)
            .select("fetch_id", octet_length("body"))
            .first()
        )
        if latest_row:
            fetch_id, size_bytes = latest_row
            return responses.filter(col("fetch_id") == fetch_id), size_bytes
    return responses.limit(0), 0


def _extract_entries(response: DataFrame) -> DataFrame:
    return explode_entries(response).filter(col("entry_no").isNotNull())


def build_provider_lookup(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return the id, code and name of every entry in the latest usable response, including duplicates.

    A non-numeric id or code becomes null, as does the name of an entry without column values.
    With `strict`, such an entry raises `BoardError` instead; blank ids and codes are still allowed.
    """
    entries_df = _extract_entries(_get_latest_valid_response(responses)[0])
    if strict:
        error_counts = entries_df.agg(
            *[
                count_if(rule).alias(name)
                for name, rule in strict_error_conditions().items()
            ]
        ).first()
        if any(error_counts):
            raise BoardError(
                f"the provider board has unreadable entries: {error_counts.asDict()}"
            )
    return entries_df.select(*LOOKUP_COLUMNS)


def broadcast_provider_lookup_if_small(responses: DataFrame) -> DataFrame:
    """Return the provider lookup, with a broadcast hint if its source response body is small."""
    response, size_bytes = _get_latest_valid_response(responses)
    return broadcast_if_small(
        _extract_entries(response).select(*LOOKUP_COLUMNS), size_bytes
    )
