"""Column expressions for extracting values from a beneficiary document's parsed top-level fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    floor,
    format_string,
    lit,
    map_contains_key,
    rpad,
    when,
)

from claimloom.functions.dates import seconds_between, utc_from_micros
from claimloom.functions.json_text import get_integer_field
from claimloom.functions.text import parse_integer

# The flag that excludes a document from extracts, the placeholder for a missing field, the
# substring that identifies date keys, and the fields extracted by default.
SKIP_KEY = "TO_SKIP"
SKIP_VALUE = "VALUE_TO_SKIP"
MISSING_TEXT = "Null"
DATE_KEY_MARKER = "DATE"
STANDARD_FIELDS = ("name", "gender", "payer_code", "id")

MAX_INSTANT_SECONDS = 4_000_000_000
MAX_INSTANT_NANOSECONDS = 999_999_999


def skip_reason(fields: Column) -> Column:
    """Return why a document is excluded from extracts ('null' or 'value'), or null if it is included."""
    flag = fields[SKIP_KEY]
    return when(flag == SKIP_VALUE, "value").when(
        map_contains_key(fields, SKIP_KEY) & flag.isNull(), "null"
    )


def parse_member_id(fields: Column) -> Column:
    """Parse the member id from a document's numeric or string `id`; return null if it is invalid."""
    return parse_integer(fields["id"], signed=False)


def format_extract_field(fields: Column, key: str) -> Column:
    """Format a field for an extract, using `MISSING_TEXT` for a missing key and an empty string for JSON null."""
    return when(
        map_contains_key(fields, key), coalesce(fields[key], lit(""))
    ).otherwise(MISSING_TEXT)


def parse_timestamp(value: Column) -> Column:
    """Parse a {"_seconds": s, "_nanoseconds": n} variant as a UTC timestamp; return null if it is invalid."""
    seconds = get_integer_field(value, "_seconds")
    nanoseconds = get_integer_field(value, "_nanoseconds")
    in_range = seconds.between(0, MAX_INSTANT_SECONDS) & nanoseconds.between(
        0, MAX_INSTANT_NANOSECONDS
    )
    return when(
        in_range, utc_from_micros(seconds * 1_000_000 + floor(nanoseconds / 1000))
    )


def to_local_time(utc: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return convert_timezone(lit("UTC"), lit(zone), utc)


def offset_minutes(utc: Column, zone: str) -> Column:
    """Return the UTC offset of `zone` in minutes at the given time, including daylight saving time."""
    return (seconds_between(utc, to_local_time(utc, zone)) / 60).cast("int")


def format_local_time(utc: Column, zone: str) -> Column:
    """Format as local time with a UTC offset, e.g. 2024-07-01 12:00:00+02:00. Microseconds are omitted if zero."""
    offset = offset_minutes(utc, zone)
    local = to_local_time(utc, zone).cast("string")
    return concat(
        when(
            local.contains("."), rpad(local, len("yyyy-mm-dd hh:mm:ss.ffffff"), "0")
        ).otherwise(local),
        when(offset < 0, "-").otherwise("+"),
        format_string("%02d:%02d", floor(F.abs(offset) / 60), F.abs(offset) % 60),
    )
