"""Text normalization and integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim, upper, when

# Valid service types for an invoice.
SERVICE_TYPES = (
    "OUTPATIENT",
    "INPATIENT",
    "PHARMACY",
    "LABORATORY",
    "DENTAL",
    "OPTICAL",
)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_category(text: Column | str) -> Column:
    """Trim and uppercase a service type, status or card type."""
    return upper(trim(text))


def is_active(status: str = "status") -> Column:
    """Return whether a card's normalized status is ACTIVE. The result is never null."""
    return normalize_category(status).eqNullSafe("ACTIVE")


def item(name: str = "name") -> Column:
    """Trim and lowercase a line item's name; return null if the result is empty."""
    return null_if_empty(lower(trim(name)))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def parse_integer(text: Column, *, signed: bool) -> Column:
    """Parse 1 to 18 ASCII digits, allowing surrounding spaces and, if `signed`, a sign; return null if invalid."""
    sign = "[+-]?" if signed else ""
    return when(text.rlike(rf"\A *{sign}[0-9]{{1,18}} *\z"), trim(text).cast("bigint"))
