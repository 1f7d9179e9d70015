"""Helpers for evaluating named row-level rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, when


def matching_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of all matching rules, in the order given."""
    return array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return coalesce(*[when(condition, name) for name, condition in rules.items()])
