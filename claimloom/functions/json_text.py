"""Strict parsing of JSON text whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    transform,
    transform_values,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark parses numbers with a fraction or exponent as doubles. To preserve their text, quote them first and prefix a
# sentinel of Unicode noncharacters, which are reserved for internal use. The pattern skips strings and integers.
_NUMBER_SENTINEL = "\ufdd0\ufdd1"
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*[,\]}])"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once."""
    return get(transform(array(value), func), 0)


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse JSON as `data_type`; return null unless the entire text is one valid value of that type.

    Spark stops parsing after the first value and ignores the rest. Wrapping the text in an array with a
    dummy second element turns trailing content into a syntax error or an unexpected array length.
    """
    wrapped = from_json(
        concat(lit("["), text, lit(",{}]")), f"array<{data_type}>", _STRICT_JSON_OPTIONS
    )
    return _evaluate_once(
        wrapped, lambda values: when(size(values) == 2, get(values, 0))
    )


def _deduplicate_keys(fields: Column) -> Column:
    """Deduplicate a parsed object's keys, keeping the last value for each."""
    keys = map_keys(fields)
    deduped = F.filter(
        map_entries(fields),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(
        size(array_distinct(keys)) < size(keys), map_from_entries(deduped)
    ).otherwise(fields)


def _strip_number_sentinels(_: Column, value: Column) -> Column:
    stripped = regexp_replace(value, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1")
    return when(value.contains(_NUMBER_SENTINEL), stripped).otherwise(value)


def parse_string_fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map, with non-string values as compact JSON.

    Numbers are preserved exactly as written, and duplicate keys keep their last value. A key with JSON null maps
    to null, which distinguishes it from a missing key. Return an empty map if the text is not a JSON object.
    """
    parsed = parse_json_strict(
        regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'),
        "map<string,string>",
    )
    fields = transform_values(
        _evaluate_once(parsed, _deduplicate_keys), _strip_number_sentinels
    )
    return coalesce(fields, create_map().cast("map<string,string>"))


def parse_variant_fields(text: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse a JSON object's top-level fields into a map of variants, or a struct of just `keys` if given.

    Duplicate keys keep their last value. Return null if the text is not a JSON object.
    """
    if keys is None:
        return _evaluate_once(
            parse_json_strict(text, "map<string,variant>"), _deduplicate_keys
        )
    return parse_json_strict(
        text, f"struct<{', '.join(f'{key}: variant' for key in keys)}>"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(is_variant_null(value), "null")
        .when(sql_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(sql_type))
        .when(value.isNotNull(), "number")
    )


def text_of(value: Column, *types: str) -> Column:
    """Cast a variant to a string if it has one of the SQL `types`; otherwise return null."""
    return when(schema_of_variant(value).isin(*types), value.cast("string"))


def get_integer_field(value: Column, key: str) -> Column:
    """Return the field `key` of a variant object if it is a JSON integer; otherwise return null."""
    field = try_variant_get(value, f"$.{key}", "variant")
    return when(schema_of_variant(field) == "BIGINT", field.cast("bigint"))
