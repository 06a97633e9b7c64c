"""Strict JSON parsing.

By default, `from_json` accepts single quotes and trailing text, keeps both entries of a duplicate key, rejects quoted
numbers, and does not distinguish a field type mismatch from malformed JSON. These expressions handle those cases.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, MapType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Randomized so that input data cannot collide with it or spoof it.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"

_OBJECT_LIKE_STRING_PATTERN = r'(:\s*")(?=\{|\\u007[bB])'
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a string into a struct with the given schema, or null unless it is exactly one complete JSON object.

    Supported field types are strings, doubles (quoted or unquoted) and maps of these. A type mismatch nulls only the
    affected value. Most inputs are parsed in one pass; those that do not match the schema are reparsed level by level.
    """
    fields = StructType.fromDDL(schema).fields

    def cast_fields(raw_struct: Column) -> Column:
        typed_cols = [
            _cast_from_string(raw_struct[field.name], field.dataType).alias(field.name)
            for field in fields
        ]
        return F.when(raw_struct.isNotNull(), F.struct(*typed_cols))

    # Once unquoted, a string that starts with a brace would be mistaken for an object. Prefix a space to disambiguate.
    escaped_text = F.regexp_replace(text, _OBJECT_LIKE_STRING_PATTERN, "$1 ")
    string_fields = _parse_complete_object(
        escaped_text, ", ".join(f"{field.name} string" for field in fields)
    )
    return F.coalesce(
        _parse_complete_object(text, schema), _bind(string_fields, cast_fields)
    )


def deduplicate_map_entries(map_col: Column) -> Column:
    """Return a parsed map's entries as an array of (`key`, `value`) structs, keeping the last value for each key."""

    def key_with_index(entry: Column, index: Column) -> Column:
        return F.struct(entry.key.alias("key"), index.alias("place"))

    def deduplicate(entries: Column) -> Column:
        def keep_last_per_key(sorted_keys: Column) -> Column:
            last_occurrences = F.filter(
                sorted_keys,
                lambda item, i: ~item.key.eqNullSafe(F.get(sorted_keys, i + 1).key),
            )
            return F.transform(
                last_occurrences, lambda item: F.get(entries, item.place)
            )

        return _bind(
            F.sort_array(F.transform(entries, key_with_index)), keep_last_per_key
        )

    has_duplicates = F.size(F.array_distinct(F.map_keys(map_col))) < F.size(map_col)
    return F.when(has_duplicates, _bind(F.map_entries(map_col), deduplicate)).otherwise(
        F.map_entries(map_col)
    )


def to_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def _parse_complete_object(text: Column, schema: str) -> Column:
    """Parse one object, using an appended sentinel to reject trailing text: it must be the next element parsed."""
    wrapped_text = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped_text,
        f"{_SENTINEL_KEY} array<struct<{schema}, {_SENTINEL_KEY} boolean>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(envelope: Column) -> Column:
        items = envelope[_SENTINEL_KEY]
        return F.when(
            envelope["broken"].isNull() & F.get(items, 1)[_SENTINEL_KEY],
            F.get(items, 0).dropFields(_SENTINEL_KEY),
        )

    return _bind(parsed, unwrap)


def _cast_from_string(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, MapType):
        string_map = F.when(
            text.startswith("{"),
            F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS),
        )
        return F.transform_values(
            string_map, lambda _, value: _cast_from_string(value, data_type.valueType)
        )
    if isinstance(data_type, DoubleType):
        # A plain cast would also accept NaN, hexadecimal and type suffixes.
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return text


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]
