"""Serialize and parse the JSON snapshot of a cleaned record, stored in each movie's ``raw_row``."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)

# Maps each snapshot key to its cleaned source column.
SNAPSHOT_KEYS = {
    "movies": "title",
    "genre": "genre",
    "rating": "rating",
    "one-line": "synopsis",
    "votes": "votes",
    "runtime": "runtime",
    "gross": "gross",
    "movie_id": "movie_key",
    "start_year": "year_start",
    "end_year": "year_end",
    "director": "director",
    "stars": "stars",
}

# Randomly generated per process so it cannot collide with stored text.
_END_SENTINEL = uuid.uuid4().hex

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def snapshot_values() -> Column:
    """Return all snapshot fields except the movie key as a struct, which is cheaper to shuffle than JSON text."""
    return struct(
        *(column for column in SNAPSHOT_KEYS.values() if column != "movie_key")
    )


def snapshot_from_values(values_col: str, movie_key: Column) -> Column:
    """Build a JSON snapshot from a :func:`snapshot_values` column. Return null if the struct is null."""
    values_struct = col(values_col)
    return when(
        values_struct.isNotNull(),
        to_snapshot(
            lambda name: movie_key if name == "movie_key" else values_struct[name]
        ),
    )


def to_snapshot(get_column: Callable[[str], Column] = col) -> Column:
    """Serialize the cleaned columns as a JSON object, including null fields."""
    fields = struct(
        *(get_column(column).alias(key) for key, column in SNAPSHOT_KEYS.items())
    )
    return to_json(fields, {"ignoreNullFields": "false"})


def _wrap_with_sentinel(text: Column | str) -> Column:
    return concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))


def parse_json_with_sentinel(text: Column | str) -> Column:
    """Parse text as the first element of a JSON array that ends with a sentinel.

    Spark's parser ignores trailing content after a complete value. The sentinel makes it detectable.
    """
    return try_parse_json(_wrap_with_sentinel(text))


def unwrap_parsed_json(parsed_col: str, data_type: str) -> Column:
    """Extract the value from :func:`parse_json_with_sentinel`, or null if the text was not exactly one JSON value."""
    is_single_value = try_variant_get(parsed_col, "$[1]", "string") == _END_SENTINEL
    return when(is_single_value, try_variant_get(parsed_col, "$[0]", data_type))


def parse_json_with_duplicate_keys(text: Column) -> Column:
    """Parse snapshot fields into a variant, allowing duplicate keys. Return null unless the whole text is valid JSON.

    Spark's variant parser rejects duplicate keys unless the session allows them. This keeps each key's last value.
    """
    elements = from_json(
        _wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    fields = from_json(
        text,
        ", ".join(f"`{key}` variant" for key in SNAPSHOT_KEYS),
        _STRICT_JSON_OPTIONS,
    )
    return when(get(elements, 1) == _END_SENTINEL, to_variant_object(fields))


def _get_typed_field(
    snapshot: Column | str, key: str, json_types: str, data_type: str
) -> Column:
    value = try_variant_get(snapshot, f"$['{key}']", "variant")
    return when(
        schema_of_variant(value).rlike(f"^(?:{json_types})"), value.try_cast(data_type)
    )


def get_string_field(snapshot: Column | str, key: str) -> Column:
    """Return the string at ``key``, or null for any other JSON type."""
    return _get_typed_field(snapshot, key, "STRING", "string")


def get_integer_field(snapshot: Column | str, key: str) -> Column:
    """Return the integer at ``key``, or null for any other JSON type."""
    return _get_typed_field(snapshot, key, "BIGINT", "bigint")


def get_number_field(
    snapshot: Column | str, key: str, data_type: str = "double"
) -> Column:
    """Return the number at ``key``, or null for any other JSON type or if it does not fit in ``data_type``."""
    return _get_typed_field(snapshot, key, "BIGINT|DECIMAL|DOUBLE", data_type)
