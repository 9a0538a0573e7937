"""Strict, field-by-field parsing of untrusted JSON.

Spark's parser is lenient: it ignores trailing content after the first value, coerces numbers to strings
and accepts many timestamp formats. These expressions accept only the expected types and formats.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "__end_of_text"


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse ``text`` into a struct with a variant per key, or null unless it is exactly one JSON object.

    The text is parsed as the first element of an array, followed by a sentinel holding the text's digest.
    The text can't contain its own digest, so the sentinel matches only if the object has no trailing content.
    """
    fields = [StructField(key, VariantType()) for key in keys] + [
        StructField(_SENTINEL_KEY, StringType())
    ]
    digest = F.md5(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(f', {{"{_SENTINEL_KEY}": "'), digest, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, ArrayType(StructType(fields)), _STRICT_JSON_OPTIONS)

    def get_first_if_valid(items: Column) -> Column:
        return F.when(F.get(items, 1)[_SENTINEL_KEY] == digest, F.get(items, 0))

    # Binding the array to a lambda variable makes Spark parse the text once instead of once per reference.
    return F.get(F.transform(F.array(parsed), get_first_if_valid), 0)


def set_json_integer(text: Column, key: str, value: Column) -> Column:
    """Set ``key`` to ``value`` in the JSON object ``text``, preserving the values and order of the other keys."""
    entries = F.map_entries(
        F.from_json(text, MapType(StringType(), VariantType()), _STRICT_JSON_OPTIONS)
    )

    def format_member(name: Column, json_value: Column) -> Column:
        return F.concat(
            F.to_json(name.cast("variant")),
            F.lit(": "),
            F.coalesce(json_value, F.lit("null")),
        )

    def rewrite_entry(entry: Column) -> Column:
        return F.when(entry.key == key, new_member).otherwise(
            format_member(entry.key, F.to_json(entry.value))
        )

    new_member = format_member(F.lit(key), value.cast("string"))
    members = F.transform(entries, rewrite_entry)
    members = F.when(F.array_contains(members, new_member), members).otherwise(
        F.array_append(members, new_member)
    )
    return F.concat(F.lit("{"), F.array_join(members, ", "), F.lit("}"))


def is_present(variant: Column) -> Column:
    """Return true unless the key is missing or its value is JSON null."""
    return variant.isNotNull() & ~F.is_variant_null(variant)


def json_string(variant: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_integer(variant: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.cast("bigint"))


def json_time(variant: Column, separator: str) -> Column:
    """Parse a date, ``separator`` and time with up to six fractional digits as ``timestamp_ntz``; null if invalid."""
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(?:\.\d{{1,6}})?\z"
    return F.regexp_extract(json_string(variant), pattern, 0).try_cast("timestamp_ntz")
