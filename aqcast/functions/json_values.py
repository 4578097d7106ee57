"""Strict JSON parsing: accept only complete documents, and only fields of the expected type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    sha1,
    struct,
    to_json,
    try_variant_get,
    when,
)

from aqcast.functions.arrays import let
from aqcast.functions.numbers import finite

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'


def parse_json_strict(text: Column, value_type: str) -> Column:
    """Parse text as ``value_type``, or return null unless it is one complete JSON value of that type.

    ``from_json`` alone returns partial results for a truncated document and ignores trailing
    content. Wrapping the text as the first of two fields in an envelope detects both. The keys
    derive from the text's own hash, which it cannot contain, so no input can forge the envelope.
    Declare a field as ``variant`` if a type mismatch should invalidate only that field.
    """

    def parse(digest: Column) -> Column:
        prefix = concat(lit('{"items":{"'), digest, lit('":'))
        suffix = concat(lit(',"'), digest, lit('.":null}}'))
        envelope = from_json(
            concat(prefix, text, suffix),
            f"items map<string, {value_type}>, broken string",
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"},
        )
        expected_keys = array(digest, concat(digest, lit(".")))
        return let(
            envelope,
            lambda parsed: when(
                parsed["broken"].isNull()
                & (map_keys(parsed["items"]) == expected_keys),
                map_values(parsed["items"])[0],
            ),
        )

    return let(sha1(text), parse)


def mask_string_elements(text: Column) -> Column:
    """Mask string elements of JSON arrays so that they cannot be mistaken for objects.

    Parsed as ``array<string>``, an object and a JSON-encoded object are indistinguishable. The
    latter has escaped quotes, so strings are emptied only if the text contains a backslash.
    """
    field_pattern = rf"{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN})?"
    masked = regexp_replace(
        text, rf'({field_pattern})|("){_STRING_BODY_PATTERN}"', "$1$2$2"
    )
    return when(text.contains("\\"), masked).otherwise(text)


def parse_json_fields(text: Column, struct_type: str) -> Column:
    """Parse a flat JSON object into a struct, with null for each missing or mistyped field."""
    return from_json(text, struct_type, _STRICT_JSON_OPTIONS)


def json_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_integer(variant: Column) -> Column:
    """Return the variant's value if it is a JSON integer of up to 64 bits, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def json_number(variant: Column) -> Column:
    """Return the variant's value if it is a finite, unquoted JSON number, otherwise null."""
    is_number = schema_of_variant(variant).rlike(r"\A(?:BIGINT|DOUBLE|DECIMAL)")
    return when(is_number, finite(variant.try_cast("double")))


def json_length(variant: Column) -> Column:
    """Return the variant's length if it is a JSON array, otherwise null."""
    return array_size(try_variant_get(variant, "$", "array<variant>"))


def json_object(**columns: Column) -> Column:
    """Serialise the columns as a JSON object, including null fields."""
    fields = [value.alias(name) for name, value in columns.items()]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
