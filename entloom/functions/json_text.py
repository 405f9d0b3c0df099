"""Strict JSON validation, and parsing in which a type mismatch nulls only the affected value.

Spark's JSON functions stop reading at the end of the first value, so they accept ``{"a": 1} junk``.
The expressions here wrap the text in an envelope that ends in a sentinel: the parser reaches the
sentinel only if the text is exactly one value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from entloom.functions.arrays import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process, so that input cannot be crafted to contain it.
_END_MARKER = f"end_{uuid.uuid4().hex[:16]}"
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value. False for null."""
    values = from_json(
        concat(lit("["), text, lit(f',"{_END_MARKER}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return get(values, 1).eqNullSafe(_END_MARKER)


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object. False for null."""
    return text.rlike(r"\A[ \t\r\n]*\{") & is_json(text)


def _prefix_strings(json_text: Column) -> Column:
    """Prefix every string and key with ``s``, which starts no other value, to tell "7" from 7 when read as text."""
    return regexp_replace(json_text, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')


def field_types(json_object: Column) -> Column:
    """Return each top-level ``field`` name of a valid JSON object with the ``json_type`` of its last value."""

    def describe_field(entry: Column, position: Column) -> Column:
        value = entry["value"]
        type_cases = [
            when(value.startswith(prefix), name)
            for prefix, name in _TYPE_BY_FIRST_CHARACTER.items()
        ]
        json_type = when(value.isNull(), "null").otherwise(
            coalesce(*type_cases, lit("number"))
        )
        return struct(
            substr(entry["key"], lit(2)).alias("field"),
            position,
            json_type.alias("json_type"),
        )

    def keep_last_per_field(fields: Column) -> Column:
        return F.filter(
            fields,
            lambda entry, index: ~entry["field"].eqNullSafe(
                get(fields, index + 1)["field"]
            ),
        )

    entries = map_entries(
        from_json(
            _prefix_strings(json_object), "map<string, string>", STRICT_JSON_OPTIONS
        )
    )
    return let(sort_array(transform(entries, describe_field)), keep_last_per_field)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object with ``schema``, returning null unless ``text`` is exactly one complete object.

    A field or array element of the wrong type becomes null and leaves the rest intact. A document that
    matches the schema is parsed once; only one with type mismatches is reparsed, array element by array element.
    """
    return coalesce(
        _parse_well_typed(text, schema),
        when(is_json_object(text), _parse_with_type_mismatches(text, schema)),
    )


def _parse_well_typed(text: Column, schema: StructType) -> Column:
    array_type = ArrayType(
        StructType([*schema, StructField(_END_MARKER, BooleanType())])
    )
    envelope = from_json(
        concat(lit(f'{{"{_END_MARKER}":['), text, lit(f',{{"{_END_MARKER}":true}}]}}')),
        StructType().add(_END_MARKER, array_type).add("damage", StringType()),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["damage"].isNull() & get(parsed[_END_MARKER], 1)[_END_MARKER]
        return when(is_valid, get(parsed[_END_MARKER], 0).dropFields(_END_MARKER))

    return let(envelope, unwrap_envelope)


def _parse_with_type_mismatches(text: Column, schema: StructType) -> Column:
    item_types = {
        field.name: field.dataType.elementType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
    raw_schema = StructType(
        [
            StructField(f.name, ArrayType(StringType())) if f.name in item_types else f
            for f in schema
        ]
    )

    def parse_field(variants: Column, name: str) -> Column:
        def parse_element(element: Column, blanked: Column) -> Column:
            json_object = when(blanked.startswith("{"), element).when(
                element.isNotNull(), "{}"
            )
            return from_json(json_object, item_types[name], STRICT_JSON_OPTIONS)

        value = variants["plain"][name]
        return (
            zip_with(value, variants["blanked"][name], parse_element)
            if name in item_types
            else value
        )

    variants = struct(
        from_json(text, raw_schema, STRICT_JSON_OPTIONS).alias("plain"),
        from_json(_blank_string_values(text), raw_schema, STRICT_JSON_OPTIONS).alias(
            "blanked"
        ),
    )
    return let(
        variants,
        lambda parsed: struct(
            *[parse_field(parsed, name).alias(name) for name in schema.names]
        ),
    )


def _blank_string_values(json_text: Column) -> Column:
    """Empty all strings except keys, so that a string containing JSON is not mistaken for an object."""
    return regexp_replace(
        json_text, r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")', "$1$2$3"
    )
