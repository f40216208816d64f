"""Schemaless JSON parsing using the VARIANT type.

A *record* is a JSON object with VARIANT values: either a map of all its keys, or a struct of
only the keys a job needs. ``record[key]`` is SQL null for a missing key and VARIANT null for an
explicit JSON null, so the two can be distinguished.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    is_variant_null,
    lit,
    map_keys,
    schema_of_variant,
    str_to_map,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from cinelake.functions.binding import bind

_END_MARKER = secrets.token_hex(16)
_JSON_TYPES = "VOID:null,BOOLEAN:boolean,STRING:string,ARRAY:array,OBJECT:object"


def record_type(keys: Sequence[str] | None = None) -> str:
    """Return a record's DDL type: a struct of ``keys``, or a map if ``keys`` is None."""
    if keys is None:
        return "map<string,variant>"
    return "struct<" + ",".join(f"`{key}`:variant" for key in dict.fromkeys(keys)) + ">"


def parse_record(text: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse a JSON object into a record, returning null for any other input."""
    return _parse(text, "", record_type(keys))


def parse_records(
    text: Column, keys: Sequence[str] | None, records_key: str | None = None
) -> Column:
    """Parse a JSON array of records, either at the top level or under ``records_key``.

    Returns null if there is no such array. Non-object elements become null.
    """
    return _parse(
        text, f".{records_key}" if records_key else "", f"array<{record_type(keys)}>"
    )


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or SQL null if missing."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_name = try_element_at(str_to_map(lit(_JSON_TYPES)), variant_type)
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def is_present(value: Column) -> Column:
    """Check that the value is neither missing nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Decode strings and serialize other values as JSON. Return null if missing or JSON null."""
    return value.try_cast("string")


def as_integer(value: Column) -> Column:
    """Cast a JSON integer of up to 64 bits to bigint. Anything else, even 7.0 or "7", is null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def member_count(value: Column) -> Column:
    """Count an array's elements or an object's keys, returning null for any other value."""
    return coalesce(
        array_size(value.try_cast("array<variant>")),
        array_size(map_keys(value.try_cast(record_type()))),
    )


def _parse(text: Column, path: str, data_type: str) -> Column:
    # Spark ignores trailing content after a complete JSON value. To detect it, wrap the text in
    # an array with an unguessable sentinel and check that the sentinel is the second element.
    def extract_value(pair: Column) -> Column:
        is_single_value = try_variant_get(pair, "$[1]", "string") == _END_MARKER
        return when(is_single_value, try_variant_get(pair, f"$[0]{path}", data_type))

    return bind(
        try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]'))), extract_value
    )
