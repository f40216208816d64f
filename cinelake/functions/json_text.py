"""Split and rebuild valid JSON strings while preserving values verbatim.

Parsing and reserializing is lossy: ``1e400`` would become ``"Infinity"`` and ``21.0`` the
integer ``21``. Records passed downstream are therefore edited as text. A *member* is the raw
text of one ``"key": value`` pair in an object.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    btrim,
    concat,
    json_object_keys,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from cinelake.functions.binding import bind

# Maximum nesting depth for the single-regex fast path. Deeper JSON falls back to a token scan.
_PATTERN_DEPTH = 6

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = "(?!)"
for _ in range(_PATTERN_DEPTH):
    _NESTED = rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++|{_NESTED})*+[\]}}]'
_WHOLE_ITEM = rf'((?:{_STRING}|[^"\[\]{{}},]++|{_NESTED})++)(?=[,\]}}])'
_ITEM_OR_REST = rf"\G\s*+[\[{{,]\s*+(?![\]}}])(?:{_WHOLE_ITEM}|(?s:.*))"
_TOKEN = rf'(?:{_STRING}|[^"\[\]{{}},]++)++|.'


def items(text: Column) -> Column:
    """Split a valid JSON object into its members, or a valid array into its elements."""
    return bind(
        regexp_extract_all(text, lit(_ITEM_OR_REST), 1),
        lambda matches: when(
            array_contains(matches, ""), _split_nested_items(text)
        ).otherwise(matches),
    )


def extract_key(member: Column) -> Column:
    raw_key = substring(substring_index(member, '"', 2), 2, 2**31 - 1)
    decoded_key = json_object_keys(concat(lit("{"), member, lit("}")))[0]
    return when(raw_key.contains("\\"), decoded_key).otherwise(raw_key)


def extract_raw_value(text: Column, key: str) -> Column:
    """Return the raw value of the last occurrence of ``key`` in a valid JSON object."""
    member = try_element_at(
        F.filter(items(text), lambda item: extract_key(item) == key), lit(-1)
    )
    return regexp_extract(member, rf"(?s)\A{_STRING}\s*+:(.*)", 1)


def build_object(members: Column) -> Column:
    return concat(lit("{"), array_join(members, ","), lit("}"))


def edit_object(
    text: Column, updates: Mapping[str, Column], drop_keys: Sequence[str] = ()
) -> Column:
    """Set the keys in ``updates`` and remove ``drop_keys`` from a valid JSON object."""
    unchanged_members = F.filter(
        items(text), lambda member: ~extract_key(member).isin(*updates, *drop_keys)
    )
    new_members = [
        concat(lit(f"{json.dumps(key)}:"), to_json(value.cast("variant")))
        for key, value in updates.items()
    ]
    return build_object(concat(unchanged_members, array(*new_members)))


def _split_nested_items(text: Column) -> Column:
    def build_state(depth: Column, completed: Column, item: Column) -> Column:
        return struct(depth.alias("depth"), completed.alias("done"), item.alias("item"))

    def consume_token(acc: Column, token: Column) -> Column:
        prev_depth = acc["depth"]
        completed = acc["done"]
        item = acc["item"]
        depth = (
            prev_depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        is_item_end = (prev_depth == 1) & ((token == ",") | (depth == 0))
        appended = array_append(completed, btrim(item, lit(" \t\r\n")))
        return (
            when(is_item_end, build_state(depth, appended, lit("")))
            .when(prev_depth == 0, build_state(depth, completed, item))
            .otherwise(build_state(depth, completed, concat(item, token)))
        )

    initial_state = build_state(lit(0), array().cast("array<string>"), lit(""))
    return aggregate(
        regexp_extract_all(text, lit(_TOKEN), 0), initial_state, consume_token
    )["done"]
