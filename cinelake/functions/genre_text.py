"""Parsers for genre lists stored as strings in flat exports.

Most look like ``Drama, War``, but older exports also contain ``['Drama', 'War']`` and
``[21, 34]``. The dashboard, report and training jobs each parse these differently:

==================== ======================== ================ ==================
text                 dashboard                report           training
==================== ======================== ================ ==================
(empty)              ``['']``                 ``['']``         ``[]``
``Drama, War``       Drama, War               Drama, War       Drama, War
``['Drama', ' X']``  two parts with brackets  Drama, X         Drama, ``' X'``
``[21, 34]``         two parts with brackets  ``[]``           21, 34
``[Drama]``          one part with brackets   ``[]``           ``[]``
==================== ======================== ================ ==================
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from cinelake.functions.text import strip

UNKNOWN = "Unknown"
SEPARATOR = ", "

_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_ITEM = rf"(?:{_QUOTED}|-?[0-9]++)"


def empty_genres() -> Column:
    return array().cast("array<string>")


def dashboard_genres(text: Column) -> Column:
    """Split on commas and strip each part, preserving brackets, quotes and empty parts."""
    return coalesce(transform(split(text, ","), strip), empty_genres())


def report_genres(text: Column) -> Column:
    """Parse and strip genres. A bracketed list with any non-string item yields an empty array."""
    stripped = strip(text)
    names = coalesce(
        transform(_parse_list_items(stripped, _QUOTED), strip), empty_genres()
    )
    return when(_is_bracketed(stripped), names).otherwise(dashboard_genres(text))


def training_genres(text: Column) -> Column:
    """Parse genres, keeping bracketed strings and integers as is. Blank text yields ``[]``."""
    stripped = strip(text)
    return (
        when(
            _is_bracketed(stripped),
            coalesce(_parse_list_items(stripped, _ITEM), empty_genres()),
        )
        .when(stripped == "", empty_genres())
        .otherwise(dashboard_genres(text))
    )


def bracketed_list(text: Column) -> Column:
    """Parse a list literal of integers and quoted strings, returning null for any other text."""
    return _parse_list_items(strip(text), _ITEM)


def primary_genre(genres: Column) -> Column:
    return coalesce(get(genres, 0), lit(UNKNOWN))


def join_genres(genres: Column) -> Column:
    return array_join(genres, SEPARATOR)


def _is_bracketed(text: Column) -> Column:
    return text.startswith("[") & text.endswith("]")


def _parse_list_items(text: Column, pattern: str) -> Column:
    is_well_formed = text.rlike(
        rf"\A\[\s*+(?:{pattern}\s*+(?:,\s*+{pattern}\s*+)*+)?\]\z"
    )
    items = regexp_extract_all(text, lit(pattern), 0)
    unquoted = transform(
        items, lambda item: regexp_replace(item, r"""\A['"]|['"]\z|\\(['"\\])""", "$1")
    )
    return when(is_well_formed, unquoted)
