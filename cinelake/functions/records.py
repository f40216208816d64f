"""Extract fields from raw records using the field mappings for each row's ``source``."""

from pyspark.sql import Column
from pyspark.sql.functions import try_variant_get, when

from cinelake.feeds import FEEDS, EXTRACTED_AT_FIELD, per_feed
from cinelake.functions.dates import parse_instant
from cinelake.functions.json_values import as_text, json_type
from cinelake.functions.text import is_integer, to_integer, to_number

TITLE_KEYS = [feed.title_key for feed in FEEDS]
DATE_KEYS = [feed.date_key for feed in FEEDS]
GENRES_KEYS = [feed.genres_key for feed in FEEDS]
SUMMARY_KEYS = [feed.summary_key for feed in FEEDS]
RATING_KEYS = [feed.rating_key for feed in FEEDS]


def extract_title(record: Column) -> Column:
    return as_text(per_feed(lambda feed: record[feed.title_key]))


def extract_summary(record: Column) -> Column:
    return as_text(per_feed(lambda feed: record[feed.summary_key]))


def extract_genres(record: Column) -> Column:
    """Return genre ids or names as strings, preserving nulls, or null if there is no array."""
    return per_feed(lambda feed: record[feed.genres_key]).try_cast("array<string>")


def extract_rating(record: Column) -> Column:
    """Return the rating if it is a number or numeric string, otherwise null."""
    rating_text = per_feed(
        lambda feed: try_variant_get(
            record[feed.rating_key], feed.rating_path, "string"
        )
    )
    return to_number(rating_text)


def extract_runtime(record: Column) -> Column:
    """Return the runtime in minutes as a 32-bit integer, or null if invalid or out of range.

    Accepts integer strings and numbers, which are truncated toward zero.
    """
    value = record["runtime"]
    truncated = when(json_type(value) == "number", value.try_cast("bigint"))
    return truncated.otherwise(to_integer(as_text(value))).try_cast("int")


def has_numeric_runtime(record: Column) -> Column:
    """Check whether the runtime is a number or integer string, regardless of magnitude."""
    return (json_type(record["runtime"]) == "number") | is_integer(
        as_text(record["runtime"])
    )


def parse_extracted_at(record: Column) -> Column:
    return parse_instant(as_text(record[EXTRACTED_AT_FIELD]))
