"""Text cleaning and numeric parsing functions."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, nullif, regexp_replace, when

# Unicode whitespace as defined by ``str.strip``. U+3000 (ideographic space) is the highest.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Tags match <[^>]+>. The second branch captures an unclosed '<' and the remaining text so the
# replacement can restore them. This avoids rescanning the text for every unclosed '<'.
_TAG_OR_UNCLOSED_TAIL = r"<(?:[^>]++>|(?<=(<))([^>]*+)\z)"
_NUMBER = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_html(html: Column) -> Column:
    """Remove tags and surrounding whitespace, returning null if empty. Entities are not decoded."""
    return nullif(strip(regexp_replace(html, _TAG_OR_UNCLOSED_TAIL, "$1$2")), lit(""))


def is_digits(text: Column) -> Column:
    return text.rlike(r"\A[0-9]++\z")


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER)


def to_number(text: Column) -> Column:
    """Parse a decimal as a double, or return null. A plain cast would accept 'NaN' and '7f'."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid or out of range."""
    return when(is_integer(text), text.try_cast("bigint"))


def media_id(source: Column, raw_id: Column) -> Column:
    """Build the media table key, prefixed with the source because raw ids collide across feeds."""
    return concat(source, lit("_"), raw_id.cast("string"))
