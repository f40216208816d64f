"""Date and timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, timestamp_add, unix_micros, when

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_TIME = _DATE + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def exact_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(text.rlike(_DATE + r"\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_offset = when(text.rlike(_DATE_TIME + _ZONE + r"\z"), text).when(
        text.rlike(_DATE_TIME + r"\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def format_instant(instant: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, omitting fractional seconds when they are zero."""
    iso_text = replace(
        _to_utc_timestamp_ntz(instant).cast("string"), lit(" "), lit("T")
    )
    return concat(iso_text, lit("+00:00"))


def utc_day(instant: Column) -> Column:
    return _to_utc_timestamp_ntz(instant).cast("date")


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)
