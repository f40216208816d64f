"""Decoding and routing of messages from the raw topic.

A message is *accepted* if its value is a UTF-8 JSON object with a known ``_source`` and an
integer ``id``. Its key is informational and does not affect validation or routing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from cinelake.feeds import (
    SOURCE_FIELD,
    SOURCES,
    EXTRACTED_AT_FIELD,
    FeedConfig,
    per_feed,
)
from cinelake.functions.json_values import as_integer, as_text, parse_record
from cinelake.functions.records import parse_extracted_at
from cinelake.operators.frames import compute_once
from cinelake.schemas import MESSAGE_KEY, TITLE_KEY

QUARANTINE = "quarantine"
VERSION_TYPE = "struct<extracted_at:timestamp,msg_partition:bigint,msg_offset:bigint>"


def decode(
    messages: DataFrame,
    keys: Sequence[str] | None = (),
    fallback: FeedConfig | None = None,
) -> DataFrame:
    """Add ``record``, ``source``, ``id``, ``extracted_at``, ``reason`` and ``route``.

    ``record`` holds the id, the metadata fields and ``keys``, or every key if ``keys`` is None.
    ``reason`` is the rejection reason, or null for an accepted message. If ``fallback`` is given,
    messages with an unknown source are assigned to that feed instead of being rejected.
    """
    selected_keys = (
        None if keys is None else ["id", SOURCE_FIELD, EXTRACTED_AT_FIELD, *keys]
    )
    payload = try_validate_utf8(col("msg_value").cast("string"))
    record = col("record")
    raw_source = as_text(record[SOURCE_FIELD])
    source = when(raw_source.isin(SOURCES), raw_source).otherwise(
        fallback.source if fallback else None
    )
    title_key = struct(source.alias("source"), as_integer(record["id"]).alias("id"))
    rejection_reason = (
        when(record.isNull(), "undecodable")
        .when(col("source").isNull(), "unknown_source")
        .when(col("id").isNull(), "no_id")
    )
    route = when(is_accepted(), per_feed(lambda feed: feed.route)).otherwise(QUARANTINE)
    parsed = compute_once(messages, "record", parse_record(payload, selected_keys))
    return (
        compute_once(parsed, "identity", title_key)
        .select(
            *parsed.columns,
            "identity.*",
            parse_extracted_at(record).alias("extracted_at"),
        )
        .withColumns({"reason": rejection_reason, "route": route})
    )


def is_accepted() -> Column:
    return col("source").isNotNull() & col("id").isNotNull()


def deduplicate_accepted(
    messages: DataFrame, *columns: Column | str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the partition, offset, title key and ``columns`` of each distinct accepted message.

    Redeliveries are deduplicated after decoding, so that only the selected columns are shuffled.
    """
    accepted = decode(messages, keys).filter(is_accepted())
    projected = compute_once(
        accepted, "narrow", struct(*MESSAGE_KEY, *TITLE_KEY, *columns)
    )
    return projected.select("narrow.*").distinct()


def version() -> Column:
    """Return a message's sort key: extraction time (nulls first), then partition and offset.

    Unlike arrival order, this is deterministic across runs and for any number of consumers.
    """
    return struct("extracted_at", *MESSAGE_KEY).cast(VERSION_TYPE)


def send_order() -> Column:
    return struct("sent_at", *MESSAGE_KEY)


def message_key(source: Column, raw_id: Column) -> Column:
    return concat(source, lit(":"), raw_id.cast("string"))


def acknowledgements(decoded: DataFrame) -> DataFrame:
    """Build an acknowledgement for each accepted message, with the same partition and offset."""
    payload = struct(lit("processed").alias("status"), "id")
    return (
        decoded.filter(is_accepted())
        .select(*MESSAGE_KEY, *TITLE_KEY)
        .distinct()
        .select(
            *MESSAGE_KEY,
            message_key(col("source"), col("id")).alias("msg_key"),
            to_json(payload).alias("msg_value"),
        )
    )
