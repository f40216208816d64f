"""Parsing of landed feed pages into records, and conversion of records to messages.

A page is *readable* if its HTTP status is below 400 and its body holds an array of only objects.
A record is *valid* if it has all of its feed's required keys. A crawl of a feed *stops* at the
first page with no valid records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    forall,
    get,
    getbit,
    inline,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from cinelake.feeds import (
    FEEDS,
    MOVIES,
    SHOWS,
    SOURCE_FIELD,
    SOURCES,
    EXTRACTED_AT_FIELD,
    FeedConfig,
    per_feed,
)
from cinelake.functions.dates import format_instant
from cinelake.functions.json_text import edit_object, items, extract_raw_value
from cinelake.functions.json_values import as_integer, as_text, parse_records
from cinelake.functions.text import to_number
from cinelake.operators.frames import compute_once, with_summary
from cinelake.operators.messages import message_key
from cinelake.schemas import PAGE_KEY

CRAWL_KEY = ["crawl_id", "source"]
_CHECKED_KEYS = ["id", *(key for feed in FEEDS for key in feed.required_keys)]

# A message's partition is its crawl id. From high bits to low, its offset packs the page number,
# one feed bit and the index among the page's valid records, so offsets follow crawl order.
_PAGE_SHIFT, _FEED_SHIFT = 32, 31
# Page numbers are 32-bit, so this caps both blocks per crawl and pages per block at 65,536.
_BLOCK_BITS = 16


def explode_page_records(
    pages: DataFrame, feed: FeedConfig, keys: Sequence[str] | None = None
) -> DataFrame:
    """Explode the feed's readable pages to one row per ``record``, with its ``pos`` on the page."""
    feed_pages = pages.filter(
        (col("source") == feed.source) & _is_http_success()
    ).dropDuplicates(PAGE_KEY)
    parsed = compute_once(
        feed_pages, "records", _parse_page_records(feed, keys)
    ).filter(_is_readable())
    return parsed.select(
        *PAGE_KEY, "fetched_at", posexplode("records").alias("pos", "record")
    )


def movie_listings(pages: DataFrame) -> DataFrame:
    record = col("record")
    return explode_page_records(
        pages, MOVIES, ["id", "title", "release_date", "vote_average"]
    ).select(
        "crawl_id",
        "page",
        "pos",
        as_integer(record["id"]).alias("id"),
        as_text(record["title"]).alias("title"),
        as_text(record["release_date"]).alias("release_date"),
        to_number(as_text(record["vote_average"])).alias("vote_average"),
    )


def show_listings(pages: DataFrame) -> DataFrame:
    """Return listed shows with their missing required keys. A null value counts as present."""
    record = col("record")
    missing_keys = [when(record[key].isNull(), key) for key in SHOWS.required_keys]
    return explode_page_records(pages, SHOWS, SHOWS.required_keys).select(
        "crawl_id",
        "page",
        "pos",
        as_integer(record["id"]).alias("id"),
        as_text(record["name"]).alias("name"),
        as_text(record["premiered"]).alias("premiered"),
        array_compact(array(*missing_keys)).alias("missing_keys"),
        _is_valid_record(SHOWS, record).alias("kept"),
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Return each page's valid record count (``kept``) and, if that is 0, its ``problem``."""
    valid_count = coalesce(array_size("kept"), lit(0))
    return (
        _with_valid_records(pages)
        .select(*PAGE_KEY, "problem", valid_count.alias("kept"))
        .distinct()
    )


def with_stop_page(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the crawl's ``stop_page`` and ``reason``, derived from ``outcomes``, to each page.

    A page is expected if it is the first or follows a successful page. The stop page is the
    lowest expected page that is missing or has a ``problem``. It is found with two aggregations
    and joined back per block of pages, so even a very long crawl is never shuffled to one task.
    """
    first_page = per_feed(lambda feed: feed.first_page).cast("bigint")
    page = col("page").cast("bigint")
    is_landed = col("landed")
    next_page = when(col("problem").isNull() & (page >= first_page), page + 1)
    candidates = array(
        struct(page.alias("number"), lit(True).alias("landed")),
        struct(first_page.alias("number"), lit(False).alias("landed")),
        struct(next_page.alias("number"), lit(False).alias("landed")),
    )
    problem = when(bool_or(is_landed), F.max(when(is_landed, col("problem"))))
    stop_candidate = when(col("due") & col("reason").isNotNull(), col("number"))
    stop_pages = (
        outcomes.select(*CRAWL_KEY, "problem", inline(candidates))
        .filter(col("number").isNotNull())
        .groupBy(*CRAWL_KEY, "number")
        .agg(
            bool_or(~is_landed).alias("due"),
            problem.otherwise("missing").alias("reason"),
        )
        .groupBy(*CRAWL_KEY)
        .agg(
            F.min(stop_candidate).cast("int").alias("stop_page"),
            min_by("reason", stop_candidate).alias("reason"),
            collect_set(shiftright("number", _BLOCK_BITS)).alias("block"),
        )
        .withColumn("block", explode("block"))
    )
    pages_with_block = pages.withColumn("block", shiftright(page, _BLOCK_BITS))
    return with_summary(pages_with_block, stop_pages, [*CRAWL_KEY, "block"]).drop(
        "block"
    )


def crawl_report(pages: DataFrame) -> DataFrame:
    """Report each crawl's stop page and reason, with valid record counts before and after it."""
    is_after_stop = col("page") > col("stop_page")
    outcomes = page_outcomes(pages)
    return (
        with_stop_page(outcomes, outcomes)
        .groupBy(*CRAWL_KEY, "stop_page", "reason")
        .agg(
            F.sum(when(_is_before_stop(), col("kept")).otherwise(0)).alias("records"),
            F.sum(when(is_after_stop, col("kept")).otherwise(0)).alias(
                "ignored_records"
            ),
        )
    )


def pages_before_stop(outcomes: DataFrame) -> DataFrame:
    """Return the keys of the pages before each crawl's stop page, given all of its ``outcomes``."""
    return (
        with_stop_page(outcomes, outcomes).filter(_is_before_stop()).select(*PAGE_KEY)
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once, returning its key, ``problem`` and valid records as ``messages``.

    Each record keeps its raw JSON text, with metadata fields added for source and fetch time.
    """
    metadata = {SOURCE_FIELD: col("source"), EXTRACTED_AT_FIELD: col("stamp")}

    def build_message(entry: Column) -> Column:
        key = message_key(col("source"), entry["id"])
        value = edit_object(col("texts")[entry["pos"]], metadata)
        return struct(key.alias("msg_key"), value.alias("msg_value"))

    raw_records = when(col("problem").isNull(), items(per_feed(_records_text)))
    timestamped = compute_once(
        _with_valid_records(pages), "stamp", format_instant(col("fetched_at"))
    )
    return compute_once(timestamped, "texts", raw_records).select(
        *PAGE_KEY, "problem", transform("kept", build_message).alias("messages")
    )


def explode_page_messages(parsed_pages: DataFrame) -> DataFrame:
    """Explode deduplicated ``parse_pages`` output into messages with position-based offsets."""
    records = parsed_pages.select(
        *PAGE_KEY, posexplode_outer("messages").alias("pos", "message")
    )
    offset = (
        shiftleft(col("page").cast("bigint"), _PAGE_SHIFT)
        + shiftleft(per_feed(FEEDS.index).cast("bigint"), _FEED_SHIFT)
        + col("pos")
    )
    return records.filter(col("pos").isNotNull()).select(
        col("crawl_id").alias("msg_partition"), offset.alias("msg_offset"), "message.*"
    )


def page_keys_from_messages(messages: DataFrame) -> DataFrame:
    """Recover the source page keys of messages produced by ``explode_page_messages``."""
    offset = col("msg_offset")
    is_first_on_page = offset.bitwiseAND((1 << _FEED_SHIFT) - 1) == 0
    return messages.filter(is_first_on_page).select(
        col("msg_partition").alias("crawl_id"),
        get(lit(SOURCES), getbit(offset, lit(_FEED_SHIFT)).cast("int")).alias("source"),
        shiftright(offset, _PAGE_SHIFT).cast("int").alias("page"),
    )


def _is_http_success() -> Column:
    return col("status").isNotNull() & (col("status") < 400)


def _parse_page_records(feed: FeedConfig, keys: Sequence[str] | None) -> Column:
    return parse_records(col("body"), keys, feed.records_key)


def _records_text(feed: FeedConfig) -> Column:
    return (
        extract_raw_value(col("body"), feed.records_key)
        if feed.records_key
        else col("body")
    )


def _is_readable() -> Column:
    return _is_http_success() & forall("records", lambda record: record.isNotNull())


def _is_valid_record(feed: FeedConfig, record: Column) -> Column:
    is_valid = lit(True)
    for key in feed.required_keys:
        is_valid &= record[key].isNotNull()
    return is_valid


def _with_valid_records(pages: DataFrame) -> DataFrame:
    """Filter to known feeds and add ``kept`` (valid records' ``pos``, ``id``) and ``problem``."""

    def build_entry_if_valid(record: Column, pos: Column) -> Column:
        entry = struct(pos.alias("pos"), as_integer(record["id"]).alias("id"))
        return when(per_feed(lambda feed: _is_valid_record(feed, record)), entry)

    feed_pages = pages.filter(col("source").isin(SOURCES))
    parsed = compute_once(
        feed_pages,
        "records",
        per_feed(lambda feed: _parse_page_records(feed, _CHECKED_KEYS)),
    )
    valid_entries = when(
        _is_readable(), array_compact(transform("records", build_entry_if_valid))
    )
    problem = (
        when(~_is_http_success(), "failed")
        .when(col("kept").isNull(), "unreadable")
        .when(size("kept") == 0, "empty")
    )
    return compute_once(parsed, "kept", valid_entries).withColumn("problem", problem)


def _is_before_stop() -> Column:
    return col("page").between(
        per_feed(lambda feed: feed.first_page), col("stop_page") - 1
    )
