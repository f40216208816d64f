"""Merging messages, field by field, into one raw document per title.

Each top-level field takes its last given value: null overwrites, an absent field survives and
a nested object is replaced whole. A lake row remembers which message supplied each field: its
``version`` for most, and ``older_fields`` for those that the newest message did not carry. So
rows can be merged in any order, in any batches and any number of times, with the same result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode_outer,
    first,
    lit,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from cinelake.feeds import (
    FEEDS,
    SOURCE_FIELD,
    STORE_ID_FIELD,
    EXTRACTED_AT_FIELD,
    FeedConfig,
    per_feed,
)
from cinelake.functions.json_text import edit_object, items, extract_key, build_object
from cinelake.functions.json_values import (
    as_text,
    json_type,
    member_count,
    parse_record,
)
from cinelake.functions.records import parse_extracted_at, extract_rating, extract_title
from cinelake.operators.frames import compute_once, last_per_key
from cinelake.operators.messages import (
    VERSION_TYPE,
    decode,
    is_accepted,
    message_key,
    version,
)
from cinelake.schemas import MESSAGE_KEY, TITLE_KEY

# The id comes first: sorts compare a prefix of the first key before they look at the rows.
_TITLE_GROUP_KEYS = ["id", "source"]
_OLDER_FIELDS_TYPE = f"map<string,{VERSION_TYPE}>"
LAKE_SCHEMA = (
    f"source string, id bigint, doc string, version {VERSION_TYPE}, "
    f"older_fields {_OLDER_FIELDS_TYPE}"
)


def docs_to_lake_rows(docs: DataFrame) -> DataFrame:
    """Lake rows for documents that were stored before any message: ``source``, ``id``, ``doc``."""
    before_all_messages = struct(lit(None), lit(None), lit(None)).cast(VERSION_TYPE)
    return _to_lake_rows(docs.withColumn("version", before_all_messages))


def is_from_message() -> Column:
    """Whether a message has contributed to a lake row."""
    return col("version.msg_offset").isNotNull()


def compact_messages(
    messages: DataFrame, fallback: FeedConfig | None = None
) -> DataFrame:
    """Decode messages, and keep the rejected ones and those that can still supply a field.

    Of a title's messages with the same keys, only the newest can. Most messages are full
    records, so this leaves a few rows per title, however hot, before anything is shuffled. A
    rejected message has its address for a shape, so only its copies go. A stray ``_id`` belongs
    to another store and is removed.
    """
    record = col("record")
    shape = when(is_accepted(), to_json(map_keys(record)))
    without_store_id = when(
        is_accepted() & record[STORE_ID_FIELD].isNotNull(),
        edit_object(col("msg_value").cast("string"), {}, [STORE_ID_FIELD]),
    )
    shaped = decode(messages, None, fallback).withColumns(
        {
            "shape": coalesce(shape, concat_ws(":", *MESSAGE_KEY)),
            "msg_value": coalesce(without_store_id.cast("binary"), "msg_value"),
        }
    )
    newest = last_per_key(
        shaped.drop("record", "route"), [*_TITLE_GROUP_KEYS, "shape"], version()
    )
    return newest.drop("shape")


def messages_to_lake_rows(condensed: DataFrame) -> DataFrame:
    """Lake rows for the accepted messages of ``condense``."""
    columns = {"doc": col("msg_value").cast("string"), "version": version()}
    return _to_lake_rows(condensed.filter(is_accepted()).withColumns(columns))


def merge_docs(rows: DataFrame) -> DataFrame:
    """Reduce lake rows to one per title. Every value stays as its message wrote it."""
    contested = rows.withColumn(
        "contested", count("*").over(Window.partitionBy(*_TITLE_GROUP_KEYS)) > 1
    )
    # Messages have been checked already; only a document from another store may be unreadable.
    readable = is_from_message() | parse_record(col("doc"), ["id"]).isNotNull()
    members = when(col("contested") & readable, items(col("doc")))
    is_field = col("field").isNotNull()
    parts = (
        contested.select("*", posexplode_outer(members).alias("pos", "member"))
        .withColumn("field", extract_key(col("member")))
        .select(
            *TITLE_KEY,
            "field",
            "member",
            "pos",
            _field_version().alias("version"),
            when(~is_field, struct("doc", "older_fields")).alias("whole"),
        )
    )
    older = F.filter("fields", lambda field: field["version"] < col("version"))
    rebuilt = struct(
        build_object(col("fields.member")).alias("doc"),
        map_from_arrays(older["field"], older["version"]).alias("older_fields"),
    )
    field = when(is_field, struct("field", "member", "version"))
    return (
        last_per_key(parts, [*_TITLE_GROUP_KEYS, "field"], struct("version", "pos"))
        .groupBy(*_TITLE_GROUP_KEYS)
        .agg(
            collect_list(field).alias("fields"),
            first("whole", ignorenulls=True).alias("whole"),
            F.max("version").alias("version"),
        )
        .withColumn("merged", when(size("fields") > 0, rebuilt).otherwise(col("whole")))
        .select(*TITLE_KEY, "merged.doc", "version", "merged.older_fields")
    )


def field_lineage(messages: DataFrame) -> DataFrame:
    """The current value of every field of every title, and the message that supplied it."""
    value = col("value")
    address = [
        col("version")[name].cast(messages.schema[name].dataType).alias(name)
        for name in MESSAGE_KEY
    ]
    docs = messages_to_lake_rows(compact_messages(messages)).repartition(
        *_TITLE_GROUP_KEYS
    )
    exploded = docs.select(
        "*", explode_outer(parse_record(col("doc"))).alias("field", "value")
    )
    fields = exploded.select(
        *TITLE_KEY, "field", "value", _field_version().alias("version")
    )
    return (
        last_per_key(fields, [*_TITLE_GROUP_KEYS, "field"], col("version"))
        .withColumn("json_type", json_type(value))
        .select(
            *TITLE_KEY,
            "field",
            *address,
            "json_type",
            when(col("json_type") == "string", as_text(value)).alias("text_value"),
            member_count(value).alias("members"),
        )
    )


def describe_docs(lake: DataFrame) -> DataFrame:
    """An overview of each raw document: its keys, title, rating and time of extraction."""
    record = col("record")
    return compute_once(lake, "record", parse_record(col("doc"))).select(
        *TITLE_KEY,
        field_names(record).alias("fields"),
        extract_title(record).alias("title"),
        extract_rating(record).alias("rating"),
        parse_extracted_at(record).alias("extracted_at"),
    )


def with_extraction_time(lake: DataFrame) -> DataFrame:
    """Add ``extracted_at`` as each document states it; null unless it is readable."""
    parsed = compute_once(
        lake, "record", parse_record(col("doc"), [EXTRACTED_AT_FIELD])
    )
    return parsed.withColumn("extracted_at", parse_extracted_at(col("record"))).drop(
        "record"
    )


def field_names(record: Column) -> Column:
    """A record's keys in code point order, without the store's own id."""
    return coalesce(sort_array(array_remove(map_keys(record), STORE_ID_FIELD)), array())


def replay_messages(lake: DataFrame) -> DataFrame:
    """Each readable document as a message. Its partition is the feed and its offset the id."""
    put = {"id": col("id"), SOURCE_FIELD: col("source")}
    return (
        compute_once(lake, "record", parse_record(col("doc"), ["id"]))
        .filter(col("record").isNotNull())
        .select(
            per_feed(FEEDS.index).alias("msg_partition"),
            col("id").alias("msg_offset"),
            message_key(col("source"), col("id")).alias("msg_key"),
            edit_object(col("doc"), put, [STORE_ID_FIELD])
            .cast("binary")
            .alias("msg_value"),
        )
    )


def _to_lake_rows(docs: DataFrame) -> DataFrame:
    no_older_fields = lit(None).cast(_OLDER_FIELDS_TYPE).alias("older_fields")
    return docs.select(*TITLE_KEY, "doc", "version", no_older_fields)


def _field_version() -> Column:
    return coalesce(try_element_at("older_fields", col("field")), "version")
