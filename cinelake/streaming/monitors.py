"""Streaming metrics for the raw topic.

Each monitor takes a message stream, incrementally updates a warehouse table on every micro-batch,
and returns that table's contents at the end of the run. Monitors keep no streaming state and never
drop late messages, and the work per batch does not grow with the total history.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from cinelake.feeds import per_feed
from cinelake.functions import records
from cinelake.functions.text import media_id
from cinelake.operators.bursts import BURST_SCHEMA, MAX_GAP_SECONDS, extend_bursts
from cinelake.operators.frames import first_per_key
from cinelake.operators.genres import GenreLookup
from cinelake.operators.messages import (
    VERSION_TYPE,
    decode,
    is_accepted,
    send_order,
    version,
)
from cinelake.schemas import MESSAGE_KEY, TITLE_KEY
from cinelake.session import cached
from cinelake.sources.appends import AppendTable
from cinelake.sources.tables import KeyedTable, Table
from cinelake.streaming.runner import drain
from cinelake.warehouse import Warehouse

BLOCK_BITS = 16
HOUR_MICROS = 3_600 * 10**6

MESSAGE_SIZES = (
    "msg_partition bigint, msg_offset bigint, block bigint, hour_start timestamp, route string, "
    "bytes int"
)
BLOCK_TRAFFIC = (
    "hour_start timestamp, route string, msg_partition bigint, block bigint, "
    "messages bigint, bytes bigint"
)
NEW_TITLES = "id string, title string, sent_at timestamp, msg_partition bigint, msg_offset bigint"
TITLE_EVENTS = "msg_partition bigint, msg_offset bigint, source string, id bigint, sent_micros bigint"
GENRE_RATINGS = "genre string, titles bigint, avg_rating double"
GENRE_COUNTS = (
    "source string, element string, rating double, titles bigint, ahead_of int"
)
TITLE_RATINGS = (
    f"source string, id bigint, rating struct<version:{VERSION_TYPE},value:double>, "
    f"genres struct<version:{VERSION_TYPE},value:array<string>>"
)


def hourly_traffic(
    messages: DataFrame, warehouse: Warehouse, budget: float | None = None
) -> DataFrame:
    """Aggregate message and byte counts by route and hour sent.

    Each message's size is logged once. A batch recomputes the totals for the offset blocks it
    affects, so late duplicates and replayed batches are not double-counted.
    """
    spark = warehouse.spark
    block_key = ["msg_partition", "block"]
    size_log = AppendTable(
        spark, warehouse.path("message_sizes"), MESSAGE_SIZES, MESSAGE_KEY
    )
    group_keys = [*block_key, "hour_start", "route"]
    table = KeyedTable(
        spark, warehouse.path("hourly_traffic"), BLOCK_TRAFFIC, group_keys
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            size_log.append(size_log.unseen(batch_df))
            batch_blocks = batch_df.select(*block_key).distinct()
            logged_df = size_log.read_near(batch_blocks).join(
                batch_blocks, block_key, "left_semi"
            )
            agg_exprs = count("*").alias("messages"), F.sum("bytes").alias("bytes")
            table.upsert(logged_df.groupBy(*group_keys).agg(*agg_exprs))

    sent_micros = unix_micros("sent_at")
    message_sizes = decode(messages).select(
        col("msg_partition").cast("bigint"),
        "msg_offset",
        shiftright("msg_offset", BLOCK_BITS).alias("block"),
        timestamp_micros(sent_micros - pmod(sent_micros, lit(HOUR_MICROS))).alias(
            "hour_start"
        ),
        "route",
        zeroifnull(octet_length("msg_value")).alias("bytes"),
    )
    drain(message_sizes, process_batch, warehouse.checkpoint("message_sizes"), budget)
    table.compact_if_due()
    agg_exprs = [F.sum(name).alias(name) for name in ("messages", "bytes")]
    return table.read().groupBy("hour_start", "route").agg(*agg_exprs)


def new_titles(
    messages: DataFrame,
    known_titles: KeyedTable,
    warehouse: Warehouse,
    budget: float | None = None,
) -> DataFrame:
    """Return the first occurrence of each title whose ``id`` is not in ``known_titles``."""

    def get_earliest_per_id(rows: DataFrame) -> DataFrame:
        return first_per_key(rows, ["id"], send_order())

    def process_batch(batch_df: DataFrame) -> None:
        with cached(get_earliest_per_id(batch_df)) as titles:
            table.upsert(
                titles.join(known_titles.lookup(titles).select("id"), "id", "left_anti")
            )

    path = warehouse.path("new_titles")
    table = KeyedTable(warehouse.spark, path, NEW_TITLES, ["id"], get_earliest_per_id)
    title_events = (
        decode(messages, records.TITLE_KEYS)
        .filter(is_accepted())
        .select(
            media_id(col("source"), col("id")).alias("id"),
            records.extract_title(col("record")).alias("title"),
            "sent_at",
            *MESSAGE_KEY,
        )
    )
    drain(title_events, process_batch, warehouse.checkpoint("new_titles"), budget)
    table.compact_if_due()
    return table.read().select("id", col("sent_at").alias("first_sent_at"), "title")


def genre_ratings(
    messages: DataFrame,
    lookup: GenreLookup,
    warehouse: Warehouse,
    budget: float | None = None,
) -> DataFrame:
    """Maintain the title count and mean rating per genre as ratings and genres change.

    Only each title's latest rating and genre list are stored, not its full document. Each batch
    updates integer counts by retracting its titles' previous values and adding their new values.
    """
    spark = warehouse.spark
    titles = KeyedTable(
        spark,
        warehouse.path("title_ratings"),
        TITLE_RATINGS,
        TITLE_KEY,
        _latest_per_title,
    )
    counts = Table(spark, warehouse.path("genre_tally"), GENRE_COUNTS)
    metrics = Table(spark, warehouse.path("genre_ratings"), GENRE_RATINGS)

    def process_batch(batch_df: DataFrame) -> None:
        # Write the counts first, tagged with the titles table's pre-upsert version. Retries are
        # idempotent: either the tag matches, or the titles are already updated and deltas are zero.
        titles_version = titles.version()
        with cached(_latest_per_title(batch_df)) as updates, cached(
            titles.lookup(updates)
        ) as old_df:
            if counts.read().filter(col("ahead_of") == titles_version).isEmpty():
                new_df = _latest_per_title(old_df.unionByName(updates))
                updated_counts = _apply_count_deltas(
                    counts.read().drop("ahead_of"), old_df, new_df
                )
                counts.replace(
                    updated_counts.withColumn("ahead_of", lit(titles_version))
                )
            titles.upsert(updates)
        metrics.replace(_totals_by_genre_name(counts.read(), lookup))

    record = col("record")
    has_rating = per_feed(lambda feed: record[feed.rating_key].isNotNull())
    has_genres = per_feed(lambda feed: record[feed.genres_key].isNotNull())
    changes = (
        decode(messages, records.RATING_KEYS + records.GENRES_KEYS)
        .filter(is_accepted())
        .select(
            *TITLE_KEY,
            when(has_rating, _versioned(records.extract_rating(record))).alias(
                "rating"
            ),
            when(has_genres, _versioned(records.extract_genres(record))).alias(
                "genres"
            ),
        )
    )
    drain(changes, process_batch, warehouse.checkpoint("genre_ratings"), budget)
    titles.compact_if_due()
    return metrics.read()


def producer_runs(
    messages: DataFrame,
    warehouse: Warehouse,
    budget: float | None = None,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each feed's messages into producer runs, split at gaps over ``max_gap_seconds``.

    A late message can merge two runs, which requires recounting their distinct titles. The title
    key and timestamp of every message are therefore logged, and each batch recomputes the runs
    it could affect.
    """
    spark = warehouse.spark
    event_log = AppendTable(
        spark, warehouse.path("sightings"), TITLE_EVENTS, MESSAGE_KEY
    )
    runs = Table(spark, warehouse.path("producer_runs"), BURST_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        min_sent = Observation()
        event_log.append(
            batch_df.observe(min_sent, F.min("sent_micros").alias("micros"))
        )
        if min_sent.get["micros"] is not None:
            runs.replace(
                extend_bursts(
                    runs.read(),
                    event_log.read(),
                    min_sent.get["micros"],
                    max_gap_seconds,
                )
            )

    sent_micros = unix_micros("sent_at").alias("sent_micros")
    title_events = (
        decode(messages)
        .filter(is_accepted())
        .select(*MESSAGE_KEY, *TITLE_KEY, sent_micros)
    )
    drain(title_events, process_batch, warehouse.checkpoint("producer_runs"), budget)
    return runs.read()


def _apply_count_deltas(
    counts_df: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    for df, sign in (old_df, -1), (new_df, 1):
        deltas_df = df.select(
            "source",
            explode("genres.value").alias("element"),
            zeroifnull("rating.value").alias("rating"),
            lit(sign).alias("titles"),
        )
        counts_df = counts_df.unionByName(deltas_df)
    return counts_df.groupBy("source", "element", "rating").agg(
        F.sum("titles").alias("titles")
    )


def _totals_by_genre_name(counts_df: DataFrame, lookup: GenreLookup) -> DataFrame:
    lookup_input_df = counts_df.withColumns(
        {"genres": array("element"), "id": col("rating")}
    )
    weighted_mean = F.sum(col("rating") * col("titles")) / F.sum("titles")
    return (
        lookup.for_analysis(lookup_input_df.filter(col("titles") > 0))
        .groupBy(get("genres", 0).alias("genre"))
        .agg(F.sum("titles").alias("titles"), weighted_mean.alias("avg_rating"))
        .filter(col("genre") != "")
    )


def _versioned(value: Column) -> Column:
    return struct(version().alias("version"), value.alias("value"))


def _latest_per_title(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "source").agg(
        F.max("rating").alias("rating"), F.max("genres").alias("genres")
    )
