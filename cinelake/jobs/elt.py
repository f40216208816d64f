"""The daily ELT pipeline and its stages: pages to topic, topic to lake, lake to media table."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, sha2

from cinelake.feeds import FEEDS, SOURCES
from cinelake.operators.frames import union_all
from cinelake.operators.lake import replay_messages
from cinelake.operators.normalize import (
    compare,
    is_changed,
    is_rejected,
    normalize,
    upsert_counts,
    verdicts,
)
from cinelake.operators.pages import (
    explode_page_messages,
    pages_before_stop,
    parse_pages,
)
from cinelake.schemas import MESSAGE_KEY, PAGE_KEY
from cinelake.session import cached, run_concurrently, materialize
from cinelake.sources.appends import AppendTable
from cinelake.sources.parquet import build_range_filter
from cinelake.sources.topic import Topic
from cinelake.streaming.consumers import ingest
from cinelake.streaming.producer import published_pages
from cinelake.warehouse import Warehouse

log = logging.getLogger(__name__)

PAGE_STATUS_SCHEMA = "crawl_id bigint, source string, page int, problem string"


@dataclass(frozen=True)
class UpsertCounts:
    """Document counts by refresh outcome. ``matched`` includes ``modified``."""

    rejected: int = 0
    inserted: int = 0
    matched: int = 0
    modified: int = 0


def publish(pages: DataFrame, topic: Topic) -> None:
    """Publish each crawl's pages up to its stopping point, skipping those already published.

    Page statuses are tracked in a table next to the topic, so each run reads only the bodies of
    new pages and of pages unblocked by a late-arriving page.
    """
    status_table = AppendTable(
        topic.spark, f"{topic.folder.path}-pages", PAGE_STATUS_SCHEMA, PAGE_KEY
    )
    feed_pages = new_pages = pages.filter(col("source").isin(SOURCES))
    is_first_run = not status_table.folder.exists()
    if not is_first_run:
        new_keys = (
            feed_pages.select(*PAGE_KEY)
            .distinct()
            .join(status_table.read(), PAGE_KEY, "left_anti")
        )
        new_pages = _filter_pages_by_keys(feed_pages, materialize(new_keys))
    parsed = materialize(
        parse_pages(new_pages).withColumn("row", monotonically_increasing_id())
    )
    new_statuses = parsed.select(*PAGE_KEY, "problem").distinct()
    published = published_pages(topic, new_statuses)
    statuses = union_all(
        [
            new_statuses,
            status_table.read_near(new_statuses.select("crawl_id")),
            published,
        ]
    )
    pending = pages_before_stop(statuses).join(published, PAGE_KEY, "left_anti")
    # Deduplicate pages by keeping the lowest row id, which avoids sorting the messages.
    row_ids = parsed.groupBy(*PAGE_KEY).agg(F.min("row").alias("row"))
    pending = materialize(pending.join(row_ids, PAGE_KEY, "left"))
    to_publish = parsed.join(pending, "row", "left_semi").drop("row")
    if not is_first_run:
        unblocked = _filter_pages_by_keys(
            feed_pages, pending.filter(col("row").isNull())
        )
        to_publish = to_publish.unionByName(
            parse_pages(unblocked.dropDuplicates(PAGE_KEY))
        )
    topic.send(explode_page_messages(to_publish))
    status_table.append(new_statuses)


def quarantine_records(normalized: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the quarantine table with the entire lake's rejected documents and their reasons."""
    warehouse.rejected_records.replace(verdicts(normalized.filter(is_rejected())))


def refresh(warehouse: Warehouse) -> UpsertCounts:
    """Normalize the entire lake and upsert new or changed rows into the media table.

    Rows are never deleted: a title whose document is rejected keeps its existing row. This job has
    no time budget, so it also compacts the tables that the consumers append changes to.
    """
    lake = warehouse.lake.read()
    compared = compare(normalize(lake), warehouse.media.read())
    with cached(
        compared.filter(is_changed() | is_rejected()).drop("stored")
    ) as affected:
        rejected, inserted, _, modified = affected.agg(*upsert_counts()).first()
        document_count, *_ = run_concurrently(
            warehouse.spark,
            [
                lake.count,
                partial(quarantine_records, affected, warehouse),
                partial(warehouse.media.upsert, affected.filter(is_changed())),
            ],
        )
    for table in warehouse.lake, warehouse.media, warehouse.rejected_messages:
        table.compact_if_due()
    counts = UpsertCounts(
        rejected, inserted, document_count - rejected - inserted, modified
    )
    log.info("Refreshed the media table: %s", counts)
    return counts


def run_daily(pages: DataFrame, warehouse: Warehouse) -> UpsertCounts:
    """Publish, ingest and refresh. A failed stage aborts the run; rerun to complete it."""
    publish(pages, warehouse.topic)
    ingest(warehouse.topic.subscribe(), warehouse, budget=None)
    return refresh(warehouse)


def replay(lake: DataFrame, topic: Topic) -> None:
    """Publish all lake documents to a dedicated topic to backfill a new consumer.

    Each run uses higher partition numbers than earlier runs, so its messages take precedence.
    If no document sent by the previous run has changed, that run is resumed instead.
    """
    messages = replay_messages(lake)
    partition = col("msg_partition")
    max_partition = topic.read().agg(F.max(partition)).first()[0]
    if max_partition is not None:
        base_partition = max_partition - max_partition % len(FEEDS)
        sent = topic.read().filter(partition >= base_partition)
        sent_hashes = sent.select(*MESSAGE_KEY, sha2("msg_value", 256).alias("sent"))
        messages = materialize(
            messages.withColumn("msg_partition", partition + base_partition)
        )
        current_hashes = messages.select(
            *MESSAGE_KEY, sha2("msg_value", 256).alias("current")
        )
        if (
            current_hashes.join(sent_hashes, MESSAGE_KEY)
            .filter("sent != current")
            .isEmpty()
        ):
            messages = messages.join(sent, MESSAGE_KEY, "left_anti")
        else:
            messages = messages.withColumn("msg_partition", partition + len(FEEDS))
    topic.send(messages)


def _filter_pages_by_keys(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on materialized ``keys``, pushing down range filters to skip other crawls' bodies."""
    return pages.filter(build_range_filter(keys.select("crawl_id", "page"))).join(
        keys, PAGE_KEY, "left_semi"
    )
