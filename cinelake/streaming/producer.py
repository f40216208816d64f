"""Streaming producer that publishes records from both feeds as their pages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cinelake.operators.frames import union_all
from cinelake.operators.pages import (
    explode_page_messages,
    page_keys_from_messages,
    parse_pages,
)
from cinelake.schemas import PAGE_KEY
from cinelake.sources.topic import Topic
from cinelake.streaming.runner import drain
from cinelake.warehouse import Warehouse

PRODUCER_BUDGET_SECONDS = 30.0


def published_pages(topic: Topic, pages: DataFrame) -> DataFrame:
    """Return page keys already published to ``topic``, reading only what could match ``pages``."""
    return page_keys_from_messages(
        topic.read_near(pages.select(col("crawl_id").alias("msg_partition")))
    )


def publish_feed_streams(
    feeds: list[DataFrame],
    warehouse: Warehouse,
    budget: float | None = PRODUCER_BUDGET_SECONDS,
) -> bool:
    """Publish the records of each parseable page in ``feeds`` to the raw topic exactly once.

    No stop condition applies: a page is published regardless of arrival time or earlier pages.
    """
    topic = warehouse.topic

    def publish_batch(pages: DataFrame) -> None:
        published_keys = published_pages(topic, pages)
        new_pages = pages.dropDuplicates(PAGE_KEY).join(
            published_keys, PAGE_KEY, "left_anti"
        )
        topic.send(explode_page_messages(parse_pages(new_pages)))

    return drain(
        union_all(feeds), publish_batch, warehouse.checkpoint("follow_feeds"), budget
    )
