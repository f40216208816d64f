"""Queries on raw feed data: landed pages and saved genre lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from cinelake.feeds import SOURCES
from cinelake.functions.records import extract_title
from cinelake.jobs import elt
from cinelake.operators import pages
from cinelake.operators.genres import parse_genre_payloads
from cinelake.operators.messages import decode
from cinelake.plans.scratch import scratch_warehouse
from cinelake.sources.dataset import load, load_stream
from cinelake.streaming.producer import publish_feed_streams


def scan_movie_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feed pages into one typed row per movie."""
    return pages.movie_listings(load(spark, data_dir, "feed_pages"))


def scan_show_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feed pages into one row per show, flagging missing required keys."""
    return pages.show_listings(load(spark, data_dir, "feed_pages"))


def crawl_stop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's stop page, stop reason, and published and skipped record counts."""
    return pages.crawl_report(load(spark, data_dir, "feed_pages"))


def publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer job and summarize each message published to the topic."""
    topic = scratch_warehouse(spark).topic
    elt.publish(load(spark, data_dir, "feed_pages"), topic)
    return decode(topic.read(), keys=None).select(
        "source",
        "extracted_at",
        "id",
        extract_title(col("record")).alias("title"),
        size("record").alias("field_count"),
    )


def stream_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds to one topic and aggregate its messages by source and id."""
    warehouse = scratch_warehouse(spark)
    page_stream = load_stream(spark, data_dir, "feed_pages")
    feed_streams = [page_stream.filter(col("source") == source) for source in SOURCES]
    publish_feed_streams(feed_streams, warehouse, budget=None)
    return (
        decode(warehouse.topic.read())
        .groupBy("source", "id")
        .agg(
            count("*").alias("messages"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
    )


def load_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved genre lists and left join their entries to the current genre lookup."""
    known_genres = load(spark, data_dir, "genre_names").withColumnRenamed(
        "genre", "known_genre"
    )
    return (
        parse_genre_payloads(load(spark, data_dir, "genre_payloads"))
        .join(known_genres, "genre_id", "left")
        .select("payload_id", "genre_id", "genre", "known_genre")
    )
