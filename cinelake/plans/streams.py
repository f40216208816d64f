"""Streaming queries that consume all available raw topic messages and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, count, from_json, inline

from cinelake.feeds import MOVIES, SHOWS
from cinelake.operators.genres import GenreLookup
from cinelake.operators.lake import describe_docs
from cinelake.plans.scratch import scratch_warehouse
from cinelake.sources.dataset import load, load_lake, load_stream
from cinelake.sources.tables import KeyedTable
from cinelake.streaming import consumers, monitors


def ingest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer job against the existing lake and summarize each resulting document."""
    warehouse = scratch_warehouse(spark, load_lake(spark, data_dir))
    consumers.ingest(_stream_messages(spark, data_dir), warehouse, budget=None)
    return describe_docs(warehouse.lake.read())


def ingest_with_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acknowledging consumer and return the ack count and lake destinations per raw id."""
    warehouse = scratch_warehouse(spark)
    consumers.ingest_and_acknowledge(
        _stream_messages(spark, data_dir), warehouse, budget=None
    )
    payload = from_json(col("msg_value").cast("string"), "id bigint, status string")
    acks = warehouse.acks.read().select(inline(array(payload)))
    source_flags = (
        warehouse.lake.read()
        .groupBy("id")
        .agg(
            bool_or(col("source") == MOVIES.source).alias("in_movies"),
            bool_or(col("source") == SHOWS.source).alias("in_shows"),
        )
    )
    ack_counts = acks.groupBy("id", "status").agg(count("*").alias("acks"))
    return ack_counts.join(source_flags, "id", "left").fillna(False)


def stream_media_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into an initially empty media table and return the table."""
    warehouse = scratch_warehouse(spark)
    consumers.ingest_and_refresh(
        _stream_messages(spark, data_dir), warehouse, budget=None
    )
    return warehouse.media.read()


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to movies, shows, or quarantine with a rejection reason."""
    warehouse = scratch_warehouse(spark)
    consumers.route(_stream_messages(spark, data_dir), warehouse, budget=None)
    partition = col("msg_partition").cast("int")
    return warehouse.routed.read().select(
        partition, "msg_offset", "route", "reason", "id"
    )


def stream_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running title counts and mean ratings per genre."""
    lookup = GenreLookup(load(spark, data_dir, "genre_names"))
    return monitors.genre_ratings(
        _stream_messages(spark, data_dir), lookup, scratch_warehouse(spark)
    )


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per hour for movies, shows and rejected messages."""
    return monitors.hourly_traffic(
        _stream_messages(spark, data_dir), scratch_warehouse(spark)
    )


def stream_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles on the topic that are not yet in the media table."""
    warehouse = scratch_warehouse(spark)
    media_ids = load(spark, data_dir, "media").select("id")
    known_titles = KeyedTable(
        spark, warehouse.path("known_titles"), "id string", ["id"]
    )
    known_titles.replace(media_ids)
    return monitors.new_titles(
        _stream_messages(spark, data_dir), known_titles, warehouse
    )


def stream_producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic into producer runs and retries, with message and title counts."""
    return monitors.producer_runs(
        _stream_messages(spark, data_dir), scratch_warehouse(spark)
    )


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stream(spark, data_dir, "raw_messages")
