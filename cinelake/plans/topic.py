"""Batch queries on the raw topic: compaction, history, audits and traffic estimates."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import audit, history, lake, traffic
from cinelake.sources.dataset import load, load_lake


def merge_lake_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value and source message of each field of each title."""
    return lake.field_lineage(_load_messages(spark, data_dir))


def lake_upsert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of raw record inserts and updates."""
    return history.daily_upserts(
        _load_messages(spark, data_dir), load_lake(spark, data_dir)
    )


def title_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rating history with validity intervals (SCD Type 2)."""
    return history.rating_history(_load_messages(spark, data_dir))


def daily_catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-day snapshots of catalog size and average rating."""
    return history.daily_catalog(_load_messages(spark, data_dir))


def stale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order messages that would overwrite newer data if applied in send order."""
    return history.stale_messages(_load_messages(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw fields by JSON type, with counts and first and last send times."""
    return audit.profile_fields(_load_messages(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, redeliveries and producer resends for each partition."""
    return audit.audit_offsets(_load_messages(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles missing from at least one of the topic, lake and media table."""
    media = load(spark, data_dir, "media")
    return audit.reconcile(
        _load_messages(spark, data_dir), load_lake(spark, data_dir), media
    )


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct title counts for each feed."""
    return traffic.distinct_titles(_load_messages(spark, data_dir))


def approx_hot_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: titles that account for at least 1% of the topic's messages."""
    return traffic.hot_titles(_load_messages(spark, data_dir))


def approx_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case latency between extracting and publishing a record."""
    return traffic.publish_lag(_load_messages(spark, data_dir))


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_messages")
