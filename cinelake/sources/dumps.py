"""Readers for external JSON files: document store dumps (JSON Lines) and saved genre lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, try_validate_utf8, when

from cinelake import schemas
from cinelake.feeds import FeedConfig
from cinelake.functions.json_values import as_integer, parse_record
from cinelake.functions.text import strip
from cinelake.operators.frames import compute_once
from cinelake.sources.files import Location
from cinelake.sources.parquet import empty_dataframe


def read_media_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a media dump without the store's internal ID. A missing dump yields no rows."""
    if not Location(spark, path).exists():
        return empty_dataframe(spark, schemas.MEDIA)
    return spark.read.schema(schemas.MEDIA).json(str(path))


def read_raw_dump(spark: SparkSession, path: str, feed: FeedConfig) -> DataFrame:
    """Read each non-blank line of a feed's dump as ``source``, ``id``, ``doc`` and ``reason``.

    ``reason`` is the rejection reason, or null if the line is a single JSON object with an
    integer ``id``. A missing dump yields no rows.
    """
    exists = Location(spark, path).exists()
    lines = (
        spark.read.text(str(path)) if exists else empty_dataframe(spark, "value string")
    )
    record = col("record")
    raw_id = as_integer(col("record")["id"])
    parsed = parse_record(try_validate_utf8("value"), ["id"])
    return compute_once(
        lines.filter(strip(col("value")) != ""), "record", parsed
    ).select(
        lit(feed.source).alias("source"),
        raw_id.alias("id"),
        make_valid_utf8("value").alias("doc"),
        when(record.isNull(), "unreadable")
        .when(raw_id.isNull(), "no_id")
        .alias("reason"),
    )


def read_genre_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each genre list file as one payload, using the file path as ``payload_id``."""
    is_api_response = parse_record(col("value"), ["genres"])["genres"].isNotNull()
    return spark.read.text(str(path), wholetext=True).select(
        col("_metadata.file_path").alias("payload_id"),
        when(is_api_response, "api").otherwise("file").alias("kind"),
        col("value").alias("body"),
    )
