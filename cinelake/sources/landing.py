"""Readers for feed pages in the landing zone, where a fetcher saves one file per response."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, split
from pyspark.sql.streaming import DataStreamReader

from cinelake.sources.parquet import file_stream

_PAGE_FILE_SCHEMA = "value string, crawl_id bigint, source string"


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read feed pages from partitioned paths such as ``crawl_id=7/source=tmdb/12.json``.

    The file modification time is used as ``fetched_at``. Non-200 responses include the HTTP
    status in the file name, as in ``13.429.json``.
    """
    return _load_pages(spark.read.schema(_PAGE_FILE_SCHEMA), path)


def stream_page_files(
    spark: SparkSession, path: str, budget: float | None = None
) -> DataFrame:
    return _load_pages(file_stream(spark, _PAGE_FILE_SCHEMA, budget), path)


def _load_pages(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    files = reader.text(str(path), wholetext=True, pathGlobFilter="*.json")
    name_parts = split("_metadata.file_name", r"\.")
    pages = files.select(
        "crawl_id",
        "source",
        name_parts[0].try_cast("int").alias("page"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        coalesce(name_parts[1].try_cast("int"), lit(200)).alias("status"),
        col("value").alias("body"),
    )
    return pages.filter(col("page").isNotNull())
