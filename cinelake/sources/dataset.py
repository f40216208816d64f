"""Loaders for a dataset directory that stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinelake import schemas
from cinelake.feeds import MOVIES, SHOWS, FeedConfig
from cinelake.session import configure
from cinelake.sources.parquet import read_parquet, repartition_if_small, stream_parquet

TABLES = {
    "feed_pages": schemas.FEED_PAGES,
    "raw_messages": schemas.MESSAGES,
    "lake_movies": schemas.RAW_COLLECTION,
    "lake_shows": schemas.RAW_COLLECTION,
    "media": schemas.STORED_MEDIA,
    "title_sheet": schemas.TITLE_SHEET,
    "sheet_files": schemas.SHEET_FILES,
    "synopses": schemas.SYNOPSES,
    "eval_log": schemas.EVAL_LOG,
    "genre_names": schemas.GENRE_NAMES,
    "genre_payloads": schemas.GENRE_PAYLOADS,
    "filter_choices": schemas.FILTER_CHOICES,
    "pages": schemas.WEB_PAGES,
}
# Repartition keys for tables whose rows are much more expensive to parse than to read.
JSON_TABLES = {
    "feed_pages": schemas.PAGE_KEY,
    "raw_messages": schemas.MESSAGE_KEY,
    "lake_movies": ["id"],
    "lake_shows": ["id"],
}
COLLECTIONS = {MOVIES: "lake_movies", SHOWS: "lake_shows"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_parquet(configure(spark), table_path(data_dir, name), TABLES[name])
    return repartition_if_small(df, JSON_TABLES[name]) if name in JSON_TABLES else df


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    df = stream_parquet(configure(spark), path, TABLES[name])
    if name not in JSON_TABLES:
        return df
    return repartition_if_small(
        df, JSON_TABLES[name], backlog=read_parquet(spark, path, TABLES[name])
    )


def load_collection(spark: SparkSession, data_dir: str, feed: FeedConfig) -> DataFrame:
    """Load one feed's raw records with columns ``id``, ``doc`` and ``source``."""
    return load(spark, data_dir, COLLECTIONS[feed]).withColumn(
        "source", lit(feed.source)
    )


def load_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the raw records of both feeds."""
    movies, shows = (load_collection(spark, data_dir, feed) for feed in COLLECTIONS)
    return movies.unionByName(shows)
