"""Batch and streaming readers for plain Parquet."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod
from pyspark.sql.streaming import DataStreamReader

from cinelake.sources.files import Location

# About a quarter of the compressed input that one core can merge into the lake per second.
BYTES_PER_CORE_SECOND = 128 * 2**10
DEFAULT_BUDGET_SECONDS = 3_600
MAX_RANGES = 32


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(str(path))


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet from ``path``, or return an empty DataFrame if it does not exist."""
    if not Location(spark, path).exists():
        return empty_dataframe(spark, schema)
    return read_parquet(spark, path, schema)


def build_range_filter(keys_df: DataFrame, scattered: bool = False) -> Column:
    """Build a range predicate that matches a superset of the keys in ``keys_df``.

    The predicate has at most ``MAX_RANGES`` ranges, so it can be pushed down to the scan to skip
    row groups and pages. Keys with the same first column share a range. With ``scattered``, keys
    are hashed on all columns instead, so a small key set gets roughly one range per key.
    """
    key_hash = F.hash(*(keys_df.columns if scattered else keys_df.columns[:1]))
    ranges = keys_df.groupBy(pmod(key_hash, lit(MAX_RANGES))).agg(
        *[array(F.min(name), F.max(name)).alias(name) for name in keys_df.columns]
    )
    predicates = [
        reduce(and_, [col(name).between(*bounds[name]) for name in keys_df.columns])
        for bounds in ranges.collect()
    ]
    return reduce(or_, predicates, lit(False))


def max_batch_size(
    spark: SparkSession, budget: float | None, rate_per_core: int
) -> int:
    """Return a micro-batch input limit that lets several batches run within ``budget`` seconds.

    A stream stops only between batches. Without a budget, batches are large but still bounded, so
    a backlog is committed incrementally.
    """
    seconds = DEFAULT_BUDGET_SECONDS if budget is None else budget
    return max(1, int(spark.sparkContext.defaultParallelism * seconds * rate_per_core))


def file_stream(
    spark: SparkSession, schema: str, budget: float | None = None
) -> DataStreamReader:
    limit = max_batch_size(spark, budget, BYTES_PER_CORE_SECOND)
    # By default Spark ignores new files more than a week older than the latest file it has seen.
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=limit, maxFileAge="36500d"
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, budget: float | None = None
) -> DataFrame:
    """Stream a Parquet directory or file, oldest first, in micro-batches sized for ``budget``."""
    reader = file_stream(spark, schema, budget)
    location = Location(spark, path)
    if location.is_file():
        # The file source accepts only directories and globs, so use a glob matching just this file.
        return reader.parquet(f"{location.path[:-1]}[{location.path[-1]}]")
    return reader.parquet(location.path)


def repartition_if_small(
    df: DataFrame, keys: Sequence[str], backlog: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores if its input partitions would leave most of them idle.

    Intended for rows that are expensive to process. Large inputs are returned unchanged. For a
    stream, the partition count comes from ``backlog``, a batch read of the same files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if backlog is None else backlog).rdd.getNumPartitions()
    return df.repartition(num_cores, *keys) if num_partitions * 4 <= num_cores else df
