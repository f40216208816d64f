"""Append-only tables, such as topics and streaming sinks."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.files import Location
from cinelake.sources.parquet import build_range_filter, read_if_exists


class AppendTable:
    """An append-only Parquet table of immutable rows identified by integer ``keys``.

    Writers deduplicate against the table itself, so they need no separate state. Appending only
    ``unseen`` rows is idempotent: each row is stored once despite arbitrarily late redeliveries,
    replayed batches and partial appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        return read_if_exists(self.spark, self.folder.path, self.schema)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, using key ranges to skip older data."""
        return (
            self.read().filter(build_range_filter(keys_df))
            if self.folder.exists()
            else self.read()
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and drop rows whose key is already in the table."""
        existing_df = self.read_near(df.select(*self.keys))
        return df.dropDuplicates(self.keys).join(existing_df, self.keys, "left_anti")

    def append(self, df: DataFrame, **options) -> None:
        writer = (
            df.write.mode("append").options(**options).partitionBy(*self.partition_by)
        )
        # By default all appends share one staging directory, so a commit would also publish
        # files left there by a killed job. A unique attempt ID prevents that.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(self.folder.path)
