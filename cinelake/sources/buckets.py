"""Bucketed Parquet directories for shuffle-free joins and aggregations on the bucket keys.

Spark supports bucketing only for catalog tables, so each directory is temporarily registered as an
external table while writing or planning a read. Dropping the table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> None:
    """Write rows bucketed by ``keys``, sorting within each bucket to enable data skipping."""
    with _external_table(spark) as table_name:
        writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
            table_name, path=path
        )


def read_bucketed(
    spark: SparkSession,
    pattern: str,
    schema: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the directories matching ``pattern`` as one table, with one partition per bucket."""
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true)"
            f" CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).select("*")


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"cinelake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
