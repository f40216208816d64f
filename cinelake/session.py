"""Spark session configuration and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.files import Location

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"

# The only setting that affects results: JSON objects with duplicate keys must still parse.
SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# These affect query planning for the whole session, so only the CLI applies them.
TUNING = {
    # Split skewed join partitions even when an aggregation on the join key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached results to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(
    spark: SparkSession, values: Mapping[str, str] = SETTINGS
) -> SparkSession:
    """Apply ``values`` as defaults, without overriding existing session settings."""
    for key, value in values.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-"))
        root = spark.sparkContext.getCheckpointDir()
    return Location(spark, root).temporary_child(f"{prefix}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and reload them to freeze results and truncate lineage."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk within a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
