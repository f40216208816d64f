"""Stage intermediate tables in the shared checkpoint directory so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import create_scratch_dir, settings
from cinelake.sources.files import Location

# Upstream shuffle files are no longer needed once a table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stage = Callable[[DataFrame], DataFrame]


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` until the application ends and clean up the upstream shuffle files."""
    return _store(rows, f"{create_scratch_dir(rows.sparkSession, 'staged')}/rows")


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` whose tables are deleted when the ``with`` block exits."""
    staging_dir = create_scratch_dir(spark, "staging")
    table_ids = count()
    try:
        yield lambda rows: _store(rows, f"{staging_dir}/{next(table_ids)}")
    finally:
        Location(spark, staging_dir).remove()


def _store(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
