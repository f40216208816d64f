"""Temporary storage for queries that run a job."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import create_scratch_dir
from cinelake.warehouse import Warehouse


def scratch_warehouse(
    spark: SparkSession, lake: DataFrame | None = None, media: DataFrame | None = None
) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), lake, media)
