"""Flatten the media table into the CSV export used for training."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cinelake.functions.genre_text import join_genres
from cinelake.operators.genres import GenreLookup
from cinelake.sources.parquet import empty_dataframe
from cinelake.sources.sheets import SheetExport

log = logging.getLogger(__name__)


def export_sheet(media: DataFrame, lookup: GenreLookup, output_path: str) -> DataFrame:
    """Overwrite the export at ``output_path`` and return the rows read back from it.

    If the table is empty, nothing is written and an empty DataFrame is returned. ``_id`` is left
    empty when there is no ``store_id``.
    """
    export = SheetExport(media.sparkSession, output_path)
    if media.isEmpty():
        log.warning("The media table is empty; nothing was exported")
        return empty_dataframe(media.sparkSession, export.schema)
    if "store_id" not in media.columns:
        media = media.withColumn("store_id", lit(None).cast("string"))
    export.replace(
        lookup.for_export(media).withColumn("genres", join_genres(col("genres")))
    )
    return export.read()
