"""Import raw collection dumps and genre lists from external systems."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cinelake.operators.frames import last_per_key
from cinelake.operators.genres import (
    GenreLookup,
    invalid_genre_payloads,
    latest_genre_names,
)
from cinelake.operators.lake import (
    is_from_message,
    docs_to_lake_rows,
    with_extraction_time,
)
from cinelake.schemas import TITLE_KEY
from cinelake.session import cached
from cinelake.sources.tables import save
from cinelake.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_dumps(lines: DataFrame, warehouse: Warehouse) -> None:
    """Load full documents from ``read_raw_dump`` into the lake and quarantine invalid lines.

    New and previously imported documents are deduplicated per title, keeping the latest by
    extraction time and breaking ties by document text, so imports are idempotent. Titles already
    updated by a message are left unchanged.
    """
    with cached(lines):
        warehouse.rejected_lines.replace(
            lines.filter(col("reason").isNotNull()).drop("id")
        )
        valid_docs = docs_to_lake_rows(lines.filter(col("reason").isNull()))
        docs = with_extraction_time(warehouse.lake.read().unionByName(valid_docs))
        sort_key = struct(is_from_message(), "extracted_at", "doc")
        warehouse.lake.replace(last_per_key(docs, TITLE_KEY, sort_key))


def refresh_genres(
    payloads: DataFrame, movies: DataFrame, output_path: str
) -> DataFrame:
    """Build the genre lookup from saved payloads and enrich raw movies with genre names.

    Writes three tables under ``output_path``: ``genre_names`` (the lookup for all jobs that resolve
    genre names), ``broken_lists`` (skipped invalid payloads) and ``movies`` (also returned).
    """
    genre_names = save(latest_genre_names(payloads), f"{output_path}/genre_names")
    if invalid_count := save(
        invalid_genre_payloads(payloads), f"{output_path}/broken_lists"
    ).count():
        log.warning(
            "%d genre lists are broken; see %s/broken_lists", invalid_count, output_path
        )
    return save(GenreLookup(genre_names).enrich_movies(movies), f"{output_path}/movies")
