"""Storage layout for the topics, tables and checkpoints used by the ELT jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.lake import LAKE_SCHEMA, merge_docs, docs_to_lake_rows
from cinelake.schemas import MEDIA, MESSAGE_KEY, TITLE_KEY
from cinelake.session import configure
from cinelake.sources.appends import AppendTable
from cinelake.sources.tables import KeyedTable, Table
from cinelake.sources.topic import TOPIC_SCHEMA, Topic


class Warehouse:
    """The catalogue's topics and tables, stored under ``root`` and created on first write.

    ``initial_lake`` (``source``, ``id``, ``doc``) and ``initial_media`` seed their tables with data
    from another store. The first write to a table persists its seed data, which is then ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_lake: DataFrame | None = None,
        initial_media: DataFrame | None = None,
    ):
        self.spark = configure(spark)
        self.root = root
        self._initial_lake = initial_lake
        self._initial_media = initial_media

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, job_name: str) -> str:
        return self.path(f"checkpoints/{job_name}")

    @cached_property
    def topic(self) -> Topic:
        """Raw topic containing the records from both feeds, with producer metadata."""
        return Topic(self.spark, self.path("topics/raw_data"), "raw_data")

    @cached_property
    def acks(self) -> Topic:
        """Topic with one acknowledgement per message loaded by ``ingest_and_acknowledge``."""
        return Topic(self.spark, self.path("topics/processed_data"), "processed_data")

    @cached_property
    def routed(self) -> AppendTable:
        """All raw messages, partitioned by route (movies, shows or rejected)."""
        schema = f"{TOPIC_SCHEMA}, reason string, id bigint, route string"
        return AppendTable(
            self.spark, self.path("routed"), schema, MESSAGE_KEY, ["route"]
        )

    @cached_property
    def lake(self) -> KeyedTable:
        """One raw document per title, partitioned by source feed."""
        seed_df = (
            None
            if self._initial_lake is None
            else docs_to_lake_rows(self._initial_lake)
        )
        return KeyedTable(
            self.spark,
            self.path("lake"),
            LAKE_SCHEMA,
            TITLE_KEY,
            merge_docs,
            seed_df,
            "source",
        )

    @cached_property
    def media(self) -> KeyedTable:
        """Unified media table with one row per title and nine typed columns."""
        path = self.path("media")
        return KeyedTable(self.spark, path, MEDIA, ["id"], initial=self._initial_media)

    @cached_property
    def rejected_messages(self) -> KeyedTable:
        """Quarantined messages, with their raw bytes and a rejection reason."""
        schema = f"{TOPIC_SCHEMA}, reason string"
        return KeyedTable(
            self.spark, self.path("quarantine/messages"), schema, MESSAGE_KEY
        )

    @cached_property
    def rejected_records(self) -> KeyedTable:
        """Lake documents that currently fail normalization, with a rejection reason."""
        schema = "source string, id bigint, reason string, doc string"
        return KeyedTable(
            self.spark, self.path("quarantine/records"), schema, TITLE_KEY
        )

    @cached_property
    def rejected_lines(self) -> Table:
        """Lines from the latest dump import that have no valid document, with a rejection reason."""
        schema = "source string, doc string, reason string"
        return Table(self.spark, self.path("quarantine/dump_lines"), schema)
