"""Streaming consumers for the raw topic.

Each consumer takes a message stream and returns whether it caught up within its time budget. All
writes are keyed and idempotent, so redelivered messages and replayed batches have no effect. The
state needed to handle late messages is stored in tables rather than in streaming state. Pass the
same budget to the stream source so that micro-batches are small enough to stop in time. With a
budget set, batches never rewrite a table; ``refresh`` and ``compact`` merge the accumulated deltas.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cinelake.feeds import MOVIES
from cinelake.operators.lake import compact_messages, messages_to_lake_rows
from cinelake.operators.messages import acknowledgements, decode, is_accepted
from cinelake.operators.normalize import is_rejected, normalize, verdicts
from cinelake.schemas import MESSAGE_KEY
from cinelake.session import cached
from cinelake.streaming.runner import drain
from cinelake.warehouse import Warehouse

CONSUMER_BUDGET_SECONDS = 55.0


def ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    budget: float | None = CONSUMER_BUDGET_SECONDS,
) -> bool:
    """Upsert accepted messages into the lake and quarantine rejected messages."""

    def process_batch(batch_df: DataFrame) -> None:
        with cached(compact_messages(batch_df)) as compacted_df:
            _load(compacted_df, warehouse)

    return _run_ingest_stream(messages, process_batch, warehouse, "ingest", budget)


def ingest_and_acknowledge(
    messages: DataFrame,
    warehouse: Warehouse,
    budget: float | None = CONSUMER_BUDGET_SECONDS,
) -> bool:
    """Like ``ingest``, but treat every non-show as a movie and acknowledge each stored message."""

    def process_batch(batch_df: DataFrame) -> None:
        with cached(compact_messages(batch_df, fallback=MOVIES)) as compacted_df:
            _load(compacted_df, warehouse)
        acks = acknowledgements(decode(batch_df, fallback=MOVIES))
        existing_acks = warehouse.acks.read_near(batch_df.select(*MESSAGE_KEY))
        warehouse.acks.send(acks.join(existing_acks, MESSAGE_KEY, "left_anti"))

    return _run_ingest_stream(
        messages, process_batch, warehouse, "ingest_and_acknowledge", budget
    )


def ingest_and_refresh(
    messages: DataFrame,
    warehouse: Warehouse,
    budget: float | None = CONSUMER_BUDGET_SECONDS,
) -> bool:
    """Like ``ingest``, but also incrementally refresh the media rows of the affected titles.

    A title moves from the media table to quarantine when its document becomes invalid, and moves
    back once it is valid again. Otherwise the table would depend on micro-batch boundaries.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(compact_messages(batch_df)) as compacted_df:
            _load(compacted_df, warehouse)
            with cached(normalize(warehouse.lake.lookup(compacted_df))) as titles:
                warehouse.media.upsert(titles, delete_where=is_rejected())
                warehouse.rejected_records.upsert(
                    verdicts(titles), delete_where=~is_rejected()
                )

    return _run_ingest_stream(
        messages, process_batch, warehouse, "ingest_and_refresh", budget
    )


def route(
    messages: DataFrame,
    warehouse: Warehouse,
    budget: float | None = CONSUMER_BUDGET_SECONDS,
) -> bool:
    """Write each message exactly once, with its raw bytes, to the partition for its route."""
    routed = warehouse.routed

    def process_batch(batch_df: DataFrame) -> None:
        decoded = decode(routed.unseen(batch_df)).withColumn(
            "id", when(is_accepted(), col("id"))
        )
        routed.append(decoded.select(*batch_df.columns, "reason", "id", "route"))

    return drain(messages, process_batch, warehouse.checkpoint("route"), budget)


def _run_ingest_stream(
    messages: DataFrame,
    process_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    job_name: str,
    budget: float | None,
) -> bool:
    if budget is not None and not warehouse.lake.exists():
        # Write the lake's initial documents up front so the first micro-batch does not have to.
        warehouse.lake.compact()
    return drain(messages, process_batch, warehouse.checkpoint(job_name), budget)


def _load(compacted_df: DataFrame, warehouse: Warehouse) -> None:
    warehouse.lake.upsert(messages_to_lake_rows(compacted_df))
    warehouse.rejected_messages.upsert(compacted_df.filter(~is_accepted()))
