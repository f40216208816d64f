"""Run a streaming query as a scheduled task until it catches up or exhausts its time budget."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

POLL_SECONDS = 0.05
# With this trigger interval a query runs one micro-batch and then idles, so it is safe to stop.
# The ``once`` trigger would ignore the source's batch size limit.
SINGLE_BATCH_INTERVAL = "36500 days"


def drain(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_path: str,
    budget: float | None = None,
) -> bool:
    """Run ``process_batch`` on each micro-batch; return True if the stream is known to be caught up.

    No new batch starts after ``budget`` seconds. In-flight batches always finish, so every run
    makes progress and the next resumes from ``checkpoint_path``. A failed batch raises here and
    is not committed, so ``process_batch`` must be idempotent.
    """
    processed_batch_ids = []

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df)
        processed_batch_ids.append(batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.foreachBatch(run_batch)
    if budget is None:
        with _managed_query(writer.trigger(availableNow=True)) as query:
            query.awaitTermination()
        return True

    deadline = time.monotonic() + budget
    while True:
        processed_batch_ids.clear()
        with _managed_query(
            writer.trigger(processingTime=SINGLE_BATCH_INTERVAL)
        ) as query:
            while query.lastProgress is None:
                if query.awaitTermination(POLL_SECONDS):
                    return False
        if not processed_batch_ids or time.monotonic() >= deadline:
            return not processed_batch_ids


@contextmanager
def _managed_query(writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    query = writer.start()
    try:
        yield query
    finally:
        query.stop()
