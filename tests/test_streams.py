"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import json
import os
import random
import time
from pathlib import Path

import pytest

from cinelake.operators.genres import GenreLookup
from cinelake.plans import feeds, feeds_sql, streams, streams_sql
from cinelake.schemas import GENRE_NAMES, MESSAGES
from cinelake.sources.dataset import TABLES, table_path
from cinelake.sources.parquet import stream_parquet
from cinelake.sources.tables import KeyedTable
from cinelake.streaming import consumers, monitors
from cinelake.streaming.runner import drain
from cinelake.warehouse import Warehouse
from tests.odd_dataset import build_edge_case_tables, write_dataset
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    append_parquet_file,
    make_message,
    make_record,
    query_duckdb,
)

TOPIC_STREAMS = [
    "ingest_topic",
    "ingest_with_acks",
    "stream_media_upsert",
    "route_messages",
    "stream_genre_ratings",
    "stream_ingest_counts",
    "stream_new_titles",
    "stream_producer_runs",
]


def delete_last_commit(warehouse_root: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    [commits_dir] = warehouse_root.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", ["stream_fan_in", *TOPIC_STREAMS])
def test_handles_out_of_order_input_restarts_and_batch_replay(
    spark, tmp_path, monkeypatch, name
):
    if name in TOPIC_STREAMS:
        plan_module = streams
        sql_module = streams_sql
        table = "raw_messages"
    else:
        plan_module = feeds
        sql_module = feeds_sql
        table = "feed_pages"
    query = getattr(plan_module, name)
    sql = getattr(sql_module, name.upper())
    tables = build_edge_case_tables()
    input_rows = tables[table]
    random.Random(1).shuffle(input_rows)
    data_dir = write_dataset(tmp_path / "data", tables | {table: input_rows[0::3]})
    root = tmp_path / "warehouse"
    monkeypatch.setattr(
        plan_module,
        "scratch_warehouse",
        lambda spark, *initial: Warehouse(spark, root, *initial),
    )

    query(spark, data_dir)
    append_parquet_file(
        Path(table_path(data_dir, table)), input_rows[1::3], TABLES[table]
    )
    query(spark, data_dir)
    delete_last_commit(root)
    append_parquet_file(
        Path(table_path(data_dir, table)), input_rows[2::3], TABLES[table]
    )
    assert_rows_equal(query(spark, data_dir), query_duckdb(data_dir, sql))


def test_time_budget_stops_between_batches_and_next_run_resumes(spark, tmp_path):
    for n in range(4):
        append_parquet_file(tmp_path / "topic", [make_message(n, None)], MESSAGES)
    processed_offsets = []

    def process_with_delay(batch_df):
        time.sleep(0.5)
        processed_offsets.append(batch_df.first().msg_offset)

    def run_stream(budget):
        stream = stream_parquet(spark, tmp_path / "topic", MESSAGES, budget=0)
        return drain(stream, process_with_delay, str(tmp_path / "checkpoint"), budget)

    assert run_stream(budget=0) is False
    assert len(processed_offsets) == 1
    assert run_stream(budget=None) is True
    assert sorted(processed_offsets) == [0, 1, 2, 3]


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for n, mtime in enumerate([time.time(), time.time() - 90 * 86_400]):
        append_parquet_file(tmp_path / "topic", [make_message(n, None)], MESSAGES)
        os.utime(tmp_path / "topic" / f"part-{n}.parquet", (mtime, mtime))
        consumers.route(stream_parquet(spark, tmp_path / "topic", MESSAGES), warehouse)
    assert warehouse.routed.read().count() == 2


def test_consumer_catches_up_despite_repeatedly_exhausting_time_budget(spark, tmp_path):
    for n in range(3):
        out_of_order_record = make_record(1, stamp=-n, **{f"f{n}": n, "last": n})
        append_parquet_file(
            tmp_path / "topic", [make_message(n, out_of_order_record)], MESSAGES
        )
    outcomes = []
    while True not in outcomes:
        stream = stream_parquet(spark, tmp_path / "topic", MESSAGES, budget=0)
        outcomes.append(consumers.ingest(stream, Warehouse(spark, tmp_path), budget=0))
        assert len(outcomes) <= 4
    assert outcomes[:2] == [False, False]
    doc = Warehouse(spark, tmp_path).lake.read().first().doc
    assert json.loads(doc) == make_record(1, f0=0, f1=1, f2=2, last=0)


def test_monitor_loses_no_data_when_time_budget_expires(spark, tmp_path):
    for n in range(2):
        append_parquet_file(tmp_path / "topic", [make_message(n, b"abc")], MESSAGES)
    for message_count in (1, 2):
        stream = stream_parquet(spark, tmp_path / "topic", MESSAGES, budget=0)
        traffic_df = monitors.hourly_traffic(
            stream, Warehouse(spark, tmp_path), budget=0
        )
        assert_rows_equal(
            traffic_df,
            [(timestamp_at(0), "quarantine", message_count, 3 * message_count)],
        )


def test_message_is_acknowledged_only_after_successful_write(
    spark, tmp_path, monkeypatch
):
    append_parquet_file(tmp_path / "topic", [make_message(0, {"id": 4})], MESSAGES)
    stream = stream_parquet(spark, tmp_path / "topic", MESSAGES)
    warehouse = Warehouse(spark, tmp_path)

    def raise_disk_full(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the disk is full"
    ):
        patch.setattr(KeyedTable, "upsert", raise_disk_full)
        consumers.ingest_and_acknowledge(stream, warehouse)
    assert warehouse.acks.read().count() == 0
    consumers.ingest_and_acknowledge(stream, warehouse)
    assert [json.loads(row.msg_value) for row in warehouse.acks.read().collect()] == [
        {"status": "processed", "id": 4}
    ]


def test_output_is_partitioned_by_route_and_quarantine_preserves_raw_bytes(
    spark, tmp_path
):
    # Synthetic data: a payload that is not valid UTF-8.
    corrupt_payload = b"\xff\x00{"
    append_parquet_file(
        tmp_path / "topic",
        [make_message(0, corrupt_payload), make_message(1, make_record(3, "tvmaze"))],
        MESSAGES,
    )
    warehouse = Warehouse(spark, tmp_path)
    consumers.route(stream_parquet(spark, tmp_path / "topic", MESSAGES), warehouse)
    assert (
        warehouse.routed.read().filter("route = 'quarantine'").first().msg_value
        == corrupt_payload
    )
    assert (tmp_path / "routed" / "route=tv_shows").is_dir()


def test_hourly_traffic_counts_late_rows_once_without_state_store(spark, tmp_path):
    seconds_per_day = 86_400
    for day_offsets in ([900, 1], [8, 1]):
        append_parquet_file(
            tmp_path / "topic",
            [make_message(n, b"abc", sent=n * seconds_per_day) for n in day_offsets],
            MESSAGES,
        )
        stream = stream_parquet(spark, tmp_path / "topic", MESSAGES)
        traffic_df = monitors.hourly_traffic(stream, Warehouse(spark, tmp_path))
    assert_rows_equal(
        traffic_df,
        [(timestamp_at(n * seconds_per_day), "quarantine", 1, 3) for n in (1, 8, 900)],
    )
    assert not list(tmp_path.glob("checkpoints/*/state"))


def test_ingest_with_time_budget_defers_lake_compaction(spark, tmp_path):
    initial_df = make_df(
        spark, [("tmdb", 0, "{}")], "source string, id bigint, doc string"
    )
    append_parquet_file(
        tmp_path / "topic",
        [make_message(n, make_record(n)) for n in range(500)],
        MESSAGES,
    )
    warehouse = Warehouse(spark, tmp_path, initial_df)
    warehouse.lake.compact_share = 0
    consumers.ingest(stream_parquet(spark, tmp_path / "topic", MESSAGES), warehouse)
    assert spark.read.parquet(warehouse.lake.folder()).count() == 1
    warehouse.lake.compact_if_due()
    assert spark.read.parquet(warehouse.lake.folder()).count() == 500


def test_genre_ratings_recover_from_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    lookup = GenreLookup(make_df(spark, [(21, "Drama")], GENRE_NAMES))

    def process_messages(*messages):
        append_parquet_file(tmp_path / "topic", messages, MESSAGES)
        stream = stream_parquet(spark, tmp_path / "topic", MESSAGES)
        return monitors.genre_ratings(stream, lookup, Warehouse(spark, tmp_path))

    def raise_disk_full(*_):
        raise OSError("the disk is full")

    process_messages(
        *[
            make_message(n, make_record(n, genre_ids=[21, 9], vote_average=4))
            for n in (0, 1)
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the disk is full"
    ):
        patch.setattr(KeyedTable, "upsert", raise_disk_full)
        process_messages(
            make_message(2, make_record(1, stamp=5, genre_ids=[21], vote_average=8))
        )
    assert_rows_equal(process_messages(), [("Drama", 2, 6.0), ("9", 1, 4.0)])


def test_late_message_merges_two_producer_runs_and_preserves_older_runs(
    spark, tmp_path
):
    def process_messages_at(*send_times):
        messages = [
            make_message(int(second), make_record(1), sent=second)
            for second in send_times
        ]
        append_parquet_file(tmp_path / "topic", messages, MESSAGES)
        stream = stream_parquet(spark, tmp_path / "topic", MESSAGES)
        return monitors.producer_runs(stream, Warehouse(spark, tmp_path)).drop("source")

    oldest_run = (timestamp_at(0), timestamp_at(300), 2, 1)
    single_message_runs = [
        (timestamp_at(second), timestamp_at(second), 1, 1) for second in (600.5, 1200)
    ]
    assert_rows_equal(
        process_messages_at(0, 300, 600.5, 1200), [oldest_run, *single_message_runs]
    )
    assert_rows_equal(
        process_messages_at(900),
        [oldest_run, (timestamp_at(600.5), timestamp_at(1200), 3, 1)],
    )
