import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from cinelake.jobs import elt
from cinelake.jobs.elt import UpsertCounts
from cinelake.operators.pages import explode_page_messages, parse_pages
from cinelake.schemas import FEED_PAGES, MEDIA
from cinelake.sources.parquet import read_parquet
from cinelake.sources.tables import KeyedTable
from cinelake.sources.topic import Topic, from_kafka_records, to_kafka_records
from cinelake.streaming.consumers import ingest
from cinelake.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    append_parquet_file,
    make_page,
    collect_sorted_rows,
)

LAKE_SCHEMA = "source string, id bigint, doc string"
SHOW = {"id": 1, "name": "Show", "premiered": None, "rating": {"average": 8}}


def collect_message_values(topic: Topic) -> list[dict]:
    ordered_df = topic.read().orderBy("msg_partition", "msg_offset")
    return [json.loads(row.msg_value) for row in ordered_df.collect()]


def test_publish_preserves_fields_adds_metadata_and_compresses(spark, tmp_path):
    movie = {
        "id": 2**40,
        "title": None,
        "regions": ["\u00e5"],
        "extra": {"depth": [1.5, None]},
    }
    topic = Topic(spark, tmp_path / "topic")
    elt.publish(make_df(spark, [make_page(1, [movie], fetched=0.5)], FEED_PAGES), topic)
    metadata = {"_source": "tmdb", "_extracted_at": "2025-09-01T00:00:00.5+00:00"}
    assert collect_message_values(topic) == [movie | metadata]
    assert topic.read().first().msg_key == f"tmdb:{2**40}"
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "topic").glob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"GZIP"}


def test_late_page_unblocks_subsequent_pages_without_duplicates(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    pages = [make_page(number, [{"id": number}]) for number in (1, 3, 4)]
    all_pages = pages * 2 + [make_page(2, [{"id": 2}])]
    for input_pages, expected in [
        (pages, [1]),
        (pages, [1]),
        (all_pages, [1, 2, 3, 4]),
    ]:
        elt.publish(make_df(spark, input_pages, FEED_PAGES), topic)
        assert [value["id"] for value in collect_message_values(topic)] == expected


def test_incremental_publish_skips_bodies_from_earlier_crawls(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    pages_dir = tmp_path / "pages"
    append_parquet_file(
        pages_dir,
        [make_page(1, [{"id": 1}]), make_page(2, "cut off"), make_page(3, [{"id": 3}])],
        FEED_PAGES,
    )
    elt.publish(read_parquet(spark, pages_dir, FEED_PAGES), topic)
    append_parquet_file(pages_dir, [make_page(1, [{"id": 4}], crawl=2)], FEED_PAGES)
    body = when(col("crawl_id") == 1, raise_error("an old body")).otherwise(col("body"))
    elt.publish(
        read_parquet(spark, pages_dir, FEED_PAGES).withColumn("body", body), topic
    )
    assert [value["id"] for value in collect_message_values(topic)] == [1, 4]


def test_retry_completes_partial_publish(spark, tmp_path):
    pages_df = make_df(
        spark,
        [make_page(number, [{"id": number}] * 2) for number in range(1, 5)],
        FEED_PAGES,
    )
    topic = Topic(spark, tmp_path / "topic")
    topic.send(explode_page_messages(parse_pages(pages_df.filter("page = 3"))))
    elt.publish(pages_df, topic)
    assert [value["id"] for value in collect_message_values(topic)] == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_refresh_returns_upsert_counts_and_is_idempotent(spark, tmp_path):
    def make_media_row(raw_id, title):
        return f"tmdb_{raw_id}", title, "movie", "", [], 0.0, None, 0, "tmdb"

    docs = [
        {"title": "same"},
        {"title": "changed"},
        {"title": "new"},
        {"runtime": "long"},
    ]
    lake_df = make_df(
        spark, [("tmdb", n, json.dumps(doc)) for n, doc in enumerate(docs)], LAKE_SCHEMA
    )
    before = [
        make_media_row(0, "same"),
        make_media_row(1, "old"),
        make_media_row(3, "kept"),
        make_media_row(9, "left the lake"),
    ]
    after = [
        before[0],
        make_media_row(1, "changed"),
        make_media_row(2, "new"),
        *before[2:],
    ]

    counts = elt.refresh(
        Warehouse(spark, tmp_path, lake_df, make_df(spark, before, MEDIA))
    )
    assert counts == UpsertCounts(rejected=1, inserted=1, matched=2, modified=1)
    warehouse = Warehouse(spark, tmp_path, lake_df)
    assert elt.refresh(warehouse) == UpsertCounts(rejected=1, matched=3)
    assert_rows_equal(warehouse.media.read(), after)
    assert_rows_equal(
        warehouse.rejected_records.read(),
        [("tmdb", 3, "bad_runtime", '{"runtime": "long"}')],
    )


def test_refresh_creates_missing_media_table(spark, tmp_path):
    warehouse = Warehouse(
        spark, tmp_path, make_df(spark, [("tvmaze", 1, json.dumps(SHOW))], LAKE_SCHEMA)
    )
    assert elt.refresh(warehouse) == UpsertCounts(inserted=1)
    assert_rows_equal(
        warehouse.media.read(),
        [("tvmaze_1", "Show", "tvshow", None, [], 8.0, None, 0, "tvmaze")],
    )


def test_refresh_is_noop_on_empty_warehouse(spark, tmp_path):
    assert elt.refresh(Warehouse(spark, tmp_path)) == UpsertCounts()


@pytest.mark.parametrize("failing", ["lake", "messages", "media"])
def test_daily_run_recovers_from_failed_write_and_ingests_new_pages(
    spark, tmp_path, monkeypatch, failing
):
    pages = [
        make_page(1, [{"id": 1, "title": "First", "vote_average": 5}, {"id": "x"}]),
        make_page(0, [SHOW], "tvmaze"),
    ]
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args, **kwargs):
        if table.root.path.endswith(failing):
            raise OSError("the disk is full")
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the disk is full"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        elt.run_daily(make_df(spark, pages, FEED_PAGES), Warehouse(spark, tmp_path))
    assert not Warehouse(spark, tmp_path).media.exists()

    pages.append(make_page(1, [{"id": 1, "vote_average": 6}], crawl=2, fetched=60))
    warehouse = Warehouse(spark, tmp_path)
    assert elt.run_daily(make_df(spark, pages, FEED_PAGES), warehouse) == UpsertCounts(
        inserted=2
    )
    titles_df = warehouse.media.read().select("id", "title", "rating")
    assert_rows_equal(titles_df, [("tmdb_1", "First", 6.0), ("tvmaze_1", "Show", 8.0)])
    assert_rows_equal(warehouse.rejected_messages.read().select("reason"), [("no_id",)])
    assert warehouse.topic.read().count() == 4


def test_replay_backfills_new_consumer_without_data_loss(spark, tmp_path):
    doc = {
        "id": 5,
        "_source": "tvmaze",
        "summary": " <p>\u2028",
        "network": {"_id": None},
        "n": 1.25,
    }
    lake_df = make_df(
        spark,
        [("tvmaze", 5, json.dumps({"_id": "x", **doc})), ("tmdb", 5, "[]")],
        LAKE_SCHEMA,
    )
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        elt.replay(lake_df, warehouse.topic)
    assert collect_message_values(warehouse.topic) == [doc]
    ingest(warehouse.topic.subscribe(), warehouse)
    assert json.loads(warehouse.lake.read().first().doc) == doc


def test_subsequent_replay_propagates_updates_to_consumer(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for title in ("old", "new", "new"):
        elt.replay(
            make_df(spark, [("tmdb", 5, json.dumps({"title": title}))], LAKE_SCHEMA),
            warehouse.topic,
        )
    assert [value["title"] for value in collect_message_values(warehouse.topic)] == [
        "old",
        "new",
    ]
    ingest(warehouse.topic.subscribe(), warehouse, budget=None)
    assert json.loads(warehouse.lake.read().first().doc)["title"] == "new"


def test_kafka_round_trip_preserves_key_and_value(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = make_df(
        spark, [(b"tmdb:1", b"{}", "raw_data", 2, 9, timestamp_at(0))], schema
    )
    messages_df = from_kafka_records(kafka_df)
    assert collect_sorted_rows(messages_df) == [
        (9, 2, "raw_data", timestamp_at(0), "tmdb:1", b"{}")
    ]
    producer_record = to_kafka_records(messages_df).first()
    assert producer_record.asDict() == {
        "topic": "raw_data",
        "key": "tmdb:1",
        "value": b"{}",
    }
