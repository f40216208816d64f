"""Tests for JSON record parsing and the preservation of raw values across jobs."""

import json

from cinelake.operators.genres import GenreLookup
from cinelake.operators.lake import (
    compact_messages,
    merge_docs,
    messages_to_lake_rows,
    replay_messages,
)
from cinelake.operators.messages import decode
from cinelake.operators.pages import explode_page_messages, parse_pages
from cinelake.schemas import FEED_PAGES, GENRE_NAMES, MESSAGES
from tests.support import make_df, make_message, make_page, make_record

LAKE_SCHEMA = "source string, id bigint, doc string"
# Synthetic inputs: JSON objects with invalid leading or trailing content.
MALFORMED_JSON = [
    '{"id":1,"_source":"tmdb"},"x":1',
    '{"id":2,"_source":"tmdb"}}] junk',
    '0,"value":{"id":3,"_source":"tmdb"}',
    '{"id":4,"_source":"tmdb"}]',
]
EDGE_CASE_JSON_FIELDS = [
    '"big": 1e400',
    r'"half": "\ud83d"',
    '"genre_ids": [21.0]',
    '"zero": -0.0',
]


def test_raw_json_values_are_preserved_verbatim(spark):
    doc = f'{{"id": 1, "_source": "tmdb", "_id": "x", {", ".join(EDGE_CASE_JSON_FIELDS)}}}'
    lake_df = make_df(spark, [("tmdb", 1, doc)], LAKE_SCHEMA)
    pages_df = make_df(
        spark,
        [make_page(1, f'{{"results": [], "results": [{doc}], "page": 1}}')],
        FEED_PAGES,
    )
    messages_df = make_df(
        spark,
        [make_message(0, doc.encode()), make_message(1, make_record(1, more=1))],
        MESSAGES,
    )
    lookup = GenreLookup(make_df(spark, [(21, "Drama")], GENRE_NAMES))
    enriched = lookup.enrich_movies(
        lookup.enrich_movies(lake_df).select("id", "doc")
    ).first()
    assert enriched.genres == ["Unknown"] and enriched.doc.count('"genres"') == 1
    for text in [
        enriched.doc,
        replay_messages(lake_df).first().msg_value.decode(),
        explode_page_messages(parse_pages(pages_df)).first().msg_value,
        merge_docs(messages_to_lake_rows(compact_messages(messages_df))).first().doc,
    ]:
        assert json.loads(text)["id"] == 1 and all(
            member in text for member in EDGE_CASE_JSON_FIELDS
        )


def test_merge_keeps_last_duplicate_key_regardless_of_escaping(spark):
    duplicate_key_json = rb'{"id": 1, "_source": "tmdb", "a": 1, "\u0061": 2}'
    messages_df = make_df(
        spark,
        [make_message(0, duplicate_key_json), make_message(1, make_record(1, b=3))],
        MESSAGES,
    )
    merged_df = merge_docs(messages_to_lake_rows(compact_messages(messages_df)))
    assert json.loads(merged_df.first().doc) == make_record(1, a=2, b=3)
