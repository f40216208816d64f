import json

from hypothesis import given
from hypothesis import strategies as st

from cinelake.operators.lake import (
    compact_messages,
    merge_docs,
    messages_to_lake_rows,
    docs_to_lake_rows,
)
from cinelake.schemas import MESSAGES
from cinelake.session import materialize
from tests.support import make_df, make_message, make_record

VALUES = st.sampled_from([None, 1, "x", [1, None], {"a": 1}, {"b": None}])
UPDATES = st.tuples(
    st.integers(1, 4),
    st.sampled_from([None, 0, 1, 1.5]),
    st.dictionaries(st.sampled_from("abAc"), VALUES),
)


def build_lake_df(spark, messages):
    return messages_to_lake_rows(compact_messages(make_df(spark, messages, MESSAGES)))


def collect_docs_by_id(lake_df) -> dict:
    return {row.id: json.loads(row.doc) for row in lake_df.collect()}


def test_merge_applies_nulls_keeps_omitted_fields_and_replaces_objects(spark):
    older = make_record(1, stamp=0, a=1, b=2, r={"x": 1})
    newer = make_record(1, stamp=5, a=None, r={"y": 2}, _id="stray")
    merged_df = merge_docs(
        build_lake_df(spark, [make_message(0, newer), make_message(1, older)])
    )
    assert collect_docs_by_id(merged_df) == {
        1: make_record(1, stamp=5, a=None, b=2, r={"y": 2})
    }


def test_merge_prefers_messages_over_stored_docs_and_preserves_unmatched_docs(spark):
    docs = [
        ("tmdb", 1, json.dumps(make_record(1, stamp=99, a=1, b=1))),
        ("tmdb", 2, '{ "cut": '),
    ]
    stored_df = docs_to_lake_rows(
        make_df(spark, docs, "source string, id bigint, doc string")
    )
    merged_df = merge_docs(
        stored_df.union(
            build_lake_df(spark, [make_message(0, make_record(1, stamp=None, a=2))])
        )
    )
    assert collect_docs_by_id(merged_df.filter("id = 1")) == {
        1: make_record(1, stamp=99, a=2, b=1)
    }
    assert merged_df.filter("id = 2").first().doc == '{ "cut": '


@given(st.lists(UPDATES, min_size=25, max_size=40), st.randoms(use_true_random=False))
def test_merge_is_independent_of_delivery_order_and_batching(spark, updates, rng):
    messages = [
        (n % 3, n, make_record(raw_id, stamp=seconds, **fields))
        for n, (raw_id, seconds, fields) in enumerate(updates)
    ]
    expected = {}
    for _, _, value in sorted(
        messages, key=lambda m: (m[2].get("_extracted_at", ""), m[0], m[1])
    ):
        expected.setdefault(value["id"], {}).update(value)

    deliveries = [
        make_message(offset, value, partition)
        for partition, offset, value in messages + messages[::4]
    ]
    rng.shuffle(deliveries)
    lake_df = build_lake_df(spark, [])
    for batch_id in range(3):
        lake_df = materialize(
            merge_docs(lake_df.union(build_lake_df(spark, deliveries[batch_id::3])))
        )
    assert collect_docs_by_id(lake_df) == expected


def test_hot_key_is_compacted_to_one_message_per_field_set(spark):
    messages = [
        make_message(n, make_record(7, stamp=n, **{"ab"[n % 2]: n}))
        for n in range(2_000)
    ]
    assert build_lake_df(spark, messages).count() == 2
