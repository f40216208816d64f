import os
import random
from collections import Counter
from itertools import compress, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm.burrows_wheeler import MAX_SYMBOL_BYTES, build_merged_suffix_array
from cinelake.llm.queries import load
from cinelake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    random_text,
    with_clashing_columns,
)

SHARD_TEXTS = st.text("ab\x00", min_size=1, max_size=30)


def brute_force_dedup(texts: list[tuple], window: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(texts), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        keep_mask = [True] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                keep_mask[start : start + window] = [False] * window
            seen.add(data[start : start + window])
        n_removed_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            n_removed_spans,
            bytes(compress(data, keep_mask)),
        )
    return Counter(results[row] for row in texts)


def collect_results(result) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, len(row.removed_spans), bytes(row.kept_bytes))
        for row in result.collect()
    )


@settings(max_examples=200)
@given(st.lists(SHARD_TEXTS, min_size=1, max_size=4), st.integers(1, 22))
def test_merged_suffix_array_is_sorted_with_valid_lcp_lengths(texts, depth):
    shards = [text.encode() for text in texts]
    rotations = [
        (s * (depth + 1))[i : i + depth] for s in shards for i in range(len(s))
    ]
    suffixes, lcp = build_merged_suffix_array(shards, depth)
    ordered = [rotations[suffix] for suffix in suffixes]
    assert sorted(suffixes) == list(range(len(rotations))) and ordered == sorted(
        rotations
    )
    for previous, current, length in zip(ordered, ordered[1:], lcp[1:]):
        assert (
            0
            <= len(os.path.commonprefix([previous, current])) - length
            < MAX_SYMBOL_BYTES
        )
        assert (length == depth) == (previous == current)


def test_merge_handles_symbol_ranks_exceeding_16_bits():
    shard = random.Random(1).randbytes(70_000)
    suffixes, lcp = build_merged_suffix_array([shard, shard], 20)
    assert (suffixes[1::2] - suffixes[::2] == len(shard)).all()
    assert (lcp[1::2] == 20).all() and (lcp[::2] < 20).all()


def test_edge_case_rows_match_brute_force(spark):
    result = remove_repeated_bytes(
        with_clashing_columns(documents(spark, edge_case_texts()))
    )
    assert collect_results(result) == brute_force_dedup(edge_case_texts(), 100)
    assert result.filter("doc_id = 0").select("text", "start", "`a.b`").collect() == [
        (None, "extra", "extra")
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = load(spark, sample_dir)
    texts = list(map(tuple, docs.select("doc_id", "text").collect()))
    assert collect_results(remove_repeated_bytes(docs)) == brute_force_dedup(texts, 100)


@pytest.mark.parametrize("window", [1, 14])
def test_splitting_skewed_groups_preserves_result(spark, window):
    rng = random.Random(window)
    texts = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(60)]
    result = remove_repeated_bytes(documents(spark, texts), window, max_group_pieces=2)
    assert collect_results(result) == brute_force_dedup(texts, window)


def test_match_requires_full_window_within_one_document(spark):
    shared = random_text(1, 40).encode().hex()[:100]
    texts = [
        (1, f"<{shared}>"),
        (2, shared[:99]),
        (3, shared[:50]),
        (4, shared[50:]),
        (5, shared),
    ]
    deduped = dict(
        remove_repeated_bytes(documents(spark, texts))
        .select("doc_id", "text")
        .collect()
    )
    assert deduped == {**dict(texts), 5: ""}


def test_partial_utf8_character_is_dropped_from_text(spark):
    shared = random_text(1, 40)
    result = remove_repeated_bytes(
        documents(spark, [(1, f"{shared}é"), (2, f"x{shared}è!")])
    )
    assert result.filter("doc_id = 2").select("kept_bytes", "text").first() == (
        b"x\xa8!",
        "x!",
    )
