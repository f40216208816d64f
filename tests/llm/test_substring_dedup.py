import math
import random
from collections import Counter

import pytest

from cinelake.llm.substring_dedup import doubling_levels, remove_repeated_words
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    random_text,
    count_rows,
    with_clashing_columns,
    words_of,
)

COLUMNS = ["doc_id", "n_words", "n_removed", "kept_words"]


def brute_force_dedup(texts: list[tuple], size: int) -> Counter:
    rows = [(math.inf if n is None else n, n, words_of(text)) for n, text in texts]
    first_seen_rank, results = {}, Counter()
    for rank, doc_id, words in sorted(rows, key=lambda row: row[0]):
        removed = set()
        for start in range(len(words) - size + 1):
            if (
                first_seen_rank.setdefault(tuple(words[start : start + size]), rank)
                < rank
            ):
                removed.update(range(start, start + size))
        kept_words = " ".join(word for i, word in enumerate(words) if i not in removed)
        results[doc_id, len(words), len(removed), kept_words] += 1
    return results


def test_edge_case_rows_match_brute_force(spark):
    texts = [*edge_case_texts(), (7, f"{random_text(6, 60)} again")]
    result = remove_repeated_words(with_clashing_columns(documents(spark, texts)))
    assert count_rows(result, *COLUMNS) == brute_force_dedup(texts, 50)


@pytest.mark.parametrize("size", [1, 11])
def test_repetitive_random_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    vocabulary = ["a" * 30 + "b", "a" * 30 + "c"]
    texts = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(40)))) for n in range(60)
    ]
    result = remove_repeated_words(documents(spark, texts), size)
    assert count_rows(result, *COLUMNS) == brute_force_dedup(texts, size)


def test_removes_only_repeats_of_at_least_fifty_words(spark):
    texts = [
        (1, random_text(1, 60)),
        (2, f"{random_text(1, 49)} x y"),
        (3, f"\tx\n{random_text(1, 50)} y\n"),
    ]
    result = remove_repeated_words(documents(spark, texts))
    assert dict(result.select("doc_id", "n_removed").collect()) == {1: 0, 2: 0, 3: 50}
    assert dict(result.select("doc_id", "text").collect()) == {
        **dict(texts),
        3: "\tx\ny\n",
    }


def test_lengths_double_until_no_candidates_remain(spark):
    shared = random_text(1, 120)
    texts = [
        (1, f"{shared} {random_text(2, 200)}"),
        (2, f"{random_text(3, 200)} {shared}"),
        (3, random_text(4, 300)),
    ]
    levels = {
        length: {row.order_id: len(row.start) for row in level.collect()}
        for length, level in doubling_levels(documents(spark, texts), 50)
    }
    assert list(levels) == [25, 50, 100, 200] and 3 not in levels[25]
    assert [levels[50], levels[100], levels[200]] == [
        {1: 71, 2: 71},
        {1: 21, 2: 21},
        {},
    ]
