import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, shiftleft, struct
from xxhash import xxh64_intdigest

from cinelake.llm.simhash import (
    TILE_KEYS,
    CoveringCode,
    tile_buckets,
    choose_segment_count,
    drop_simhash_duplicates,
    find_fingerprint_edges,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_texts,
    random_text,
    count_rows,
    with_clashing_columns,
    words_of,
)
from tests.llm.graphs import connected_components
from tests.support import make_df


def reference_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    set_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def find_pairs_within_distance(fingerprints, distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_edge_case_rows_match_brute_force(spark):
    texts = edge_case_texts() + [
        (20 + n, f"{random_text(20, 900)} {random_text(n, n)}") for n in range(12)
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    nodes = {fp for _, fp in fingerprints}
    roots = connected_components(nodes, find_pairs_within_distance(nodes, 4))
    expected = Counter()
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if roots[other_fp] == roots[fp] and other_id is not None
        ]
        expected[doc_id, fp, min(ids, default=None)] += 1
    assert len(set(roots.values())) < len(nodes)
    assert (
        count_rows(cluster_by_simhash(with_clashing_columns(documents(spark, texts))))
        == expected
    )


def test_covering_code_returns_exactly_the_anchors_within_radius_plus_threshold(spark):
    code = CoveringCode(shift=2, width=9, threshold=1)
    anchors_by_value = dict(
        spark.range(2**9).select("id", code.anchors(shiftleft("id", 2))).collect()
    )
    code_words = {anchors[0] for anchors in anchors_by_value.values()}
    assert len(code_words) == 2**9 // 8
    for value, anchors in anchors_by_value.items():
        assert (value ^ anchors[0]).bit_count() <= 1
        assert sorted(anchors) == sorted(
            w for w in code_words if (value ^ w).bit_count() <= 2
        )


@pytest.mark.parametrize(
    "distance, segments, block_rows", [(4, 3, 2048), (4, 2, 3), (0, 3, 9), (6, 4, 5)]
)
def test_edges_produce_same_components_as_brute_force(
    spark, distance, segments, block_rows
):
    rng, nodes = random.Random(distance), set()
    for _ in range(150):
        bits = rng.getrandbits(64)
        for _ in range(rng.choice([2, 2, 12])):
            nodes.add(to_signed_int64(bits))
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            )
    nodes_df = make_df(spark, [(node,) for node in nodes], "node bigint")
    edges = find_fingerprint_edges(nodes_df, distance, segments, block_rows).collect()
    expected = connected_components(nodes, find_pairs_within_distance(nodes, distance))
    assert connected_components(nodes, edges) == expected


@pytest.mark.parametrize("homes", [10, 100])
def test_skewed_bucket_is_split_into_small_tiles_covering_all_candidate_pairs(
    spark, homes
):
    rows = [(node, 0, 7, node < homes) for node in range(400)]
    bucket_df = make_df(
        spark, rows, "node bigint, segment int, anchor bigint, at_home boolean"
    )
    tiled = tile_buckets(bucket_df, block_rows=25)
    members = collect_list(struct("node", "at_home"))
    tiles = [row[-1] for row in tiled.groupBy(*TILE_KEYS).agg(members).collect()]
    pairs = {
        (left.node, right.node)
        for tile in tiles
        for left in tile
        if left.at_home
        for right in tile
    }
    assert len(pairs) == homes * 400 and max(map(len, tiles)) < 80
    assert tiled.filter(col("node") >= homes).count() == (400 - homes) * -(-homes // 25)


def test_large_corpus_uses_fewer_segments():
    assert [
        choose_segment_count(count, 4) for count in (0, 10**7, 10**9, 10**11)
    ] == [3, 3, 2, 2]
    assert choose_segment_count(10**6, 0) == 2


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = random_text(1, 900)
    text_b = random_text(2, 50)
    text_c = random_text(3, 50)
    texts = [
        (3, text_a),
        (4, text_a.upper().lower()),
        (None, text_a),
        (3, text_b),
        (3, text_b),
        (None, text_c),
    ]
    docs = with_clashing_columns(
        documents(spark, [*texts, (None, text_c), (8, None), (9, "")])
    )
    result = drop_simhash_duplicates(docs)
    assert result.columns == docs.columns
    expected = [(3, text_a), (3, text_b), (None, text_c), (8, None)]
    assert count_rows(result, "doc_id", "text") == Counter(expected)
