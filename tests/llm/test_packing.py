import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm.bm25 import CorpusStatistics, InvertedIndex
from cinelake.llm.packing import pack_by_retrieval, assemble_sequences
from tests.llm.corpus import (
    document_token_ids,
    documents,
    edge_case_texts,
    random_text,
    with_clashing_columns,
)


def group_by_sequence(pieces: list) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@pytest.mark.parametrize("window, shard_bytes", [(2048, 2**24), (37, 30_000)])
def test_packs_every_token_of_edge_case_rows_exactly_once(spark, window, shard_bytes):
    texts = edge_case_texts() + [(99, "the same row")] * 200
    docs = with_clashing_columns(documents(spark, texts))
    pieces = pack_by_retrieval(
        docs, window, shard_bytes=shard_bytes, term_bits=16
    ).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = reconstructed[piece.doc_id, piece.doc_tokens, piece.copy]
        assert (piece.start, piece.length) == (len(ids), len(piece.ids))
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4"))
        ids += piece.ids
    assert Counter((key[0], *ids) for key, ids in reconstructed.items()) == Counter(
        (doc_id, *document_token_ids(text)) for doc_id, text in texts
    )
    for sequence in group_by_sequence(pieces):
        ends = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= window


def test_sequences_are_full_and_mostly_single_topic(spark):
    texts = [(n, random_text(n, 25, topic=f"t{n % 10}")) for n in range(600)]
    pieces = pack_by_retrieval(documents(spark, texts), window=512, shard_bytes=2**18)
    sequences = assemble_sequences(pieces).collect()
    shards = {row.sequence_id >> 32 for row in sequences}
    assert len(shards) > 1 and sum(len(row.ids) < 512 for row in sequences) <= len(
        shards
    )
    single_topic_count = sum(
        len({doc_id % 10 for doc_id in row.doc_ids}) == 1 for row in sequences
    )
    assert single_topic_count > 0.8 * len(sequences)


def test_packing_is_partition_independent_and_rarely_colocates_duplicates(spark):
    texts = [(n, random_text(n, 40)) for n in range(200)] * 2
    single_partition, multi_partition = (
        pack_by_retrieval(
            documents(spark, texts, partitions), 512, term_bits=16
        ).collect()
        for partitions in (1, 5)
    )
    sequences = group_by_sequence(single_partition)
    assert sequences == group_by_sequence(multi_partition)
    assert (
        sum(len({p.doc_id for p in pieces}) < len(pieces) for pieces in sequences) <= 2
    )


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    texts = [(n, random_text(n, 8)) for n in range(4000)] + [
        (-1, "the same row")
    ] * 2000
    pieces = pack_by_retrieval(documents(spark, texts), shard_bytes=2**17, term_bits=16)
    duplicates = pieces.filter("doc_id = -1 AND start = 0").collect()
    assert sorted(piece.copy for piece in duplicates) == list(range(2000))
    assert max(Counter(piece.sequence_id >> 32 for piece in duplicates).values()) < 600


def get_shard_assignments(
    spark, texts: list[tuple], shard_bytes: int
) -> dict[int, int]:
    pieces = pack_by_retrieval(documents(spark, texts), shard_bytes=shard_bytes)
    return {piece.doc_id: piece.sequence_id >> 32 for piece in pieces.collect()}


def test_small_group_routed_by_common_term_stays_in_one_shard(spark):
    terms = [f"term{n}" for n in range(20)]
    pairs = [(n, f"{terms[n // 2]} only{n}") for n in range(40)]
    others = [(n, f"{' '.join(terms)} rare{n // 2}") for n in range(40, 2040)]
    shards = get_shard_assignments(spark, pairs + others, 2**17)
    assert len(set(shards.values())) > 5
    assert [shards[n] for n in range(0, 40, 2)] == [shards[n] for n in range(1, 40, 2)]


def test_skewed_routing_key_is_split_across_shards(spark):
    shards = get_shard_assignments(
        spark, [(n, f"shared only{n}") for n in range(2000)], 2**17
    )
    assert len(shards) == 2000 and max(Counter(shards.values()).values()) < 375


def test_index_ranking_matches_bm25_with_global_statistics(spark):
    texts = [random_text(n, 10 + n) for n in range(60)]
    stats = CorpusStatistics.of(
        documents(spark, list(enumerate(texts))).select("text"), 24
    )
    term_freqs = [Counter(text.lower().split()) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25_score(tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        odds = {
            t: (len(term_freqs) - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5)
            for t in term_freqs[5]
        }
        return sum(
            math.log1p(odds[t]) * tf[t] * 2.2 / (tf[t] + length_norm) for t in odds
        )

    unused_mask = np.arange(40) % 5 != 0
    hits = InvertedIndex(pa.array(texts[:40]), stats).search(5, 100, unused_mask)
    matching = [n for n in np.flatnonzero(unused_mask) if bm25_score(term_freqs[n])]
    assert hits.tolist() == sorted(matching, key=lambda n: -bm25_score(term_freqs[n]))


def test_search_finds_neighbour_sharing_only_a_low_weight_term(spark):
    texts = ["rare rare common", "rare", "common", "common", "other"]
    stats = CorpusStatistics.of(
        documents(spark, list(enumerate(texts))).select("text"), 16
    )
    index = InvertedIndex(pa.array(texts), stats)
    assert index.search(0, 1, np.arange(5) > 0).tolist() == [1]
    assert index.search(0, 1, np.arange(5) > 1).tolist() == [2, 3]
