import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, greatest, lit
from tokenizers import Tokenizer

from cinelake.llm.queries import load
from cinelake.llm.support import skew
from cinelake.llm.support.arrays import word_hashes
from cinelake.llm.support.components import with_components
from cinelake.llm.support.documents import with_document_keys
from cinelake.llm.support.tokenizer import Vocabulary
from tests.llm.corpus import count_rows, tokenizer
from tests.llm.graphs import connected_components
from tests.support import make_df

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　é\xadª²×a1'.",
    " ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark)


def reference_token_ids(encoder: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [encoder.encode(text, add_special_tokens=False).ids for text in texts]


@settings(max_examples=300)
@given(st.lists(TEXTS, max_size=8))
def test_token_ids_match_tokenizers_library(vocabulary, texts):
    actual = vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == reference_token_ids(tokenizer(), texts)


def test_token_ids_match_reference_for_sample_corpus_and_latin_characters(
    spark, sample_dir, vocabulary
):
    texts = [row.text for row in load(spark, sample_dir).collect()]
    texts += [f"x a{c}1 {c}{c}. 1{c}a\n{c}" for c in map(chr, range(0x300))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer(), texts
    )


def test_token_ids_are_independent_of_chunk_boundaries(vocabulary, monkeypatch):
    monkeypatch.setattr("cinelake.llm.support.tokenizer.SCAN_BYTES", 3)
    monkeypatch.setattr("cinelake.llm.support.tokenizer.WORDS_AT_ONCE", 2)
    texts = ["".join(random.Random(n).choices(FRAGMENTS, k=n % 25)) for n in range(200)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer(), texts
    )


def test_other_tokenizer_type_falls_back_to_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  Words", ""]
    actual = Vocabulary(spark, path).encode(pa.array(texts)).to_pylist()
    assert actual == reference_token_ids(Tokenizer.from_file(path), texts)


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from([b" ", b"\x0b", b"\x00", b"a", b"\xff", b"abcdefgh"]),
        max_size=80,
    )
)
def test_word_hashes_are_consistent_and_do_not_collide(parts):
    words, (hashes, _) = b"".join(parts).split(), word_hashes(b"".join(parts))
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *[(nodes[40], node) for node in nodes[40:290]],
    ]
    nodes_df = make_df(
        spark, [(node, 2 * node) for node in nodes], "node bigint, first_id bigint"
    )
    result = with_components(
        nodes_df, make_df(spark, edges, "node bigint, other bigint")
    )
    expected = Counter(
        (n, root, 2 * root) for n, root in connected_components(nodes, edges).items()
    )
    assert count_rows(result, "node", "root", "component_id") == expected


def test_lookup_uses_salted_join_above_broadcast_threshold(spark, monkeypatch):
    df = spark.range(3000).withColumn("key", greatest(col("id") % 30, lit(10)))
    lookup_df = spark.range(20).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    expected = count_rows(df.join(lookup_df, "key", "left"), "id", "value")
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 19)
    salted = skew.lookup(df, lookup_df, ["key"], ["id"])
    assert "salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert count_rows(salted, "id", "value") == expected


def test_skewed_group_is_split_into_small_tiles_covering_all_pairs(spark):
    df = spark.range(200).withColumn("group", lit(1))
    tiled = skew.tile_groups(df, ["group"], "id", block_rows=25)
    tiles = [
        row[-1] for row in tiled.groupBy(*skew.TILE).agg(collect_list("id")).collect()
    ]
    assert max(map(len, tiles)) < 80
    assert len({(a, b) for tile in tiles for a in tile for b in tile}) == 200**2


def test_duplicate_index_is_contiguous_across_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "SLICE_BITS", 3)
    group_sizes = {(1, "a"): 90, (1, "b"): 1, (None, "a"): 5}
    texts = [*Counter(group_sizes).elements(), (2, "a"), (2, "a")]
    docs = with_document_keys(
        make_df(spark, texts, "doc_id bigint, text string").repartition(3)
    )
    expected = Counter(
        (*key, index) for key, size in group_sizes.items() for index in range(size)
    )
    indexed = skew.with_duplicate_index(docs, above=2)
    assert count_rows(indexed, "doc_id", "text", "twin") == expected + Counter(
        {(2, "a", 0): 2}
    )
