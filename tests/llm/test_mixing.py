import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from cinelake.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import make_df


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (u, mean)
        for u in (0.001, 0.3, 0.5, 0.999999)
        for mean in (0.01, 1.0, 7.5, 2000.0)
    ]
    expected = {(0.9, 0.0): 0}
    for prob, mean in cases:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(3000)
        )
        expected[prob, mean] = sum(cdf <= prob for cdf in accumulate(pmf))
    df = make_df(spark, expected, "share double, mean double")
    actual = df.select("*", poisson_quantile(col("share"), col("mean"))).collect()
    assert {(prob, mean): count for prob, mean, count in actual} == expected


def test_sources_match_target_proportions_with_deterministic_shuffle(spark):
    sources = ["big"] * 5000 + ["small"] * 300 + [None] * 700 + ["unwanted"] * 100
    texts = [
        (n, "x" * (19 if name == "small" else 9), name)
        for n, name in enumerate(sources)
    ]
    weights = {"big": 1, "small": 2, None: 1, "absent": 5}
    mixed, repartitioned, reseeded = (
        mix_sources(
            documents(spark, texts, n_partitions), weights, epochs=2, seed=seed
        ).collect()
        for n_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert mixed == repartitioned != reseeded
    proportions = Counter()
    total_size = 2 * sum(len(text) + 1 for _, text, _ in texts)
    for row in mixed:
        proportions[row.source] += (len(row.text) + 1) / total_size
    assert dict(proportions) == pytest.approx(
        {"big": 0.25, "small": 0.5, None: 0.25}, abs=0.02
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < 20
    assert len({row.source for row in mixed[:50]}) == 3


def test_edge_case_rows_are_upsampled_unchanged(spark):
    result = mix_sources(
        with_clashing_columns(documents(spark, edge_case_texts())), epochs=15
    )
    rows = result.select("doc_id", "text", "pos", "copy").collect()
    assert Counter(row[:2] for row in rows if row.copy == 0) == Counter(
        edge_case_texts()
    )
    assert {row.pos for row in rows} == {"extra"} and not uses_python_udf(result)


def test_heavily_duplicated_row_matches_target_proportion_and_is_shuffled(spark):
    texts = [(n, "page", "web") for n in range(4000)] + [(None, "spam", "flood")] * 2000
    mixed, repartitioned = (
        mix_sources(
            documents(spark, texts, n_partitions), {"web": 1, "flood": 1}
        ).collect()
        for n_partitions in (1, 7)
    )
    assert mixed == repartitioned and len({row.shuffle_key for row in mixed}) == len(
        mixed
    )
    assert sum(row.source == "flood" for row in mixed) == pytest.approx(3000, rel=0.06)
    assert 30 < sum(row.source == "flood" for row in mixed[:100]) < 70


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"a": -1})
