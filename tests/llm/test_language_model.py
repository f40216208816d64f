import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cinelake.llm.hidden_markov import HiddenMarkovModel, PackedSequences
from cinelake.llm.language_model import CLASSES, END, SMOOTHING, LanguageModel
from cinelake.llm.queries import hidden_markov_scores
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_texts,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal


def tokens(text: str | None) -> list[str]:
    return [*words_of(ascii_lower(text)), ""]


def test_forward_backward_matches_brute_force_path_enumeration():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(0).uniform(0.1, 1, (1 + 3 + 4, 3))
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 1], [3, 0, 2, 2, 0]]
    counts, log_likelihoods = np.zeros((8, 3)), []
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = model.initial[paths[:, 0]] * model.emissions[symbols, paths].prod(
            axis=1
        )
        path_probs *= model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(counts, ([0, *(1 + path[:-1])], path), posterior)
            np.add.at(counts, (np.add(4, symbols), path), posterior)
    packed = PackedSequences(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert model.log10_likelihoods(packed) == pytest.approx(log_likelihoods, rel=1e-12)
    actual, total = model.expected_counts(packed)
    assert actual == pytest.approx(counts, rel=1e-4) and total == pytest.approx(
        sum(log_likelihoods)
    )


def test_each_baum_welch_iteration_increases_likelihood():
    rng = np.random.default_rng(1)
    sequences = PackedSequences(
        np.repeat(rng.integers(0, 4, 200), 3), np.array([100, 1, 499])
    )
    counts = rng.uniform(0.1, 1, (1 + 3 + 4, 3))
    history = []
    for _ in range(10):
        counts, log_likelihood = HiddenMarkovModel.from_counts(counts).expected_counts(
            sequences
        )
        history.append(log_likelihood)
    assert history == sorted(set(history))


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    train_texts = edge_case_texts()[::2]
    counts = Counter(token for _, text in train_texts for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in edge_case_texts():
        freqs = [counts[token] for token in tokens(text)]
        base_score = math.fsum(math.log10((count + 0.5) / total) for count in freqs)
        expected.append((doc_id, len(freqs), len(freqs) - freqs.count(0), base_score))
    docs = with_clashing_columns(documents(spark, edge_case_texts()))
    join_scores, broadcast_scores = (
        LanguageModel.fit(
            documents(spark, train_texts), 3, 1, 0, broadcast_limit
        ).score(docs)
        for broadcast_limit in (10, 10**5)
    )
    assert_rows_equal(join_scores.drop("score"), expected)
    assert_rows_equal(join_scores, broadcast_scores.collect())
    assert all(-math.inf < row.score < 0 for row in join_scores.collect())


def test_scores_are_log_probabilities_and_training_learns_word_order(spark):
    rng = random.Random(0)
    word_groups = [["red", "blue", "green"], ["cat", "dog", "fox"]]
    sequences = [
        [rng.choice(word_groups[i // 8 % 2]) for i in range(n % 40)] for n in range(300)
    ]
    texts = enumerate(map(" ".join, sequences))
    model = LanguageModel.fit(
        documents(spark, [*texts, (300, "once")]), states=3, iterations=12
    )
    assert model.history[-1] == max(model.history) > model.history[0]
    single_word_docs = [
        (n, word) for n, word in enumerate([*word_groups[0], *word_groups[1], "once"])
    ]
    word_order_docs = [(10, "red " * 8 + "cat " * 8), (11, "red cat " * 8)]
    scored_df = model.score(documents(spark, single_word_docs + word_order_docs))
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[10] > scores[11] + 3

    hmm, classes = model.states, slice(1, 1 + CLASSES)
    single_symbol_probs = hmm.emissions @ (
        hmm.initial * (hmm.transitions @ hmm.emissions[END])
    )
    oov_prob = single_symbol_probs[classes] @ (
        SMOOTHING / model.symbol_weights[classes]
    )
    assert sum(
        10 ** scores[n] for n, _ in single_word_docs
    ) + oov_prob == pytest.approx(single_symbol_probs[1:].sum())


def test_model_fit_on_empty_input_returns_finite_score(spark):
    model = LanguageModel.fit(documents(spark, []), iterations=1)
    row = model.score(documents(spark, [(1, "two words")])).first()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = hidden_markov_scores(spark, sample_dir).filter("held_out").collect()
    assert sum(row.score - row.base_score for row in rows) > 0.3 * sum(
        row.n_tokens for row in rows
    )
