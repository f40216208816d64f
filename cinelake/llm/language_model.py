"""Score texts with a hidden Markov language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. States emit
*symbols*: the end token, each of the most frequent words, and classes that bucket all other words
by suffix. A word's weight within its symbol is its count plus ``SMOOTHING``. The model therefore
has a fixed size and can be broadcast, while every word of an unbounded vocabulary has its own
probability. Each class reserves one extra pseudocount for out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from cinelake.llm.hidden_markov import HiddenMarkovModel, PackedSequences
from cinelake.llm.support import arrays
from cinelake.llm.support.documents import text_or_empty
from cinelake.llm.support.staging import staged, staging_area
from cinelake.llm.support.tasks import (
    Batches,
    Columns,
    batch_udf,
    list_array,
    map_batches,
    raw_bytes,
)

SMOOTHING = 0.5
END, CLASSES = 0, 1024
SYMBOL = np.dtype("<u2")
# Words are broadcast only up to this length, which bounds the size of the broadcast.
MAX_COMMON_WORD_BYTES = 64
# Training splits texts into chunks because it holds state probabilities for every token in memory.
CHUNK_TOKENS = 1024
TRAINING_TOKENS_PER_BATCH = 2**19
TEXT_BYTES_PER_BATCH = 12 * 2**20


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts. The first ``own_symbols`` get dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int

    @property
    def symbols(self) -> int:
        return 1 + CLASSES + self.own_symbols

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in the lexicon."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = 1 + CLASSES + ranks
        bucketed = np.flatnonzero(ranks >= self.own_symbols)
        data, offsets = raw_bytes(words)
        starts = offsets[bucketed]
        ends = offsets[bucketed + 1]
        suffixes = np.zeros(len(bucketed), "u8")
        for end_offset in (1, 2, 3):
            suffixes = suffixes << 8 | data[np.maximum(ends - end_offset, starts)]
        symbols[bucketed] = 1 + arrays.pair_hashes(suffixes, suffixes) % CLASSES
        return symbols, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` is a staged table of every ``word`` with its ``count``."""

    vocabulary: DataFrame
    lexicon: Lexicon
    states: HiddenMarkovModel
    # Sum of the smoothed word counts for each symbol.
    symbol_weights: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int
    # The log10 likelihood of the training symbols before each Baum-Welch iteration.
    history: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 12,
        iterations: int = 5,
        word_symbols: int = 2**14,
        broadcast_words: int = 2**18,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on every token of every ``text``, in ``iterations`` steps of Baum-Welch.

        Up to ``word_symbols`` words get a dedicated symbol. The counts of up to
        ``broadcast_words`` words are broadcast, so only rare words require a join.
        Null text is treated as empty, and rows are not deduplicated. With empty input, all
        symbols are equally likely.
        """
        if states < 1 or not 0 <= word_symbols < 2**16 - CLASSES:
            raise ValueError(
                f"There must be a state, and fewer than {2**16 - CLASSES} symbols"
            )
        texts_df = docs.select(text_or_empty().alias("text"))
        # The empty word represents the end token.
        vocabulary_df = staged(
            map_batches(texts_df, _count_words, "word binary, count bigint")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        words_df = vocabulary_df.filter(length("word") > 0)
        lexicon = _build_lexicon(
            words_df, broadcast_words, word_symbols, min_count=2 * states
        )
        lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
        is_end = length("word") == 0
        totals_df = vocabulary_df.agg(
            F.sum(when(is_end, col("count"))), F.sum("count"), count("*")
        )
        n_texts, n_tokens, n_distinct = (total or 0 for total in totals_df.first())
        weights = _symbol_weights(words_df, lexicon_bc)
        weights[END] = n_texts + SMOOTHING
        with staging_area(docs.sparkSession) as stage:
            chunks_df = stage(
                map_batches(
                    texts_df, partial(_encode_chunks, lexicon_bc), "symbols binary"
                )
            )
            model, history = _fit_baum_welch(
                chunks_df, weights, states, iterations, seed
            )
        return cls(
            words_df, lexicon, model, weights, n_texts, n_tokens, n_distinct, history
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the exact log10 probability of the full text at any length. ``base_score`` is
        the unigram baseline with the same smoothing. ``n_known`` counts in-vocabulary tokens.
        Null text is scored as just the end token. Null and duplicate ids are passed through,
        other columns are ignored, and empty input returns an empty result.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast
        model_bc = broadcast((self.lexicon, self.states, np.log10(self.symbol_weights)))
        schema = (
            "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double,"
            " log_symbols double, rare array<binary>"
        )
        texts_df = docs.select(
            col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        scored_df = staged(
            map_batches(texts_df, partial(_score, model_bc), schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        # Correct for words that were not broadcast and so were scored as unknown. Both sides of
        # this join are plain scans, so Spark can split partitions skewed by a hot word.
        corrections_df = (
            scored_df.select("row", explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_gain"),
            )
        )
        log_counts = (
            col("log_counts") + col("rare_gain") + math.log10(self.texts + SMOOTHING)
        )
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        return (
            scored_df.join(corrections_df, "row", "left")
            .fillna(0, ["rare_known", "rare_gain"])
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("rare_known") + int(self.texts > 0)).alias(
                    "n_known"
                ),
                (log_counts - col("n_tokens") * log_total).alias("base_score"),
                (log_counts + col("log_symbols")).alias("score"),
            )
        )


def _build_lexicon(
    words_df: DataFrame, max_words: int, word_symbols: int, min_count: int
) -> Lexicon:
    """Select up to ``max_words`` words. A histogram of a few hundred bins sets the count cutoff."""
    short_words_df = words_df.filter(length("word") <= MAX_COMMON_WORD_BYTES)
    binned_df = short_words_df.withColumn("bin", floor(8 * log2("count")))
    min_bin, running_total = math.inf, 0
    for bin_id, bin_size in sorted(
        binned_df.groupBy("bin").count().collect(), reverse=True
    ):
        running_total += bin_size
        if running_total <= max_words:
            min_bin = bin_id
    top_words = (
        binned_df.filter(col("bin") >= min_bin).select("word", "count").toArrow()
    )
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = top_words["count"].to_numpy()
    own_symbols = min(word_symbols, int((counts >= min_count).sum()))
    return Lexicon(top_words["word"].combine_chunks(), counts, own_symbols)


def _symbol_weights(words_df: DataFrame, lexicon: Broadcast) -> np.ndarray:
    symbol_udf = batch_udf(lambda words: lexicon.value.look_up(words)[0], "int")
    sums = (
        words_df.select(symbol_udf("word").alias("symbol"), "count")
        .groupBy("symbol")
        .agg(F.sum(col("count") + SMOOTHING).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(lexicon.value.symbols)
    weights[sums["symbol"].to_numpy()] = sums["weight"].to_numpy()
    weights[1 : 1 + CLASSES] += SMOOTHING
    return weights


def _fit_baum_welch(
    chunks_df: DataFrame, weights: np.ndarray, states: int, iterations: int, seed: int
) -> tuple[HiddenMarkovModel, list[float]]:
    """Run Baum-Welch. Tasks pre-aggregate expected counts, and only the totals are collected."""
    # Smooth every state with the unigram model to avoid zero probabilities.
    backoff = np.outer(SMOOTHING + 0.01 * weights, np.full(states, 1 / states))
    prior = np.vstack([np.full((1 + states, states), SMOOTHING), backoff])
    model = _initialize_model(chunks_df, weights, states, seed)
    history = []
    schema = "row int, counts array<double>, likelihood double"
    sums = array(*[F.sum(col("counts")[state]) for state in range(states)]).alias(
        "counts"
    )
    log_likelihood = F.sum("likelihood").alias("likelihood")
    for _ in range(iterations):
        model_bc = chunks_df.sparkSession.sparkContext.broadcast(model)
        partial_counts_df = map_batches(
            chunks_df, partial(_expected_counts, model_bc), schema
        )
        totals = partial_counts_df.groupBy("row").agg(sums, log_likelihood).toArrow()
        model_bc.destroy()
        counts = prior.copy()
        values = totals["counts"].combine_chunks().flatten().to_numpy()
        counts[totals["row"].to_numpy()] += values.reshape(-1, states)
        model = HiddenMarkovModel.from_counts(counts)
        history.append(float(totals["likelihood"].to_numpy().sum()))
    return model, history


def _initialize_model(
    chunks_df: DataFrame, weights: np.ndarray, states: int, seed: int
) -> HiddenMarkovModel:
    """Initialize each state as an even mix of the unigram model and one chunk's frequencies."""
    rng = np.random.default_rng(seed)
    unigram = weights / weights.sum()
    emissions = unigram[:, None] * rng.uniform(0.5, 1.5, (len(weights), states))
    is_short = length("symbols") < SYMBOL.itemsize * CHUNK_TOKENS // 8
    seed_chunks = chunks_df.orderBy(is_short, xxhash64(lit(seed), "symbols")).take(
        states
    )
    for state, chunk in enumerate(seed_chunks):
        symbols = np.frombuffer(chunk.symbols, SYMBOL)
        emissions[:, state] += np.bincount(symbols, minlength=len(weights)) / len(
            symbols
        )
    transitions = np.eye(states) + rng.uniform(0.5, 1.5, (states, states)) / states / 4
    return HiddenMarkovModel.from_counts(
        np.vstack([np.ones(states), transitions, emissions])
    )


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield sub-batches of rows with their flattened words and per-row word counts."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for rows in (
            batch[row_slice]
            for row_slice in arrays.chunk_slices(sizes, TEXT_BYTES_PER_BATCH)
        ):
            parts = pc.ascii_split_whitespace(pc.ascii_lower(rows["text"]))
            words = parts.values.view(pa.binary())
            is_word = pc.binary_length(words).to_numpy() > 0
            offsets = parts.offsets.to_numpy()
            lengths = np.diff(
                offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
            )
            yield rows, words.filter(is_word), lengths


def _count_words(batches: Batches) -> Iterator[Columns]:
    for rows, words, _ in _tokenize_batches(batches):
        word_counts = words.value_counts()
        yield {
            "word": word_counts.field("values"),
            "count": word_counts.field("counts"),
        }
        yield {"word": [b""], "count": [rows.num_rows]}


def _encode_chunks(lexicon: Broadcast, batches: Batches) -> Iterator[Columns]:
    for _, words, lengths in _tokenize_batches(batches):
        symbols = np.insert(
            lexicon.value.look_up(words)[0], np.cumsum(lengths), END
        ).astype(SYMBOL)
        chunks = [
            text[start : start + CHUNK_TOKENS].tobytes()
            for text in np.split(symbols, np.cumsum(lengths + 1)[:-1])
            for start in range(0, len(text), CHUNK_TOKENS)
        ]
        yield {"symbols": chunks}


def _expected_counts(model: Broadcast, batches: Batches) -> Iterator[Columns]:
    n_symbols, n_states = model.value.emissions.shape
    totals = np.zeros((1 + n_states + n_symbols, n_states))
    log_likelihood = 0.0
    for batch in batches:
        lengths = pc.binary_length(batch["symbols"]).to_numpy() // SYMBOL.itemsize
        # Batch chunks of similar length to avoid extra time steps for a few long sequences.
        order = np.argsort(lengths)
        for row_slice in arrays.chunk_slices(lengths[order], TRAINING_TOKENS_PER_BATCH):
            data, _ = raw_bytes(batch["symbols"].take(order[row_slice]))
            sequences = PackedSequences(data.view(SYMBOL), lengths[order[row_slice]])
            counts, batch_log_likelihood = model.value.expected_counts(sequences)
            totals += counts
            log_likelihood += batch_log_likelihood
    rows = np.flatnonzero(totals.any(axis=1))
    yield {
        "row": rows,
        "counts": list_array(totals[rows].ravel(), np.full(len(rows), n_states)),
        "likelihood": np.where(rows == 0, log_likelihood, 0.0),
    }


def _score(model: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield scores as ``log_counts`` (summed log smoothed counts) and ``log_symbols`` (the rest)."""
    lexicon, hmm, log_weights = model.value
    for rows, words, lengths in _tokenize_batches(batches):
        symbols, counts = lexicon.look_up(words)
        row_indices = np.repeat(np.arange(rows.num_rows), lengths)
        sum_by_row = partial(np.bincount, minlength=rows.num_rows)
        sequences = PackedSequences(
            np.insert(symbols, np.cumsum(lengths), END), lengths + 1
        )
        log_weight_sums = (
            sum_by_row(row_indices, log_weights[symbols]) + log_weights[END]
        )
        n_rare = sum_by_row(row_indices[counts == 0])
        yield {
            "doc_id": rows["doc_id"],
            "n_tokens": lengths + 1,
            "n_known": lengths - n_rare,
            "log_counts": sum_by_row(row_indices, np.log10(counts + SMOOTHING)),
            "log_symbols": hmm.log10_likelihoods(sequences) - log_weight_sums,
            "rare": list_array(words.filter(counts == 0), n_rare),
        }
