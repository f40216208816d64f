"""Remove word sequences that occur in an earlier document, using prefix doubling.

A window can occur in two documents only if both of its halves do. Each level therefore counts the
windows of one length across the corpus, and combines only the repeated ones into windows of twice
the length, identified by the hashes of their halves (Karp, Miller and Rosenberg 1972). The first
level would have an entry for every word in the corpus, so it counts only the minimizers of the
shortest windows; no repeat of the requested length is missed.

Windows are identified by 96 hash bits, which makes collisions unlikely up to about 10^13 windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    size,
)

from cinelake.llm.support import arrays
from cinelake.llm.support.documents import (
    DOCUMENT_KEYS,
    with_document_keys,
    text_bytes,
    restore_documents,
)
from cinelake.llm.support.minimizers import (
    is_repeated,
    minimizer_runs,
    with_unique_hashes,
)
from cinelake.llm.support.staging import Stage, staged, staging_area
from cinelake.llm.support.tasks import document_udf
from cinelake.sources.parquet import empty_dataframe

WINDOWS_SCHEMA = "start array<int>, name array<bigint>, check array<int>"
DEDUP_RESULT_SCHEMA = "words bigint, removed bigint, kept binary, text binary"


def remove_repeated_words(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the words covered by any window that also occurs in an earlier document.

    Words are split on ASCII whitespace, a window is ``min_words`` consecutive words, and windows
    are matched against the original input. Matched words are removed from ``text`` along with
    their trailing whitespace. Adds ``n_words``, ``n_removed`` and ``kept_words`` (the remaining
    words joined by single spaces).

    Earlier means a smaller id, so repeats within a document or between rows with the same id are
    not removed. A null text stays null. See ``support.documents`` for other edge cases.
    """
    with staging_area(docs.sparkSession) as stage:
        # Longer repeats are fully covered by their ``min_words`` windows, so stop at that level.
        levels = doubling_levels(docs, min_words, stage)
        empty_candidates = empty_dataframe(
            docs.sparkSession, f"order_id bigint, text_hash bigint, {WINDOWS_SCHEMA}"
        )
        candidates = next(
            (level for length, level in levels if length == min_words), empty_candidates
        )
        windows = candidates.select(
            *DOCUMENT_KEYS, inline(arrays_zip("start", "name", "check"))
        )
        first_occurrences = stage(
            windows.groupBy("name", "check").agg(F.min("order_id").alias("order_id"))
        )
        repeats = staged(
            windows.join(first_occurrences, ["name", "check", "order_id"], "left_anti")
            .groupBy(*DOCUMENT_KEYS)
            .agg(collect_set("start").alias("starts"))
        )
    remove_udf = document_udf(partial(_remove_windows, min_words), DEDUP_RESULT_SCHEMA)
    return restore_documents(
        with_document_keys(docs)
        .join(repeats, DOCUMENT_KEYS, "left")
        .withColumn("cut", remove_udf(text_bytes(), "starts")),
        docs,
        text=coalesce(col("cut.text").cast("string"), "text"),
        n_words=col("cut.words"),
        n_removed=col("cut.removed"),
        kept_words=col("cut.kept").cast("string"),
    )


def doubling_levels(
    docs: DataFrame, min_words: int, stage: Stage = staged
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its candidates (windows with repeated halves) until none remain.

    Lengths grow to ``min_words`` and continue past it: for 50, 13-word windows are extended to
    25, 50, 100 and so on. Each level has one row per document, with ``DOCUMENT_KEYS`` and the
    arrays ``start`` and ``name`` (window hashes). Levels are computed lazily; the last is empty.
    """
    if min_words < 1:
        raise ValueError("A window needs at least one word")
    keyed_docs = with_document_keys(docs)
    length = -(-min_words // 2)
    seed_length = -(-length // 2)
    seeds_udf = document_udf(partial(_seeds, min_words, seed_length), "array<bigint>")
    counted = with_unique_hashes(
        keyed_docs,
        keyed_docs.select(*DOCUMENT_KEYS, seeds_udf(text_bytes()).alias("hashes")),
    )
    extend_udf = document_udf(
        partial(_extend_seeds, min_words, seed_length, length), WINDOWS_SCHEMA
    )
    windows = extend_udf(text_bytes(), "unique")
    while True:
        level = counted.withColumn("windows", windows).select(
            *DOCUMENT_KEYS, "windows.*"
        )
        # At other lengths a hash collision only retains an extra candidate, so ``name`` suffices.
        level = stage(level if length == min_words else level.drop("check"))
        level = level.filter(size("start") > 0)
        yield length, level
        if level.isEmpty():
            return
        next_length = min(2 * length, min_words) if length < min_words else 2 * length
        hashes = level.select(*DOCUMENT_KEYS, array_distinct("name").alias("hashes"))
        double_udf = document_udf(
            partial(_double_windows, next_length - length), WINDOWS_SCHEMA
        )
        counted = with_unique_hashes(level, hashes)
        windows = double_udf("start", "name", "unique")
        length = next_length


def _seed_runs(window: int, seed: int, text: bytes) -> tuple[np.ndarray, ...]:
    seed_hashes = arrays.window_hashes(arrays.word_hashes(text)[0], seed)
    return seed_hashes, *minimizer_runs(seed_hashes, window - seed + 1)


def _seeds(window: int, seed: int, text: bytes) -> np.ndarray:
    return np.unique(_seed_runs(window, seed, text)[-1])


def _extend_seeds(
    window: int, seed: int, length: int, text: bytes, unique: np.ndarray
) -> tuple[np.ndarray, ...] | None:
    """Return the ``length``-word windows inside each full window whose minimizer is repeated."""
    seed_hashes, starts, ends, minimizers = _seed_runs(window, seed, text)
    repeated = is_repeated(minimizers, unique)
    if not repeated.any():
        return None
    candidate_mask = arrays.ranges_to_mask(
        len(seed_hashes), starts[repeated], ends[repeated] + window - length
    )
    starts = np.flatnonzero(candidate_mask)
    return _combine_window_hashes(
        starts, seed_hashes[starts], seed_hashes[starts + length - seed]
    )


def _double_windows(
    step: int, starts: np.ndarray, names: np.ndarray, unique: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Combine repeated windows ``step`` words apart if all windows between them also repeat."""
    repeated = is_repeated(names, unique)
    starts = starts[repeated]
    names = names[repeated].view(np.uint64)
    left = np.flatnonzero(starts[step:] - starts[:-step] == step)
    return _combine_window_hashes(starts[left], names[left], names[left + step])


def _combine_window_hashes(
    starts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    primary_hashes = arrays.pair_hashes(left, right)
    check_hashes = arrays.pair_hashes(right, ~left)
    return (
        starts.astype(np.int32),
        primary_hashes.view(np.int64),
        check_hashes.astype(np.int32),
    )


def _remove_windows(
    window: int, text: bytes, starts: np.ndarray
) -> tuple[int, int, bytes, bytes | None]:
    if not len(starts):
        words = text.split()
        return len(words), 0, b" ".join(words), None
    offsets = np.append(arrays.word_bounds(text)[0], len(text))
    word_count = len(offsets) - 1
    span_starts, span_ends = arrays.find_true_runs(
        arrays.ranges_to_mask(word_count, starts, starts + window)
    )
    remaining_text = b"".join(
        arrays.split_around_ranges(text, offsets[span_starts], offsets[span_ends])
    )
    words = remaining_text.split()
    return word_count, word_count - len(words), b" ".join(words), remaining_text
