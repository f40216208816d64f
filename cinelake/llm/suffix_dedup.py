"""Exact substring deduplication (Lee et al. 2022) by merging sharded suffix arrays.

A single BWT merge over the whole corpus would shuffle every byte on every pass, so the corpus is
first partitioned such that identical windows land in the same task:

1. Split each text into overlapping *pieces*, one per run of windows with the same minimizer
   (the ``anchor`` column). Pieces with a unique minimizer contain no duplicates and are skipped.
2. Group the remaining pieces by minimizer and deduplicate them, keeping the first occurrence.
   Split skewed groups again with longer seeds until every group is small.
3. In each task, suffix-sort the pieces in shards and merge their Burrows-Wheeler transforms. Each
   interval of suffixes with a long common prefix identifies a substring and its first occurrence.
4. Mark all remaining windows in those pieces as duplicates.

Hashes only determine which pieces are compared. Removal is based on exact byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    struct,
    xxhash64,
)

from cinelake.llm.burrows_wheeler import build_merged_suffix_array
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
from cinelake.llm.support.skew import lookup
from cinelake.llm.support.staging import Stage, staged, staging_area
from cinelake.llm.support.tasks import (
    Batches,
    Columns,
    document_udf,
    group_starts,
    map_batches,
    rebatch_by_group,
)
from cinelake.operators.frames import union_all

PIECES_TYPE = "array<struct<anchor bigint, piece binary, start int>>"
POSITION_KEYS = [*DOCUMENT_KEYS, "start"]
MAX_FIRST_SEED_BYTES = 32
WINDOWS_PER_BATCH = 2**18
# Merges of this size can use 32-bit sort keys. A larger group is still merged without splitting.
MERGE_BYTES = 24 * 2**10
SHARDS_PER_MERGE = 4


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, max_group_pieces: int = 8192
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes from each document.

    A UTF-8 byte substring is a duplicate if it also occurs in a document with a smaller id, or at
    an earlier offset in the same document. Substrings are matched against the original input and
    never span documents. Adds ``n_bytes``, ``removed_spans`` (maximal ``[start, end)`` ranges) and
    ``kept_bytes``. ``text`` is replaced by the decoded ``kept_bytes``, dropping partial characters.

    ``max_group_pieces`` limits the memory used per merge and does not affect the result.

    Different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and are not deduplicated against each other. Null text stays null.
    See ``support.documents`` for other edge cases.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    keyed_docs = with_document_keys(docs)
    seed = min(MAX_FIRST_SEED_BYTES, -(-min_bytes // 3))
    longer_seeds = [length for length in (min_bytes - 8, min_bytes) if length > seed]
    anchors_udf = document_udf(partial(_anchors, min_bytes, seed), "array<bigint>")
    candidates_udf = document_udf(
        partial(_find_candidates, min_bytes, seed),
        f"struct<pieces {PIECES_TYPE}, bounds array<int>>",
    )
    with staging_area(docs.sparkSession) as stage:
        hashes = keyed_docs.select(
            *DOCUMENT_KEYS, anchors_udf(text_bytes()).alias("hashes")
        )
        candidates = stage(
            with_unique_hashes(keyed_docs, hashes)
            .select(
                *DOCUMENT_KEYS, candidates_udf(text_bytes(), "unique").alias("found")
            )
            .select(*DOCUMENT_KEYS, "found.*")
        )
        pieces = stage(
            _get_first_occurrences(candidates.select(*DOCUMENT_KEYS, inline("pieces")))
        )
        groups = _split_skewed_groups(
            pieces, min_bytes, longer_seeds, max_group_pieces, stage
        )
        first_windows = map_batches(
            groups.repartition("anchor").sortWithinPartitions("anchor"),
            partial(_merge_groups, min_bytes),
            "order_id bigint, text_hash bigint, start int, end int",
        )
        first_bounds = flatten(collect_list(array("start", "end"))).alias(
            "first_bounds"
        )
        spans_udf = document_udf(
            partial(_find_duplicate_spans, min_bytes),
            "struct<start array<int>, end array<int>>",
        )
        duplicate_spans = staged(
            candidates.filter(F.size("bounds") > 0)
            .select(*DOCUMENT_KEYS, "bounds")
            .dropDuplicates(DOCUMENT_KEYS)
            .join(
                first_windows.groupBy(*DOCUMENT_KEYS).agg(first_bounds),
                DOCUMENT_KEYS,
                "left",
            )
            .select(*DOCUMENT_KEYS, spans_udf("bounds", "first_bounds").alias("spans"))
            .select(*DOCUMENT_KEYS, "spans.*")
        )
    remove_udf = document_udf(_remove_spans, "struct<kept binary, text string>")
    return restore_documents(
        keyed_docs.join(duplicate_spans, DOCUMENT_KEYS, "left").withColumn(
            "cut", remove_udf(text_bytes(), "start", "end")
        ),
        docs,
        text=coalesce("cut.text", "text"),
        n_bytes=F.length(text_bytes()).cast("bigint"),
        removed_spans=coalesce(arrays_zip("start", "end"), array()),
        kept_bytes=coalesce("cut.kept", text_bytes()),
    )


def _get_first_occurrences(pieces: DataFrame) -> DataFrame:
    first_position = F.min(struct(*POSITION_KEYS)).alias("first")
    return (
        pieces.groupBy("anchor", "piece")
        .agg(first_position)
        .select("anchor", "piece", "first.*")
    )


def _split_skewed_groups(
    pieces: DataFrame,
    window: int,
    seed_lengths: list[int],
    max_group_pieces: int,
    stage: Stage,
) -> DataFrame:
    """Split skewed groups using progressively longer seeds.

    The last seed covers the whole window, so each of its groups contains a single piece.
    """
    small_groups = []
    for seed in seed_lengths:
        skewed_keys = stage(
            pieces.groupBy("anchor").count().filter(col("count") > max_group_pieces)
        )
        if skewed_keys.isEmpty():
            break
        with_counts = lookup(pieces, skewed_keys, ["anchor"], POSITION_KEYS)
        small_groups.append(with_counts.filter(col("count").isNull()).drop("count"))
        split_udf = document_udf(
            partial(_extract_all_pieces, window, seed), PIECES_TYPE
        )
        parts = with_counts.filter(col("count").isNotNull()).select(
            "anchor", *POSITION_KEYS, explode(split_udf("piece")).alias("part")
        )
        regrouped = parts.select(
            xxhash64("anchor", "part.anchor").alias("anchor"),
            "part.piece",
            *DOCUMENT_KEYS,
            (col("start") + col("part.start")).alias("start"),
        )
        pieces = stage(_get_first_occurrences(regrouped))
    return union_all([*small_groups, pieces])


def _window_runs(
    window: int, seed: int, text: bytes
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``minimizer_runs`` of ``text`` in chunks of bounded size."""
    width = min(seed, 8)
    for offset in range(0, len(text) - window + 1, WINDOWS_PER_BATCH):
        chunk = text[offset : offset + WINDOWS_PER_BATCH + window - 1]
        seed_hashes = arrays.window_hashes(
            arrays.pack_byte_windows(chunk, width), seed, width
        )
        starts, ends, anchors = minimizer_runs(seed_hashes, window - seed + 1)
        yield starts + offset, ends + offset, anchors


def _anchors(window: int, seed: int, text: bytes) -> np.ndarray:
    """Return each run's minimizer, capped at two copies per chunk (enough to detect duplicates)."""
    anchor_chunks = [np.empty(0, np.int64)]
    for _, _, anchors in _window_runs(window, seed, text):
        anchors = np.sort(anchors)
        anchor_chunks += [anchors[:2], anchors[2:][anchors[2:] != anchors[:-2]]]
    return np.concatenate(anchor_chunks)


def _find_candidates(
    window: int, seed: int, text: bytes, unique: np.ndarray
) -> tuple[list, list]:
    """Return the distinct pieces with a repeated minimizer and the bounds of all their windows."""
    pieces, bounds = {}, []
    for runs in _window_runs(window, seed, text):
        repeated_mask = is_repeated(runs[-1], unique)
        for start, end, anchor in zip(
            *(column[repeated_mask].tolist() for column in runs)
        ):
            piece = text[start : end + window - 1]
            pieces.setdefault(piece, (anchor, piece, start))
            if bounds and bounds[-1] == start:
                bounds[-1] = end
            else:
                bounds += [start, end]
    return list(pieces.values()), bounds


def _extract_all_pieces(window: int, seed: int, text: bytes) -> list:
    return _find_candidates(window, seed, text, np.empty(0, np.int64))[0]


def _merge_groups(window: int, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, ["anchor"]):
        group_sizes = np.diff(group_starts(batch, ["anchor"]), append=batch.num_rows)
        # Merge singleton groups separately: they share no long prefixes, so they converge early.
        is_singleton = np.repeat(group_sizes == 1, group_sizes)
        for subset in batch.filter(is_singleton), batch.filter(~is_singleton):
            starts = group_starts(subset, ["anchor"])
            group_bytes = np.add.reduceat(
                pc.binary_length(subset["piece"]).to_numpy(), starts
            )
            bounds = [*starts.tolist(), subset.num_rows]
            for chunk in arrays.chunk_slices(group_bytes, MERGE_BYTES):
                yield _find_first_windows(
                    window, subset[bounds[chunk.start] : bounds[chunk.stop]]
                )


def _find_first_windows(window: int, batch: pa.RecordBatch) -> Columns:
    """Return the runs of windows in ``batch`` that are the first occurrence of their substring."""
    batch = batch.sort_by([(name, "ascending") for name in POSITION_KEYS])
    pieces = batch["piece"].to_pylist()
    lengths = pc.binary_length(batch["piece"]).to_numpy()
    ends = np.cumsum(lengths)
    offsets, size = ends - lengths, int(ends[-1])
    shards = [
        b"".join(pieces[chunk])
        for chunk in arrays.chunk_slices(lengths, -(-size // SHARDS_PER_MERGE))
    ]
    suffix_array, lcp = build_merged_suffix_array(shards, window)

    # Pieces are in corpus order, so the lowest offset in an LCP interval is the first occurrence.
    is_window_start = arrays.ranges_to_mask(size, offsets, ends - window + 1)
    window_starts = np.where(is_window_start[suffix_array], suffix_array, size)
    first_offsets = np.sort(
        np.minimum.reduceat(window_starts, np.flatnonzero(lcp < window)).astype(
            np.int32
        )
    )
    first_offsets = first_offsets[first_offsets < size]
    piece_ids = np.searchsorted(ends, first_offsets, "right")
    run_starts = np.flatnonzero(
        arrays.run_start_mask(first_offsets - np.arange(len(first_offsets)))
        | arrays.run_start_mask(piece_ids)
    )
    positions = batch.select(POSITION_KEYS).take(piece_ids[run_starts])
    starts = (
        positions["start"].to_numpy()
        + first_offsets[run_starts]
        - offsets[piece_ids[run_starts]]
    )
    doc_keys = {name: positions[name] for name in DOCUMENT_KEYS}
    return {
        **doc_keys,
        "start": starts,
        "end": starts + np.diff(run_starts, append=len(first_offsets)),
    }


def _find_duplicate_spans(
    window: int, bounds: np.ndarray, first_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the byte spans covered by candidate windows that are not first occurrences."""
    size = int(bounds[-1]) + window
    is_candidate = arrays.ranges_to_mask(size, bounds[::2], bounds[1::2])
    is_first = arrays.ranges_to_mask(size, first_bounds[::2], first_bounds[1::2])
    starts, ends = arrays.find_true_runs(is_candidate & ~is_first)
    is_duplicate = arrays.ranges_to_mask(size, starts, ends + window - 1)
    return tuple(
        offsets.astype(np.int32) for offsets in arrays.find_true_runs(is_duplicate)
    )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, str] | None:
    if not len(starts):
        return None
    parts = arrays.split_around_ranges(text, starts, ends)
    return b"".join(parts), "".join(part.decode(errors="ignore") for part in parts)
