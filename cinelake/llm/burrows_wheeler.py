"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

The merge follows Holt and McMillan (2014), with longest common prefix (LCP) lengths derived from
block boundaries as in Egidi and Manzini (2017). It never compares suffixes directly. An
*interleave* maps each row of the merged BWT to its source shard; each stable sort by BWT symbol
makes it correct for one more symbol of context. Suffixes are sorted only to the requested depth,
and each symbol spans several bytes to reduce the number of passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cinelake.llm.support.arrays import run_start_mask, pack_byte_windows

MAX_SYMBOL_BYTES = 10


class ShardBWT(NamedTuple):
    """The sorted suffixes of one cyclic shard and the symbol preceding each suffix."""

    suffixes: np.ndarray
    preceding: np.ndarray


def build_merged_suffix_array(
    shards: Sequence[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of non-empty ``shards``, sorted to ``depth`` bytes.

    A suffix is an offset into the concatenated shards and wraps around within its shard. The LCP
    array holds the number of bytes each suffix shares with the previous one, rounded down to
    whole symbols. It equals ``depth`` if and only if their first ``depth`` bytes match.
    """
    width = max(size for size in range(1, MAX_SYMBOL_BYTES + 1) if depth % size == 0)
    symbols = _encode_symbols(shards, width)
    offsets = np.cumsum([0, *map(len, shards)])
    transforms = [
        transform(shard, width, depth) for shard in np.split(symbols, offsets[1:-1])
    ]
    interleave, lcp = merge([shard.preceding for shard in transforms], depth // width)
    suffixes = [shard.suffixes + offset for shard, offset in zip(transforms, offsets)]
    return _apply_interleave(suffixes, interleave), lcp * width


def transform(symbols: np.ndarray, width: int, depth: int) -> ShardBWT:
    """Build a shard's BWT by prefix doubling. ``symbols`` ranks each ``width``-byte window."""
    offsets = np.arange(len(symbols), dtype=np.uint32)
    ranks, (_, order), prefix_len = symbols, _sort_pairs(symbols, offsets), width
    while prefix_len < depth:
        by_second_half = _rotate(offsets, prefix_len).take(order)
        first_halves, indices = _sort_pairs(ranks.take(by_second_half), offsets)
        is_boundary = run_start_mask(first_halves) | run_start_mask(
            ranks.take(order).take(indices)
        )
        order = by_second_half.take(indices)
        if is_boundary.all():
            break
        ranks = _dense_ranks(order, is_boundary)
        prefix_len = 2 * prefix_len
    return ShardBWT(order, _rotate(symbols, width).take(order))


def merge(
    transforms: Sequence[np.ndarray], passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave and the LCP array, in symbols, after ``passes`` refinement passes.

    Rows that are still tied form a block. When a boundary first appears, the LCP of its two
    adjacent rows equals the number of earlier passes. Rows within a block are ordered by shard,
    so sorting by symbol, block and shard is equivalent to a stable sort by symbol.
    """
    shard_ids = np.arange(len(transforms))
    shard_bits = (len(transforms) - 1).bit_length()
    interleave = np.repeat(shard_ids.astype(np.uint8), list(map(len, transforms)))
    block_ids = np.zeros(len(interleave), np.uint32)
    lcp = np.zeros(len(interleave), np.int32)
    for pass_index in range(passes):
        merged = _apply_interleave(transforms, interleave)
        symbols, packed_ids = _sort_pairs(merged, block_ids << shard_bits | interleave)
        interleave = packed_ids.astype(np.uint8) & 2**shard_bits - 1
        is_boundary = run_start_mask(symbols) | run_start_mask(packed_ids >> shard_bits)
        if np.count_nonzero(is_boundary) == block_ids[-1]:
            # Converged: if this pass split no block, no later pass will.
            return interleave, lcp + (passes - pass_index) * ~is_boundary
        block_ids = np.cumsum(is_boundary, dtype=np.uint32)
        lcp += ~is_boundary
    return interleave, lcp


def _encode_symbols(shards: Sequence[bytes], width: int) -> np.ndarray:
    """Encode each cyclic ``width``-byte window as its dense rank across all shards."""
    offsets = np.arange(sum(map(len, shards)), dtype=np.uint32)
    # Radix sort, with as many bytes per digit as fit into 64 bits alongside an offset.
    digit_bytes = min(width, (64 - len(offsets).bit_length()) // 8)
    windows = [
        pack_byte_windows(text + (text[:width] * width)[:width], digit_bytes)
        for text in shards
    ]
    order = offsets
    is_boundary = np.zeros(len(offsets), bool)
    for pos in [*range(width - digit_bytes, 0, -digit_bytes), 0]:
        digits = np.concatenate(
            [packed[pos : pos + len(text)] for packed, text in zip(windows, shards)]
        )
        digits, indices = _sort_pairs(digits.take(order), offsets)
        is_boundary = run_start_mask(digits) | run_start_mask(
            np.cumsum(is_boundary, dtype=np.uint32).take(indices)
        )
        order = order.take(indices)
    return _dense_ranks(order, is_boundary)


def _dense_ranks(order: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.uint32)
    ranks[order.astype(np.intp)] = np.cumsum(is_boundary, dtype=np.uint32)
    return ranks


def _rotate(values: np.ndarray, steps: int) -> np.ndarray:
    split_index = -steps % len(values)
    return np.concatenate([values[split_index:], values[:split_index]])


def _apply_interleave(
    shards: Sequence[np.ndarray], interleave: np.ndarray
) -> np.ndarray:
    """Merge the per-shard arrays in the order given by ``interleave``."""
    merged = np.empty(len(interleave), shards[0].dtype)
    for shard_id, values in enumerate(shards):
        merged[(interleave == shard_id).nonzero()] = values
    return merged


def _sort_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of unsigned integers that fit into 64 bits together, and return both columns.

    Pairs are packed into one key because NumPy's SIMD sort is several times faster than argsort.
    """
    low_bits = int(low.max()).bit_length()
    keys = high.astype(
        np.uint32 if int(high.max()).bit_length() + low_bits <= 32 else np.uint64
    )
    keys <<= low_bits
    keys |= low
    keys.sort()
    return keys >> low_bits, (keys & 2**low_bits - 1).astype(np.uint32, copy=False)
