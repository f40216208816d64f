"""NumPy helpers for runs, ranges and 64-bit hashes of words and windows."""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh64_intdigest

# Odd multipliers with good bit mixing: the golden ratio and the two SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LONG_WORD_BYTES = 24


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    padded = np.concatenate([[False], mask, [False]])
    bounds = np.flatnonzero(padded[1:] != padded[:-1])
    return bounds[::2], bounds[1::2]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by at least one ``[start, end)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def split_around_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the parts of ``text`` before, between and after the given sorted ranges."""
    return [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices totalling about ``target_size`` each, never splitting an item."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    mixed = left * GOLDEN_GAMMA
    mixed ^= mixed >> 32
    mixed += right
    for multiplier in SPLITMIX_MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, length: int, input_width: int = 1) -> np.ndarray:
    """Combine sliding-window hashes over ``input_width`` items into hashes over ``length``."""
    return _reduce_windows(pair_hashes, hashes, length, input_width)


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    return _reduce_windows(np.minimum, values, length, 1)


def pack_byte_windows(text: bytes, width: int) -> np.ndarray:
    """Pack each window of ``width`` bytes (at most 8) into an integer that preserves sort order."""
    packed = np.ndarray(
        max(len(text) - width + 1, 0), ">u8", text + bytes(8), strides=(1,)
    )
    return packed >> np.uint64(64 - 8 * width)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, splitting on ASCII whitespace."""
    data = np.frombuffer(text, np.uint8)
    return find_true_runs((data != 0x20) & (data - np.uint8(0x09) > 4))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each word."""
    starts, ends = word_bounds(text)
    lengths = ends - starts
    packed = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64)
    pending = slice(None)
    for offset in range(0, LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        block = packed[starts[pending] + offset] << excess_bits
        hashes[pending] = pair_hashes(hashes[pending], block)
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending:
        hashes[index] = xxh64_intdigest(text[starts[index] : ends[index]])
    return hashes, starts


def _reduce_windows(combine, values: np.ndarray, length: int, width: int) -> np.ndarray:
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
