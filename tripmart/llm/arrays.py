"""Vectorized NumPy and Arrow helpers for processing batches of text within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finalizer.
_MIX_ONE = np.uint64(0xBF58476D1CE4E5B9)
_MIX_TWO = np.uint64(0x94D049BB133111EB)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text. Nulls are treated as empty."""
    data, offsets = to_utf8_buffer(texts)
    return (data[start:end].tobytes() for start, end in pairwise(offsets.tolist()))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` to limit the size of working arrays."""
    _, offsets = to_utf8_buffer(texts)
    chunk_offsets = (
        find_run_offsets(offsets[:-1] // chunk_bytes) if len(texts) else [0, 0]
    )
    return (texts[start:end] for start, end in pairwise(chunk_offsets))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    indices = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    indices += np.arange(len(indices))
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with the SplitMix64 finalizer, so each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_ONE
    values = (values ^ (values >> 27)) * _MIX_TWO
    return values ^ (values >> 31)


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine pairs of uint64 values into order-sensitive hashes."""
    hashes = left * _MIX_ONE
    hashes += right
    hashes ^= hashes >> 29
    return hashes


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window in log(width) steps. The combined subwindows may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte segment delimited by ``offsets``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = np.diff(offsets)

    def hash_blocks(
        segment_ids: np.ndarray | slice, start: np.ndarray | int
    ) -> np.ndarray:
        remaining = (sizes[segment_ids] - start).astype(np.uint64)
        trimmed = blocks[offsets[:-1][segment_ids] + start] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return mix64(trimmed + remaining * _MIX_TWO)

    hashes = hash_blocks(slice(None), 0)
    long_segments = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_segments] - 1) // 8
    segment_ids = np.repeat(long_segments, extra_blocks)
    np.add.at(
        hashes,
        segment_ids,
        hash_blocks(segment_ids, 8 * concat_ranges(1, extra_blocks)),
    )
    return hashes


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a circular text, sorted by at least the first ``depth`` symbols.

    This is prefix doubling, except that each pass packs as many ranks into its sort key as fit.
    """
    positions = np.arange(len(symbols), dtype=np.uint64)
    position_bits = len(symbols).bit_length()
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        rank_capacity = (64 - position_bits) // rank_bits
        ranks_per_key = min(max(rank_capacity, 2), -(-depth // prefix_length))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * prefix_length)
        if ranks_per_key <= rank_capacity:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & ((1 << position_bits) - 1)).view(np.int64)
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order[:1]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
