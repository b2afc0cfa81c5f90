"""NumPy idioms for ragged arrays and sliding windows, used inside tasks."""

from collections.abc import Iterator, Sequence, Sized

import numpy as np

# 2^64 divided by the golden ratio, the usual odd multiplier of multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def get_lengths(items: Sequence[Sized]) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts when all are laid end to end, followed by the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, all in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices of at most ``limit`` in size. A larger item stands alone."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, end)
        first = end


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values. Its high bits are the well-mixed ones."""
    hashes = values.astype(np.uint64)
    hashes *= np.uint64(_HASH_MULTIPLIER)
    for step in _doubling_steps(width):
        later = hashes[step:]
        hashes = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 1 << 64))
        hashes += later
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
