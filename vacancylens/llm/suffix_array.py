"""Find maximal repeats in a block of byte strings using an enhanced suffix array.

The intervals of the longest common prefix (LCP) array form a tree that can be traversed bottom-up
in one pass with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004). Each interval represents a string
that cannot be extended to the right without losing an occurrence. It is a maximal repeat if it
cannot be extended to the left either, that is, if its occurrences are not all preceded by the same
byte.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from vacancylens.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    rolling_hashes,
)

# Sentinel for the preceding byte at the start of a string, or when the preceding bytes differ.
_DIVERSE = -1


class EnhancedSuffixArray(NamedTuple):
    """Sorted suffixes, each with its location, preceding byte and LCP length with the next suffix."""

    string: np.ndarray
    start: np.ndarray
    before: list[int]
    common: list[int]


class Occurrences(NamedTuple):
    """Occurrence ``i`` is the ``length[i]`` bytes at ``start[i]`` of string number ``string[i]``."""

    string: np.ndarray
    start: np.ndarray
    length: np.ndarray


def maximal_repeats(
    strings: Sequence[bytes],
    copy_counts: np.ndarray,
    min_length: int,
    nested: bool = True,
) -> Occurrences:
    """Return all occurrences of maximal repeats of at least ``min_length`` bytes.

    String ``i`` represents ``copy_counts[i]`` identical strings. If ``nested`` is false, occurrences
    contained in another are omitted, which covers the same bytes with far fewer entries.
    """
    suffixes = build_suffix_array(strings, copy_counts, min_length)
    intervals = list(left_diverse_intervals(suffixes, min_length))
    if nested:
        depth, start, end = np.array(intervals, np.int64).reshape(-1, 3).T
        indices = concat_ranges(start, end - start)
        length = np.repeat(depth, end - start)
        occurrences = np.stack(
            [suffixes.string[indices], suffixes.start[indices], length]
        )
        return Occurrences(*np.unique(occurrences, axis=1))

    max_lengths = np.zeros(len(suffixes.start), np.int64)
    for depth, start, end in reversed(intervals):
        max_lengths[start:end] = depth
    positions = (
        lengths_to_offsets(get_lengths(strings))[suffixes.string] + suffixes.start
    )
    indices = np.flatnonzero(max_lengths)
    indices = indices[np.argsort(positions[indices])]
    indices = indices[
        find_run_starts(np.maximum.accumulate((positions + max_lengths)[indices]))
    ]
    return Occurrences(
        suffixes.string[indices], suffixes.start[indices], max_lengths[indices]
    )


def build_suffix_array(
    strings: Sequence[bytes], copy_counts: np.ndarray, min_length: int
) -> EnhancedSuffixArray:
    """Sort the suffixes that can begin a maximal repeat. Suffixes of duplicated strings appear twice."""
    string_ids, starts, prev_bytes = _candidate_suffixes(
        strings, np.minimum(copy_counts, 2), min_length
    )
    suffixes = [
        strings[i][start:] for i, start in zip(string_ids.tolist(), starts.tolist())
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        _common_prefix_length(a, b)
        for a, b in pairwise([*map(suffixes.__getitem__, order), b""])
    ]
    return EnhancedSuffixArray(
        string_ids[order], starts[order], prev_bytes[order].tolist(), lcp
    )


def _candidate_suffixes(
    strings: Sequence[bytes], copy_counts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate suffixes, pruning subtrees with only one suffix or one distinct preceding byte.

    Subtrees are identified by a hash of their first ``min_length`` bytes. A collision can add
    unnecessary candidates, but never drops one.
    """
    lengths = get_lengths(strings)
    suffix_counts = np.maximum(lengths - min_length + 1, 0)
    data = np.frombuffer(b"".join(strings), np.uint8)
    string_ids = np.repeat(np.arange(len(strings)), suffix_counts)
    starts = concat_ranges(0, suffix_counts)
    positions = lengths_to_offsets(lengths)[string_ids] + starts
    prev_bytes = np.where(starts > 0, data[positions - 1].astype(np.int16), _DIVERSE)

    prefix_hashes = rolling_hashes(data, min_length)[positions]
    order = np.argsort(prefix_hashes)
    run_starts = find_run_starts(prefix_hashes[order])
    min_prev = np.minimum.reduceat(prev_bytes[order], run_starts)
    is_left_diverse = (min_prev == _DIVERSE) | (
        min_prev != np.maximum.reduceat(prev_bytes[order], run_starts)
    )
    is_repeated = np.add.reduceat(copy_counts[string_ids[order]], run_starts) > 1
    candidates = order[
        np.repeat(is_left_diverse & is_repeated, np.diff(run_starts, append=len(order)))
    ]
    candidates = np.repeat(candidates, copy_counts[string_ids[candidates]])
    return string_ids[candidates], starts[candidates], prev_bytes[candidates]


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


def left_diverse_intervals(
    suffixes: EnhancedSuffixArray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, end)`` for each maximal repeat's LCP interval, in post-order."""
    open_intervals = []
    for index, (prev_byte, lcp) in enumerate(zip(suffixes.before, suffixes.common)):
        start = index
        while open_intervals and open_intervals[-1][0] >= lcp:
            length, start, interval_prev_byte = open_intervals.pop()
            if prev_byte != interval_prev_byte:
                prev_byte = _DIVERSE
            if length > lcp and prev_byte == _DIVERSE:
                yield length, start, index + 1
        if lcp >= min_length:
            open_intervals.append((lcp, start, prev_byte))
