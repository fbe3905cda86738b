"""Depth-limited suffix sorting of a byte array, with minimizers to partition the work.

A suffix's *window* is its first ``depth`` bytes. Its *anchor* is the window's minimizer: the
minimum hash over its substrings of a smaller width. Equal windows have equal anchors, and adjacent
windows usually do (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004).
"""

from typing import NamedTuple

import numpy as np

from eventlens.llm.batches import sizes_to_offsets, offsets_to_segment_ids

_DIGIT_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes sharing an anchor, as start offsets, sizes and anchors."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def find_duplicate_groups(
    data: np.ndarray, suffixes: np.ndarray, bucket_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes whose window is duplicated in their bucket, and a mask of group starts.

    ``bucket_ids`` must be ascending. The result is sorted by bucket and window. Each radix pass
    takes the next most significant digit, sorts the groups in which it varies, and drops singletons.
    """
    digits = _radix_digits(data)
    suffixes, is_start = _drop_singletons(
        suffixes, np.diff(bucket_ids, prepend=-1) != 0
    )
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[offset:].take(suffixes)
        if offset + _DIGIT_BYTES > depth:
            digit >>= 8 * (offset + _DIGIT_BYTES - depth)
        mismatch = (digit[1:] != digit[:-1]) > is_start[1:]
        if mismatch.any():
            to_sort, group_ids = _expand_to_groups(np.flatnonzero(mismatch), is_start)
            order = to_sort[_argsort_within_groups(group_ids, digit[to_sort])]
            suffixes[to_sort], digit[to_sort] = suffixes[order], digit[order]
            is_start[1:] |= digit[1:] != digit[:-1]
            suffixes, is_start = _drop_singletons(suffixes, is_start)
    return suffixes, is_start


def find_suffix_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, width: int
) -> SuffixRuns:
    """Split the suffixes that have a full window within their text into runs of at most ``depth``.

    Texts are delimited by ``offsets`` and must have at least ``depth`` bytes. A window can only
    repeat within a run if its anchor does. Such a run is split in two, so that a run with a unique
    anchor never contains a duplicate.
    """
    hashes = _rolling_hashes(data, width)
    anchors = _sliding_minimum(hashes, depth - width + 1)
    ends = offsets[1:] - depth + 1
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets[:-1]] = is_boundary[ends] = True
    repeats = np.flatnonzero((hashes[depth - width :] == anchors) & ~is_boundary[:-1])
    _, first_idx = np.unique(
        np.searchsorted(np.flatnonzero(is_boundary), repeats), return_index=True
    )
    is_boundary[repeats[first_idx]] = True

    boundaries = np.flatnonzero(is_boundary)
    within_text = (
        boundaries[:-1] < ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    run_starts = boundaries[:-1][within_text]
    run_ends = boundaries[1:][within_text]
    chunk_offsets = sizes_to_offsets(-((run_starts - run_ends) // depth))
    run_ids = offsets_to_segment_ids(chunk_offsets)
    starts = run_starts[run_ids] + depth * (
        np.arange(len(run_ids)) - chunk_offsets[run_ids]
    )
    return SuffixRuns(
        starts, np.minimum(run_ends[run_ids] - starts, depth), anchors[starts]
    )


def _drop_singletons(
    suffixes: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_start & np.roll(is_start, -1))
    return suffixes[keep_mask], is_start[keep_mask]


def _expand_to_groups(
    indices: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ascending ``indices`` to their whole groups, returning all indices and group IDs."""
    boundaries = np.flatnonzero(np.append(is_start, True))
    ends = np.searchsorted(boundaries, indices, "right")
    ends = ends[np.diff(ends, prepend=0) > 0]
    offsets = sizes_to_offsets(boundaries[ends] - boundaries[ends - 1])
    group_ids = offsets_to_segment_ids(offsets)
    return (
        np.arange(len(group_ids)) + (boundaries[ends] - offsets[1:])[group_ids],
        group_ids,
    )


def _argsort_within_groups(group_ids: np.ndarray, digit: np.ndarray) -> np.ndarray:
    """Argsort by group, then digit. Two integer sorts are several times faster than ``lexsort``."""
    by_digit = np.argsort(digit)
    return by_digit[
        np.sort(group_ids[by_digit] << 32 | np.arange(len(group_ids))) & 2**32 - 1
    ]


def _radix_digits(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, which preserves sort order."""
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each offset by combining the hashes of two shorter substrings."""
    current_width = min(width, _DIGIT_BYTES)
    hashes = _radix_digits(data)[: len(data) - current_width + 1] >> 8 * (
        _DIGIT_BYTES - current_width
    )
    hashes *= _MULTIPLIER
    while step := min(current_width, width - current_width):
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * _MULTIPLIER + hashes[step:]) * _MULTIPLIER
        current_width += step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
