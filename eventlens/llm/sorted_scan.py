"""Find words at edit distance 1 from a query by scanning a sorted list.

Row ``d`` of the edit distance matrix depends only on the first ``d`` characters of the candidate
word, so consecutive candidates reuse the rows of their common prefix. Once every cell in a row
exceeds 1, all words with that prefix are pruned. Only the band of three cells around the diagonal
can be within one edit (Ukkonen, "Algorithms for approximate string matching", 1985).

The scan is vectorized: all queries of a list advance together, one row at a time.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
)

_DISTANCE_CAP = 2
_FIRST_ROW = _DISTANCE_CAP, 0, 1


class Matches(NamedTuple):
    """Index pairs of words at edit distance 1, and the total number of matrix rows computed."""

    queries: np.ndarray
    words: np.ndarray
    n_rows: int


@dataclass(frozen=True)
class SortedWordLists:
    """Concatenated lists of distinct words, each sorted in code-point order.

    ``shared`` is the length of each word's common prefix with the previous word in its list.
    ``skips`` holds skip pointers: at the last character of a prefix's first occurrence, it stores
    the index of the next word without that prefix.
    """

    characters: np.ndarray
    bounds: np.ndarray
    list_bounds: np.ndarray
    shared: np.ndarray
    skips: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, list_bounds: np.ndarray) -> Self:
        """Build from ``words``, with lists delimited by the offsets in ``list_bounds``."""
        text = str(flatten_bytes(words)[0], "utf-8") + "\0" * len(_FIRST_ROW)
        characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        next_idx = np.arange(1, len(words))
        prefix_lengths = np.zeros(len(offsets), np.int64)
        prefix_lengths[next_idx] = _common_prefix_lengths(
            characters, offsets, next_idx - 1, next_idx
        )
        prefix_lengths[list_bounds] = 0

        # At each depth, the starts and ends of prefix ranges alternate, so they pair up in order.
        word_ids = offsets_to_segment_ids(offsets)
        depth = np.arange(len(word_ids)) - offsets[word_ids]
        starts, ends = (
            np.flatnonzero(depth >= prefix_lengths[word_ids + side]) for side in (0, 1)
        )
        starts, ends = (
            idx[np.argsort(depth[idx], kind="stable")] for idx in (starts, ends)
        )
        skips = np.zeros(len(characters), np.int64)
        skips[starts] = word_ids[ends] + 1
        return cls(characters, offsets, list_bounds, prefix_lengths, skips)

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix for each pair of words."""
        return _common_prefix_lengths(self.characters, self.bounds, left, right)

    def one_edit_from(self, queries: np.ndarray) -> Matches:
        """For each word index in ``queries``, find the words in its list at edit distance 1."""
        lengths = np.diff(self.bounds)
        list_ids = offsets_to_segment_ids(self.list_bounds)[queries]
        stack_offsets = sizes_to_offsets(lengths[queries] + len(_FIRST_ROW))
        rows = np.repeat(
            np.array(_FIRST_ROW, np.int8)[:, None], stack_offsets[-1], axis=1
        )
        word = self.list_bounds[list_ids]
        end = self.list_bounds[list_ids + 1]
        # The empty word has no matrix row of its own and always sorts first.
        is_empty = lengths[word] == 0
        matches = [np.array([queries, word])[:, is_empty & (lengths[queries] == 1)]]
        n_rows = 0
        scans = np.array(
            [queries, stack_offsets[:-1], end, word + is_empty, np.zeros_like(word)]
        )

        while (scans := scans.compress(scans[3] < scans[2], axis=1)).size:
            query, stack_offset, _, word, depth = scans
            char_idx = self.bounds[word] + depth
            query_len = lengths[query]
            row = self._next_row(
                rows.take(stack_offset + depth, axis=1),
                char_idx,
                query,
                query_len - depth,
            )
            rows[:, stack_offset + depth + 1] = row
            is_pruned = row.min(axis=0) >= _DISTANCE_CAP
            at_word_end = depth + 1 == lengths[word]

            completed = np.flatnonzero(
                at_word_end & ~is_pruned & (query_len - depth < len(row))
            )
            matched = completed[row[(query_len - depth)[completed], completed] == 1]
            matches.append(np.array([query[matched], word[matched]]))
            n_rows += len(query)
            word[:] = np.where(is_pruned, self.skips[char_idx], word + at_word_end)
            depth[:] = np.where(is_pruned | at_word_end, self.shared[word], depth + 1)
        return Matches(*np.concatenate(matches, axis=1), n_rows)

    def _next_row(
        self,
        prev_row: np.ndarray,
        char_idx: np.ndarray,
        query: np.ndarray,
        n_remaining: np.ndarray,
    ) -> np.ndarray:
        """Compute the matrix row for ``char_idx``: the cells left of, on and right of the diagonal.

        ``n_remaining`` is the number of query characters from the diagonal onward.
        """
        row = np.empty_like(prev_row)
        character = self.characters[char_idx]
        diagonal = self.bounds[query + 1] - n_remaining
        for cell, costs in enumerate(row):
            costs[:] = prev_row[cell] + (
                self.characters[diagonal + cell - 1] != character
            )
            if cell + 1 < len(row):
                np.minimum(costs, prev_row[cell + 1] + 1, out=costs)
            if cell:
                np.minimum(costs, row[cell - 1] + 1, out=costs)
            costs[n_remaining < cell] = _DISTANCE_CAP
        return np.minimum(row, _DISTANCE_CAP)


def _common_prefix_lengths(
    characters: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.diff(offsets)
    prefix_lengths = np.minimum(lengths[left], lengths[right])
    pair_ids = offsets_to_segment_ids(sizes_to_offsets(prefix_lengths))
    depth = np.arange(len(pair_ids)) - sizes_to_offsets(prefix_lengths)[pair_ids]
    mismatch = (
        characters[offsets[left][pair_ids] + depth]
        != characters[offsets[right][pair_ids] + depth]
    )
    np.minimum.at(prefix_lengths, pair_ids[mismatch], depth[mismatch])
    return prefix_lengths
