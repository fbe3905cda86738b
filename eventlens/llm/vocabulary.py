"""The words of a corpus, divided on two levels so that a network need only make two small choices.

A word's probability is that of its class, times that of its group within the class, times its share
of the *cell* that both make (Goodman, "Classes for fast maximum entropy training", 2001). The
commonest words are classes of their own, and the others are classed by shape. Groups go by a hash
of all bytes. As context, commoner words have embeddings of their own, and the others their cell's.

Every word that occurs twice has the share that its count gives it. All other words share the rest
of their cell by the probability of their spelling, so all possible words add up to at most one.

The commonest words are held in memory. The other repeated ones, the rare words, stay in a table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from eventlens.llm.batches import (
    Columns,
    flat_bytes,
    map_batches,
    mix,
    row_chunks,
    run_sums,
)
from eventlens.llm.hash_array import HashArray
from eventlens.llm.selection import first_rows
from eventlens.llm.words import Words, hash_words
from eventlens.sources.scratch import stage

TEXT_CHUNK = 2**22

_WORD_CLASSES, _SHAPE_CLASSES = 32, 63
_OTHER_SHAPES = _WORD_CLASSES + _SHAPE_CLASSES
_GROUPS = 32
_INPUT_WORDS = 2048
_EDGE = ord(" ")
_PAIR_HASHES = mix(np.arange(2**16, dtype=np.uint64)).astype(np.uint8)
# Stands for the count of a cell that no word can be in.
_NEVER = 1e-6

N_CELLS = (_OTHER_SHAPES + 1) * _GROUPS
N_INPUTS = _INPUT_WORDS + N_CELLS - _WORD_CLASSES * _GROUPS


class Entries(NamedTuple):
    """Per word: what a network sees of it, its cell, and the log of its share of that cell.

    Unless the word is ``known``, the share is that of its spelling; see ``rare_word_gains``.
    """

    inputs: np.ndarray
    cells: np.ndarray
    log_shares: np.ndarray
    known: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The ``ranks`` of the known words with their ``counts``, and by class and group the counts."""

    ranks: HashArray
    counts: np.ndarray
    shape_classes: HashArray
    cell_counts: np.ndarray
    unknown_counts: np.ndarray
    log_next_byte: np.ndarray

    @classmethod
    def from_counts(cls, counts: DataFrame, size: int) -> Self:
        """Know the ``size`` commonest repeated words, and at least those that a network sees.

        The cells and the model of spelling come from all ``word_counts``, whatever the size.
        """
        repeated = _repeated(counts)
        known = first_rows(
            repeated, max(size, _INPUT_WORDS), -col("n"), "word"
        ).toArrow()
        once = count_if(col("n") == 1).alias("once")
        kinds = (
            counts.groupBy("shape", "group").agg(F.sum("n").alias("n"), once).toArrow()
        )
        per_shape = np.bincount(kinds["shape"].to_numpy(), kinds["n"].to_numpy())
        common = np.argsort(-per_shape, kind="stable")[:_SHAPE_CLASSES]
        shape_classes = HashArray.of(common, _WORD_CLASSES + np.arange(len(common)))

        def per_cell(rows: pa.Table, column: str = "n") -> np.ndarray:
            classes = shape_classes.get(rows["shape"].to_numpy(), _OTHER_SHAPES)
            cells = classes * _GROUPS + rows["group"].to_numpy()
            return np.bincount(cells, rows[column].to_numpy(), N_CELLS).reshape(
                -1, _GROUPS
            )

        words = known["word"].combine_chunks()
        n = known["n"].to_numpy()
        unknown_counts = per_cell(kinds, "once") + 1 / _GROUPS
        cell_counts = per_cell(kinds) - per_cell(known[:_WORD_CLASSES]) + 1 / _GROUPS
        cell_counts[:_WORD_CLASSES] = _NEVER
        cell_counts[: len(n[:_WORD_CLASSES]), 0] = n[:_WORD_CLASSES]
        pairs = _byte_pair_counts(repeated) + 0.05
        log_next_byte = np.log(pairs / pairs.sum(axis=1, keepdims=True)).ravel()
        ranks = HashArray.of(hash_words(words), np.arange(len(words)))
        return cls(ranks, n, shape_classes, cell_counts, unknown_counts, log_next_byte)

    def look_up(self, words: pa.Array) -> Entries:
        """The entries of any words, known or not."""
        rank, (pairs, bounds) = self.ranks.get(hash_words(words), -1), _byte_pairs(
            words
        )
        known = rank >= 0
        classes = self.shape_classes.get(_shapes(words), _OTHER_SHAPES)
        by_shape = classes * _GROUPS + _groups(pairs, bounds)
        cells = np.where(known & (rank < _WORD_CLASSES), rank * _GROUPS, by_shape)
        inputs = np.where(
            known & (rank < _INPUT_WORDS), rank, by_shape + N_INPUTS - N_CELLS
        )

        log_counts = np.log(self.unknown_counts).take(cells)
        log_counts += run_sums(self.log_next_byte[pairs], bounds)
        log_counts[known] = np.log(self.counts[rank[known]])
        return Entries(
            inputs, cells, log_counts - np.log(self.cell_counts).take(cells), known
        )


def word_counts(texts: DataFrame) -> DataFrame:
    """Each ``word`` of any ``text``, with its ``shape``, its ``group`` and its count ``n``."""
    partial = map_batches(
        texts, _count_words, "word string, shape int, group int, n bigint"
    )
    return stage(
        partial.groupBy("word", "shape", "group").agg(F.sum("n").alias("n")), "words"
    )


def rare_word_gains(counts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Each repeated ``word`` that the vocabulary does not know, and its ``gain``.

    Added to the log share of the word's spelling, the gain gives the log share of its count.
    """

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in row_chunks(batches, "word"):
            entries = vocabulary.value.look_up(rows["word"])
            shares = rows["n"].to_numpy() / vocabulary.value.cell_counts.take(
                entries.cells
            )
            gain = np.log(shares) - entries.log_shares
            rare = ~entries.known
            yield {"word": rows["word"].filter(rare), "gain": gain[rare]}

    return stage(
        map_batches(_repeated(counts), gains, "word string, gain double"), "rare-words"
    )


def _repeated(counts: DataFrame) -> DataFrame:
    return counts.filter(col("n") > 1)


def _byte_pair_counts(words: DataFrame) -> np.ndarray:
    """How often each byte follows each other one in the ``word`` column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        n = np.zeros(2**16, np.int64)
        for rows in row_chunks(batches, "word"):
            n += np.bincount(_byte_pairs(rows["word"])[0], minlength=len(n))
        yield {"pair": np.flatnonzero(n), "n": n[n > 0]}

    partial = map_batches(words.select("word"), count, "pair int, n bigint")
    totals = partial.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["pair"].to_numpy(), totals["n"].to_numpy(), 2**16
    ).reshape(256, 256)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for rows in row_chunks(batches, limit=2 * TEXT_CHUNK):
        words = Words.of(rows["text"])
        distinct = words.distinct
        n = np.bincount(words.codes)
        group = _groups(*_byte_pairs(distinct))
        yield {"word": distinct, "shape": _shapes(distinct), "group": group, "n": n}


def _shapes(words: pa.Array) -> np.ndarray:
    """One of 512 numbers per word, for its last byte and whether it is capitalised."""
    data, bounds = flat_bytes(words)
    return (
        256 * pc.utf8_is_title(words).to_numpy(zero_copy_only=False)
        + data[bounds[1:] - 1]
    )


def _groups(pairs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return run_sums(_PAIR_HASHES[pairs], bounds) % _GROUPS


def _byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of adjacent bytes of the words, each between spaces, and each word's bounds."""
    data, bounds = flat_bytes(words)
    spaced = np.insert(data, bounds, _EDGE).astype(np.int32)
    return 256 * spaced[:-1] + spaced[1:], bounds + np.arange(len(bounds))
