"""Per-text statistics used by the quality rules, computed over an array of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.batches import (
    byte_sizes,
    factorize,
    flatten_bytes,
    offsets_to_segment_ids,
    segment_sums,
)
from eventlens.llm.documents import WHITE_SPACE
from eventlens.llm.words import Words

SYMBOLS = "#*$%&|<>"

Counts = dict[str, np.ndarray]


def count_rules(texts: pa.Array) -> Counts:
    """Compute the following counts for each text:

    ``n_words``, ``word_chars``
        Number of words and their total length in code points.
    ``n_symbols``, ``n_punctuation``, ``n_capitals``
        Number of characters in ``SYMBOLS``, in ASCII punctuation, and in A-Z.
    ``n_dup_lines``
        Number of non-blank lines that duplicate an earlier line.
    ``n_repeat_words``
        Number of words covered by a word trigram that occurs more than once.
    ``n_top_word``
        Number of occurrences of the most frequent word.
    """
    words, (data, offsets) = Words.of(texts), flatten_bytes(texts)
    text_word_ids, _ = factorize(words.owners * len(words.distinct) + words.codes)
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, words.owners, np.bincount(text_word_ids)[text_word_ids])

    def count_chars(charset: str) -> np.ndarray:
        return segment_sums(
            np.isin(np.arange(256), list(charset.encode())).take(data), offsets
        )

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(WHITE_SPACE),
        "n_symbols": count_chars(SYMBOLS),
        "n_punctuation": count_chars(string.punctuation),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_duplicate_ngrams(words, text_word_ids),
        "n_top_word": n_top_word,
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    codes, distinct = factorize(lines.flatten())
    non_blank = (byte_sizes(pc.ascii_ltrim_whitespace(distinct)) > 0)[codes]
    line_keys = np.sort(
        (offsets_to_segment_ids(lines.offsets.to_numpy()) * len(distinct) + codes)[
            non_blank
        ]
    )
    duplicate_keys = line_keys[1:][line_keys[1:] == line_keys[:-1]]
    return np.bincount(duplicate_keys // len(distinct), minlength=len(texts))


def _count_words_in_duplicate_ngrams(
    words: Words, text_word_ids: np.ndarray
) -> np.ndarray:
    """Count words in duplicate trigrams. ``text_word_ids`` has one ID per (text, word) pair."""
    is_repeated = np.bincount(text_word_ids)[text_word_ids] > 1
    same_text = words.owners[:-2] == words.owners[2:]
    starts = np.flatnonzero(
        same_text & is_repeated[:-2] & is_repeated[1:-1] & is_repeated[2:]
    )
    ngram_ids = text_word_ids[starts]
    for offset in (1, 2):
        ngram_ids, _ = factorize(
            ngram_ids * len(text_word_ids) + text_word_ids[starts + offset]
        )
    covered = np.zeros(len(text_word_ids), bool)
    covered[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = True
    return segment_sums(covered, words.bounds)
