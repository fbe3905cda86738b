"""Static range asymmetric numeral systems (rANS) entropy coding over NumPy arrays.

Symbol ``i`` of a block belongs to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so a step codes one symbol per lane in a few array operations
(Duda, "Asymmetric numeral systems", 2013; Giesen, "Interleaved entropy coders", 2014).
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

STATE_TYPE = np.dtype("<u8")
WORD_TYPE = np.dtype("<u4")

PRECISION = 20

_TOTAL_FREQUENCY = 2**PRECISION
_MIN_STATE = 2**31
_SYMBOLS_PER_LANE = 384


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies that sum to ``2**PRECISION``. Only unseen symbols have zero frequency."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Normalize counts to frequencies, rounding with the largest remainder method."""
        counts = counts if counts.any() else np.ones(1, np.int64)
        seen = counts > 0
        if seen.sum() > _TOTAL_FREQUENCY:
            raise ValueError(
                f"a table holds at most {_TOTAL_FREQUENCY} different symbols"
            )
        scaled_counts = counts / counts.sum() * (_TOTAL_FREQUENCY - seen.sum())
        frequencies = scaled_counts.astype(np.int64) + seen
        by_remainder = np.argsort(
            np.where(seen, -(scaled_counts % 1), 1), kind="stable"
        )
        frequencies[by_remainder[: _TOTAL_FREQUENCY - frequencies.sum()]] += 1
        return cls(frequencies.astype(np.uint64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the decoder's initial states and the word stream."""
        if len(symbols) and not self.frequencies[symbols].all():
            raise ValueError("a symbol is missing from the frequency table")
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _MIN_STATE, np.uint64)
        emitted = [np.empty(0, np.uint64)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            chunk = symbols[start : start + n_lanes].astype(np.intp)
            state = states[: len(chunk)]
            frequency = self.frequencies[chunk]
            overflow = np.flatnonzero(state >= frequency << (63 - PRECISION))
            emitted.append(state[overflow])
            state[overflow] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << PRECISION) + remainder + self._starts[chunk]
        return states.astype(STATE_TYPE), np.concatenate(emitted[::-1]).astype(
            WORD_TYPE
        )

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Invert ``encode``. Raise unless all words are read and all lanes end at ``_MIN_STATE``."""
        states = states.astype(np.uint64)
        symbols = np.empty(n_symbols, np.uint32)
        n_read = 0
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & (_TOTAL_FREQUENCY - 1)
            chunk = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + len(chunk)] = chunk
            state[:] = (
                self.frequencies[chunk] * (state >> PRECISION)
                + slot
                - self._starts[chunk]
            )
            underflow = np.flatnonzero(state < _MIN_STATE)
            state[underflow] = (state[underflow] << 32) | words[
                n_read : n_read + len(underflow)
            ]
            n_read += len(underflow)
        if n_read != len(words) or (states != _MIN_STATE).any():
            raise ValueError("the words were not encoded with this frequency table")
        return symbols

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.intp))
