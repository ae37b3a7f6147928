"""Static range asymmetric numeral system over NumPy lanes.

A block's tokens are dealt to lanes in turn, and all lanes take each step together.  A
lane's state lies in [2**31, 2**63) and moves 32-bit words to or from one shared stream.
"""

from __future__ import annotations

import numpy as np

TABLE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(TABLE_BITS)
_MASK = np.uint64((1 << TABLE_BITS) - 1)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2**TABLE_BITS`` in proportion to ``counts``, at least 1 where a count is positive."""
    size = 1 << TABLE_BITS
    total = int(counts.sum())
    if not total:
        return np.zeros(len(counts), np.uint32)
    scaled = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * size // total), 0).astype(np.int64)
    excess = int(scaled.sum()) - size
    for i in np.argsort(-scaled, kind="stable"):
        if excess <= 0:
            scaled[i] -= excess
            break
        taken = min(excess, int(scaled[i]) // 2)
        scaled[i] -= taken
        excess -= taken
    return scaled.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, tokens: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Final lane states (uint64) and the word stream (uint32) of a block."""
        states = np.full(lanes, _LOW)
        words = []
        for start in range((len(tokens) - 1) // lanes * lanes, -1, -lanes):
            step = tokens[start : start + lanes]
            frequency = self.frequencies[step]
            state = states[: len(step)]
            full = state >= (frequency << np.uint64(63 - TABLE_BITS))
            words.append(state[full].astype(np.uint32))
            state = np.where(full, state >> _WORD, state)
            whole, rest = np.divmod(state, frequency)
            states[: len(step)] = (whole << _BITS) + rest + self.starts[step]
        return states, np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` tokens of a block."""
        states, lanes, at = states.copy(), len(states), 0
        tokens = np.empty(count, np.uint32)
        for start in range(0, count, lanes):
            state = states[: min(lanes, count - start)]
            slot = state & _MASK
            step = self.symbols[slot]
            tokens[start : start + len(state)] = step
            state = self.frequencies[step] * (state >> _BITS) + slot - self.starts[step]
            low = np.flatnonzero(state < _LOW)
            state[low] = (state[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
            states[: len(state)] = state
        if at != len(words) or (states != _LOW).any():
            raise ValueError("a token block does not decode to its start")
        return tokens
