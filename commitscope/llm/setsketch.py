"""SetSketch registers of hashed sets, and the joint likelihood of two sketches.

Register ``j`` holds the smallest of independent exponential variables, one per
element, on a logarithmic scale: ``floor(1 - log_b(min))``, truncated to a byte.
Registers of a union are the element-wise maxima, and equal registers are the
more likely the more elements two sets share.
"""

from __future__ import annotations

import numpy as np

BASE = 1.15
RATE = 20.0
TOP = 255
_TILE = 512


def multipliers(registers: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    draws = np.random.default_rng(seed).integers(0, 2**32, (2, registers), dtype=np.uint32)
    return draws[0] | np.uint32(1), draws[1]


def sketch(elements: np.ndarray, odd: np.ndarray, add: np.ndarray) -> np.ndarray:
    """Registers (uint8) of a non-empty set of well-mixed 64-bit hashes."""
    least = np.full(len(odd), np.iinfo(np.uint32).max, np.uint32)
    high = (elements >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(high), _TILE):
        tile = odd[:, None] * high[None, start : start + _TILE]
        tile += add[:, None]
        np.minimum(least, tile.min(axis=1), out=least)
    uniform = (least.astype(np.float64) + 0.5) / 2.0**32
    minimum = -np.log1p(-np.minimum(uniform, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(minimum) / np.log(BASE)), 0, TOP).astype(np.uint8)


def _greater(share: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds the other, given the share of elements only its set has."""
    return -np.log1p(-np.clip(share, 1e-12, 1.0) * (BASE - 1) / BASE) / np.log(BASE)


def may_reach(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, similarity: float, nats: float = 14.0
) -> np.ndarray:
    """Whether a Jaccard similarity of at least ``similarity`` is still likely for each pair of rows.

    Compares the best joint likelihood of the register order at or above
    ``similarity`` with the best one anywhere; a pair goes only when it is worse
    by more than ``nats`` (over five standard errors), or when the set sizes rule it out.
    """
    up = np.count_nonzero(left > right, axis=1)[:, None]
    down = np.count_nonzero(left < right, axis=1)[:, None]
    same = left.shape[1] - up - down
    total = (left_size + right_size).astype(np.float64)
    u, v = left_size / total, right_size / total
    most = np.minimum(u / v, v / u)
    grid = np.linspace(0, 1, 65)[None, :]

    def best(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        at = low[:, None] + (high - low)[:, None] * grid
        p, q = _greater(u[:, None] - v[:, None] * at), _greater(v[:, None] - u[:, None] * at)
        return (up * np.log(p) + down * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))).max(axis=1)

    possible = most >= similarity - 1e-9
    reached = best(np.minimum(similarity, most), most)
    return possible & (reached >= best(np.zeros_like(most), most) - nats)
