"""A run-length grammar of a sequence by recompression, and the common extensions it answers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Level(NamedTuple):
    """One state of the sequence while it is compressed.

    ``parent`` gives each symbol's place in the next level, ``first`` the place here where each
    symbol of the next level begins.  ``blocks`` says that the next level replaces runs of one symbol.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool

    def ends(self) -> np.ndarray:
        return np.append(self.first[1:], len(self.symbols))

    def mirrored(self) -> Level:
        """The same level read from right to left."""
        return Level(
            self.symbols[::-1],
            (len(self.first) - 1 - self.parent)[::-1],
            (len(self.symbols) - self.ends())[::-1],
            self.blocks,
        )


class Grammar:
    """Replaces runs of one symbol, then pairs of symbols, in turn until one symbol is left.

    Symbols are split into left and right ones anew each time, and a left one joins the right one
    after it.  So whether two neighbours join depends on them alone: equal stretches
    are compressed alike except at their ends, and each level is shorter by a constant share.
    """

    def __init__(self, sequence: np.ndarray):
        symbols = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
        self.levels: list[Level] = []
        used = int(symbols.max()) + 1 if len(symbols) else 0
        turn = 0
        while len(symbols) > 1:
            new = symbols[1:] != symbols[:-1]
            if not new.all():
                symbols, used = self._replace(symbols, np.append(True, new), used, True)
            turn += 1
            left = _is_left(symbols, turn)
            joins = left[:-1] & ~left[1:]
            if joins.any():
                symbols, used = self._replace(symbols, np.append(True, ~joins), used, False)
        self.top = symbols

    def _replace(self, symbols: np.ndarray, begins: np.ndarray, used: int, blocks: bool) -> tuple[np.ndarray, int]:
        """Make one symbol of each stretch that starts where ``begins``; equal stretches get equal names."""
        first = np.flatnonzero(begins)
        self.levels.append(Level(symbols, np.cumsum(begins) - 1, first, blocks))
        sizes = np.diff(np.append(first, len(symbols)))
        above = symbols[first]
        longer = np.flatnonzero(sizes > 1)
        second = sizes[longer] if blocks else symbols[first[longer] + 1]
        keys = above[longer] * (int(second.max()) + 1) + second
        named, names = np.unique(keys, return_inverse=True)
        above[longer] = used + names
        return above, used + len(named)


def _is_left(symbols: np.ndarray, turn: int) -> np.ndarray:
    mixed = (symbols.astype(np.uint64) + np.uint64(turn * 0x632BE5AB)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    return (mixed * _MIX) >> np.uint64(63) == 1


def common_extensions(levels: list[Level], top: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each pair of places, how many symbols from there on are equal.

    No two places of a pair are the same, and the sequence ends with a symbol that occurs once.  A pair climbs while both
    places begin a symbol of the next level, passing at most a few symbols a level, and descends
    from the first difference to the exact place.
    """
    a, b = x.astype(np.int64), y.astype(np.int64)
    height = np.zeros(len(a), np.int64)
    climbing = np.arange(len(a))
    for h, level in enumerate(levels):
        here, risen = climbing, []
        while len(here):
            here = _pass_equal(level, a, b, here, height, h, risen)
        climbing = np.concatenate(risen) if risen else np.empty(0, np.int64)
        if not len(climbing):
            break
        height[climbing] = h + 1
        above = levels[h + 1].symbols if h + 1 < len(levels) else top
        climbing = climbing[above[a[climbing]] == above[b[climbing]]]
    for h in range(int(height.max(initial=0)), -1, -1):
        here = np.flatnonzero(height >= h)
        if h < len(levels):
            level, left = levels[h], here
            while len(left):
                steps = _equal_steps(level, a[left], b[left])
                a[left] += steps
                b[left] += steps
                left = left[steps > 0]
        if h:
            first = levels[h - 1].first
            a[here], b[here] = first[a[here]], first[b[here]]
    return a - x


def _pass_equal(level, a, b, here, height, h, risen) -> np.ndarray:
    """Lift the pairs that both begin a symbol of the next level, move the others past equal symbols."""
    up_a, up_b = level.parent[a[here]], level.parent[b[here]]
    both = (level.first[up_a] == a[here]) & (level.first[up_b] == b[here])
    lifted = here[both]
    a[lifted], b[lifted] = up_a[both], up_b[both]
    risen.append(lifted)
    here = here[~both]
    steps = _equal_steps(level, a[here], b[here])
    a[here] += steps
    b[here] += steps
    height[here] = h
    return here[steps > 0]


def _equal_steps(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many equal symbols to pass at once: what is left of both runs, or one."""
    equal = level.symbols[a] == level.symbols[b]
    if not level.blocks:
        return equal.astype(np.int64)
    size = len(level.symbols)
    up_a, up_b = level.parent[a] + 1, level.parent[b] + 1
    last = len(level.first) - 1
    end_a = np.where(up_a > last, size, level.first[np.minimum(up_a, last)])
    end_b = np.where(up_b > last, size, level.first[np.minimum(up_b, last)])
    return np.where(equal, np.minimum(end_a - a, end_b - b), 0)
