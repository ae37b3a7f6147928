"""One cache per Python worker that outlives a task."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")
_held: dict[tuple, object] = {}


def held(key: tuple, make: Callable[[], T]) -> T:
    """The object made for ``key`` by an earlier task of this worker, or a new one that replaces any other.

    Spark reuses its Python workers, so words that one task has looked up are known to the next.
    Only one object is held, which bounds a worker's memory.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def let_go() -> None:
    """Free what an earlier task of this worker left, before work that needs the memory itself."""
    _held.clear()
