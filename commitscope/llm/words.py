"""Words of a text and hashes of its word shingles, as NumPy arrays.

A word is a run of bytes other than ASCII white space; only ``A``-``Z`` are folded.
``bytes.split`` and ``bytes.lower`` follow exactly these rules on UTF-8.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every run of ``size`` words.

    A shorter text gives one hash of the whole sequence, an empty one gives none.  Each word is hashed anew, which
    takes no longer than a look-up in a large table of words and no memory.
    """
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(values) - size + 1)
    rolled = np.full(runs, min(len(values), size), np.uint64)
    for i in range(min(size, len(values))):
        rolled = rolled * _MIX + values[i : i + runs]
    rolled ^= rolled >> _SHIFT
    rolled *= _FINISH
    rolled ^= rolled >> _SHIFT
    return np.unique(rolled)
