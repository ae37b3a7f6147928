"""Stretches of text that repeat with a period: the same words again and again."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.grammar import Grammar, common_extensions

_GROUP_WORDS = 500_000
_CANDIDATES = 1_000_000
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _WordNumbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def periodic_runs(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6, least_repeats: int = 4
) -> DataFrame:
    """``<id>, runs, collapsed`` for every row.

    Words are runs of characters other than ASCII white space, numbered from 0.  ``runs`` lists ``start, length,
    period`` by start, then period: the stretches in which words ``period`` apart are equal, that no neighbouring word
    extends, for their smallest period.  They have at least ``least_words`` words and ``least_repeats``
    (4 or more) periods.  ``collapsed`` holds the words left when each run keeps only its first period, joined by one space.

    A null or empty text has no runs and an empty ``collapsed``.  Rows are judged on their own, so null
    and repeated ids stay as they are, and an empty table gives an empty result.

    A run of at least four periods contains four multiples of its period in a row, all with the same word.
    Every such place is a candidate, whatever the period; a grammar of the documents
    that have any tells how far its repetition reaches.  So a text of n words costs about n log n steps.
    """
    if least_repeats < 4:
        raise ValueError("candidates are found by four equal words, so least_repeats must be at least 4")
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(
        _find(least_words, least_repeats),
        f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )
    return found.select(F.col("id").alias(id_col), "runs", "collapsed")


def _find(least_words: int, least_repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            group, words, start = [], 0, 0
            for place, text in enumerate(texts):
                group.append(text.as_py().split())
                words += len(group[-1])
                if words >= _GROUP_WORDS or place + 1 == len(texts):
                    runs, collapsed = _collapse(group, least_words, least_repeats)
                    ids = batch.column("id").slice(start, len(group))
                    yield pa.RecordBatch.from_arrays([ids, runs, collapsed], names=["id", "runs", "collapsed"])
                    group, words, start = [], 0, place + 1

    return run


def _collapse(texts: list[list[bytes]], least_words: int, least_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without their repetitions."""
    document, start, length, period = runs_of(texts, least_words, least_repeats)
    bounds = np.searchsorted(document, np.arange(len(texts) + 1))
    values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], fields=list(_RUN))
    collapsed = []
    for i, words in enumerate(texts):
        if bounds[i] < bounds[i + 1]:
            own = slice(bounds[i], bounds[i + 1])
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, start[own] + period[own], 1)
            np.add.at(covered, start[own] + length[own], -1)
            words = compress(words, (np.cumsum(covered[:-1]) == 0).tolist())
        collapsed.append(b" ".join(words))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), pa.array(collapsed, pa.binary()).cast(pa.string())


def runs_of(texts: list[list[bytes]], least_words: int, least_repeats: int) -> tuple[np.ndarray, ...]:
    """``text, start, length, period`` of every run, ordered by text, start and period."""
    numbers = _WordNumbers()
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    # Before, between and behind the texts stand symbols that occur once, so no run reaches from one into the next.
    starts = np.cumsum(lengths + 1) - lengths
    words = np.empty(int(lengths.sum()) + len(texts) + 1, np.int64)
    words[0] = -1
    for place, i in enumerate(order):
        begin, end = starts[place], starts[place] + lengths[place]
        words[begin:end] = np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, len(texts[i]))
        words[end] = -2 - place
    found = [np.empty((3, 0), np.int64)]
    for places, periods in _candidates(words, starts, lengths, least_words, least_repeats):
        found.append(_extended(words, starts, places, periods, least_words, least_repeats))
    start, end, period = _distinct(np.concatenate(found, axis=1))
    place = np.searchsorted(starts, start, "right") - 1
    document = np.array(order, np.int64)[place]
    by = np.lexsort([period, start, document])
    return document[by], (start - starts[place])[by], (end - start)[by], period[by]


def _candidates(words, starts, lengths, least_words, least_repeats) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where four words in a row, a period apart and on its multiples, are equal.

    Texts lie longest first, so those that are long enough for a period are the first ones.
    """
    needed = np.maximum(least_words, least_repeats * np.arange(1, int(lengths.max(initial=0)) // least_repeats + 1))
    reach = np.searchsorted(-lengths, -needed, "right")
    places, periods, held = [], [], 0
    for period, texts in enumerate(reach.tolist(), 1):
        if not texts:
            break
        grid = words[: starts[texts - 1] + lengths[texts - 1] : period]
        equal = grid[1:] == grid[:-1]
        hits = np.flatnonzero(equal[2:] & equal[1:-1] & equal[:-2]) * period
        if len(hits):
            places.append(hits)
            periods.append(np.full(len(hits), period))
            held += len(hits)
            if held >= _CANDIDATES:
                yield np.concatenate(places), np.concatenate(periods)
                places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def _extended(words, starts, places, periods, least_words, least_repeats) -> np.ndarray:
    """``start, end, period`` of the distinct stretches around the candidates that are long enough."""
    text = np.searchsorted(starts, places, "right") - 1
    same = text == np.searchsorted(starts, places + 3 * periods, "right") - 1
    places, periods, text = places[same], periods[same], text[same]
    if not len(places):
        return np.empty((3, 0), np.int64)
    # Only texts with candidates enter the grammar, each with the single symbols around it.
    chosen = np.unique(text)
    ends = np.append(starts[1:], len(words))[chosen]
    sizes = ends - starts[chosen]
    shift = np.cumsum(sizes) - sizes + 1 - starts[chosen]
    kept = np.concatenate([words[:1], *[words[starts[t] : end] for t, end in zip(chosen, ends)]])
    moved = shift[np.searchsorted(chosen, text)]
    x = places + moved
    grammar = Grammar(kept)
    after = common_extensions(grammar.levels, grammar.top, x, x + periods)
    mirrored = [level.mirrored() for level in grammar.levels]
    before = common_extensions(mirrored, grammar.top[::-1], len(kept) - x, len(kept) - x - periods)
    start, end = places - before, places + periods + after
    long = end - start >= np.maximum(least_words, least_repeats * periods)
    return _distinct(np.stack([start[long], end[long], periods[long]]))


def _distinct(stretches: np.ndarray) -> np.ndarray:
    """Each ``start, end`` once, with its smallest period: multiples of a period give the same stretch."""
    start, end, period = stretches
    stretches = stretches[:, np.lexsort([period, end, start])]
    new = (stretches[:2, 1:] != stretches[:2, :-1]).any(axis=0)
    return stretches[:, np.append(True, new)[: stretches.shape[1]]]
