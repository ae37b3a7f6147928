"""Packing of tokenised documents into training sequences of several context sizes."""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.encoding import worker_encoder

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 65_536
POOL_TOKENS = 262_144
PIECES = (
    "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, context_size int, step_group bigint"
)


@dataclass
class Piece:
    """A run of one document's tokens, as little-endian unsigned 32-bit ids."""

    id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: 4 * length], self.ids[4 * length :]
        return Piece(self.id, self.start, head, self.doc_tokens), Piece(self.id, self.start + length, tail, self.doc_tokens)


@dataclass
class Pool:
    """Pieces that wait for a sequence, in tiers by the smallest context size that holds them."""

    tiers: tuple[int, ...]
    tokens: int = 0
    waiting: dict[int, list[tuple[int, int, Piece]]] = field(default_factory=lambda: defaultdict(list))
    added: int = 0

    def add(self, piece: Piece) -> None:
        tier = next(t for t in self.tiers if len(piece) <= t)
        self.added += 1
        self.tokens += len(piece)
        insort(self.waiting[tier], (len(piece), self.added, piece), key=lambda entry: entry[:2])

    def take(self, room: int) -> Piece | None:
        """The longest piece that fits into ``room``, from the longest tier that has one."""
        for tier in reversed(self.tiers):
            pieces = self.waiting[tier]
            at = bisect_right(pieces, room, key=lambda entry: entry[0])
            if at:
                self.tokens -= pieces[at - 1][0]
                return pieces.pop(at - 1)[2]
        return None

    def take_longer(self) -> Piece:
        """The shortest piece of the shortest tier, when none fits whole."""
        tier = next(t for t in self.tiers if self.waiting[t])
        self.tokens -= self.waiting[tier][0][0]
        return self.waiting[tier].pop(0)[2]


def pack(pool: Pool, last: bool) -> Iterator[tuple[int, list[Piece]]]:
    """Sequences ``(context size, pieces)`` from a pool, longest tier first.

    A tier's pieces each open a sequence of its size, and shorter tiers fill the gap; one
    piece is cut when nothing fits whole, so every sequence is full.  Unless the pool is
    the ``last``, what cannot fill a sequence waits; else it makes one shorter sequence.
    """
    for tier in reversed(pool.tiers):
        while pool.waiting[tier] and pool.tokens >= tier:
            pieces, room = [pool.take(tier)], tier
            room -= len(pieces[0])
            while room:
                piece = pool.take(room)
                if piece is None:
                    piece, rest = pool.take_longer().cut(room)
                    pool.add(rest)
                pieces.append(piece)
                room -= len(piece)
            yield tier, pieces
    if last and pool.tokens:
        rest = []
        while (piece := pool.take(pool.tiers[-1])) is not None:
            rest.append(piece)
        yield pool.tiers[-1], rest


def balanced_steps(sequences: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A step number for each sequence; steps hold one context size and near-equal attention cost.

    Costliest sequences are dealt first, each to the cheapest step that still has a place.
    """
    steps = [0] * len(sequences)
    first = 0
    for size in sorted({size for size, _ in sequences}):
        costs = sorted(
            ((sum(len(p) ** 2 for p in pieces), i) for i, (s, pieces) in enumerate(sequences) if s == size), reverse=True
        )
        places = max(1, step_tokens // size)
        groups = [(0, first + k, 0) for k in range(-(-len(costs) // places))]
        first += len(groups)
        for cost, i in costs:
            total, step, used = heapq.heappop(groups)
            steps[i] = step
            if used + 1 < places:
                heapq.heappush(groups, (total + cost, step, used + 1))
    return steps


def packed_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """The pieces of every document and their places in sequences.

    Columns: ``<id>, start, length, ids, doc_tokens, sequence_id, offset, context_size,
    step_group``.  A document is its text's ids (a null text counts as empty) and
    ``end_id``.  Full windows of the longest context are cut off first; the rest is
    routed to the shortest of ``tiers`` (powers of two, ascending) that holds it and waits in
    a pool of bounded size, from which sequences are filled.  Only the last sequence of
    a task can be short and need padding.  Tasks work alone: nothing is shuffled, and numbers
    are made unique by the task's.  An empty table gives no pieces; repeated rows are packed each time.
    """
    longest = tiers[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        end = int(end_id).to_bytes(4, "little")
        pool = Pool(tiers)
        ready: list[tuple[int, list[Piece]]] = []
        task = TaskContext.get().partitionId() << 36
        sequences = steps = 0

        def out() -> pa.RecordBatch:
            nonlocal sequences, steps
            groups = balanced_steps(ready, step_tokens)
            rows = []
            for (size, pieces), group in zip(ready, groups, strict=True):
                offset = 0
                for p in pieces:
                    rows.append((p.id, p.start, len(p), p.ids, p.doc_tokens, task + sequences, offset, size, task + steps + group))
                    offset += len(p)
                sequences += 1
            steps += max(groups, default=-1) + 1
            ready.clear()
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
            names = [column.split()[0] for column in PIECES.split(", ")]
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for id_, ids in zip(batch.column("id").to_pylist(), encoder.encode(texts), strict=True):
                ids, tokens, start = ids + end, len(ids) // 4 + 1, 0
                while tokens - start > longest:
                    window = ids[4 * start : 4 * (start + longest)]
                    ready.append((longest, [Piece(id_, start, window, tokens)]))
                    start += longest
                pool.add(Piece(id_, start, ids[4 * start :], tokens))
                if pool.tokens >= POOL_TOKENS:
                    ready.extend(pack(pool, last=False))
                if len(ready) * longest >= 2 * POOL_TOKENS:
                    yield out()
        ready.extend(pack(pool, last=True))
        yield out()

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, PIECES).withColumnRenamed("id", id_col)
