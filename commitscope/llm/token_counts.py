"""Token counts by byte-pair merging over the pieces of a SentencePiece model."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.worker_cache import held

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_LONGEST_CACHED = 64


def merged_count(word: str, ranks: dict[str, int]) -> int:
    """Symbols left of ``word`` after merging, where a character outside ``ranks`` counts its bytes.

    Adjacent pairs wait in a heap by rank, then position; neighbours are linked lists.  Each merge
    of the lowest pair takes one from the count and adds the two pairs it makes.
    """
    symbols = list(word)
    count = len(symbols) + sum(len(c.encode("utf-8", "replace")) - 1 for c in symbols if c not in ranks)
    before = list(range(-1, len(symbols) - 1))
    after = [*range(1, len(symbols)), -1]
    pairs = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, left, merged = heapq.heappop(pairs)
        right = after[left] if symbols[left] else -1
        if right < 0 or symbols[left] + symbols[right] != merged:
            continue
        symbols[left], symbols[right] = merged, ""
        count -= 1
        following, previous = after[right], before[left]
        after[left] = following
        if following >= 0:
            before[following] = left
            if (pair := merged + symbols[following]) in ranks:
                heapq.heappush(pairs, (ranks[pair], left, pair))
        if previous >= 0 and (pair := symbols[previous] + merged) in ranks:
            heapq.heappush(pairs, (ranks[pair], previous, pair))
    return count


class PieceCounts(dict):
    """Counts of words under one model; long words are not kept, and ``limit`` words are the most."""

    def __init__(self, path: str, limit: int = 600_000):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte)
        pieces = {i: model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces.values()):
            raise ValueError(f"{path} has pieces that reach over a space")
        order = sorted(pieces, key=lambda i: -model.get_score(i))
        self.ranks = {}
        rank, last = -1, None
        for i in order:
            rank += model.get_score(i) != last
            last = model.get_score(i)
            self.ranks[pieces[i]] = rank
        self.limit = limit

    def __missing__(self, word: str) -> int:
        count = merged_count(word, self.ranks)
        if len(word) <= _LONGEST_CACHED:
            if len(self) >= self.limit:
                self.clear()
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        """Tokens of a text: spaces join the word after them, and a text starts with one."""
        return sum(map(self.__getitem__, _WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def token_counts(
    documents: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id>, n_bytes, n_tokens, over_limit`` for every row, over whole texts.

    The model must be a SentencePiece BPE model with byte fallback and no text normalisation.  No
    identifiers are made: a word's count is its symbols less its merges, and words repeat, so
    each is merged once per cache.  A null text counts as empty, with no tokens.  One pass, no shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = held(("pieces", model_path), lambda: PieceCounts(model_path))
        for batch in batches:
            tokens = [counts.of_text(text.as_py() or "") for text in batch.column("text")]
            columns = [batch.column("id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    counted = rows.mapInArrow(run, "id bigint, n_bytes bigint, n_tokens bigint")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
