"""Entropy-coded token files: whole documents in ascending id order, decodable in parallel.

A file is a row of blocks.  A block holds whole documents and starts with a header of
``magic, documents, tokens, lanes, words, metadata bytes, CRC-32 of the rest``; then come document ids and
lengths (compressed), lane states and the word stream.  Every block can be read alone: its
place, and the tokens before it, are a checkpoint row in the directory table beside the files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.llm.encoding import worker_encoder
from commitscope.llm.range_coder import Coder, frequency_table
from commitscope.llm.storage import keep, new_file_folder, open_folder

BLOCK_TOKENS = 1 << 20
MOST_LANES = 4096
BLOCKS_PER_TASK = 4
_HEADER = struct.Struct("<4sIIIIII")
_MAGIC = b"rtk1"
DIRECTORY = "part int, file string, place bigint, bytes bigint, documents bigint, tokens bigint, tokens_before bigint"


@dataclass
class TokenFiles:
    """Where written token files are and what decodes them."""

    folder: str
    directory: DataFrame
    frequencies: np.ndarray


def write_token_files(
    documents: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> TokenFiles:
    """Encode every text (null counts as empty) with ``end_id`` after it, and write the files.

    Texts are tokenised once into a stored table.  One table of frequencies comes from all of
    it (a row per token id reaches the driver).  The table is then range-partitioned by id, and each
    task writes one file, named by its attempt, so that only files of finished tasks are in
    the directory.  Rows that repeat an id stay side by side.  An empty table writes no blocks.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = keep(rows.mapInArrow(_token_rows(tokenizer_path, end_id), "id bigint, ids binary"), "token-rows")
    counted = encoded.mapInArrow(_count_tokens, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["token"].to_numpy(np.int64)] = counted["n"]
    frequencies = frequency_table(counts)
    folder = new_file_folder(documents.sparkSession, "token-files")
    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id")
    return TokenFiles(folder, keep(ordered.mapInArrow(_write_blocks(folder, frequencies), DIRECTORY), "token-directory"), frequencies)


def read_token_files(files: TokenFiles) -> DataFrame:
    """``id, start, ids`` of every document: the tokens of all documents before it, and its own ids.

    ``ids`` are little-endian unsigned 32-bit integers.  Blocks are decoded independently, in parallel.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.directory.groupBy("part").agg(F.sum("tokens").alias("all"))
    parts = parts.select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("part_start"))
    blocks = files.directory.join(parts, "part").select(
        "file", "place", "bytes", (F.col("tokens_before") + F.col("part_start")).alias("start")
    )
    tasks = max(1, files.directory.count() // BLOCKS_PER_TASK)
    return blocks.repartition(tasks, "file", "place").mapInArrow(
        _read_blocks(files.folder, files.frequencies), "id bigint, start bigint, ids binary"
    )


def _token_rows(tokenizer_path: str, end_id: int):
    """Ids of each text as 16-bit integers where all fit, which a leading byte tells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            packed = [_shorten(np.frombuffer(ids + end, "<u4")) for ids in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "ids"])

    return run


def _shorten(ids: np.ndarray) -> bytes:
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\x04" + ids.tobytes()


def _widen(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u2" if packed[0] == 2 else "<u4", offset=1).astype(np.uint32)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for packed in batch.column("ids"):
            found = np.bincount(_widen(packed.as_py()))
            if len(found) > len(counts):
                counts = np.r_[counts, np.zeros(len(found) - len(counts), np.int64)]
            counts[: len(found)] += found
    tokens = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(counts[tokens])], names=["token", "n"])


def encode_block(coder: Coder, ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    tokens = np.concatenate(documents)
    lanes = int(np.clip(len(tokens) // 64, 1, MOST_LANES))
    states, words = coder.encode(tokens, lanes)
    known = np.array([i is not None for i in ids], np.uint8)
    numbers = np.array([i or 0 for i in ids], "<i8")
    lengths = np.array([len(d) for d in documents], "<u4")
    metadata = zlib.compress(known.tobytes() + numbers.tobytes() + lengths.tobytes())
    body = metadata + states.astype("<u8").tobytes() + words.astype("<u4").tobytes()
    return _HEADER.pack(_MAGIC, len(ids), len(tokens), lanes, len(words), len(metadata), zlib.crc32(body)) + body


def decode_block(coder: Coder, block: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Ids and tokens of a block's documents; raises ``ValueError`` on damage."""
    magic, count, tokens, lanes, words, metadata, crc = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != crc:
        raise ValueError("a token block is damaged")
    about = zlib.decompress(body[:metadata])
    known = np.frombuffer(about, np.uint8, count)
    numbers = np.frombuffer(about, "<i8", count, count)
    ends = np.cumsum(np.frombuffer(about, "<u4", count, 9 * count), dtype=np.int64)
    states = np.frombuffer(body, "<u8", lanes, metadata)
    decoded = coder.decode(states, np.frombuffer(body, "<u4", words, metadata + 8 * lanes), tokens)
    for number, is_known, start, end in zip(numbers, known, np.r_[0, ends[:-1]], ends, strict=True):
        yield (int(number) if is_known else None), decoded[start:end]


def _write_blocks(folder: str, frequencies: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = Coder(frequencies), TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.rtk"
        file_system, path = open_folder(folder)
        ids, documents, waiting, place, before = [], [], 0, 0, 0
        with file_system.open_output_stream(f"{path}/{name}", compression=None) as out:

            def flush() -> pa.RecordBatch:
                nonlocal ids, documents, waiting, place, before
                block = encode_block(coder, ids, documents)
                out.write(block)
                row = (part, name, place, len(block), len(ids), waiting, before)
                place, before = place + len(block), before + waiting
                ids, documents, waiting = [], [], 0
                kinds = [pa.int32(), pa.string()] + [pa.int64()] * 5
                names = [column.split()[0] for column in DIRECTORY.split(", ")]
                return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

            for batch in batches:
                for id_, packed in zip(batch.column("id"), batch.column("ids"), strict=True):
                    ids.append(id_.as_py())
                    documents.append(_widen(packed.as_py()))
                    waiting += len(documents[-1])
                    if waiting >= BLOCK_TOKENS:
                        yield flush()
            if ids:
                yield flush()

    return run


def _read_blocks(folder: str, frequencies: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        file_system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with file_system.open_input_file(f"{path}/{row['file']}") as source:
                    source.seek(row["place"])
                    block = source.read(row["bytes"])
                ids, starts, tokens, at = [], [], [], row["start"]
                for id_, document in decode_block(coder, block):
                    ids.append(id_)
                    starts.append(at)
                    tokens.append(document.astype("<u4").tobytes())
                    at += len(document)
                columns = [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "ids"])

    return run
