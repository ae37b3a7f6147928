"""WARC archives written and read as a table of bounded chunks."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.storage import keep, new_file_folder, open_folder

CHUNK_BYTES = 1 << 20
LEAST_REVISIT_BYTES = 1000
SEGMENT_BYTES = 16 << 20
ARCHIVE_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = 1 << 64
SEGMENTS = "file string, place bigint, bytes bigint, records bigint"
CHUNKS = (
    "record_id bigint, chunk int, last boolean, record_type string, refers_to bigint, uri string, "
    "payload_bytes bigint, digest binary, data binary"
)


def archive_records(pages: DataFrame, id_col: str, uri_col: str, payload_col: str) -> DataFrame:
    """``record_id, uri, payload, payload_bytes, digest, refers_to`` for every row.

    Of rows with equal payloads of at least 1,000 bytes the largest id keeps its payload; the
    others carry none and refer to it.  Payloads are compared by SHA-256 and length; a null one counts as empty.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("record_id"),
        F.col(uri_col).cast("string").alias("uri"),
        payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    large = F.col("payload_bytes") >= LEAST_REVISIT_BYTES
    first = (
        rows.where(large)
        .groupBy("content", "payload_bytes")
        .agg(F.max("record_id").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("content", F.col("payload_bytes").alias("length"), "response")
    )
    refers_to = F.when(~F.col("record_id").eqNullSafe(F.col("response")), F.col("response"))
    same = (rows["content"] == first["content"]) & (rows["payload_bytes"] == first["length"])
    return rows.join(first, same, "left").select(
        "record_id",
        "uri",
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        "payload_bytes",
        "digest",
        refers_to.alias("refers_to"),
    )


def write_archives(
    records: DataFrame, chunk_bytes: int = CHUNK_BYTES, segment_bytes: int = SEGMENT_BYTES
) -> tuple[str, DataFrame]:
    """Write WARC 1.1 files, one gzip member per record, and return their folder and segment table.

    Payloads move as chunks of at most ``chunk_bytes``, so a writer never holds a
    whole record.  Each task writes one file under a name of its own attempt; only files of
    finished tasks appear in the segment table, whose rows cover at least ``segment_bytes``
    each and can be read independently.
    """
    folder = new_file_folder(records.sparkSession, "warc")
    written = records.mapInArrow(_chunks(chunk_bytes), CHUNKS).mapInArrow(_write(folder, segment_bytes), SEGMENTS)
    return folder, keep(written, "warc-segments")


def read_archives(folder: str, segments: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of written archives.

    Columns: ``record_id, chunk, last, record_type, refers_to, uri, payload_bytes, digest, data``.
    ``digest`` is the SHA-1 of the payload up to and including the chunk, worked out while
    reading; the last one is checked against the record's header and ``payload_bytes`` is then the
    payload's length.  A revisit has one chunk without data and the length and digest its headers state.
    """
    return segments.repartition(max(1, segments.count()), "file", "place").mapInArrow(_read(folder, chunk_bytes), CHUNKS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary()]
    names = [column.split()[0] for column in CHUNKS.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _grouped(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[-1] or b"") + 200
        if size >= 4 * CHUNK_BYTES:
            yield _batch(group)
            group, size = [], 0
    yield _batch(group)


def _chunks(chunk_bytes: int):
    """Chunk rows of records; each carries the whole payload's length and digest, which headers need first."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for id_, uri, payload, length, digest, refers_to in zip(*batch.columns, strict=True):
                about = (uri.as_py(), length.as_py(), digest.as_py())
                if refers_to.is_valid:
                    yield (id_.as_py(), 0, True, "revisit", refers_to.as_py(), *about, None)
                    continue
                view = memoryview(payload.as_buffer())
                starts = range(0, max(1, len(view)), chunk_bytes)
                for k, start in enumerate(starts):
                    data = bytes(view[start : start + chunk_bytes])
                    yield (id_.as_py(), k, k == len(starts) - 1, "response", None, *about, data)

    return lambda batches: _grouped(rows(batches))


def _urn(record_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if record_id is None else record_id % _NO_ID)}>"


def _record_id(urn: str) -> int | None:
    value = uuid.UUID(urn[len("<urn:uuid:") : -1]).int
    return None if value == _NO_ID else value - _NO_ID * (value >> 63)


def record_head(record_type: str, record_id: int | None, refers_to: int | None, uri: str | None, length: int, digest: bytes) -> bytes:
    """WARC and HTTP headers of a record, up to its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    clean = "".join(c for c in uri or "" if c.isprintable())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {_urn(record_id)}",
        f"WARC-Date: {ARCHIVE_DATE}",
        f"WARC-Target-URI: {clean}",
        f"WARC-Payload-Digest: sha1:{b32encode(digest).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (length if record_type == 'response' else 0)}",
    ]
    if record_type == "revisit":
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_urn(refers_to)}"]
    return "\r\n".join([*lines, "", ""]).encode() + http


def _write(folder: str, segment_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(folder)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        segments, start, records = [], 0, 0
        with file_system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    id_, chunk, last, kind, refers_to, uri, length, digest, data = row
                    if chunk.as_py() == 0:
                        member = zlib.compressobj(6, wbits=31)
                        head = record_head(kind.as_py(), *(v.as_py() for v in (id_, refers_to, uri, length, digest)))
                        out.write(member.compress(head))
                    if data.is_valid:
                        out.write(member.compress(data.as_buffer()))
                    if last.as_py():
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                        records += 1
                        if out.tell() - start >= segment_bytes:
                            segments.append((name, start, out.tell() - start, records))
                            start, records = out.tell(), 0
            if records:
                segments.append((name, start, out.tell() - start, records))
        names = [column.split()[0] for column in SEGMENTS.split(", ")]
        columns = zip(*segments, strict=True) if segments else [()] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return run


class _Members:
    """Reads the gzip members of a file segment as bounded pieces of plain bytes."""

    def __init__(self, source, length: int, chunk_bytes: int):
        self.source, self.left, self.raw, self.plain = source, length, b"", b""
        self.member, self.chunk_bytes = zlib.decompressobj(wbits=31), chunk_bytes

    def more(self) -> bool:
        """Decompress some more; false at the end of the current member."""
        if self.member.eof:
            return False
        if not self.raw:
            self.raw = self.source.read(min(self.left, self.chunk_bytes))
            self.left -= len(self.raw)
            if not self.raw:
                raise ValueError("a WARC record is cut off")
        self.plain += self.member.decompress(self.raw, self.chunk_bytes)
        self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def next(self) -> bool:
        """Move to the next member, if there is one."""
        self.member = zlib.decompressobj(wbits=31)
        return bool(self.raw or self.left)

    def until(self, mark: bytes) -> bytes:
        while mark not in self.plain:
            if not self.more():
                raise ValueError("a WARC header is cut off")
        head, _, self.plain = self.plain.partition(mark)
        return head

    def take(self, most: int) -> bytes:
        while len(self.plain) < most and self.more():
            pass
        data, self.plain = self.plain[:most], self.plain[most:]
        return data


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:] if ": " in line)


def _read(folder: str, chunk_bytes: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        file_system, path = open_folder(folder)
        for batch in batches:
            for segment in batch.to_pylist():
                with file_system.open_input_file(f"{path}/{segment['file']}") as source:
                    source.seek(segment["place"])
                    members = _Members(source, segment["bytes"], chunk_bytes)
                    for _ in range(segment["records"]):
                        yield from _record(members)
                        members.next()

    return lambda batches: _grouped(rows(batches))


def _record(members: _Members) -> Iterator[tuple]:
    head = members.until(b"\r\n\r\n")
    fields, http = _fields(head), members.until(b"\r\n\r\n")
    kind, id_, uri = fields["WARC-Type"], _record_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI")
    stated = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    left = int(fields["Content-Length"]) - len(http) - 4
    if kind == "revisit":
        length = int(_fields(http)["Content-Length"])
        yield id_, 0, True, kind, _record_id(fields["WARC-Refers-To"]), uri, length, stated, None
    else:
        digest, chunk, length = hashlib.sha1(), 0, 0
        while chunk == 0 or left:
            data = members.take(min(left, members.chunk_bytes))
            if left and not data:
                raise ValueError(f"the payload of record {id_} is cut off")
            digest.update(data)
            left, length = left - len(data), length + len(data)
            yield id_, chunk, not left, kind, None, uri, length, digest.digest(), data
            chunk += 1
        if digest.digest() != stated:
            raise ValueError(f"the payload of record {id_} does not match its digest")
    if members.take(8) != b"\r\n\r\n":
        raise ValueError(f"record {id_} does not end where its length says")
