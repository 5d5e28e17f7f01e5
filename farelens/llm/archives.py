"""Web archives: WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a seek table at
the end of each bundle lists the frames. A record's index entry names its
frame's place in the bundle and its own place in the frame, so one record is
read without the rest. Spark writes and reads the bundles, so they can be in
any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.scratch import new_folder, stored

#: Uncompressed bytes from which a frame or a bundle is closed.
FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 24
#: Payloads from this size on are stored once; later copies refer to that record.
SHARED_BYTES = 1000

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PRINTABLE = "".join(chr(x) for x in range(33, 127))
_FIELD = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


class Frame(NamedTuple):
    """Place and length of a frame in its bundle, and its length when decompressed."""

    offset: int
    length: int
    size: int


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, captured_at: str) -> bytes:
    fields = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {captured_at}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=_PRINTABLE)}")
    fields += [f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Bytes: {len(payload)}", "Content-Type: application/http; msgtype=response"]
    block = _HTTP % len(payload) + payload
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to, digest)}"]
        block = b""
    return b"WARC/1.1\r\n" + "\r\n".join([*fields, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame that lists compressed and decompressed lengths, as the seekable format has it."""
    entries = b"".join(struct.pack("<II", *x) for x in frames)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE)


def read_seek_table(bundle: BinaryIO) -> list[Frame]:
    """Frames of a bundle, from its last bytes."""
    end = bundle.seek(-9, 2)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle does not end in a seek table")
    bundle.seek(end - 8 * count)
    frames, offset = [], 0
    for length, size in struct.iter_unpack("<II", bundle.read(8 * count)):
        frames.append(Frame(offset, length, size))
        offset += length
    return frames


def read_frame(bundle: BinaryIO, frame: Frame) -> bytes:
    """The records of one frame, without reading the others."""
    bundle.seek(frame.offset)
    return zstandard.ZstdDecompressor().decompress(bundle.read(frame.length), max_output_size=frame.size)


def parse_record(frame: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record that starts at ``at`` in a frame."""
    head = frame.index(b"\r\n\r\n", at)
    fields = {k.decode(): v.decode() for k, v in _FIELD.findall(frame, at, head + 2)}
    start = head + 4
    end = start + int(fields["Content-Length"])
    return fields, frame[start:end], end + 4


def _bundles(captured_at: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        frames: list[bytes] = []
        sizes: list[int] = []
        records: list[bytes] = []

        def close_frame() -> None:
            if records:
                frames.append(packer.compress(b"".join(records)))
                sizes.append(sum(map(len, records)))
                records.clear()

        def close_bundle() -> pa.RecordBatch:
            whole = b"".join(frames) + seek_table([(len(x), n) for x, n in zip(frames, sizes, strict=True)])
            frames.clear()
            sizes.clear()
            return pa.RecordBatch.from_pydict({"bundle": pa.array([whole], pa.binary())})

        held = 0
        for batch in batches:
            for row in zip(*(batch.column(x) for x in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                records.append(_record(*(x.as_py() for x in row), captured_at))
                held += len(records[-1])
                if held >= FRAME_BYTES:
                    close_frame()
                    held = 0
                if sum(sizes) >= BUNDLE_BYTES:
                    yield close_bundle()
        close_frame()
        if frames:
            yield close_bundle()

    return run


def write_archive(pages: DataFrame, folder: str, *, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for every row of ``pages`` (``page_id, url, html``) into bundles in ``folder``.

    The payload is the page in UTF-8; a null page is empty. Among pages of at
    least 1000 bytes with equal payloads, the one with the largest ``page_id``
    is stored and the others refer to it; rows that repeat that ``page_id`` are
    stored too. Rows without a ``page_id`` are stored unless a copy has one.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (rows.where(F.length("payload") >= SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "stored_id"))
    copies = stored(copies, "copies")  # so that Spark can split the join where one page has very many copies
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    bundles = rows.join(copies, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(_bundles(captured_at), "bundle binary")
    # The text writer puts a line end after the row of each file: here it is the seek table's last byte.
    body = F.expr("CAST(substring(bundle, 1, length(bundle) - 1) AS string)")
    bundles.select(body).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", "\x8f").text(folder)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to", "bundle", "frame_offset", "record_offset"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def page(uri: str | None) -> int | None:
        number = uri.split(":")[2] if uri else ""
        return int(number) if number else None

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            bundle = pa.BufferReader(content.as_buffer())
            for place in read_seek_table(bundle):
                frame, at, rows = read_frame(bundle, place), 0, []
                while at < len(frame):
                    fields, block, end = parse_record(frame, at)
                    payload = block[block.index(b"\r\n\r\n") + 4 :] if block else None
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                    rows.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), payload, int(fields["X-Payload-Bytes"]), digest,
                                 fields["WARC-Type"], page(fields.get("WARC-Refers-To")), path, place.offset, at))
                    at = end
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the bundles in ``folder``, with its place: ``bundle, frame_offset, record_offset``.

    The payload of a record that refers to another is null; its size and digest are those of the full payload.
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInArrow(
        _records, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                  "bundle string, frame_offset long, record_offset long")


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pages`` table written as an archive and read back: what each record holds and where it is."""
    folder = new_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "bundle", "frame_offset", "record_offset")
