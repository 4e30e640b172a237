"""WARC archives in seekable Zstandard bundles.

Each page becomes a WARC record.  Of records with equal payloads of at least
``LEAST`` bytes, the one with the largest page id is a ``response``; the others
are ``revisit`` records that refer to it and hold no payload.

Each task writes bundles (``*.warc.zst``) to shared storage.  A bundle is a row of
independent Zstandard frames of about ``FRAME`` bytes of records, followed by a
seek table in a skippable frame, as in the seekable Zstandard format.  The index
gives every page's bundle, frame, and offset and length within that frame, so a
record is read by decompressing one frame.  Spark commits the index; bundles that
a lost task left behind aren't in it and are never read.

Defined cases: a null html is an empty payload, a null url an empty target.
Records that share the largest page id of a group are all responses.  A record
without an id is a response only if its whole group has none.  An empty table
gives an empty index.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST = 1_000
FRAME = 1 << 20
BUNDLE = 1 << 28

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INDEX = "page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages with payload_bytes, payload_digest (SHA-1), record_type, refers_to."""
    body = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", body.alias("html"),
        F.octet_length(body).cast("bigint").alias("payload_bytes"), F.sha1(body.cast("binary")).alias("payload_digest"), F.xxhash64(body).alias("check"),
    )
    same = ["payload_digest", "check", "payload_bytes"]
    groups = rows.filter(F.col("payload_bytes") >= LEAST).groupBy(*same).agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).filter("n > 1")
    first = F.col("latest").isNull() | F.col("page_id").eqNullSafe(F.col("latest"))
    return rows.join(groups, same, "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest",
        F.when(first, "response").otherwise("revisit").alias("record_type"), F.when(~first, F.col("latest")).alias("refers_to"),
    )


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(row: dict, date: str) -> bytes:
    revisit = row["record_type"] == "revisit"
    block = _HTTP + (b"" if revisit else row["html"].encode("utf-8", "replace"))
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    fields = [
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: {_urn(row['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        f"Payload-Length: {row['payload_bytes']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        fields += [f"WARC-Refers-To: {_urn(row['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


class Bundle:
    """Writes records to one file and notes where each one is."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(folder)
        self.file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.size = self.written = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        place = (self.name, len(self.frames), self.size, len(record))
        self.open.append(record)
        self.size += len(record)
        if self.size >= FRAME:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        data = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
        self.file.write(data)
        self.frames.append((len(data), self.size))
        self.written += len(data)
        self.open, self.size = [], 0

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for row in (r for at in range(0, len(batch), 500) for r in batch.slice(at, 500).to_pylist()):
                bundle = bundle or Bundle(folder)
                places.append((row["page_id"], *bundle.add(_record(row, date))))
                if bundle.written >= BUNDLE:
                    bundle.close()
                    bundle = None
            if places:
                kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(v, k) for v, k in zip(zip(*places, strict=True), kinds, strict=True)], ["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes all pages (page_id, url, html) below ``folder``; returns the index."""
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = f"{folder}/index"
    # Makes the folder on any storage that Spark reaches before tasks write into it.
    pages.sparkSession.createDataFrame([(date,)], "written_at string").coalesce(1).write.json(f"{folder}/bundles")
    with_revisits(pages).mapInArrow(_writer(f"{folder}/bundles", date), _INDEX).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def frames(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from a bundle's seek table."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(file.size() - 9 - 8 * count)
    sizes = [s for s, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return list(zip([sum(sizes[:i]) for i in range(count)], sizes, strict=True))


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a decompressed frame, or of a part of it."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(head["Content-Length"])
        payload = data[data.index(b"\r\n\r\n", end + 4) + 4 : stop]
        at = stop + 4
        page = lambda name: int(n) if (n := head.get(name, "")[len("<urn:page:") : -1]) else None
        if head["WARC-Type"] == "revisit":
            size, digest = int(head["Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
        else:
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        yield page("WARC-Record-ID"), head["WARC-Target-URI"], head["WARC-Type"], page("WARC-Refers-To"), size, digest, payload


def _reader(folder: str, with_payload: bool):
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in _RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with system.open_input_file(f"{path}/{name}") as file:
                    for start, size in frames(file):
                        file.seek(start)
                        rows = list(parse_records(zstandard.ZstdDecompressor().decompress(file.read(size))))
                        if not with_payload:
                            rows = [(*r[:-1], None) for r in rows]
                        yield pa.record_batch([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return read


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records below ``folder``; responses are measured by what was read."""
    bundles = spark.read.schema(_INDEX).parquet(f"{folder}/index").select("bundle").distinct()
    return bundles.mapInArrow(_reader(f"{folder}/bundles", with_payload), _RECORD)
