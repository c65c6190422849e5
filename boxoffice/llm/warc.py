"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file compressed as a row of independent Zstandard frames of a few hundred
records at most, closed by a seek table in the public seekable format: any Zstandard tool
unpacks it whole, and a reader that knows a record's frame and its offset there unpacks just
that frame. Tasks write bundles straight to shared storage under new names, and a bundle belongs
to the archive once the index, which is written last, names it: a task that was lost or ran
twice leaves a file that nobody reads.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.tables import keep

# Numbers of the seekable format: a skippable frame's magic, and the one that ends the file.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
MIN_REVISIT_BYTES = 1000


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder named by a path or a URI."""
    return pafs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/")
                                    and not uri.startswith("file://") else uri)


class BundleWriter:
    """Writes one bundle, frame by frame."""

    def __init__(self, stream):
        self.stream, self.buffer, self.frames, self.written = stream, bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame number and its offset in the unpacked frame."""
        if self.buffer and len(self.buffer) + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.frames), len(self.buffer)
        self.buffer += record
        return place

    def flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.buffer))
        self.stream.write(packed)
        self.frames.append((len(packed), len(self.buffer)))
        self.written += len(packed)
        self.buffer.clear()

    def close(self) -> None:
        if self.buffer:
            self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class BundleReader:
    """Reads frames of one bundle by number."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the bundle has no seek table")
        sizes = list(struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)))
        self.frames, start = [], 0
        for packed, unpacked in sizes:
            self.frames.append((start, packed, unpacked))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, unpacked = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), unpacked)


class Record(NamedTuple):
    """A record as read back. ``payload`` is empty for revisits, ``payload_bytes`` is not."""

    record_id: str
    record_type: str
    refers_to: str | None
    uri: str
    payload_digest: str
    payload_bytes: int
    payload: bytes


def pack_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """A ``response`` record, or a ``revisit`` without payload if it refers to another record.

    Both keep the HTTP header with the length of the full payload.
    """
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
            f"WARC-Record-ID: <urn:page:{quote(record_id)}>",
            f"WARC-Target-URI: {quote(uri or '', safe=':/?#[]@!$&()*+,;=%~')}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{quote(refers_to)}>"]
    else:
        body += payload
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def unpack_record(data: bytes, start: int = 0) -> tuple[Record, int]:
    """The record at ``start`` and the offset behind it. A damaged payload is an error."""
    end = data.index(b"\r\n\r\n", start)
    head = dict(line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(head["Content-Length"])
    http, payload = data[end + 4:stop].split(b"\r\n\r\n", 1)
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
    if head["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"{head['WARC-Record-ID']}: the payload does not match its digest")
    names = {k: head.get(k, "").removeprefix("<urn:page:").removesuffix(">") or None
             for k in ("WARC-Record-ID", "WARC-Refers-To")}
    return Record(names["WARC-Record-ID"], head["WARC-Type"], names["WARC-Refers-To"], head["WARC-Target-URI"],
                  digest.hex(), int(http.rsplit(b": ", 1)[1]), payload), stop + 4


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", payload_col: str = "html",
                  uri_col: str = "url") -> DataFrame:
    """Write one record for every row of ``pages`` into bundles in ``folder``.

    Returns the index: ``record_id`` (the id as text), ``bundle``, ``frame``, ``offset`` in the
    unpacked frame and ``length``. Of rows with equal payloads of at least 1000 bytes the one with
    the largest id holds the payload and the others refer to it; rows that share this id hold it
    too. A null payload is empty, a null id is empty text and never referred to.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    held = keep(rows.filter(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.max("id").alias("holder"), F.count("*").alias("n")).filter("n > 1 and holder is not null"))
    records = rows.join(held, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"), "uri", "payload",
        F.when(F.col("holder") != F.col("id"), F.col("holder").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        writer = name = None
        for batch in batches:
            places = []
            for record_id, uri, data, refers_to in batch.itertuples(index=False):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(store.open_output_stream(posixpath.join(root, name), compression=None))
                record = pack_record(record_id, uri, data, refers_to)
                places.append((record_id, name, *writer.add(record), len(record)))
                if writer.written >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            yield pd.DataFrame(places, columns=["record_id", "bundle", "frame", "offset", "length"])
        if writer is not None:
            writer.close()

    return keep(records.mapInPandas(write, "record_id string, bundle string, frame int, offset int, length int"))


def read_record(folder: str, bundle: str, frame: int, offset: int) -> Record:
    """One record by its place in the index; unpacks a single frame."""
    store, root = open_store(folder)
    with store.open_input_file(posixpath.join(root, bundle)) as file:
        return unpack_record(BundleReader(file).frame(frame), offset)[0]


def read_archive(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """All records of the bundles that ``index`` names, frame by frame: the fields of ``Record``."""
    bundles = index.select("bundle").distinct()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch["bundle"]:
                with store.open_input_file(posixpath.join(root, name)) as file:
                    bundle = BundleReader(file)
                    for number in range(len(bundle.frames)):
                        data, at, found = bundle.frame(number), 0, []
                        while at < len(data):
                            record, at = unpack_record(data, at)
                            found.append(record)
                        yield pd.DataFrame(found, columns=Record._fields)

    return bundles.repartition(max(bundles.count(), 1), "bundle").mapInPandas(
        read, "record_id string, record_type string, refers_to string, uri string, payload_digest string, "
              "payload_bytes long, payload binary")
