"""WARC archives as seekable Zstandard bundles.

A bundle is a run of independent frames, each holding whole records, and a
skippable last frame with the seek table: both sizes of every frame.  The index
maps a record to its bundle, its frame and its place in the unpacked frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import read_range, read_table, shared_filesystem, staged
from tallyspark.session import new_work_dir

#: Magic numbers of the seekable format: the skippable frame and the seek table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FRAME_BYTES, _BUNDLE_BYTES = 1 << 20, 1 << 28
_INDEX = "page_id long, bundle string, frame int, offset int, length int"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", " ".join((url or f"urn:page:{page_id}").split())),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))])
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}, rest


def parse_record(data: bytes) -> dict:
    """What a record says of its page; a response's payload is measured and digested anew."""
    warc, block = _headers(data)
    http, payload = _headers(block[:int(warc["content-length"])])
    page = lambda uri: int(uri.removeprefix("<urn:page:").removesuffix(">"))
    full = warc["warc-type"] == "response"
    return {"page_id": page(warc["warc-record-id"]), "record_type": warc["warc-type"],
            "payload_bytes": len(payload) if full else int(http["content-length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if full else warc["warc-payload-digest"].removeprefix("sha1:"),
            "refers_to": None if full else page(warc["warc-refers-to"])}


class _Bundle:
    """A bundle being written."""

    def __init__(self, fs, folder: str):
        import zstandard

        self.name, self.packer = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=3)
        self.out, self.frames, self.open, self.size, self.total = fs.open_output_stream(f"{folder}/{self.name}", compression=None), [], [], 0, 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        place = (self.name, len(self.frames), self.size, len(data))
        self.open.append(data)
        self.size += len(data)
        self.total += len(data)
        if self.size >= _FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.open, self.size = [], 0

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()


class BundleReader:
    """Reads records of a bundle by frame and offset, keeping the last frame unpacked."""

    def __init__(self, fs, path: str):
        import zstandard

        self.file, self.unpacker, self.frame = read_range(fs, path), zstandard.ZstdDecompressor(), (-1, b"")
        size = self.file.size()
        self.file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.file.seek(size - 9 - 8 * frames)
        self.sizes = np.frombuffer(self.file.read(8 * frames), "<u4").reshape(-1, 2).astype(np.int64)
        self.starts = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if self.frame[0] != frame:
            self.file.seek(int(self.starts[frame]))
            packed = self.file.read(int(self.sizes[frame, 0]))
            self.frame = (frame, self.unpacker.decompress(packed, max_output_size=int(self.sizes[frame, 1])))
        return self.frame[1][offset:offset + length]


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to bundles in ``folder``; returns the index, a row per record.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    largest page_id is stored and the others refer to it.  A null html is an
    empty payload, a null url gives way to the record's own name.  Page ids are
    unique.  An empty table writes nothing.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    stored = staged(rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc")
    rows = rows.join(stored, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = shared_filesystem(folder)
        fs.create_dir(path, recursive=True)
        bundle = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                index = []
                for row in batch.slice(at, 500).to_pylist():
                    bundle = bundle or _Bundle(fs, path)
                    index.append((row["page_id"], *bundle.add(record(**row, date=date))))
                    if bundle.total >= _BUNDLE_BYTES:
                        bundle = bundle.close()
                types = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)],
                                                 names=["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return staged(rows.mapInArrow(write, _INDEX), "warc")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """What the records named by ``index`` say of their pages."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = shared_filesystem(folder)
        name, bundle = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, bundle = row["bundle"], BundleReader(fs, f"{path}/{row['bundle']}")
                found.append(parse_record(bundle.read(row["frame"], row["offset"], row["length"])))
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.int64())]))

    by_bundle = index.repartition("bundle").sortWithinPartitions("bundle", "frame", "offset")
    return by_bundle.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe each from its record."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_work_dir(spark, "warc_bundles")
    return read_archives(write_archives(pages, folder), folder)


#: The same facts from the pages themselves.
PAGE_ARCHIVES_SQL = """
WITH p AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages),
q AS (SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS stored_id FROM p)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND stored_id <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND stored_id <> page_id THEN stored_id END AS refers_to
FROM q
"""
