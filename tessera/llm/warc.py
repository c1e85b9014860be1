"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a sequence of independent Zstandard frames, each holding some whole
WARC records, and ends with a seek table in a skippable frame, as the seekable
Zstandard format has it. Ordinary tools decompress a bundle from start to end;
a reader that knows a record's frame and its offset there decompresses that
frame only.

Every task writes bundles under names of its own and reports what it wrote.
The written index keeps the report of the attempt that counted, so files left
by lost or repeated attempts are never read.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path, stage
from tessera.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Payload bytes that a reading task holds before it passes them on.
READ_BYTES = 16 << 20
MIN_REVISIT_BYTES = 100
#: Magic numbers of a skippable frame and of the seek table's footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = ("page_id bigint, bundle string, frame int, frame_start bigint, frame_bytes bigint, "
                "record_start bigint, record_bytes bigint")


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One WARC/1.1 response record, or a revisit record without the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
               "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = [f"{k}: {v}\r\n" for k, v in headers.items()]
    return "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    named = lambda part: dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])
    warc = named(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, named(http), payload


class BundleWriter:
    """Writes records to one bundle; ``close`` adds the seek table."""

    def __init__(self, sink, frame_bytes: int = FRAME_BYTES):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._held, self._frames, self._waiting = BytesIO(), [], []
        self.size = 0

    def add(self, key: int, record: bytes) -> list[tuple]:
        """Take a record; returns the index rows of a frame that it filled, if any:
        (key, frame, frame start, frame bytes, start in the frame, record bytes)."""
        self._waiting.append((key, self._held.tell(), len(record)))
        self._held.write(record)
        return self._flush() if self._held.tell() >= self._frame_bytes else []

    def _flush(self) -> list[tuple]:
        if not self._waiting:
            return []
        frame = self._compressor.compress(self._held.getvalue())
        rows = [(key, len(self._frames), self.size, len(frame), at, n) for key, at, n in self._waiting]
        self._sink.write(frame)
        self._frames.append((len(frame), self._held.tell()))
        self.size += len(frame)
        self._held, self._waiting = BytesIO(), []
        return rows

    def close(self) -> list[tuple]:
        """Write what is held and the seek table; returns the last index rows."""
        rows = self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, SEEKABLE)
        self._sink.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self._sink.close()
        return rows


def seek_table(source) -> list[tuple[int, int, int]]:
    """(start, compressed bytes, bytes) of each frame, from a bundle's last bytes."""
    source.seek(source.size() - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    source.seek(source.size() - 9 - 8 * count)
    frames, start = [], 0
    for packed, size in struct.iter_unpack("<II", source.read(8 * count)):
        frames.append((start, packed, size))
        start += packed
    return frames


def mark_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, payload_digest, refers_to) of each page.

    refers_to is the smallest page_id with the same payload, for payloads of at
    least 100 bytes whose own page_id is larger; else NULL. NULL html is an
    empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    given = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"),
                         (F.octet_length(payload) >= MIN_REVISIT_BYTES).alias("_long"))
    # Only repeated payloads are joined; their table is written, so that Spark can split a frequent one.
    first = stage(given.where("_long").groupBy("payload_digest")
                  .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "warc")
    return (given.join(first, "payload_digest", "left")
            .select("page_id", "url", "html", "payload_digest",
                    F.when(F.col("_long") & (F.col("page_id") > F.col("_first")), F.col("_first")).alias("refers_to")))


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) into bundles in
    ``folder``, and return the written index: for every record its bundle and
    frame, where the frame starts, and where the record starts inside it.

    ``folder`` is a path or address that all executors reach. Rows with equal
    page_id get a record each; a NULL page_id is refused.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        bundle, name = None, ""

        def index(rows: list[tuple]) -> pa.RecordBatch:
            key, *rest = zip(*rows, strict=True) if rows else [()] * 6
            kinds = (pa.int32(), *[pa.int64()] * 4)
            return pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array([name] * len(rows), pa.string()),
                 *map(pa.array, rest, kinds)],
                ["page_id", "bundle", "frame", "frame_start", "frame_bytes", "record_start", "record_bytes"])

        for batch in batches:
            # One page at a time: a batch of large pages is held once only.
            for page_id, url, html, digest, refers_to in ([v.as_py() for v in row] for row in zip(*batch.columns, strict=True)):
                if page_id is None:
                    raise ValueError("a page without page_id cannot be archived")
                if bundle is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(store.open_output_stream(f"{base}/{name}", compression=None), frame_bytes)
                record = warc_record(page_id, url, (html or "").encode(), digest, refers_to, date)
                if done := bundle.add(page_id, record):
                    yield index(done)
                if bundle.size >= bundle_bytes:
                    yield index(bundle.close())
                    bundle = None
        if bundle is not None:
            yield index(bundle.close())

    return stage(mark_revisits(pages).mapInArrow(write, INDEX_SCHEMA), "warc")


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists: page_id, url, payload_bytes,
    payload_digest, record_type, refers_to, and html (NULL for revisits).

    Each frame that holds a listed record is fetched and decompressed once per
    run of its records, so a filtered index reads only the frames it needs.
    Pages are passed on by bytes, so that large ones never pile up in a task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        unpack = zstandard.ZstdDecompressor()
        at, frame = None, b""
        number = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())

        def pages(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * 7
            return pa.RecordBatch.from_arrays(
                list(map(pa.array, columns, kinds)),
                ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])

        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if at != (row["bundle"], row["frame"]):
                    at = row["bundle"], row["frame"]
                    with store.open_input_file(f"{base}/{row['bundle']}") as source:
                        source.seek(row["frame_start"])
                        frame = unpack.decompress(source.read(row["frame_bytes"]))
                warc, http, payload = parse_record(frame[row["record_start"]:row["record_start"] + row["record_bytes"]])
                original = warc.get("WARC-Refers-To")
                rows.append((number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], int(http["Content-Length"]),
                             warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"],
                             number(original) if original else None, None if original else payload.decode()))
                held += len(payload)
                if held >= READ_BYTES:
                    yield pages(rows)
                    rows, held = [], 0
            yield pages(rows)

    return index.mapInArrow(read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
                                  "record_type string, refers_to bigint, html string")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and list the records as read back from the bundles."""
    folder = fresh_path(spark, "page_archive")
    index = write_bundles(read_table(spark, base_dir, "pages"), folder)
    return read_bundles(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
