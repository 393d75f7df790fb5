"""Web archives as seekable Zstandard bundles, with an index to fetch single records.

Records are grouped into independent Zstandard frames, so a reader decompresses one frame and not
the file. A last, skippable frame holds the seek table: the sizes of all frames. The index maps each
record to its bundle, its frame and its place in the decompressed frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shared_root, stored

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and footer
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Equal payloads below this size are stored again instead of being referred to.
REVISIT_BYTES = 100
INDEX = "page_id bigint, path string, frame int, offset bigint, length bigint"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
          "payload_bytes bigint, payload_digest string")


class BundleWriter:
    """Writes records into frames and the seek table behind them."""

    def __init__(self, folder: str):
        self.files, path = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path = f"{folder}/{name}"
        self.out = self.files.open_output_stream(f"{path}/{name}", compression=None)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frame, self.size, self.frames, self.written = [], 0, [], 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        if self.size and self.size + len(record) > FRAME_BYTES:
            self.end_frame()
        place = (self.path, len(self.frames), self.size, len(record))
        self.frame.append(record)
        self.size += len(record)
        return place

    def end_frame(self) -> None:
        if self.size:
            data = self.compress(b"".join(self.frame))
            self.out.write(data)
            self.frames.append((len(data), self.size))
            self.written += len(data)
            self.frame, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


class BundleReader:
    """Decompresses single frames, found by the seek table at the end of the file."""

    def __init__(self, path: str):
        files, inner = pyarrow.fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(inner)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=size)


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of its page, with the full length, but no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.insert(3, "WARC-Target-URI: " + " ".join(url.splitlines()))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := warc.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    revisit = warc["WARC-Type"] == "revisit"
    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} does not have its digest")
    return (number("WARC-Record-ID"), warc.get("WARC-Target-URI"), warc["WARC-Type"], number("WARC-Refers-To"),
            None if revisit else payload, int(fields(http)["Content-Length"]), digest)


def write_archive(pages: DataFrame, folder: str | None = None, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the stored record index.

    Among equal payloads of at least 100 bytes the smallest page_id holds the payload, and the others
    are revisits that refer to it; rows that repeat that smallest page_id hold it too. Null html is an
    empty payload and a null url is left out. Each task writes files of its own with new names, and
    the index lists those of the tasks that succeeded, so a repeated task does no harm. ``folder`` is
    on storage that all executors share.
    """
    folder = folder or f"{shared_root(pages.sparkSession)}/warc-{uuid.uuid4().hex}"
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html.cast("binary"), 256)
    owners = (pages.where(F.octet_length(html) >= REVISIT_BYTES).groupBy(digest.alias("digest"))
                   .agg(F.min("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n"))
    ready = (pages.select("page_id", "url", html.alias("html"), digest.alias("digest"))
                  .join(owners, "digest", "left")
                  .select("page_id", "url", "html", "digest",
                          F.when(~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner")).alias("refers_to")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            rows = []
            for page_id, url, text, digest, refers_to in zip(*(batch[c] for c in batch)):
                bundle = bundle or BundleWriter(folder)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                payload = text.encode("utf-8", "surrogatepass")
                rows.append((page_id, *bundle.add(record(page_id, url, payload, digest, refers_to, date))))
                if bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            frame = pd.DataFrame(rows, columns=["page_id", "path", "frame", "offset", "length"])
            yield frame.astype({"page_id": "Int64"})
        if bundle:
            bundle.close()

    return stored(ready.mapInPandas(write, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists (all, or those looked up by page_id), read frame by frame.

    Returns page_id, url, record_type, refers_to, payload (null for revisits), payload_bytes and
    payload_digest (of the full payload in either case).
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, bundle = None, None
        for batch in batches:
            for (at, number), places in batch.groupby(["path", "frame"], sort=True):
                if at != path:
                    path, bundle = at, BundleReader(at)
                data = bundle.frame(number)
                rows = [parse(data[o:o + n]) for o, n in zip(places["offset"], places["length"])]
                frame = pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, RECORD)
