"""WARC archives: written by tasks, read back in byte ranges.

A record is one gzip member, so a reader may start at any of them. The reader
cuts the archives into byte ranges. The task of a range looks for the gzip magic
number in it, unpacks the first bytes of each candidate and takes it for a
record if they are a WARC header; compressed bytes that merely look like the
magic number fail there. A record belongs to the range in which it starts, and
its task reads on past the range's end to finish it.

Archives are reached through ``pyarrow.fs``, which opens local folders and the
usual object stores and distributed file systems by their URI.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ordermill.llm.tables import stored

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one task reads.
RANGE_BYTES = 16 << 20
#: An archive is closed once it holds this much.
FILE_BYTES = 256 << 20
#: Bytes read from storage at a time.
CHUNK = 1 << 20
#: A group of equal payloads is hot when it has more than this share of the rows.
HOT_SHARE = 0.001

_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: the largest ``page_id`` of an equal ``html``, null where that is the page's own.

    Equal payloads have one SHA-1. Groups that hold over ``HOT_SHARE`` of the
    rows, of which there are fewer than 1 / HOT_SHARE, are joined by broadcast;
    their rows are spread over the other join by their own ids.
    """
    spark = pages.sparkSession
    keyed = pages.withColumn("_sha1", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    groups = stored(spark, keyed.groupBy("_sha1").agg(F.max("page_id").alias("_last"), F.count("*").alias("_n")), "warc-groups")
    total = groups.agg(F.sum("_n")).collect()[0][0] or 0
    is_hot = F.col("_n") > F.lit(HOT_SHARE * total)
    several = groups.where("_n > 1")
    hot = several.where(is_hot).select(F.col("_sha1").alias("_hot"), F.col("_last").alias("_hot_last"))
    rest = several.where(~is_hot).select(F.col("_sha1").alias("_of"), "_last")
    spread = F.when(F.col("_hot").isNull(), F.col("_sha1")).otherwise(F.concat(F.lit("hot "), F.xxhash64("page_id", "url")))
    last = F.coalesce("_hot_last", "_last")
    return (
        keyed.join(F.broadcast(hot), F.col("_sha1") == F.col("_hot"), "left")
        .withColumn("_key", spread).join(rest, F.col("_key") == F.col("_of"), "left")
        .withColumn("refers_to", F.when(~last.eqNullSafe(F.col("page_id")), last))
        .select(*pages.columns, "refers_to")
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    target = "".join(c for c in url or "" if c not in "\r\n")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {target}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``, ``refers_to``) as archives in ``folder``.

    Returns ``path`` and ``length`` of each archive, from a table written with
    them. Every attempt of a task writes files of its own name, and only those
    of the attempt that succeeded are listed; others are never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, name, done = None, "", []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record_bytes(page_id, url, html or b"", refers_to))
                if out.tell() >= FILE_BYTES:
                    done.append((name, out.tell()))
                    out.close()
                    out = None
        if out is not None:
            done.append((name, out.tell()))
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
                                          pa.array([size for _, size in done], pa.int64())], ["path", "length"])

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), "refers_to")
    return stored(pages.sparkSession, rows.mapInArrow(write, "path string, length long"), "warc-archives")


class _Reader:
    """A file's bytes from ``start`` on, read in chunks and forgotten once passed."""

    def __init__(self, file, start: int, length: int):
        self.file, self.start, self.length, self.data = file, start, length, b""

    def fill(self, end: int) -> bool:
        """Reads until position ``end`` is held; false at the end of the file."""
        while self.start + len(self.data) < end:
            at = self.start + len(self.data)
            if at >= self.length:
                return False
            self.file.seek(at)
            self.data += self.file.read(min(max(CHUNK, end - at), self.length - at))
        return True

    def skip(self, to: int) -> None:
        self.data, self.start = self.data[to - self.start:], to


def _header(data: bytes) -> bool:
    """Whether a gzip member that starts with ``data`` holds a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def parse_record(data: bytes) -> tuple:
    """The fields of ``_RECORD`` of an unpacked record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: (int(v) if (v := fields.get(name, "")[10:-1]) else None)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"), length, digest,
            payload if kind == "response" else None)


def records_of_range(path: str, start: int, end: int, length: int) -> Iterator[tuple]:
    """Records of the archive at ``path`` that start from ``start`` to before ``end``."""
    store, name = _open(path)
    with store.open_input_file(name) as file:
        reader = _Reader(file, start, length)
        while True:
            at = reader.data.find(MAGIC)
            if at < 0:
                if reader.start + len(reader.data) >= end + len(MAGIC):
                    return
                reader.skip(max(reader.start, reader.start + len(reader.data) - len(MAGIC) + 1))
                if not reader.fill(reader.start + len(reader.data) + 1):
                    return
                continue
            reader.skip(reader.start + at)
            if reader.start >= end:
                return
            reader.fill(reader.start + 512)
            if not _header(reader.data[:512]):
                reader.skip(reader.start + 1)
                continue
            unpacker, parts, used = zlib.decompressobj(31), [], 0
            while not unpacker.eof:
                if used == len(reader.data) and not reader.fill(reader.start + used + 1):
                    raise ValueError(f"{path} ends inside a record")
                piece = reader.data[used:used + CHUNK]
                parts.append(unpacker.decompress(piece))
                used += len(piece) - len(unpacker.unused_data)
            reader.skip(reader.start + used)
            yield parse_record(b"".join(parts))


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """Records of the ``archives`` (``path``, ``length``), read in ranges of ``range_bytes``.

    ``payload`` is null for revisits, and for all records without ``payloads``.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = archives.select("path", "length", F.explode(starts).alias("start"))
    spark = archives.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ranges.count() // 8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                for r in records_of_range(path, start, min(start + range_bytes, length), length):
                    rows.append(r if payloads else (*r[:-1], None))
                    held += len(r[-1] or b"") if payloads else 0
                    if len(rows) == 1000 or held > CHUNK * 8:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return ranges.repartition(tasks, "path", "start").mapInArrow(read, _RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) written to new archives in ``folder`` and read back.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``
    (base32 SHA-1), ``record_type`` and ``refers_to``. Of pages with equal html
    the one with the largest id is stored as a response, the others as revisits
    of it. A null html is an empty payload. Rows that repeat that largest id are
    all responses; a null id is a revisit wherever its group has an id. Other
    columns are not kept.
    """
    archives = write_archives(with_originals(pages.select("page_id", "url", "html")), folder)
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
