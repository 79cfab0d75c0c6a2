"""Dictionary-compressed web archives (``.warc.zst`` layout), written and read by Spark.

Each archive holds up to ``ARCHIVE_BYTES`` of page content. Its Zstandard
dictionary is built from all records in that archive and stands in a leading
skippable frame; every record is compressed on its own, so a reader can fetch one
without the others. Of pages with equal content one is stored as a response and
the others as revisits that refer to it.

The files go through Spark's text writer, so they can lie in any store that Spark
writes, and a lost task leaves nothing behind. The writer puts a separator after
each record; here it is an empty skippable frame, which decoders pass over.

A NULL page is an empty one. A NULL address is left out of the record. Rows with
the same id and content are all stored as responses.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.session import ensure_checkpoint_dir

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
PART_BYTES = 16 << 10
SKIPPABLE_DICTIONARY = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
#: Crawl time is not part of the input, so records carry a fixed one.
RECORD_DATE = "1970-01-01T00:00:00Z"

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One WARC record: a response with its content, or a revisit with only the response's headers."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {RECORD_DATE}"]
    if page_id is not None:
        lines.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary built from all given records, or an empty one when they are too few to learn from."""
    if len(records) < 8 or sum(map(len, records)) < 8 * 1024:
        return b""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 8)
    # Training wants many samples of moderate size, so long records are given in parts.
    parts = [r[i : i + 16384] for r in records for i in range(0, len(r), 16384)]
    try:
        return zstandard.train_dictionary(size, parts, k=256, d=8, f=18, accel=4).as_bytes()
    except zstandard.ZstdError:
        return b""


def archive_frames(records: list[bytes]):
    """The frames of one archive: the dictionary, then each record."""
    dictionary = build_dictionary(records)
    yield struct.pack("<II", SKIPPABLE_DICTIONARY, len(dictionary)) + dictionary
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=data)
    for r in records:
        yield compressor.compress(r)


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record for each row of ``pages`` (``page_id, url, html``) into archives under ``path``.

    Of pages with equal content the one with the largest id becomes the response.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    kept = pages.groupBy("digest").agg(F.max("page_id").alias("kept"))
    refers = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    rows = pages.join(kept, "digest").select("page_id", "url", F.when(refers.isNull(), F.col("html")).alias("html"),
                                             refers.alias("refers_to"), F.when(refers.isNotNull(), F.col("html")).alias("same"))

    def run(batches):
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close():
            frames = list(archive_frames(held))
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{task:06d}-{number:04d}"] * len(frames)), pa.array(range(len(frames)), pa.int32()), pa.array(frames, pa.binary())],
                ["archive", "place", "frame"])

        for batch in batches:
            for page_id, url, html, refers_to, same in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(record(page_id, url, html if refers_to is None else same, refers_to))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    frames = rows.mapInArrow(run, "archive string, place int, frame binary").sortWithinPartitions("archive", "place")
    frames.select("archive", F.col("frame").cast("string").alias("value")).write.partitionBy("archive").option(
        "lineSep", EMPTY_FRAME
    ).text(path)


def read_records(raw: bytes):
    """The records of one archive as (headers, HTTP headers, content)."""
    magic, size = struct.unpack_from("<II", raw)
    if magic != SKIPPABLE_DICTIONARY:
        raise ValueError("the archive does not begin with a dictionary frame")
    data = zstandard.ZstdCompressionDict(raw[8 : 8 + size]) if size else None
    decompressor = zstandard.ZstdDecompressor(dict_data=data)
    at = 8 + size
    while at < len(raw):
        if raw[at + 1 : at + 4] == b"*M\x18" and 0x50 <= raw[at] <= 0x5F:
            at += 8 + struct.unpack_from("<I", raw, at + 4)[0]
            continue
        # The decoder copies what follows a record, so it gets bounded parts.
        one, parts = decompressor.decompressobj(), []
        while not one.eof:
            if at >= len(raw):
                raise ValueError("the archive ends within a record")
            parts.append(one.decompress(raw[at : at + PART_BYTES]))
            at += PART_BYTES
        at = min(at, len(raw)) - len(one.unused_data)
        content = b"".join(parts)
        head, _, block = content.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
        yield headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``; the content of responses is checked against its digest."""

    def run(batches):
        for batch in batches:
            for raw in batch.column(0):
                rows = []
                for headers, http, payload in read_records(raw.as_py()):
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
                    rows.append((_page(headers.get("WARC-Record-ID")), int(http["Content-Length"]), digest, headers["WARC-Type"],
                                 _page(headers.get("WARC-Refers-To"))))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives in the shared folder and read back."""
    path = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path)
