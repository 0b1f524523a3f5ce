"""Zstandard-compressed web archives (WARC) with a shared dictionary.

An archive starts with a skippable frame holding the dictionary, then has one
Zstandard frame per record, so records can be read from any frame start and a
small page still compresses well. The reader checks every record's version
line, header fields, declared length and payload digest.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.frames import byte_slices, create_file, new_folder, open_file, written

SKIPPABLE = 0x184D2A5D  # magic number of a skippable frame that holds a dictionary
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
READ_BYTES = 1 << 20
RECORD_DATE = "1970-01-01T00:00:00Z"
DICTIONARY_BYTES = 64 << 10


class Record(NamedTuple):
    headers: dict[str, str]
    content: bytes


def format_record(headers: dict[str, str], content: bytes) -> bytes:
    """One WARC/1.1 record; ``Content-Length`` is added."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(content)}", "", ""]
    return "\r\n".join(lines).encode() + content + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """Split and validate one decompressed record; raise ValueError where it breaks the format."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not blank or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record: no version line or no end of headers")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon or not name or name != name.strip():
            raise ValueError(f"malformed header line: {line[:80]!r}")
        headers[name] = value.strip()
    if missing := [n for n in REQUIRED if n not in headers]:
        raise ValueError(f"missing headers: {missing}")
    length = headers["Content-Length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"record length differs from Content-Length {length}")
    content = rest[:-4]
    digest = headers.get("WARC-Block-Digest")
    if digest and digest != f"sha256:{hashlib.sha256(content).hexdigest()}":
        raise ValueError("block digest differs from the content")
    return Record(headers, content)


def write_archive(stream, records: Iterable[bytes], dictionary: bytes) -> int:
    """Write the dictionary frame and one frame per record; returns the number of records."""
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
    stream.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
    count = 0
    for count, record in enumerate(records, 1):
        stream.write(packer.compress(record))
    return count


def read_archive(stream) -> Iterator[Record]:
    """Load the dictionary from the leading skippable frame, then decode one frame per record."""
    head = stream.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    dictionary = stream.read(size)
    if magic != SKIPPABLE or len(dictionary) != size:
        raise ValueError("the archive does not start with a whole dictionary frame")
    # The dictionary may itself be compressed; both forms are in use.
    if dictionary[:4] == b"\x28\xb5\x2f\xfd":
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    kind = zstandard.DICT_TYPE_AUTO if dictionary[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=kind))
    frame, parts, left = unpacker.decompressobj(), [], b""
    while data := left or stream.read(READ_BYTES):
        parts.append(frame.decompress(data))
        left = b""
        if frame.eof:
            left = frame.unused_data
            yield parse_record(b"".join(parts))
            frame, parts = unpacker.decompressobj(), []
    if parts:
        raise ValueError("the archive ends inside a record")


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Decide for each page whether its payload is stored or refers to an equal one.

    Adds ``payload_digest`` (SHA-256 of the whole payload) and ``refers_to``:
    NULL for a page whose payload is stored, else the smallest page id with
    the same payload. Payloads under ``least_bytes`` are always stored. Pages
    without an id are stored too, as nothing could name them.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select("page_id", "url", body.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    keys = (
        pages.select("page_id", body.alias("payload"))
        .where(F.octet_length("payload") >= least_bytes)
        .select("page_id", F.sha2("payload", 256).alias("payload_digest"))
    )
    # Only payloads that occur under several ids need a look-up; their list is pre-aggregated.
    first = keys.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    first = written(first.where("first_id < last_id").drop("last_id"), "repeated-payloads")
    return known.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest",
        F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to"),
    )


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one record per page and return one row per archive: ``path`` and ``n_records``.

    A revisit record has no content and names the page it refers to. The
    dictionary is the start of an archive's first payloads. A NULL ``html`` is
    an empty payload; an empty table gives no archives; other columns are ignored.
    """
    folder = new_folder(pages.sparkSession, "warc")

    def record(page_id, url, payload, digest, refers_to) -> bytes:
        content = b"" if refers_to is not None else payload
        headers = {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>",
            "WARC-Date": RECORD_DATE,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(content).hexdigest()}",
            "Payload-Length": str(len(payload)),
        }
        if page_id is not None:
            headers["Page-ID"] = str(page_id)
        if url:
            headers["WARC-Target-URI"] = " ".join(url.split())
        if refers_to is not None:
            headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page": str(refers_to)}
        return format_record(headers, content)

    def write(batches):
        slices = (rows for batch in batches for rows in byte_slices(batch, "payload"))
        first = next(slices, None)
        if first is None:
            return

        def records():
            for rows in _then(first, slices):
                yield from (record(*row) for row in zip(*(c.to_pylist() for c in rows.columns)))

        dictionary = b"".join(first.column("payload").slice(0, 16).to_pylist())[:DICTIONARY_BYTES] or b"WARC/1.1\r\n"
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        with create_file(path) as stream:
            count = write_archive(stream, records(), dictionary)
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    return written(mark_revisits(pages).mapInArrow(write, "path string, n_records long"), "warc-archives")


def _then(first, rest):
    yield first
    yield from rest


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of archives listed in ``path``: page, type, payload digest, length, content and reference."""
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "content"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def row(r: Record) -> tuple:
        h, number = r.headers, lambda name: int(r.headers[name]) if name in r.headers else None
        digest = h["WARC-Payload-Digest"].removeprefix("sha256:")
        if h["WARC-Type"] == "response" and digest != hashlib.sha256(r.content).hexdigest():
            raise ValueError("payload digest differs from the payload")
        return number("Page-ID"), h.get("WARC-Target-URI"), h["WARC-Type"], digest, number("Payload-Length"), number("Refers-To-Page"), r.content

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as stream:
                    rows, size = [], 0
                    for found in read_archive(stream):
                        rows.append(row(found))
                        size += len(found.content) + 500
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, content binary"
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, schema)
