"""Web archives with one zstandard frame per record and a dictionary shared by all of them.

An archive starts with a skippable frame that holds the dictionary; every record follows as a frame
of its own. Spark writes the archives through its text sink, one archive per row, so they reach any
store Spark reaches and are committed whole. The line separator between rows is an empty skippable
frame, which zstandard readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.llm.common import read_table, sample_rows, shared_dictionary
from taxflow.session import scratch_path

#: Payloads shorter than this are always stored whole, as a reference would not be smaller.
SHORTEST_REVISIT = 100
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES, DICTIONARY_PAGES = 112 * 1024, 400

_DICTIONARY_FRAME, _FRAME = 0x184D2A5D, 0xFD2FB528
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
_EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_FRAMES[0], 0).decode("ascii")
_RECORD_ID = "<urn:page:{}>"
_HEADER = re.compile(rb"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*([^\r\n]*)\r\n")

RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def archive_plan(pages: DataFrame) -> DataFrame:
    """Pages with their digest and `first_page`, the page that stores the payload if another one does.

    Of equal payloads of at least `SHORTEST_REVISIT` bytes the smallest page_id keeps the payload.
    Rows repeating that id keep it too; a row without an id refers to it if any row has one. Only
    digests and ids are grouped, and only groups with something to refer to are joined back.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    repeated = (pages.where(F.octet_length("payload") >= SHORTEST_REVISIT).groupBy(F.col("digest").alias("known"))
                .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return pages.join(repeated, F.col("digest") == F.col("known"), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page")).alias("first_page"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_page: int | None) -> bytes:
    """One record: archive headers, then the HTTP response with the payload, or without it for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_page is not None else http + payload
    headers = {"WARC-Type": "response" if first_page is None else "revisit",
               "WARC-Record-ID": _RECORD_ID.format("" if page_id is None else page_id),
               "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
               "WARC-Refers-To": None if first_page is None else _RECORD_ID.format(first_page),
               "WARC-Profile": None if first_page is None else
               "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response",
               "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per page (page_id, url, html) to archives of about `ARCHIVE_BYTES` under `path`.

    A null html is an empty payload. Other columns are ignored. An existing folder is never
    overwritten.
    """
    samples = [(row.html or "").encode() for row in
               sample_rows(pages.select("page_id", "html"), DICTIONARY_PAGES, "page_id").toLocalIterator()]
    dictionary = shared_dictionary(samples, DICTIONARY_BYTES)
    lead = struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        frames, size = [lead], 0
        for batch in batches:
            for page_id, url, payload, digest, first in batch.itertuples(index=False):
                frames.append(compress(_record(None if pd.isna(page_id) else int(page_id), url, payload, digest,
                                               None if pd.isna(first) else int(first))))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"archive": [b"".join(frames)]})
                    frames, size = [lead], 0
        if size:
            yield pd.DataFrame({"archive": [b"".join(frames)]})

    archives = archive_plan(pages).mapInPandas(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", _EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def _frame_end(data: memoryview, start: int) -> int:
    """End of the zstandard frame at `start`, found from its block headers without decompressing it."""
    checksum = 4 if data[start + 4] & 4 else 0
    at = start + zstandard.frame_header_size(data[start:start + 18])
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("the archive ends inside a frame")
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    if at + checksum > len(data):
        raise ValueError("the archive ends inside a frame")
    return at + checksum


def archive_frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive, using the dictionary of its leading skippable frame."""
    data, at, dictionary = memoryview(archive), 0, None
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in _SKIPPABLE_FRAMES:
            if magic == _DICTIONARY_FRAME and at == 0:
                content = bytes(data[8:8 + size])
                if content[:4] == struct.pack("<I", _FRAME):  # The dictionary itself may be compressed.
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at += 8 + size
        elif magic == _FRAME:
            end = _frame_end(data, at)
            yield zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj().decompress(data[at:end])
            at = end
        else:
            raise ValueError(f"byte {at} of the archive starts no frame")


def _headers(block: bytes, at: int) -> tuple[dict[str, str], int]:
    fields = {}
    while block[at:at + 2] != b"\r\n":
        line = _HEADER.match(block, at)
        if not line:
            raise ValueError(f"malformed header line {block[at:at + 80]!r}")
        fields[line[1].decode().lower()] = line[2].decode("utf-8", "replace")
        at = line.end()
    return fields, at + 2


def _page_of(record_id: str | None) -> int | None:
    page = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(page[1]) if page else None


def parse_record(record: bytes) -> tuple:
    """Fields of a record in the order of `RECORD_SCHEMA`; ValueError if headers, lengths or digest are wrong."""
    if not record.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        raise ValueError(f"not an archive record: {record[:20]!r}")
    headers, start = _headers(record, record.index(b"\n") + 1)
    missing = {"warc-type", "warc-record-id", "warc-payload-digest", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"record {headers.get('warc-record-id')} lacks {sorted(missing)}")
    if len(record) != start + int(headers["content-length"]) + 4 or not record.endswith(b"\r\n\r\n"):
        raise ValueError(f"record {headers['warc-record-id']} is not as long as its header says")
    http, payload_at = _headers(record, record.index(b"\n", start) + 1)
    payload, length = record[payload_at:-4], int(http["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    revisit = headers["warc-type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its length and digest")
    return (_page_of(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
            _page_of(headers.get("warc-refers-to")), length, digest, None if revisit else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under `path`, one row each; a revisit has no payload of its own.

    A damaged archive fails the job with the reason instead of losing records.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in archive_frames(archive):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= ARCHIVE_BYTES:
                        yield _table(rows, columns)
                        rows, size = [], 0
                yield _table(rows, columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(unpack, RECORD_SCHEMA)


def _table(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared scratch folder and list the records read back from there."""
    return archived_records(read_table(spark, folder, "pages"))


def archived_records(pages: DataFrame) -> DataFrame:
    """Write pages to archives and read them back: page_id, payload size and digest, type and what a revisit refers to."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
