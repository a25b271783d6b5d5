"""Web archives (WARC 1.1) compressed record by record with a shared dictionary.

Each file begins with a skippable Zstandard frame that holds a dictionary built
from the file's own first records; every record is a frame of its own. Files
are written where all executors can reach them, through pyarrow's file systems,
and only those of tasks that succeeded are listed in the result.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 110_000
#: Records are held back up to this size to build the dictionary from them.
SAMPLE_BYTES = 8 << 20
FILE_BYTES = 256 << 20
_ID = "urn:page:"


def build_dictionary(records: list[bytes]):
    """A trained dictionary, or the records' own bytes where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 8)), records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES].ljust(8, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record that leaves its payload to ``refers_to``."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=":/?#[]@!$&'()*+,;=%~")}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            f"WARC-Refers-To: <{_ID}{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Archive:
    """One file under way: its dictionary frame is written first."""

    def __init__(self, folder: str, sample: list[bytes]):
        import zstandard
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        store.create_dir(root, recursive=True)
        self.file = store.open_output_stream(f"{root}/{self.name}")
        dictionary = build_dictionary(sample)
        data = dictionary.as_bytes()
        self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        self.records = 0
        for record in sample:
            self.add(record)

    def add(self, record: bytes) -> None:
        self.file.write(self.compressor.compress(record))
        self.records += 1

    def row(self) -> dict:
        size = self.file.tell()
        self.file.close()
        return {"file": self.name, "records": self.records, "bytes": size}


def _digest() -> Column:
    return F.sha2(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256).alias("digest")


def first_copies(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload a page with a smaller id has too."""
    digests = stored(
        pages.where(F.octet_length("html") >= least_bytes).select("page_id", _digest()), "page-digests"
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return digests.join(first.where("n > 1"), "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Archive every row of ``(page_id, url, html)`` under ``folder``, one or more files a task.

    Payloads of 100 bytes or more that equal that of a page with a smaller id
    become revisits of it. Null pages are empty, null addresses about:blank.
    Returns ``(file, records, bytes)``; an empty table makes no files.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", "html", _digest()).join(first_copies(pages), ["page_id", "digest"], "left")
    # As text, since pandas keeps numbers with gaps as doubles, which round large ids.
    pages = pages.withColumn("refers_to", F.col("refers_to").cast("string"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample: list[bytes] = []
        held, archive, done = 0, None, []
        for pdf in batches:
            for page_id, url, html, first in zip(*(pdf[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                record = record_bytes(
                    page_id, url, (html or "").encode("utf-8", "replace"), None if pd.isna(first) else int(first), stamp
                )
                if archive:
                    archive.add(record)
                    if archive.file.tell() >= FILE_BYTES:
                        done.append(archive.row())
                        archive, sample, held = None, [], 0
                    continue
                sample.append(record)
                held += len(record)
                if held >= SAMPLE_BYTES:
                    archive = _Archive(folder, sample)
        if sample and not archive:
            archive = _Archive(folder, sample)
        if archive:
            done.append(archive.row())
        if done:
            yield pd.DataFrame(done)

    return stored(pages.mapInPandas(run, "file string, records long, bytes long"), "archive-files")


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open archive, one at a time."""
    import zstandard

    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 16)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def _row(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    response = headers["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    first = headers.get("WARC-Refers-To", "").strip("<>").removeprefix(_ID)
    return {
        "page_id": int(headers["WARC-Record-ID"].strip("<>").removeprefix(_ID)),
        "url": headers["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
        "record_type": headers["WARC-Type"], "refers_to": int(first) if first else None,
        "payload": payload if response else None,
    }


def read_archives(files: DataFrame, folder: str, batch_bytes: int = 32 << 20) -> DataFrame:
    """The records of the ``file`` names under ``folder``, checked against their digests.

    ``payload`` is null for revisits, whose text is that of ``refers_to``.
    """
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for pdf in batches:
            for name in pdf["file"]:
                store, root = fs.FileSystem.from_uri(folder)
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}") as file:
                    for headers, block in read_records(file):
                        rows.append(_row(headers, block))
                        held += len(block) + 500
                        if held >= batch_bytes:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, payload binary"
    )
    spread = files.select("file").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, schema)
