"""Raw response files, one JSON document each, as a table or as a stream.

A file lies at ``<root>/zone=<code>/<name>.json``, the code with percent escapes
where needed. A name of three numbers ``<fetched>_<landed>_<payload id>``, as
:func:`response_path` gives it, carries both times in microseconds. A name of one
number is the fetch time in seconds; then the file's modification time is when it
landed, and its path gives the id.

Spark's own file sources pass over files without content, but an empty response
has landed too and must be rejected, not overlooked. This source therefore lists
the files itself. A stream notes each listing with new files in a log before it
reads them. An offset is a place in that log, so it does not matter how old a file
is or in what order the names sort, and a restart reads the same files again.
Writers must move complete files into place; names that begin with ``.`` or ``_``
are passed over.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from hashlib import blake2b
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from gridlens.schema import LANDING_SCHEMA

#: Files that one task reads.
FILES_PER_TASK = 200

_NAME = re.compile(r"(?:(-?\d+)_(-?\d+)_(-?\d+)|(\d+))[^/]*$")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_TIME = pa.timestamp("us", tz="UTC")


def _micros(t: dt.datetime) -> int:
    return (t.astimezone(dt.timezone.utc) - _EPOCH) // dt.timedelta(microseconds=1)


def response_path(zone: str, payload_id: int, fetched_at: dt.datetime, landed_at: dt.datetime) -> str:
    """Where a response belongs, relative to the root; every value can be read back exactly."""
    return f"zone={quote(zone, safe='')}/{_micros(fetched_at)}_{_micros(landed_at)}_{payload_id}.json"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, given as a URI or a local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri.rstrip("/")))


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark takes it to have."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(folder).toString()


def _described(name: str, modified_us: int) -> tuple[int, str, int, int]:
    """Payload id, zone, fetch and landing time in microseconds of the file ``name``."""
    zone = unquote(name.split("zone=", 1)[1].split("/", 1)[0]) if "zone=" in name else ""
    match = _NAME.search(name.rsplit("/", 1)[-1])
    if match and match[1]:
        return int(match[3]), zone, int(match[1]), int(match[2])
    payload_id = int.from_bytes(blake2b(name.encode("utf-8", "surrogateescape"), digest_size=8).digest(), "big", signed=True)
    return payload_id, zone, int(match[4]) * 1_000_000 if match else modified_us, modified_us


def _listed(root: str) -> list[str]:
    """All files below ``root``, by their paths relative to it."""
    system, folder = open_folder(root)
    found = system.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
    names = [f.path[len(folder) :].lstrip("/") for f in found if f.type == fs.FileType.File]
    return sorted(n for n in names if not any(part[0] in "._" for part in n.split("/")))


def _tasks(names: list[str]) -> list[InputPartition]:
    return [InputPartition(names[i : i + FILES_PER_TASK]) for i in range(0, len(names), FILES_PER_TASK)]


def _read(root: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    system, folder = open_folder(root)
    rows = []
    for name in names:
        path = f"{folder}/{name}"
        with system.open_input_file(path) as file:
            body = file.read().decode("utf-8", "replace")
        modified = system.get_file_info(path).mtime_ns // 1000
        rows.append((*_described(name, modified), body))
    types = [pa.int64(), pa.string(), _TIME, _TIME, pa.string()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    yield pa.RecordBatch.from_arrays(columns, names=LANDING_SCHEMA.names)


class _Reader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[InputPartition]:
        return _tasks(_listed(self.root)) or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read(self.root, partition.value) if partition.value else iter(())


class _StreamReader(DataSourceStreamReader):
    """Offsets count the entries of the log, each a file with the names of newly found files."""

    def __init__(self, root: str, log: str):
        self.root, self.log = root, log
        self.seen: set[str] = set()
        self.entries = 0

    def _entry(self, number: int) -> str:
        return f"{number:012d}"

    def _names(self, number: int) -> list[str]:
        system, folder = open_folder(self.log)
        with system.open_input_file(f"{folder}/{self._entry(number)}") as file:
            return file.read().decode("utf-8", "surrogateescape").split("\0")

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        system, folder = open_folder(self.log)
        system.create_dir(folder, recursive=True)
        noted = system.get_file_info(fs.FileSelector(folder))
        last = max([int(f.base_name) for f in noted if f.base_name.isdigit()], default=0)
        for number in range(self.entries + 1, last + 1):
            self.seen.update(self._names(number))
        self.entries = last
        new = [n for n in _listed(self.root) if n not in self.seen]
        if new:
            # Written under another name first: an entry is there as a whole or not at all.
            draft = f"{folder}/.{self._entry(last + 1)}"
            with system.open_output_stream(draft) as file:
                file.write("\0".join(new).encode("utf-8", "surrogateescape"))
            system.move(draft, f"{folder}/{self._entry(last + 1)}")
            self.seen.update(new)
            self.entries = last + 1
        return {"entry": self.entries}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return _tasks([n for number in range(start["entry"] + 1, end["entry"] + 1) for n in self._names(number)])

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read(self.root, partition.value)


class ResponseFiles(DataSource):
    """The Spark data source ``response_files``; options ``root`` and, for streams, ``log``."""

    @classmethod
    def name(cls) -> str:
        return "response_files"

    def schema(self):
        return LANDING_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["root"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options["root"], self.options["log"])


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every response file under ``root`` as a row of the landing log, empty ones included."""
    spark.dataSource.register(ResponseFiles)
    return spark.read.format("response_files").option("root", _qualified(spark, root)).load()


def stream_landed_files(spark: SparkSession, root: str, log: str) -> DataFrame:
    """The same rows as a stream of the files that land under ``root``.

    ``log`` is a folder of the stream's own, beside its checkpoint, in which it
    notes the files that it has found. Each trigger reads all new files.
    """
    spark.dataSource.register(ResponseFiles)
    reader = spark.readStream.format("response_files").option("root", _qualified(spark, root))
    return reader.option("log", _qualified(spark, log)).load()
