"""A Spark data source for web archives (WARC 1.1).

``spark.read.format("warc").load(path)`` plans one partition for each group of archive files. It
reads the headers of a record first and decides filters on its header columns there. The
payload of a record that fails them is never decoded: plain files are sought past it.

``df.write.format("warc").mode("append").save(path)`` makes one archive per task. Its name ends
in ``.open`` until the whole job has succeeded, so readers never see parts of a failed one.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition, IsNotNull,
    IsNull, StringStartsWith, WriterCommitMessage)

#: The columns known from headers alone, with the field that holds each.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "content_type": "content-type", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", payload_bytes long, payload binary"
ARROW_SCHEMA = pa.schema([*((name, pa.string()) for name in FIELDS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "application/http; msgtype=response"
PARTITION_BYTES, BATCH_BYTES = 32 << 20, 8 << 20


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def to_hex(digest: str | None) -> str | None:
    """A ``sha1:`` digest in base 32 as bare hexadecimal digits; others unchanged."""
    code = (digest or "").removeprefix("sha1:")
    return base64.b32decode(code).hex() if len(code) == 32 else digest and code.lower()


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def passes(row: dict, filters: list[Filter]) -> bool:
    """Whether the header columns of a record satisfy every filter."""
    for f in filters:
        value = row[f.attribute[0]]
        if isinstance(f, IsNull):
            ok = value is None
        elif isinstance(f, EqualNullSafe):
            ok = value == f.value
        elif value is None:
            ok = False
        elif isinstance(f, EqualTo):
            ok = value == f.value
        elif isinstance(f, In):
            ok = value in f.value
        else:
            ok = isinstance(f, IsNotNull) or value.startswith(f.value)
        if not ok:
            return False
    return True


def read_records(stream: BinaryIO, filters: list[Filter]) -> Iterator[dict]:
    """The records of one archive that satisfy ``filters``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        fields = read_fields(stream)
        row = {column: fields.get(field) for column, field in FIELDS.items()}
        row |= {c: row[c].strip("<>") for c in ("record_id", "refers_to") if row[c]}
        row["payload_digest"] = to_hex(row["payload_digest"])
        length = int(fields["content-length"])
        if not passes(row, filters):
            stream.seek(length, 1)
            continue
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {row['record_id']} is cut off")
        size = length
        if (row["content_type"] or "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size = int(stated[1]) if stated else len(block)
        row["payload"] = None if row["record_type"] == "revisit" else block
        row["payload_bytes"] = size if row["payload"] is None else len(block)
        yield row


def record_bytes(row: dict, date: str) -> bytes:
    """One archive record with the content of a row; a revisit states its payload but does not hold it."""
    payload, digest, revisit = row["payload"] or b"", row["payload_digest"], row["record_type"] == "revisit"
    head = b""
    if (row["content_type"] or "").startswith("application/http"):
        size = row["payload_bytes"] if revisit else len(payload)
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": digest and "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": row["content_type"], "Content-Length": str(len(block)),
    }
    # White space and control characters would end a field early.
    lines = [f"{name}: " + re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)
             for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path, self.filters = path, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        known = (EqualTo, EqualNullSafe, In, IsNull, IsNotNull, StringStartsWith)
        for f in filters:
            if isinstance(f, known) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Small archives share a partition; a large one has its own."""
        files, path = open_file_system(self.path)
        info = files.get_file_info(path)
        found = [info] if info.is_file else files.get_file_info(fs.FileSelector(path, recursive=True))
        groups, room = [], 0
        for f in sorted(found, key=lambda f: f.path):
            if f.is_file and f.path.endswith((".warc", ".warc.gz")):
                if not groups or f.size > room:
                    groups.append([])
                    room = PARTITION_BYTES
                groups[-1].append(f.path)
                room -= f.size
        return [InputPartition(group) for group in groups] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, _ = open_file_system(self.path)
        held, size = [], 0
        for path in partition.value:
            with files.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else BufferedReader(raw)
                for row in read_records(stream, self.filters):
                    held.append(row)
                    size += 1000 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, ARROW_SCHEMA)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, ARROW_SCHEMA)


@dataclass
class Written(WriterCommitMessage):
    """The archive that a task has written."""

    path: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, compressed: bool):
        self.path, self.compressed = path, compressed
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files, folder = open_file_system(self.path)
        files.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}.warc{'.gz' * self.compressed}.open"
        with files.open_output_stream(path) as out:
            for batch in batches:
                for at in range(batch.num_rows):
                    record = record_bytes(batch.slice(at, 1).to_pylist()[0], self.date)
                    # Each record is a gzip member of its own, so that one can be read without the others.
                    out.write(gzip.compress(record) if self.compressed else record)
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = open_file_system(self.path)
        files.create_dir(folder)
        for message in filter(None, messages):
            files.move(message.path, message.path.removesuffix(".open"))

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = open_file_system(self.path)
        for message in filter(None, messages):
            files.delete_file(message.path)


class WarcDataSource(DataSource):
    """Archives below the path given to ``load`` or ``save``; option ``compression`` is ``gzip`` (default) or ``none``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema: object, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added; write to a new folder instead")
        return WarcWriter(self.options["path"], self.options.get("compression", "gzip") == "gzip")


def use_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filters handed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
