"""Writing pages as WARC archives and reading them back.

Records are range-sorted by page id, and each range is one shard that one task writes.
A shard is a series of files; a new file begins once the compressed size of the current
one reaches a limit, so no file needs to fit in memory. Headers, record ids and digests
are made anew from the page alone, and names from the shard and file number, so a task
that runs again after a lost executor writes the same files. Each file is written under a
temporary name and renamed when complete, and the manifest that the writer returns lists
the files that belong to the archive.

A page whose payload another page has too is written as a revisit record that refers to
the one with the largest page id.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.sinks.workspace import materialize

FILE_BYTES = 64 << 20
DATE = "1970-01-01T00:00:00Z"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MANIFEST = "file string, records long, bytes long, sha1 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One record, compressed as a gzip member of its own."""
    block = HTTP if refers_to is not None else HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Shard:
    """The files of one shard: temporary names while they grow, final names once complete."""

    def __init__(self, folder: str, number: int, attempt: int, file_bytes: int):
        self.system, self.folder = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        self.number, self.attempt, self.file_bytes = number, attempt, file_bytes
        self.system.create_dir(self.folder, recursive=True)
        self.count, self.out = 0, None

    def add(self, data: bytes) -> Iterator[tuple[str, int, int, str]]:
        if self.out is None:
            self.name = f"shard-{self.number:06d}-{self.count:06d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{self.attempt}"
            self.out, self.records, self.size, self.sha1 = self.system.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha1()
        self.out.write(data)
        self.records, self.size = self.records + 1, self.size + len(data)
        self.sha1.update(data)
        if self.size >= self.file_bytes:
            yield from self.end_file()

    def end_file(self) -> Iterator[tuple[str, int, int, str]]:
        if self.out is not None:
            self.out.close()
            self.system.move(self.temporary, f"{self.folder}/{self.name}")
            yield self.name, self.records, self.size, self.sha1.hexdigest()
            self.count, self.out = self.count + 1, None


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder`` and return the manifest of files.

    ``folder`` is on storage that all executors share and must hold no other archive. Payloads
    shorter than ``smallest_revisit`` bytes are always written in full. A null html is an empty
    payload, a null url leaves the target out. Rows with equal payload and page id are each
    written in full if theirs is the largest id; a null id is the smallest. An empty table
    writes no files.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("key", F.sha1("payload"))
    # Written first: adaptive execution can then split a payload that many pages share.
    copied = materialize(
        rows.where(F.length("payload") >= smallest_revisit).groupBy("key").agg(F.count("*").alias("n"), F.max("page_id").alias("kept")).where("n > 1").drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    records = rows.join(copied, "key", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches):
        task = TaskContext.get()
        shard = _Shard(folder, task.partitionId(), task.taskAttemptId(), file_bytes)
        done = []
        for batch in batches:
            for row in batch.to_pylist():
                done += shard.add(record(**row))
        done += shard.end_file()
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names=["file", "records", "bytes", "sha1"])

    order = ["page_id", "url"]
    return materialize(records.repartitionByRange(*order).sortWithinPartitions(*order, "refers_to").mapInArrow(write, MANIFEST))


def parsed(stream) -> Iterator[dict]:
    """The records of one archive file, their digests checked."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        stream.read(4)
        payload = block[len(HTTP) :]
        response = fields["warc-type"] == "response"
        if fields["warc-block-digest"] != f"sha1:{digest(block)}" or response and fields["warc-payload-digest"] != f"sha1:{digest(payload)}":
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        number = lambda name: int(fields[name]) if name in fields else None
        yield {
            "page_id": number("x-page-id"),
            "url": fields.get("warc-target-uri"),
            "payload_bytes": number("x-payload-length"),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": fields["warc-type"],
            "refers_to": number("x-refers-to-page-id"),
            "payload": payload if response else None,
        }


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files of a manifest, one task reading a file at a time as a stream.

    Columns: page_id, url (percent-encoded), payload_bytes, payload_digest (bare base32 SHA-1),
    record_type, refers_to and payload (null for revisits, or if ``payloads`` is false).
    """
    columns = RECORDS if payloads else RECORDS.rpartition(",")[0]
    names = [c.split()[0] for c in columns.split(", ")]
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in columns.split(", "))])

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
                rows, size = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in parsed(stream):
                        rows.append({n: row[n] for n in names})
                        size += row["payload_bytes"] if payloads else 100
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # With the number given, a list of names is spread over tasks however small it is.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(tasks, "file").mapInArrow(read, columns)
