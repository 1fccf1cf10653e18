"""Writing pages as WARC archives and reading them back.

Records are sorted by page across all files. Each task writes its range as files that are
closed once they reach a size, under a temporary name that becomes the final one when the
file is complete; the manifest, written last, lists the files that count. Repeating a task
writes the same bytes under the same names, and files of an attempt that failed are in no
manifest. Every record is a gzip member of its own, so archives can be read from any record.

Pages with the same long payload are stored once: the one with the largest id as a
response, the others as revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.sources.tables import write_table

FILE_BYTES = 512 << 20
REVISIT_BYTES = 1000

_RECORD_IDS = uuid.UUID("8d1a9a5e-4d5c-4c5e-9f43-0d5f6a3c2b11")
_MANIFEST = "file string, records long, bytes long, sha256 string"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_and_references(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """A row with url, payload and payload_bytes for every page, and for each page that shares
    a payload of at least ``min_bytes`` with a page of larger id another row, whose
    ``refers_to`` is the largest such id. Both have page_id and digest.

    Sorted together, a page's reference stands beside it, so payloads move only once.
    """
    payload = F.coalesce("html", F.lit(""))
    size = F.octet_length(payload).cast("long")
    named = pages.select("page_id", "url", payload.alias("payload"), size.alias("payload_bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    long = named.where(F.col("payload_bytes") >= min_bytes).select("page_id", "digest")
    originals = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    references = long.join(originals.drop("copies"), "digest").where("refers_to != page_id")
    return named.unionByName(references, allowMissingColumns=True)


def _record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORD_IDS, f'{page} {digest}')}>"


def _member(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{k}: {v}\r\n" for k, v in headers.items() if v is not None]
    head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def _page_record(page: dict, date: str) -> bytes:
    url = page["url"] and page["url"].replace("\r", "%0D").replace("\n", "%0A")
    revisit = page["refers_to"] is not None
    payload = (page["payload"] or "").encode()
    block = _HTTP % page["payload_bytes"] + payload
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "WARC-Profile": profile if revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"], page["digest"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "X-Page-ID": page["page_id"],
        "X-Payload-Length": page["payload_bytes"],
        "X-Refers-To-Page": page["refers_to"],
    }
    return _member(headers, block)


class _Archive:
    """One file being written under a temporary name."""

    def __init__(self, folder: str, name: str, date: str):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.name, self.temporary = name, f"{self.folder}/.{name}.{uuid.uuid4().hex}"
        self.files.create_dir(self.folder, recursive=True)
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.records, self.size, self.sha = 0, 0, hashlib.sha256()
        info = f"software: chainmart\r\nformat: WARC File Format 1.1\r\nfilename: {name}\r\n".encode()
        record_id = _record_id(None, name)
        self._put(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date, "Content-Type": "application/warc-fields"}, info))

    def _put(self, member: bytes) -> None:
        self.out.write(member)
        self.size += len(member)
        self.sha.update(member)

    def add(self, member: bytes) -> None:
        self._put(member)
        self.records += 1

    def commit(self) -> dict:
        self.out.close()
        self.files.move(self.temporary, f"{self.folder}/{self.name}")
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.sha.hexdigest()}


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``, a path or address
    that all executors reach, and return the stored manifest: file, records, bytes, sha256.

    A null html counts as an empty page, a null url is left out, and repeated rows give a
    record each. ``date`` is the date of all records; by default, the time of the call.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, archive, done = TaskContext.get().partitionId(), None, []
        reference = None
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                for page in batch.slice(low, 200).to_pylist():
                    if page["refers_to"] is not None:
                        reference = page
                        continue
                    if reference and all(reference[k] == page[k] for k in ("page_id", "digest")):
                        page |= {"refers_to": reference["refers_to"], "payload": None}
                    archive = archive or _Archive(f"{folder}/archives", f"pages-{shard:06d}-{len(done):04d}.warc.gz", date)
                    archive.add(_page_record(page, date))
                    if archive.size >= file_bytes:
                        done.append(archive.commit())
                        archive = None
        if archive:
            done.append(archive.commit())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    order = ["page_id", "digest", F.col("refers_to").asc_nulls_last(), "url"]
    ordered = pages_and_references(pages).repartitionByRange("page_id").sortWithinPartitions(*order)
    return write_table(ordered.mapInArrow(write, _MANIFEST), f"{folder}/manifest")


def _members(stream) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, one at a time."""
    rest = stream.read(1 << 20)
    while rest:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not rest:
                raise ValueError("archive ends within a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data if member.eof else stream.read(1 << 20)
        rest = rest or stream.read(1 << 20)
        yield b"".join(parts)


def _read_record(record: bytes) -> dict | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if headers["WARC-Type"] == "warcinfo":
        return None
    block = rest[: int(headers["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    full = headers["WARC-Type"] == "response"
    if f"sha1:{hashlib.sha1(block).hexdigest()}" != headers["WARC-Block-Digest"] or full and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    number = lambda name: int(headers[name]) if name in headers else None
    return {
        "page_id": number("X-Page-ID"),
        "url": headers.get("WARC-Target-URI"),
        "payload": payload.decode() if full else None,
        "payload_bytes": len(payload) if full else number("X-Payload-Length"),
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": number("X-Refers-To-Page"),
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page record of the archives that the manifest of ``folder`` lists, with
    digests checked: page_id, url, payload (null for revisits, and left out without
    ``payloads``), payload_bytes, payload_digest, record_type and refers_to."""
    schema = "page_id long, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    kept = [x.split()[0] for x in schema.split(", ") if payloads or not x.startswith("payload string")]
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64()}
    arrow = pa.schema([(x, types.get(x, pa.string())) for x in kept])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                files, root = FileSystem.from_uri(folder)
                rows, size = [], 0
                with files.open_input_stream(f"{root}/archives/{name}", compression=None) as stream:
                    for record in _members(stream):
                        rows += [{k: page[k] for k in kept}] if (page := _read_record(record)) else []
                        size += len(record) if payloads else 100
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    listed = ", ".join(x for x in schema.split(", ") if x.split()[0] in kept)
    width = max(1, spark.sparkContext.defaultParallelism)
    return manifest.repartition(width, "file").mapInArrow(read, listed)
