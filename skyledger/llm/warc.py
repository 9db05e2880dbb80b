"""Write web pages to WARC archives and read them back.

Pages are dealt into shards by ranges of their id. The bounds come from ids
chosen by a hash, so they depend on the pages alone. A task writes a shard in
order of id, each record as a gzip member of its own, and begins a new file
when one reaches ``file_bytes`` compressed. Every file gets a temporary name
first and its own name when it is complete; a task that runs again writes the
same files. The manifest, saved last, names the files that count.

Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
the largest id is stored; the others become revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 256 << 20
SHARD_BYTES = 64 << 20
MIN_REVISIT_BYTES = 1000

#: Ids that are looked at to find the shards' bounds, about this many for each shard.
IDS_PER_SHARD = 200

ID_PREFIX = "urn:page:"


def record(page_id: int, url: str, payload: bytes, refers_to: int | None, size: int, digest: str, date: str) -> bytes:
    """One WARC record: a response, or a revisit that has the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{ID_PREFIX}{page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join(url.split())}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def _shard_bounds(pages: DataFrame, shards: int) -> list[int]:
    """Ids that part the pages into about equal shards; the same pages always give the same."""
    count = pages.count()
    share = min(1.0, IDS_PER_SHARD * shards / max(count, 1))
    ids = sorted(r[0] for r in pages.select("page_id").where(
        F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).distinct().collect())
    return sorted({ids[k * len(ids) // shards] for k in range(1, shards)}) if ids else []


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES,
                  min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) rows to a new folder that every executor can reach.

    Null html is an empty payload and a null url an empty one. Repeated rows are
    all written. Rows without a page_id can't be named and raise an error.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.coalesce("page_id", F.raise_error(F.lit("a page has no page_id")).cast("long")).alias("page_id"),
                        F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    payloads = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    shards = int(total // shard_bytes) + 1
    bounds = _shard_bounds(rows, shards)

    large = payloads.where(F.col("size") >= min_revisit_bytes)
    last = (large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
            .where("first < refers_to").select("digest", "refers_to"))
    revisits = large.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")
    none = F.lit(None)
    notes = revisits.distinct().select("page_id", none.cast("string").alias("url"), none.cast("binary").alias("html"),
                                       "digest", "refers_to")
    records = notes.unionByName(rows.select("*", none.cast("string").alias("digest"), none.cast("long").alias("refers_to")))

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_id, side="right").astype(np.int32))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        out = _Files(store, root, file_bytes)
        refers: dict[tuple[int, str], int] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["refers_to"] is not None:  # comes before the page itself
                    refers = {k: v for k, v in refers.items() if k[0] == row["page_id"]}
                    refers[row["page_id"], row["digest"]] = row["refers_to"]
                    continue
                payload = row["html"]
                digest = hashlib.sha1(payload).hexdigest()
                out.add(row["shard"], record(row["page_id"], row["url"], payload, refers.get((row["page_id"], digest)),
                                             len(payload), digest, date))
        out.close()
        yield pa.RecordBatch.from_pylist(out.done, schema=pa.schema(
            [("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    manifest = (records.withColumn("shard", shard_of("page_id")).repartitionById(shards, F.col("shard"))
                .sortWithinPartitions("page_id", F.col("refers_to").isNull(), F.sha1("html"), "url")
                .mapInArrow(write, "file string, records long, bytes long"))
    manifest.write.parquet(f"{folder}/manifest")


class _Files:
    """A shard's files, one after the other; each gets its own name once it is complete."""

    def __init__(self, store: fs.FileSystem, root: str, file_bytes: int) -> None:
        self.store, self.root, self.file_bytes = store, root, file_bytes
        self.done: list[dict] = []
        self.stream, self.shard, self.records, self.size = None, None, 0, 0

    def add(self, shard: int, data: bytes) -> None:
        if self.stream is None:
            self.shard, self.records, self.size = shard, 0, 0
            self.store.create_dir(self.root)
            self.temporary = f"{self.root}/.{uuid.uuid4().hex}.tmp"
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
        member = gzip.compress(data, compresslevel=4, mtime=0)
        self.stream.write(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            name = f"pages-{self.shard:06d}-{len(self.done):05d}.warc.gz"
            self.store.move(self.temporary, f"{self.root}/{name}")
            self.done.append({"file": name, "records": self.records, "bytes": self.size})
            self.stream = None


def _members(stream) -> Iterator[bytes]:
    """Unpack one gzip member after the other."""
    data, unpack, out = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(1 << 20)):
        out.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(out)
            unpack, out = zlib.decompressobj(31), []
    if out:
        raise ValueError("the archive ends inside a record")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of a written archive.

    A revisit's payload is null; its size and digest are those of the full one.
    Responses are checked against their digests.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for data in _members(stream):
                    rows.append(_parse(data))
                    size += len(data)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(files.count(), 1), "file").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")


def _parse(data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    number = lambda field: int(fields[field].strip("<>").removeprefix(ID_PREFIX))
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To") if revisit else None,
            "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest,
            "payload": None if revisit else payload}
