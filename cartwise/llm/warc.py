"""Web archives: write records, normalise whole-file gzip archives, read by offset.

``write`` puts records into archives compressed as one gzip stream each, which
can only be read from the start. ``normalise`` inflates such a stream once,
rewrites every record as a gzip member of its own, and writes a sidecar index of
member offsets beside the archive. ``read`` fetches records by those offsets.

Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with
the largest page_id is stored whole; the others become revisit records that
refer to it. A null html is an empty payload, a null url leaves out the target
address, and pages repeated whole are stored as often as they occur.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import Workspace

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256_000_000  # inflated bytes after which a task starts its next archive
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "archive string, records long"
RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder in any store that Arrow reaches."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Each page with the page_id whose record holds its payload; null if that is its own."""
    html = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"),
                            (F.octet_length(html) >= REVISIT_BYTES).alias("large"))
    holders = digested.where("large").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    holders = holders.where("n > 1").drop("n")
    return (digested.join(holders, "digest", "left")
            .select("page_id", "url", "html", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("holder")))


def _record(page_id: int | None, url: str | None, html: str | None, holder: int | None) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if holder is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if holder is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{holder}>"]
        payload = b""
    head = "\r\n".join([*lines, f"Content-Length: {len(http) + len(payload)}"]).encode()
    return b"".join([head, b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html, holder) rows as archives of one gzip stream each; returns their paths."""

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        store.create_dir(path)
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name, count, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0  # a repeated task writes under other names
            squeeze = zlib.compressobj(6, wbits=31)
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                while row is not None and size < ARCHIVE_BYTES:
                    data = _record(*row)
                    out.write(squeeze.compress(data))
                    count, size, row = count + 1, size + len(data), next(rows, None)
                out.write(squeeze.flush())
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})

    return pages.select("page_id", "url", "html", "holder").mapInArrow(archive, WRITTEN)


def _inflated(source: pa.NativeFile) -> Iterator[bytes]:
    """The stream's bytes, through as many gzip members as it has."""
    inflate = zlib.decompressobj(31)
    while data := source.read(CHUNK):
        while data:
            yield inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)


def split_records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream of archive bytes into records, holding one record at a time."""
    held = bytearray()

    def fill(enough) -> bool:
        while not enough():
            part = next(stream, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while fill(lambda: len(held) > 0):
        if not fill(lambda: b"\r\n\r\n" in held):
            raise ValueError("an archive ends inside a record's header")
        head = held.index(b"\r\n\r\n") + 4
        length = re.search(rb"\r\ncontent-length:\s*(\d+)", held[:head], re.IGNORECASE)
        if not length:
            raise ValueError("a record has no Content-Length")
        size = head + int(length[1]) + 4
        if not fill(lambda: len(held) >= size):
            raise ValueError("an archive ends inside a record")
        yield bytes(held[:size])
        del held[:size]


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each archive in ``source`` record by record into ``target``, with an ``.idx`` beside it.

    The index has a line ``offset length record-id`` for each record.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, old), (out_store, new) = filesystem(source), filesystem(target)
        out_store.create_dir(new)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            written, at, index = f"{uuid.uuid4().hex}-{name}", 0, []
            with (store.open_input_stream(f"{old}/{name}", compression=None) as whole,
                  out_store.open_output_stream(f"{new}/{written}", compression=None) as out):
                for record in split_records(_inflated(whole)):
                    squeeze = zlib.compressobj(6, wbits=31)
                    member = squeeze.compress(record) + squeeze.flush()
                    out.write(member)
                    identity = re.search(rb"\r\nWARC-Record-ID:\s*(\S+)", record)
                    index.append(f"{at} {len(member)} {identity[1].decode() if identity else '-'}\n")
                    at += len(member)
            with out_store.open_output_stream(f"{new}/{written}.idx", compression=None) as out:
                out.write("".join(index).encode())
            yield pa.RecordBatch.from_pydict({"archive": [written], "records": pa.array([len(index)], pa.int64())})

    return archives.select("archive").mapInArrow(rewrite, WRITTEN)


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([\w-]+):\s*(.*)$", head.decode().replace("\r", ""), re.MULTILINE))
    http, _, rest = block.partition(b"\r\n\r\n")
    payload = rest[:-4] if fields["WARC-Type"] == "response" else None
    number = {k: re.search(r"urn:page:(\d+|-\d+)>", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if payload is not None and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {"page_id": int(m[1]) if (m := number["WARC-Record-ID"]) else None,
            "url": urllib.parse.unquote(u) if (u := fields.get("WARC-Target-URI")) is not None else None, "payload": payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest.hex(),
            "record_type": fields["WARC-Type"], "refers_to": int(m[1]) if (m := number["WARC-Refers-To"]) else None}


def read(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of normalised archives, each fetched by its offset and checked against its digest."""
    types = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{path}/{name}.idx", compression=None) as f:
                index = [tuple(map(int, line.split()[:2])) for line in f.read().splitlines()]
            rows, size = [], 0
            with store.open_input_file(f"{path}/{name}") as members:
                for offset, length in index:
                    rows.append(_parse(zlib.decompress(members.read_at(length, offset), 31)))
                    size += len(rows[-1]["payload"] or b"")
                    if not payloads:
                        rows[-1]["payload"] = None
                    if size > 8 * CHUNK or offset + length == index[-1][0] + index[-1][1]:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(types))
                        rows, size = [], 0

    return archives.select("archive").mapInArrow(records, RECORDS)


def archive_pages(pages: DataFrame) -> tuple[DataFrame, str]:
    """Store pages as normalised archives; returns the table of archives and their folder."""
    space = Workspace(pages.sparkSession, "archives")
    whole, members = space.table_path("whole"), space.table_path("members")
    written = space.write(write(resolve_revisits(pages), whole), "written")
    spread = written.repartition(max(1, written.count()))
    normal = space.write(normalise(spread, whole, members), "normalised")
    store, path = filesystem(whole)
    for row in written.toLocalIterator():  # the streams made above, now rewritten
        store.delete_file(f"{path}/{row.archive}")
    return normal, members
