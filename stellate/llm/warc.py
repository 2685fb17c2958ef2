"""Web archives: writing, normalising and reading WARC files.

The writer streams records into whole-file gzip archives. Those can only be
read from the start, so the normaliser inflates each archive once, writes every
record again as a gzip member of its own, and puts an index of the members'
offsets beside it. The reader then fetches any range of records by itself.

Archives live in a folder that all executors share. A task writes under a name
of its own and reports it when done, so a repeated task leaves no half record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import checkpoint, ensure_checkpoint_dir
from ..sources.tables import read_table

# Equal payloads of fewer bytes are stored again; a reference would save nothing.
LEAST_SHARED = 1000
_CHUNK = 1 << 20
# Compressed bytes inflated at once. What follows a gzip member is copied, so this stays small for archives of many short ones.
_PIECE = 1 << 14
# Bytes of archive that one read covers.
_RANGE = 8 << 20
_MOST_TASKS = 20_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and its path there. Spark's names for S3 are taken as well."""
    folder = re.sub(r"^s3[an]://", "s3://", folder)
    local = re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^file:/+", "/", folder))
    return (pyarrow.fs.LocalFileSystem(), local) if local.startswith("/") else pyarrow.fs.FileSystem.from_uri(folder)


def with_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_bytes, payload_digest and refers_to.

    Of equal payloads with ``least`` bytes or more, the largest page_id is kept and the others
    refer to it; refers_to is NULL for all that are kept. NULL html is an empty payload.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = pages.select("page_id", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"))
    large = checkpoint(digests.where(F.col("size") >= least))
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.first("size").alias("size"), F.count("*").alias("n")).where("n > 1")
    # With the size as second key both sides exchange rows, so that a very frequent payload can be split.
    revisits = large.join(kept, ["digest", "size"]).where("page_id <> refers_to").select("page_id", "refers_to")
    # While the ids are few enough to send around, the payloads stay where they are.
    return pages.join(small_side(checkpoint(revisits)), "page_id", "left").select("page_id", "url", "payload", "refers_to")


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind, block = ("response", _HTTP + payload) if refers_to is None else ("revisit", _HTTP)
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", f"Payload-Length: {len(payload)}", "Content-Type: application/http;msgtype=response",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, refers_to) to gzip archives in ``folder``; returns their paths."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        path, out, pack = f"{root}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, wbits=31)
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                out = out or store.open_output_stream(path, compression=None)
                out.write(pack.compress(_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)))
        if out:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    return checkpoint(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "path string"))


def _inflated(data: pa.NativeFile, name: str) -> Iterator[bytes]:
    """The content of all gzip members of a file, in parts."""
    inflate = None
    while chunk := data.read(_CHUNK):
        for k in range(0, len(chunk), _PIECE):
            piece = chunk[k : k + _PIECE]
            while piece:
                if inflate is None:
                    # Zeros may fill up the space behind a member.
                    piece = piece.lstrip(b"\0")
                    if not piece:
                        break
                    inflate = zlib.decompressobj(wbits=31)
                yield inflate.decompress(piece, _CHUNK)
                piece = inflate.unconsumed_tail
                if inflate.eof:
                    piece, inflate = inflate.unused_data, None
    if inflate is not None:
        raise ValueError(f"{name} ends inside a gzip member")


class _Records:
    """Splits inflated archive bytes into whole records as they come."""

    def __init__(self):
        self.held, self.need = bytearray(), 0

    def feed(self, data: bytes) -> Iterator[bytes]:
        self.held += data
        at = 0
        while len(self.held) - at >= self.need:
            if not self.need:
                end = self.held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                length = re.search(rb"(?i)\r\nContent-Length:\s*(\d+)", self.held[at : end + 2])
                self.need = end - at + 4 + int(length[1]) + 4
                continue
            yield bytes(self.held[at : at + self.need])
            at, self.need = at + self.need, 0
        del self.held[:at]


def normalise(paths: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives, of one member or of many, with a gzip member for each record.

    An archive that ends inside a member or a record is an error.
    Beside every archive goes ``<archive>.idx``, a line for each record with its offset, length
    and id. Returns (path, offset, length): ranges of whole members that cover all archives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for source in (p for batch in batches for p in batch.column(0).to_pylist()):
            path = re.sub(r"\.warc\.gz$", "", source) + f"-{uuid.uuid4().hex[:8]}.members.warc.gz"
            at, began, ranges, records = 0, 0, [], _Records()
            with (
                store.open_input_stream(source, compression=None) as data, store.open_output_stream(path, compression=None) as out,
                store.open_output_stream(f"{path}.idx", compression=None) as index,
            ):
                for part in _inflated(data, source):
                    for record in records.feed(part):
                        pack = zlib.compressobj(1, wbits=31)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        index.write(b"%d %d %s\n" % (at, len(member), re.search(rb"WARC-Record-ID: (\S+)", record)[1]))
                        at += len(member)
                        if at - began >= _RANGE:
                            ranges.append((path, began, at - began))
                            began = at
                if records.held:
                    raise ValueError(f"{source} ends inside a record")
            if at > began:
                ranges.append((path, began, at - began))
            columns = zip(*ranges) if ranges else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["path", "offset", "length"])

    return checkpoint(paths.mapInArrow(run, "path string, offset long, length long"))


def _fields(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    names = dict(re.findall(r"\r\n([^:\r\n]+): ([^\r\n]*)", head.decode()))
    number = lambda name: int(names[name].rpartition(":")[2].rstrip(">")) if name in names else None
    if names["WARC-Type"] == "response":
        payload = rest[:-4].partition(b"\r\n\r\n")[2]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size, digest = int(names["Payload-Length"]), base64.b32decode(names["WARC-Payload-Digest"][5:]).hex()
    return number("WARC-Record-ID"), size, digest, names["WARC-Type"], number("WARC-Refers-To")


def read_archives(ranges: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of each record in the ranges.

    Sizes and digests of responses are taken from the bytes that were read.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for path, offset, length in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
            with store.open_input_file(path) as data:
                data.seek(offset)
                held, rows = data.read(length), []
            while held:
                inflate = zlib.decompressobj(wbits=31)
                rows.append(_fields(inflate.decompress(held)))
                # Copying the rest for each member would take quadratic time.
                held = memoryview(held)[len(held) - len(inflate.unused_data) :] if inflate.unused_data else b""
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # The ranges are a few bytes each; without a fixed number they would be merged into one task.
    tasks = max(1, min(ranges.count(), _MOST_TASKS))
    return ranges.repartition(tasks, F.xxhash64("path", "offset")).mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all stored pages and read the archives back. The archives are removed afterwards."""
    shared = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    written = write_archives(with_revisits(read_table(spark, folder, "pages")), shared)
    found = checkpoint(read_archives(normalise(written, shared), shared))
    store, root = _store(shared)
    store.delete_dir(root)
    return found
