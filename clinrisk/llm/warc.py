"""Write pages to WARC archives and read them back through a capture index.

Archives hold one compressed record each page, so any record can be read alone.
The index has two levels: captures sorted by reversed-host URL key lie in
compressed blocks, and a sparse directory has the first key of every block.  A
look-up searches the directory and then the block by bisection, and only then
reads the record's byte range.  All files go to the shared storage, under names
of their own for each attempt of a task, so a repeated task disturbs nothing.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.storage import kept
from clinrisk.session import new_run_dir

BLOCK_CAPTURES = 3000
#: Captures that a look-up hands on at once.
FOUND_ROWS = 3000
#: Neighbouring records are read together up to this size.
READ_BYTES = 8 << 20
GZIP = 31

_CAPTURES = "key string, id long, file string, offset long, length long"
_RECORDS = "id long, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """The host's labels reversed, then path and query: ``org,example)/a?b=1``."""
    match = re.match(r"(?s)[^:/?#]*://([^/?#]*)(.*)", url or "")
    if not match:
        return ")" + (url or "")
    host = match[1].rpartition("@")[2].lower()
    return ",".join(reversed(host.split("."))) + ")" + match[2]


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(id_: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{id_}>", "WARC-Date": date,
            "WARC-Target-URI": re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url or ""),
            "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Read one record; the digest of a response is worked out from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])

    def page(name: str) -> int | None:
        return int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None

    revisit = fields["WARC-Type"] == "revisit"
    return {"id": page("WARC-Record-ID"), "url": re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), fields["WARC-Target-URI"]),
            "payload": None if revisit else payload.decode(), "payload_bytes": full if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else _digest(payload),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    store, path = _storage(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def _compressed(data: bytes) -> bytes:
    pack = zlib.compressobj(4, zlib.DEFLATED, GZIP)
    return pack.compress(data) + pack.flush()


def _archived(folder: str, date: str):
    """Write a partition's pages to one archive; one capture each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, at = None, None, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    name, out = _new_file(folder, ".warc.gz")
                data = _compressed(_record(row["id"], row["url"], (row["payload"] or "").encode(), row["refers_to"], date))
                out.write(data)
                rows.append((url_key(row["url"]), row["id"], name, at, len(data)))
                at += len(data)
            yield _batch(rows, _CAPTURES)
        if out is not None:
            out.close()
    return run


_ARROW = {"string": pa.string(), "long": pa.int64()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(columns, kinds, strict=True)], names=list(names))


def _indexed(folder: str):
    """Write a sorted partition of captures as one index file: blocks, then their
    directory.  Gives the file with its first and last key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, at, directory, waiting, last = None, None, 0, [], [], None

        def flush() -> None:
            nonlocal at, waiting
            data = _compressed(json.dumps(waiting).encode())
            out.write(data)
            directory.append((waiting[0][0], at, len(data)))
            at, waiting = at + len(data), []

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, out = _new_file(folder, ".index")
                waiting.append(tuple(row.values()))
                last = row["key"]
                if len(waiting) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            if waiting:
                flush()
            data = _compressed(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield _batch([(name, directory[0][0], last, at, len(data))], "file string, first string, last string, offset long, length long")
    return run


@dataclass(frozen=True)
class Archive:
    """Where an archive's index files lie: file, first key, last key, and the byte
    range of the block directory in it.  There is one for each task that wrote."""

    files: tuple[tuple[str, str, str, int, int], ...]


def write_archive(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                  text_col: str = "html", least_bytes: int = 0) -> Archive:
    """Write one record per page below ``folder`` and index them.

    Of pages with equal payloads of at least ``least_bytes``, that with the least id
    is a response and the others revisit it.  A null payload counts as empty; a null
    url is kept as an empty one.  Pages without id are left out, as nothing could
    name them.  ``date`` is the capture time in the form 2030-01-01T00:00:00Z.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(text_col, F.lit("")).alias("payload"))
    digest = F.when(F.octet_length("payload") >= least_bytes, F.unhex(F.sha1("payload")))
    copies = rows.select("id", digest.alias("digest")).groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n"))
    marked = rows.withColumn("digest", digest).join(copies.where("n > 1 and digest is not null").drop("n"), "digest", "left")
    final = marked.select("id", "url", "payload", F.when(F.col("original") < F.col("id"), F.col("original")).alias("refers_to"))
    captures = kept(final.mapInArrow(_archived(f"{folder}/archive", date), _CAPTURES))
    ordered = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    files = kept(ordered.mapInArrow(_indexed(f"{folder}/index"), "file string, first string, last string, offset long, length long"))
    return Archive(tuple(sorted((tuple(r) for r in files.collect()), key=lambda r: (r[1], r[2]))))


def _sent_to_files(archive: Archive):
    """Pair each wanted key with the index files whose range includes it."""
    files = archive.files

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column(0).to_pylist():
                key = url_key(url)
                low = bisect_left(files, key, key=lambda f: f[2])
                rows += [(key, f[0], f[3], f[4]) for f in files[low : bisect_right(files, key, key=lambda f: f[1])]]
            yield _batch(rows, "key string, index string, offset long, length long")
    return run


def _found(index: str, at: int, length: int, keys: Iterable[str]) -> Iterator[tuple]:
    """Captures of sorted keys: bisect the directory, then the block."""
    store, path = _storage(index)
    with store.open_input_file(path) as file:
        def read(offset: int, size: int) -> list:
            return json.loads(zlib.decompress(file.read_at(size, offset), GZIP))

        directory = read(at, length)
        now, block = -1, []
        for key in keys:
            n = max(0, bisect_left(directory, key, key=lambda d: d[0]) - 1)
            while n < len(directory) and directory[n][0] <= key:
                if n != now:
                    now, block = n, read(*directory[n][1:])
                low = bisect_left(block, key, key=lambda c: c[0])
                yield from map(tuple, block[low : bisect_right(block, key, key=lambda c: c[0])])
                n += 1


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by index file and key; captures leave as they are found."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for index, own in groupby(rows, itemgetter("index", "offset", "length")):
        for found in batched(_found(*index, map(itemgetter("key"), own)), FOUND_ROWS):
            yield _batch(list(found), _CAPTURES)


def _ranges(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Join records that lie side by side into one read."""
    run: list[dict] = []
    for row in rows:
        if run and (row["file"] != run[0]["file"] or row["offset"] != run[-1]["offset"] + run[-1]["length"]
                    or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _read(payloads: bool):
    """Rows come sorted by archive file and offset."""
    schema = pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in _RECORDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for rows in _ranges(row for batch in batches for row in batch.to_pylist()):
            if rows[0]["file"] != name:
                name = rows[0]["file"]
                store, path = _storage(name)
                file = store.open_input_file(path)
            start = rows[0]["offset"]
            data = memoryview(file.read_at(rows[-1]["offset"] + rows[-1]["length"] - start, start))
            records = [parse_record(zlib.decompress(data[r["offset"] - start : r["offset"] - start + r["length"]], GZIP)) for r in rows]
            yield pa.RecordBatch.from_pylist([r if payloads else r | {"payload": None} for r in records], schema)
    return run


def read_captures(archive: Archive, urls: DataFrame, url_col: str = "url", payloads: bool = True) -> DataFrame:
    """Every record of the given urls: id, url, payload, payload_bytes,
    payload_digest, record_type, refers_to.

    Repeated urls count once, and a url without capture gives no row.  Revisits
    have no payload of their own, but the size and digest of the one they refer to.
    """
    keys = urls.select(F.coalesce(url_col, F.lit("")).alias("url")).distinct().mapInArrow(
        _sent_to_files(archive), "key string, index string, offset long, length long").distinct()
    captures = keys.repartitionByRange("index", "key").sortWithinPartitions("index", "key").mapInArrow(_looked_up, _CAPTURES)
    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(_read(payloads), _RECORDS)


def new_archive_folder(spark) -> str:
    """A fresh folder for an archive on the cluster's shared storage."""
    return new_run_dir(spark, "archive")
