"""Web archives (WARC) with a two-level index of captures.

Every task writes its pages into archive files of its own in a shared folder,
one compressed member per record, and reports where each record lies. Only the
reports of tasks that succeeded reach the index, so a repeated task leaves an
unused file at worst.

The index sorts captures by URL with the host reversed. Each part of it is a file
of compressed blocks, followed by a sparse directory with every block's first and
last key. A lookup finds the part, searches its directory, unpacks one block,
searches that and reads just the record's byte range.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.plans.materialize import Workspace

#: Payloads of at least this size are stored once.
SMALLEST_REPEAT = 1000
BLOCK_LINES = 1000
FILE_BYTES = 1 << 30
RANGE_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
PART = "name string, first string, last string, at long, length long"
CAPTURE = "page_id long, url string, file string, offset long, length long"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
RECORD_COLUMNS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


class Archive(NamedTuple):
    """``captures`` says where each record lies; ``index`` has one row per part of the index."""

    captures: DataFrame
    index: DataFrame


def archive_folder(work: Workspace) -> str:
    """Where the archive files lie, as a URI."""
    return ("file://" if work.folder.startswith("/") else "") + f"{work.folder}/archives"


def url_key(url: str | None) -> str:
    """Sort key: host labels reversed, then path and query; all pages of a site lie together."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").lower()
    except ValueError:
        return url or ""
    rest = parts.path + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + (rest or "/")


def record(page, url, payload: bytes, digest: str, size: int, refers_to, date: str) -> bytes:
    """One archive record; a revisit holds the HTTP header alone."""
    name = lambda page: f"<urn:x-page:{'' if page is None else page}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}", f"WARC-Record-ID: {name(page)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """A record's page, payload, size, digest, type and the page it refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(found) if (found := fields[name][12:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "payload": None if revisit else payload, "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To") if revisit else None}


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        store.create_dir(path)
        out, name, at = None, None, 0
        try:
            for batch in batches:
                places = []
                columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "size", "refers_to")]
                for row in range(batch.num_rows):
                    if out is None or at > FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    member = packer.compress(record(*(c[row].as_py() for c in columns), date)) + packer.flush()
                    out.write(member)
                    places.append((name, at, len(member)))
                    at += len(member)
                files, offsets, lengths = zip(*places) if places else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [columns[0], columns[1], pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    ["page_id", "url", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()
    return run


def _place(entry: list) -> tuple:
    """Where an index entry (key, page_id, ...) sorts; rows without a page id come first."""
    return entry[0], entry[1] is not None, entry[1] or 0


def _pack(value) -> bytes:
    return zlib.compress(json.dumps(value).encode())


def _unpack(data: bytes):
    return json.loads(zlib.decompress(data))


def _write_index(folder: str):
    """One index file per sorted partition: blocks, then the directory (first, last, offset, length)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        out, name, at, directory = None, f"{uuid.uuid4().hex}.index", 0, []
        try:
            for batch in batches:
                for i in range(0, batch.num_rows, BLOCK_LINES):
                    entries = [list(row.values()) for row in batch.slice(i, BLOCK_LINES).to_pylist()]
                    block = _pack(entries)
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(block)
                    directory.append((_place(entries[0]), _place(entries[-1]), at, len(block)))
                    at += len(block)
            if directory:
                last = _pack(directory)
                out.write(last)
                yield pa.RecordBatch.from_pylist([{"name": name, "first": json.dumps(directory[0][0]), "last": json.dumps(directory[-1][1]),
                                                   "at": at, "length": len(last)}])
        finally:
            if out is not None:
                out.close()
    return run


def write_archive(pages: DataFrame, work: Workspace, date: str | None = None) -> Archive:
    """Write a record per row of ``pages`` (page_id, url, html) and index them.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of at
    least ``SMALLEST_REPEAT`` bytes, the one with the largest page_id is stored;
    the others become revisit records that refer to it. Rows without a page id or
    URL, and repeated rows, get a record each.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    stored = rows.where(F.col("size") >= SMALLEST_REPEAT).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    # Small pages are never looked up; their ids spread them over the tasks.
    repeated = stored.where("n > 1").select(F.col("digest").alias("match"), "stored")
    match = F.when(F.col("size") >= SMALLEST_REPEAT, F.col("digest")).otherwise(F.coalesce(F.col("page_id").cast("string"), "digest"))
    rows = rows.withColumn("match", match).join(repeated, "match", "left").select(
        "page_id", "url", "payload", "digest", "size",
        F.when(F.col("stored") != F.coalesce("page_id", F.lit(-1)), F.col("stored")).alias("refers_to"))
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = work.keep(rows.mapInArrow(_write(archive_folder(work), date), CAPTURE))
    ordered = captures.select(_key().alias("key"), "page_id", "url", "file", "offset", "length").orderBy("key", "page_id")
    return Archive(captures, work.keep(ordered.mapInArrow(_write_index(archive_folder(work)), PART)))


def _key() -> Column:
    return F.pandas_udf(lambda urls: urls.map(url_key), "string")(F.coalesce("url", F.lit("")))


def _covering(spans: list, wanted: tuple) -> Iterator[int]:
    """Numbers of the sorted spans (first, last, ...) that may hold ``wanted``, a place or just its key."""
    i = bisect_left(spans, wanted, key=lambda span: span[1])
    while i < len(spans) and spans[i][0][:len(wanted)] <= wanted:
        yield i
        i += 1


def _wanted(row: tuple) -> tuple:
    """The place of a wanted (key, page_id), or its key alone."""
    return _place(row) if len(row) > 1 else row


def _assign(parts: list):
    """The parts of the index that may hold each wanted row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            hits = [(i, part) for i, row in enumerate(rows) for part in _covering(parts, _wanted(row))]
            chosen = pa.array([i for i, _ in hits], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([part for _, part in hits], pa.int64()), *(c.take(chosen) for c in batch.columns)],
                                             ["part", *batch.schema.names])
    return run


def _search(folder: str, parts: list):
    """Index entries of the wanted rows (part, key[, page_id]), which come sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        opened, source, directory, unpacked, entries = None, None, [], None, []

        def read(at, length):
            source.seek(at)
            return _unpack(source.read(length))

        for batch in batches:
            found = []
            for part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if part != opened:
                    _, _, name, at, length = parts[part]
                    opened, source, unpacked = part, store.open_input_file(f"{path}/{name}"), None
                    directory = [(tuple(first), tuple(last), *rest) for first, last, *rest in read(at, length)]
                wanted = _wanted(tuple(row))
                for block in _covering(directory, wanted):
                    if block != unpacked:
                        unpacked, entries = block, read(*directory[block][2:])
                    at = bisect_left(entries, wanted, key=_place)
                    while at < len(entries) and _place(entries[at])[:len(wanted)] == wanted:
                        found.append(entries[at][1:])
                        at += 1
            columns = list(zip(*found)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "url", "file", "offset", "length"])
    return run


def _read(folder: str, payloads: bool):
    columns = pa.schema([c for c in RECORD_COLUMNS if payloads or c.name != "payload"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            found, held = [], 0
            for row in batch.select(["url", "file", "offset", "length"]).to_pylist():
                if row["file"] != name:
                    name, source = row["file"], store.open_input_file(f"{path}/{row['file']}")
                source.seek(row["offset"])
                found_record = parse(zlib.decompress(source.read(row["length"]), 31)) | {"url": row["url"]}
                if not payloads:
                    del found_record["payload"]
                found.append(found_record)
                held += found_record["payload_bytes"] * payloads
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(found, columns)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, columns)
    return run


def look_up(archive: Archive, work: Workspace, wanted: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the wanted pages, found through the index and read by byte range.

    ``wanted`` has a ``url`` and, to tell captures of one URL apart, may have a
    ``page_id``. Repeated rows count once; every record that matches is returned, so
    pages archived twice come twice. Pages that are not in the archive give no row.
    Every record is read whole and checked against its digest; without ``payloads`` that
    column is left out.
    """
    folder = archive_folder(work)
    # One row per index file, so their number is that of the tasks that wrote the index.
    parts = sorted((tuple(json.loads(p.first)), tuple(json.loads(p.last)), p.name, p.at, p.length) for p in archive.index.collect())
    page = [F.col("page_id").cast("long").alias("page_id")] if "page_id" in wanted.columns else []
    targets = wanted.select(_key().alias("key"), *page).distinct()

    placed = targets.mapInArrow(_assign(parts), "part long, key string" + (", page_id long" if page else ""))
    order = ["part", "key", *(["page_id"] if page else [])]
    places = placed.repartition("part").sortWithinPartitions(*order).mapInArrow(_search(folder, parts), CAPTURE)
    # The rows are small, what they point to is not: the number of tasks follows the archive's bytes.
    size = archive.captures.agg(F.sum("length")).first()[0] or 0
    places = places.repartition(size // RANGE_BYTES + 1, "file", F.floor(F.col("offset") / RANGE_BYTES)).sortWithinPartitions("file", "offset")
    schema = RECORD if payloads else RECORD.replace("payload binary, ", "")
    return places.mapInArrow(_read(folder, payloads), schema)


def read_archive(archive: Archive, work: Workspace, urls: list[str] | None = None) -> DataFrame:
    """Records of the given URLs, or all."""
    if urls is None:
        return look_up(archive, work, archive.captures.select("url", "page_id"))
    return look_up(archive, work, archive.captures.sparkSession.createDataFrame([(url,) for url in urls], "url string"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the table ``pages`` of the folder ``base`` and look every page up again."""
    work = Workspace(spark, "archive")
    pages = spark.read.parquet(f"{base}/pages.parquet")
    found = look_up(write_archive(pages, work), work, pages.select("url", "page_id"), payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
