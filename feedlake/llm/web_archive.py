"""Web pages in WARC archives, found again through a two-level capture index.

:func:`write_archives` writes one gzip member per page.  Of pages with equal payloads one
is a ``response``; the others are ``revisit`` records that refer to it and hold no payload.
:func:`write_index` sorts the captures by URL with the host reversed, so that a site's pages
lie together, and stores them in compressed blocks; each index file ends with a directory of
its blocks.  :func:`find_captures` searches the directories and then one block by bisection,
and :func:`read_captures` reads the byte ranges found.  Payloads are never shuffled, save
when repeated ones are too many to send to all tasks.

Every task writes files of new names, and only the index says which count: those of a lost
or repeated attempt are never read.

Defined results: a null html is an empty payload; a null or unusual URL is its own key;
pages without a ``page_id`` are always responses and keep their null; repeated rows are
written as often as they occur; other columns are ignored; no pages give no archives.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import materialize
from feedlake.sinks.tables import filesystem_for

LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
CAPTURES_IN_BLOCK = 3000
READ_BYTES = 4 << 20
TASK_BYTES = 64 << 20
NO_PAGE_ID = -(1 << 63)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_PARTS = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www[0-9]*\.)?([^/?#:]+)(?::[0-9]*)?([^#]*)"

CAPTURE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
CAPTURE_SQL = "key string, page_id long, file string, offset long, length long"


def url_key(url: Column) -> Column:
    """``https://www.news.example.org/a?b#c`` as ``org,example,news)/a?b``."""
    host, rest = F.regexp_extract(url, URL_PARTS, 1), F.regexp_extract(url, URL_PARTS, 2)
    reversed_host = F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")
    return F.coalesce(F.when(host != "", F.concat(reversed_host, F.lit(")"), F.when(rest == "", "/").otherwise(rest))), url, F.lit(""))


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages with the digest and size of their payload and, where it has ``least_bytes`` and
    occurs again under a larger ``page_id``, the ``original`` with the largest."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("n_bytes"))
    repeated = (sized.where((F.col("n_bytes") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
                .agg(F.max_by(F.struct(F.col("page_id").alias("original"), F.col("url").alias("original_url")), "page_id").alias("o"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "o.*"))
    # Stored first, so that its size is known: where it is small, whole pages stay in place.
    joined = sized.join(materialize(repeated, "repeated-payloads"), "digest", "left")
    revisits = F.col("original") != F.col("page_id")
    return joined.withColumn("original", F.when(revisits, F.col("original"))).withColumn("original_url", F.when(revisits, F.col("original_url")))


def _record(page: dict, date: str) -> bytes:
    header_url = lambda url: quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n".encode()
    block = http + (page["html"] or "").encode()
    name = uuid.uuid4().urn if page["page_id"] is None else f"urn:page:{page['page_id']}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if page['original'] is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {header_url(page['url'])}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page["original"] is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{page['original']}>",
                  f"WARC-Refers-To-Target-URI: {header_url(page['original_url'])}"]
    member = zlib.compressobj(wbits=31)
    return member.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page of ``mark_revisits`` below ``folder``; one row per capture with its place."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(folder)
        filesystem.create_dir(base, recursive=True)
        out, name, offset = None, None, 0
        for batch in batches:
            places = []
            for i in range(len(batch)):
                if out is None or offset > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = filesystem.open_output_stream(f"{base}/{name}", compression=None)  # members are compressed already
                page = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                member = _record(page, date)
                out.write(member)
                places.append((page["key"], NO_PAGE_ID if page["page_id"] is None else page["page_id"], name, offset, len(member)))
                offset += len(member)
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places), CAPTURE.types)], schema=CAPTURE)
        if out:
            out.close()

    html = F.when(F.col("original").isNull(), F.col("html"))
    rows = pages.select("page_id", "url", url_key(F.col("url")).alias("key"), html.alias("html"), "digest", "n_bytes", "original", "original_url")
    return materialize(rows.mapInArrow(write, CAPTURE_SQL), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted captures below ``folder``; one row per index file with its first
    capture and the place of its block directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(folder)
        blocks, waiting, offset, out = [], [], 0, None

        def flush(rows: list) -> int:
            data = zlib.compress(json.dumps(rows).encode())
            out.write(data)
            return len(data)

        def write_block(rows: list) -> int:
            length = flush(rows)
            blocks.append([*rows[0][:2], offset, length])
            return length

        for batch in batches:
            if out is None and len(batch):
                filesystem.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.index"
                out = filesystem.open_output_stream(f"{base}/{name}")
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            while len(waiting) >= CAPTURES_IN_BLOCK:
                offset += write_block(waiting[:CAPTURES_IN_BLOCK])
                del waiting[:CAPTURES_IN_BLOCK]
        if waiting:
            offset += write_block(waiting)
        if out:
            length = flush(blocks)
            out.close()
            yield pa.RecordBatch.from_pylist([dict(zip(CAPTURE.names, [*blocks[0][:2], name, offset, length]))], schema=CAPTURE)

    in_order = captures.select(CAPTURE.names).repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return materialize(in_order.mapInArrow(write, CAPTURE_SQL), "index-files")


class _IndexReader:
    """Finds captures in index files; the last directory and block read stay open, as wanted
    captures come in order."""

    def __init__(self, folder: str, files: list[tuple]):
        self.filesystem, self.base = filesystem_for(folder)
        self.files = files
        self.starts = [f[:2] for f in files]
        self.held: dict[str, tuple] = {}

    def _part(self, level: str, name: str, offset: int, length: int) -> tuple[list, list]:
        if self.held.get(level, (None,))[0] != (name, offset):
            with self.filesystem.open_input_file(f"{self.base}/{name}") as file:
                rows = json.loads(zlib.decompress(file.read_at(length, offset)))
            self.held[level] = (name, offset), [tuple(r[:2]) for r in rows], rows
        return self.held[level][1:]

    def find(self, wanted: tuple[str, int]) -> Iterator[tuple]:
        """Every capture of one key and page.  Equal ones may begin in the file and block
        before the first that starts with them."""
        for _, _, name, at, size in self.files[max(bisect.bisect_left(self.starts, wanted) - 1, 0):bisect.bisect_right(self.starts, wanted)]:
            starts, blocks = self._part("directory", name, at, size)
            for _, _, offset, length in blocks[max(bisect.bisect_left(starts, wanted) - 1, 0):bisect.bisect_right(starts, wanted)]:
                keys, rows = self._part("block", name, offset, length)
                yield from rows[bisect.bisect_left(keys, wanted):bisect.bisect_right(keys, wanted)]


def find_captures(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Places of all captures of the ``wanted`` pages (``key``, ``page_id``).  ``index`` has
    one row per index file, as many as the partitions that wrote it."""
    files = sorted(map(tuple, index.select(CAPTURE.names).collect()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _IndexReader(folder, files)
        for batch in batches:
            found = [place for key in zip(*(c.to_pylist() for c in batch.columns)) for place in reader.find(key)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), CAPTURE.types)], schema=CAPTURE)

    keys = wanted.select("key", F.coalesce("page_id", F.lit(NO_PAGE_ID)).alias("page_id")).distinct()
    return keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(search, CAPTURE_SQL)


def _parse(member: bytes) -> dict:
    head, rest = zlib.decompress(member, wbits=31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    if revisit:  # the HTTP header still tells the size of the payload left out
        n_bytes = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        n_bytes, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": n_bytes, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def read_captures(places: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records at ``places``, read in the order in which they lie in the archives.  A
    revisit has the size and digest of the payload that its ``refers_to`` holds."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * payloads)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(folder)
        name, start, data = None, 0, b""
        for batch in batches:
            records, held = [], 0
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name or offset < start or offset + length > start + len(data):
                    with filesystem.open_input_file(f"{base}/{file}") as archive:
                        data = archive.read_at(max(length, min(READ_BYTES, archive.size() - offset)), offset)
                    name, start = file, offset
                records.append(_parse(data[offset - start:offset - start + length]))
                held += records[-1]["payload_bytes"] if payloads else 1
                if held >= READ_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema=schema)
                    records, held = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    # A place is a few bytes but stands for a whole record, so tasks are dealt by the records' size.
    places = materialize(places.select("file", "offset", "length"), "places")
    total = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(places.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    in_order = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return in_order.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
                               + ", payload binary" * payloads)
