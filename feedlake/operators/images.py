"""Fetching and storing photos.

Fetching is the one place where work leaves the JVM: each task takes a batch
of links (``mapInPandas``), fetches them one by one with a time limit and a pause
between network requests, and emits a status row per link instead of failing.
All links of a host wait in one task, in turn with those of other hosts, so a host
gets no more requests however many tasks run.

Storing writes one file per (label, photo id) through ``pyarrow.fs`` (local
disk, HDFS or object stores by URI): bytes go to a temporary name that is
then renamed over the target, so readers never see a half-written image and
a re-run task simply replaces the file.
"""

from __future__ import annotations

import base64
import threading
import time
import urllib.error
import urllib.request
import uuid

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.common import is_unsafe_label
from feedlake.operators.links import IMAGE_SUFFIX, image_path
from feedlake.session import materialize

DEFAULT_SCHEMES = ("http", "https")
READ_BYTES = 64 * 1024
HELD_BYTES = 32 * 1024 * 1024


def _decode_data_url(link: str) -> bytes:
    header, _, data = link.partition(",")
    if header.endswith(";base64"):
        return base64.b64decode(data)
    return data.encode("utf-8")


def _request(link: str, timeout: float, deadline: float) -> tuple[str, str | None, bytes | None]:
    try:
        with urllib.request.urlopen(link, timeout=timeout) as resp:
            body = bytearray()
            while part := resp.read1(READ_BYTES):
                body += part
                if time.monotonic() > deadline:
                    return "failed", f"not complete after {timeout:g} seconds", None
        return "ok", None, bytes(body)
    except urllib.error.HTTPError as exc:
        return "http_error", f"HTTP {exc.code}", None
    except Exception as exc:
        return "failed", f"{type(exc).__name__}: {exc}", None


def _fetch_one(link: str, timeout: float) -> tuple[str, str | None, bytes | None]:
    """One request; ``timeout`` bounds it as a whole, from connecting to the last byte,
    however slowly headers or bytes arrive."""
    found: list = []
    deadline = time.monotonic() + timeout
    # A server can hold a request for ever before its headers end, so it is waited for from outside.
    request = threading.Thread(target=lambda: found.append(_request(link, timeout, deadline)), daemon=True)
    request.start()
    request.join(timeout)
    return found[0] if found else ("failed", f"not complete after {timeout:g} seconds", None)


HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def deal_by_host(links: DataFrame, partitions: int | None = None) -> DataFrame:
    """All links of a host in one partition, in turn with those of its other hosts; links
    without a host are spread over all."""
    host = F.lower(F.regexp_extract("link", HOST, 1))
    queue = F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64("link", "id", "id_increment"))
    partitions = partitions or links.sparkSession.sparkContext.defaultParallelism
    return links.repartition(partitions, queue).sortWithinPartitions(F.xxhash64("link", "id_increment"))


def _is_unsafe(target) -> bool:
    return target is None or "/" in target or "\\" in target or ".." in target


def make_fetcher(allowed_schemes=DEFAULT_SCHEMES, timeout: float = 30.0,
                 pause: float = 0.2):
    """A ``mapInPandas`` function turning link rows into fetch results.

    Each task keeps at least ``pause`` seconds between its network requests;
    ``data:`` links are decoded in place.
    """
    allowed = tuple(s.lower() for s in allowed_schemes)
    last_request = [0.0]

    def one(target, link) -> tuple[str, str | None, bytes | None]:
        if _is_unsafe(target):
            return "rejected", "unsafe label", None
        if link is None:
            return "rejected", "no link", None
        scheme = link.split(":", 1)[0].lower() if ":" in link else ""
        if scheme not in allowed:
            return "rejected", f"scheme not allowed: {scheme or 'none'}", None
        if scheme == "data":
            try:
                return "ok", None, _decode_data_url(link)
            except ValueError as exc:
                return "failed", f"bad data link: {exc}", None
        wait = pause - (time.monotonic() - last_request[0])
        if wait > 0:
            time.sleep(wait)
        last_request[0] = time.monotonic()
        return _fetch_one(link, timeout)

    def fetch(batches):
        for pdf in batches:
            results, first, held = [], 0, 0
            for i, (target, link) in enumerate(zip(pdf["target"], pdf["link"])):
                results.append(one(target, link))
                held += len(results[-1][2] or b"")
                # Images leave the task as soon as they add up, so it holds few at a time.
                if held >= HELD_BYTES or i == len(pdf) - 1:
                    yield with_results(pdf.iloc[first:i + 1], results)
                    results, first, held = [], i + 1, 0

    def with_results(pdf, results):
        out = pdf.copy()
        for col in ("id", "id_increment"):
            out[col] = out[col].astype("Int64")
        out["status"] = [r[0] for r in results]
        out["error"] = [r[1] for r in results]
        out["content"] = [r[2] for r in results]
        return out

    return fetch


_STATUS_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("content", T.BinaryType()),
]


def fetch_images(links: DataFrame, allowed_schemes=DEFAULT_SCHEMES, partitions: int | None = None,
                 carry: tuple[str, ...] = (), **fetch_options) -> DataFrame:
    """One status row per input link: ``ok`` with the bytes, ``http_error``,
    ``failed`` or ``rejected`` (unsafe label or scheme).  ``carry`` names
    extra input columns passed through unchanged."""
    src = deal_by_host(links.select("target", "id", "id_increment", "link", *carry), partitions)
    schema = T.StructType(src.schema.fields + _STATUS_FIELDS)
    return src.mapInPandas(make_fetcher(allowed_schemes, **fetch_options), schema)


# ---------------------------------------------------------------- file store

def _filesystem(root_uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(root_uri)


def make_writer(root_uri: str):
    """A ``mapInPandas`` function writing each row's content to its relative
    path below ``root_uri`` by temporary file and rename."""

    def write(batches):
        filesystem, base = _filesystem(root_uri)
        base = base.rstrip("/")
        made: set[str] = set()
        for pdf in batches:
            written = []
            for rel, content in zip(pdf["rel_path"], pdf["content"]):
                final = f"{base}/{rel}"
                folder = final.rsplit("/", 1)[0]
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = f"{folder}/.tmp-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(bytes(content))
                filesystem.move(tmp, final)
                written.append(True)
            out = pdf.drop(columns=["content"]).copy()
            out["written"] = written
            yield out

    return write


def newest_images(stored: DataFrame) -> DataFrame:
    """Of ``stored`` images with their ``place`` (see :mod:`feedlake.sources.tables`) one per
    (label, photo id): the highest insert id, then the larger link, then the larger content.

    The choice is made among keys and digests.  Bytes are compared only where the same link
    gave different ones, and otherwise read once, for the rows chosen.
    """
    keys = ["target", "id", "id_increment", "link"]
    versions = (stored.select(*keys, "place", F.sha2("content", 256).alias("digest")).groupBy(*keys)
                .agg(F.min("place").alias("place"), (F.min("digest") != F.max("digest")).alias("contested")))
    chosen = materialize(versions.groupBy("target", "id").agg(F.max_by(F.struct("place", "contested", "id_increment", "link"), F.struct("id_increment", "link")).alias("c"))
                         .select("target", "id", "c.*"), "chosen-images")
    contested = chosen.where("contested").select(*(F.col(k).alias(f"_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    settled = stored.join(contested, same).groupBy(*keys).agg(F.max_by("place", "content").alias("place"))
    places = chosen.where(~F.col("contested")).select("place").unionByName(settled.select("place"))
    return stored.join(places, "place", "left_semi")


def labelled_images(stored: DataFrame, posts: DataFrame, labels: tuple[str, ...] = ("painting", "photo")) -> DataFrame:
    """Every usable image of the ``labels`` with the community, date, text and likes of the
    post it was last stored for (null when that post is not stored)."""
    usable = stored.where((F.col("status") == "ok") & (F.length("content") > 0) & F.col("target").isin(*labels))
    about = posts.select("id_increment", "domain", "date", "text", "likes_count")
    return (newest_images(usable).select("target", "id", "id_increment", "path", "content").join(about, "id_increment", "left")
            .select("target", "id", "id_increment", "path", "domain", "date", "text", "likes_count", "content"))


def write_winners(stored: DataFrame) -> DataFrame:
    """Rows worth writing: status ``ok``, content present, a safe label; one per
    (label, photo id) by :func:`newest_images`."""
    ok = stored.where((F.col("status") == "ok") & F.col("content").isNotNull() & ~is_unsafe_label(F.col("target")))
    return newest_images(ok).select("target", "id", "id_increment", "link", "content")


def write_images(stored: DataFrame, root_uri: str, display_root: str | None = None,
                 suffix: str = IMAGE_SUFFIX) -> DataFrame:
    """Write the winning image of every (label, photo id) to
    ``root/<label><suffix>/img_<id>.jpg``, replacing earlier files.

    Returns ``(target, id, path, n_bytes, md5)``; ``path`` uses
    ``display_root`` (default: the root itself).  Files are written when the
    result is evaluated.
    """
    w = write_winners(stored)
    rel = F.concat(F.col("target"), F.lit(suffix + "/img_"), F.col("id").cast("string"), F.lit(".jpg"))
    prepared = w.select("target", "id", rel.alias("rel_path"),
                        F.length("content").cast("long").alias("n_bytes"), F.md5("content").alias("md5"), "content")
    out_schema = T.StructType([
        T.StructField("target", T.StringType()), T.StructField("id", T.LongType()),
        T.StructField("rel_path", T.StringType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("md5", T.StringType()), T.StructField("written", T.BooleanType())])
    done = prepared.mapInPandas(make_writer(root_uri), out_schema)
    shown = (display_root or root_uri).rstrip("/")
    return done.select("target", "id", image_path(F.col("target"), F.col("id"), shown, suffix).alias("path"),
                       "n_bytes", "md5")


def make_fetch_and_store(root_uri: str, display_root: str | None = None, suffix: str = IMAGE_SUFFIX,
                         allowed_schemes=DEFAULT_SCHEMES, **fetch_options):
    """One pass per task: fetch each link, then write the bytes of every ``ok``
    row to its file.  ``path`` is set only for written rows."""
    fetch = make_fetcher(allowed_schemes, **fetch_options)
    shown = (display_root or root_uri).rstrip("/")

    def run(batches):
        filesystem, base = _filesystem(root_uri)
        base = base.rstrip("/")
        made: set[str] = set()
        for out in fetch(batches):
            paths = []
            for target, pid, status, content in zip(out["target"], out["id"], out["status"], out["content"]):
                if status != "ok" or content is None or pd.isna(pid):
                    # Nothing fetched, or no photo id to name the file by.
                    paths.append(None)
                    continue
                rel = f"{target}{suffix}/img_{int(pid)}.jpg"
                final = f"{base}/{rel}"
                folder = final.rsplit("/", 1)[0]
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = f"{folder}/.tmp-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(tmp) as fh:
                    fh.write(bytes(content))
                filesystem.move(tmp, final)
                paths.append(f"{shown}/{rel}")
            out = out.copy()
            out["path"] = paths
            yield out

    return run


def fetch_and_store(links: DataFrame, root_uri: str, display_root: str | None = None,
                    suffix: str = IMAGE_SUFFIX, allowed_schemes=DEFAULT_SCHEMES,
                    partitions: int | None = None, carry: tuple[str, ...] = (), **fetch_options) -> DataFrame:
    """Fetch every link and store the ``ok`` ones as files; one status row per
    link with the stored-images columns (plus ``carry`` columns)."""
    src = deal_by_host(links.select("target", "id", "id_increment", "link", *carry), partitions)
    schema = T.StructType(src.schema.fields + _STATUS_FIELDS + [T.StructField("path", T.StringType())])
    out = src.mapInPandas(
        make_fetch_and_store(root_uri, display_root, suffix, allowed_schemes, **fetch_options), schema)
    return out.select("target", "id", "id_increment", "link", "path", "status", "error", "content", *carry)
