"""Writing the crawl's tables so that reruns and readers stay safe.

* The cursor table is kept as numbered snapshot versions
  (``<path>/version=<n>``).  A new version is written whole and becomes
  visible only once Spark's commit marks it complete; readers take the newest
  complete version, so they never see a half merge.  Offsets and timestamps of
  one round are published in the same version.
* The posts table is append-only, one folder per round id: writing the same
  round again replaces that folder, so a retried round adds nothing twice.
* Link files go to one folder per source table and batch id, with the same
  replace-on-rerun rule.

Folder listing uses ``pyarrow.fs`` and only touches metadata on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas


def filesystem_for(uri: str):
    """``(pyarrow filesystem, path)`` for a folder URI or plain path."""
    from pyarrow import fs
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        uri = "file://" + uri
    return fs.FileSystem.from_uri(uri)


def list_dirs(uri: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    from pyarrow import fs
    filesystem, base = filesystem_for(uri)
    info = filesystem.get_file_info(base)
    if info.type != fs.FileType.Directory:
        return []
    entries = filesystem.get_file_info(fs.FileSelector(base))
    return [e.base_name for e in entries if e.type == fs.FileType.Directory]


def _is_complete(uri: str) -> bool:
    from pyarrow import fs
    filesystem, base = filesystem_for(uri)
    return filesystem.get_file_info(base.rstrip("/") + "/_SUCCESS").type == fs.FileType.File


def exists(uri: str) -> bool:
    from pyarrow import fs
    filesystem, base = filesystem_for(uri)
    return filesystem.get_file_info(base).type != fs.FileType.NotFound


# ------------------------------------------------------------- cursor table

class CursorStore:
    """Versioned snapshots of the cursor table below ``path``."""

    _VERSION = re.compile(r"^version=(\d+)$")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_dirs(self.path):
            m = self._VERSION.match(name)
            if m and _is_complete(f"{self.path}/{name}"):
                found.append(int(m.group(1)))
        return sorted(found)

    def exists(self) -> bool:
        return bool(self.versions())

    def _version_path(self, n: int) -> str:
        return f"{self.path}/version={n:09d}"

    def read(self, version: int | None = None) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no cursor table at {self.path}")
        n = versions[-1] if version is None else version
        return self.spark.read.schema(schemas.COMMUNITIES).parquet(self._version_path(n))

    def publish(self, cursors: DataFrame) -> int:
        """Write ``cursors`` as the next version and return its number."""
        versions = self.versions()
        n = (versions[-1] + 1) if versions else 1
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.COMMUNITIES.fields]
        # A half-written folder of a crashed attempt is no version yet and is replaced.
        cursors.select(cols).write.mode("overwrite").parquet(self._version_path(n))
        return n


def merge_cursor_updates(cursors: DataFrame, offsets: DataFrame | None = None,
                         timestamps: DataFrame | None = None) -> DataFrame:
    """Cursor rows with new ``offset`` and/or ``last_post_timestamp`` values by
    domain.  Every cursor row is kept once per occurrence; updates for
    domains not in the table add nothing.  Each update table holds at most
    one row per domain (``domain, offset`` / ``domain, last_post_timestamp``).
    """
    out = cursors
    if offsets is not None:
        u = offsets.select("domain", F.col("offset").cast("int").alias("_new_offset"),
                           F.lit(True).alias("_has_offset"))
        out = out.join(u, "domain", "left").withColumn(
            "offset", F.when(F.col("_has_offset"), F.col("_new_offset")).otherwise(F.col("offset")))
    if timestamps is not None:
        u = timestamps.select("domain", F.col("last_post_timestamp").cast("long").alias("_new_ts"),
                              F.lit(True).alias("_has_ts"))
        out = out.join(u, "domain", "left").withColumn(
            "last_post_timestamp",
            F.when(F.col("_has_ts"), F.col("_new_ts")).otherwise(F.col("last_post_timestamp")))
    return out.select(*[f.name for f in schemas.COMMUNITIES.fields])


# ---------------------------------------------------------------- posts table

def posts_round_path(posts_path: str, round_id: str) -> str:
    return f"{posts_path.rstrip('/')}/round_id={round_id}"


def read_posts(spark: SparkSession, posts_path: str, except_round: str | None = None) -> DataFrame:
    """The posts table; ``except_round`` leaves one round out (a rerun of
    that round must not see its own earlier attempt)."""
    if not any(name.startswith("round_id=") for name in list_dirs(posts_path)):
        return spark.createDataFrame([], schemas.POSTS)
    df = spark.read.option("basePath", posts_path).parquet(posts_path.rstrip("/") + "/round_id=*")
    if except_round is not None:
        df = df.where(F.col("round_id").cast("string") != except_round)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.POSTS.fields])


def init_tables(spark: SparkSession, seed: DataFrame, cursor_path: str, posts_path: str) -> DataFrame:
    """Create the posts table (empty) and the cursor table (the seed rows) when
    absent; existing tables are left unchanged.  ``allow`` defaults to true
    only when the seed has no such column.  Returns the cursor table."""
    store = CursorStore(spark, cursor_path)
    if not store.exists():
        if "allow" not in seed.columns:
            seed = seed.withColumn("allow", F.lit(True))
        store.publish(seed)
    if not exists(posts_path):
        empty = spark.createDataFrame([], schemas.POSTS)
        empty.write.mode("error").parquet(posts_round_path(posts_path, "init"))
    return store.read()


def append_posts(rows: DataFrame, posts_path: str, round_id: str) -> bool:
    """Append a round's rows under its round id; writing a round id again
    replaces that round's rows.  Returns False, and leaves no folder behind,
    when the batch is empty.

    The rows are written first and the written folder is then checked, so the
    (possibly expensive) input is evaluated once.
    """
    spark = rows.sparkSession
    folder = posts_round_path(posts_path, round_id)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.POSTS.fields]
    rows.select(cols).write.mode("overwrite").parquet(folder)
    if spark.read.schema(schemas.POSTS).parquet(folder).limit(1).count() == 0:
        filesystem, base = filesystem_for(folder)
        filesystem.delete_dir(base)
        return False
    return True


# -------------------------------------------------------------- link folders

def links_folder(root: str, topic: str) -> str:
    """Folder of a source table's links: the topic's third dot-separated part."""
    parts = topic.split(".")
    if len(parts) < 3 or not parts[2]:
        raise ValueError(f"topic {topic!r} names no table")
    return f"{root.rstrip('/')}/{parts[2]}"


def write_links(links: DataFrame, root: str, topic: str, batch_id: int | str) -> str:
    """Write one batch of link rows; the same batch id replaces its folder."""
    folder = f"{links_folder(root, topic)}/batch_id={batch_id}"
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PHOTO_LINKS.fields]
    links.select(cols).write.mode("overwrite").parquet(folder)
    return folder


def read_links(spark: SparkSession, root: str, table: str = "posts") -> DataFrame:
    folder = f"{root.rstrip('/')}/{table}"
    cols = [f.name for f in schemas.PHOTO_LINKS.fields]
    return (spark.read.schema(schemas.PHOTO_LINKS).option("basePath", folder)
            .parquet(folder + "/batch_id=*").select(cols))

