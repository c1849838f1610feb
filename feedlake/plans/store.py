"""Jobs that write the crawl's tables and read them back.

Each job writes into a new folder below the session's checkpoint folder
(``spark.checkpoint.dir``) unless a target is given, and returns what a reader
of that table now sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import images as image_ops
from feedlake.operators.cdc import POSTS_TOPIC
from feedlake.session import scratch_path
from feedlake.sinks import tables as sink
from feedlake.sources.tables import read_placed, read_table
from feedlake.streaming import replica
from feedlake.streaming.links import replay_links, run_change_capture, run_link_stream
from feedlake.sources.streams import table_stream


def init_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Create the cursor and posts tables if absent, seeding the cursor table
    from ``communities``; a second call changes nothing."""
    target = target or scratch_path(spark, "tables")
    seed = read_table(spark, root, "communities")
    sink.init_tables(spark, seed, f"{target}/cursors", f"{target}/posts")
    return sink.init_tables(spark, seed, f"{target}/cursors", f"{target}/posts")


def append_posts(spark: SparkSession, root: str, target: str | None = None, round_id: str = "1") -> DataFrame:
    """Append the stored posts as one round to an empty posts table; appending
    the same round again adds nothing."""
    target = target or scratch_path(spark, "posts")
    rows = read_table(spark, root, "posts")
    sink.append_posts(rows, target, round_id)
    sink.append_posts(rows, target, round_id)
    return sink.read_posts(spark, target)


def write_links(spark: SparkSession, root: str, target: str | None = None, batch_id: int = 0) -> DataFrame:
    """Write the link rows as one batch of the posts topic; the same batch id
    written again adds nothing."""
    target = target or scratch_path(spark, "links")
    links = read_table(spark, root, "photo_links")
    sink.write_links(links, target, POSTS_TOPIC, batch_id)
    sink.write_links(links, target, POSTS_TOPIC, batch_id)
    return sink.read_links(spark, target, "posts")


def write_images(spark: SparkSession, root: str, target: str | None = None,
                 display_root: str = "/data/images") -> DataFrame:
    """Write the latest successful image of every (label, photo id) as a file
    and report path, size and MD5 per file."""
    target = target or scratch_path(spark, "images")
    out = image_ops.write_images(read_placed(spark, root, "stored_images"), target, display_root)
    return out.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else out


def labelled_images(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the labelled dataset, one folder per class label, each image with its post."""
    target = target or scratch_path(spark, "labelled-images")
    rows = image_ops.labelled_images(read_placed(spark, root, "stored_images"), read_table(spark, root, "posts"))
    rows.write.partitionBy("target").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(rows.columns)


def link_replay(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the posts table's link folder from the retained change topic."""
    target = target or scratch_path(spark, "replay")
    records = read_table(spark, root, "change_records")
    return replay_links(records, f"{target}/links", f"{target}/rejects")


def link_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the change topic into link files until caught up, then run again
    from the same checkpoint (a restart adds nothing); returns the folder."""
    target = target or scratch_path(spark, "linkstream")
    for _ in range(2):
        records = table_stream(spark, root, "change_records")
        out = run_link_stream(records, f"{target}/links", f"{target}/rejects", f"{target}/checkpoint")
    return out


def scan_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land every record of the source database's topics once, restart-safe."""
    target = target or scratch_path(spark, "changes")
    for _ in range(2):
        records = table_stream(spark, root, "change_records")
        out = run_change_capture(records, f"{target}/records", f"{target}/checkpoint")
    return out.select("key", "value", "topic", "partition", "offset", "timestamp")


def posts_replica(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep a live copy of the posts table from the change topic; called again with the
    same ``target`` it takes only what is new."""
    return replica.update_replica(table_stream(spark, root, "change_records"), target or scratch_path(spark, "replica"))


def replica_drift(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compare the posts table with the copy kept from its change topic."""
    target = target or scratch_path(spark, "replica")
    posts_replica(spark, root, target)
    return replica.drift(read_table(spark, root, "posts"), target)


# The labelled dataset, as DuckDB states it over the same tables.
LABELLED_IMAGES_SQL = """
SELECT i.target, i.id, i.id_increment, i.path, p.domain, p.date, p.text, p.likes_count, i.content
FROM (SELECT *, row_number() OVER (PARTITION BY target, id ORDER BY id_increment DESC, link DESC NULLS LAST, content DESC) AS rn
      FROM stored_images WHERE status = 'ok' AND octet_length(content) > 0 AND target IN ('painting', 'photo')) i
LEFT JOIN posts p ON p.id_increment = i.id_increment
WHERE i.rn = 1
"""
