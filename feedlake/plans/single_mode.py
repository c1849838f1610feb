"""Single mode: one run that crawls, downloads the photos, stores the posts and moves the
cursors.

A run writes everything to a folder of its own: image files, their status, the posts with
insert ids, the posts it rejects and the new cursors.  One commit record then makes all of
it count (see :mod:`feedlake.sinks.commits`).  A run that fails anywhere before leaves the
tables as they were, and the next run does its work again.

A wall item with a photo that cannot be downloaded is not stored, and neither is the post
it repeats; both are set aside with the reason.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import crawl as ops
from feedlake.operators import images as image_ops
from feedlake.operators import posts as post_ops
from feedlake.plans.crawl import round_frames
from feedlake.plans.crawl_round import round_pages, snapshot_order, stored_columns
from feedlake.session import materialize
from feedlake.sinks.commits import CommitLog
from feedlake.sinks.tables import merge_cursor_updates
from feedlake.sources import wall
from feedlake.sources.tables import read_table

# Folder layout of downloads, as the attachments record it.
LOCAL_ROOT = "data/images"

ITEM_KEYS = ["domain", "snapshot_id", "pos"]


def _log(spark: SparkSession, target: str) -> CommitLog:
    return CommitLog(spark, f"{target}/commits")


def read_cursors(spark: SparkSession, root: str, target: str) -> DataFrame:
    """The cursor table after the last committed run; before the first one, the given table."""
    state = _log(spark, target).latest()[1]
    return spark.read.schema(schemas.COMMUNITIES).parquet(state["cursors"]) if state else read_table(spark, root, "communities")


def read_posts(spark: SparkSession, target: str) -> DataFrame:
    """The posts of all committed runs."""
    folders = _log(spark, target).latest()[1].get("runs", [])
    if not folders:
        return spark.createDataFrame([], schemas.POSTS)
    return spark.read.schema(schemas.POSTS).parquet(*(f"{folder}/posts" for folder in folders))


def round_posts(page: DataFrame, cursors: DataFrame) -> DataFrame:
    """The posts of wall items, each repost after its original, with their kept ``photos``."""
    rows = ops.expand_for_storage(page).join(cursors.select("domain", F.coalesce("type", F.lit("")).alias("label"), "type"), "domain")
    post = F.when(F.col("sub") == 0, F.get(F.col("item.copy_history"), 0)).otherwise(F.col("item").dropFields("copy_history"))
    return rows.withColumn("post", post).withColumn("photos", post_ops.photo_entries(F.col("post")))


def download(posts: DataFrame, files_root: str, source: Callable[[Column, Column], Column] | None = None, **fetch_options) -> DataFrame:
    """Fetch every photo of ``posts`` once and write its file; one status row for each."""
    photos = posts.select("label", F.explode("photos").alias("p"))
    link = source(F.col("p.link"), F.col("p.id")) if source else F.col("p.link")
    once = photos.select(F.col("label").alias("target"), F.col("p.id").alias("id"), link.alias("link")).groupBy("target", "id").agg(F.max("link").alias("link"))
    fetched = image_ops.fetch_and_store(once.withColumn("id_increment", F.lit(None).cast("long")), files_root, LOCAL_ROOT, suffix="", **fetch_options)
    return fetched.select("target", "id", "link", "path", "status", "error")


def run_single_mode(spark: SparkSession, root: str, target: str, source: Callable[[Column, Column], Column] | None = None,
                    batch: int = ops.DEFAULT_BATCH, **fetch_options) -> str:
    """One run over each community's next stored snapshot; returns the run's folder.

    Photos come from their links, or from what ``source`` makes of a link and a photo id,
    such as the address of a mirror.
    """
    log = _log(spark, target)
    number, state = log.latest()
    runs = state.get("runs", [])
    folder = f"{target}/run-{len(runs) + 1:06d}-{uuid.uuid4().hex[:12]}"
    cursor_table = read_cursors(spark, root, target)

    pages = read_table(spark, root, "wall_pages")
    pages = round_pages(pages, snapshot_order(pages), len(runs) + 1)
    frames = round_frames(cursor_table, pages, item_schema=schemas.WALL_POST, batch=batch)
    steps = materialize(ops.round_steps(frames.positions, frames.shifted, frames.head, wall.wall_lengths(pages), batch), "steps")
    posts = materialize(round_posts(ops.round_page(frames.positions, steps), frames.cursors), "round-posts")

    download(posts, f"{folder}/files/{LOCAL_ROOT}", source, **fetch_options).write.parquet(f"{folder}/images")
    failed = spark.read.parquet(f"{folder}/images").where("status <> 'ok'").select(
        F.col("target").alias("label"), "id", F.concat_ws(": ", "status", "error").alias("reason"))
    of_items = posts.select(*ITEM_KEYS, "label", F.explode("photos.id").alias("id"))
    failed = materialize(of_items.join(failed, ["label", "id"]).groupBy(*ITEM_KEYS).agg(F.min("reason").alias("reason")), "failed-items")
    posts.join(failed, ITEM_KEYS).select(*ITEM_KEYS, "kind", F.col("post.id").alias("id"), "reason").write.parquet(f"{folder}/rejects")

    text = post_ops.attachments_text(F.col("post"), F.col("label"), LOCAL_ROOT)
    first_path = post_ops.image_path(LOCAL_ROOT, F.col("label"), F.get(F.col("photos"), 0)["id"])
    flat = posts.join(failed, ITEM_KEYS, "left_anti").select(
        "pos", "sub", "kind", F.coalesce(F.size("photos"), F.lit(0)).alias("n_photos"), first_path.alias("first_path"),
        *stored_columns(F.col("post"), F.col("item"), F.col("sub") == 0, F.col("type"), attachments=text))
    stored = read_table(spark, root, "posts").select("id_increment").unionByName(read_posts(spark, target).select("id_increment"))
    numbered = ops.assign_post_ids(flat, stored.select(F.max("id_increment")).scalar(), ("domain", "pos", "sub"))
    numbered.write.parquet(f"{folder}/posts")

    moved = steps.select("domain", "offset", "last_post_timestamp")
    merge_cursor_updates(cursor_table, moved.select("domain", "offset"), moved.select("domain", "last_post_timestamp")).write.parquet(f"{folder}/cursors")
    log.publish(number, {"runs": [*runs, folder], "cursors": f"{folder}/cursors"})
    return folder


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What one run stored, by wall position."""
    return spark.read.parquet(f"{folder}/posts").select("domain", "pos", "kind", "id", F.coalesce("n_photos", F.lit(0)).alias("n_photos"), "attachments",
                                                       "first_path", "id_increment")
