"""Sinks, streams and full rounds: idempotent writes, restart safety and
agreement between the batch and streaming forms."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import images as image_ops
from feedlake.plans import changes, crawl_round, store
from feedlake.session import scratch_path
from feedlake.sinks import tables as sink
from feedlake.sources.tables import read_placed, read_table
from tests.compare import assert_same_rows, sql_frame
from tests.conftest import duck, table_folder

SMALL = table_folder("sf0.001")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_init_tables_is_idempotent(spark):
    target = scratch_path(spark, "t-init")
    first = rows(store.init_tables(spark, SMALL, target))
    again = rows(store.init_tables(spark, SMALL, target))
    assert first == again == rows(read_table(spark, SMALL, "communities"))
    assert sink.read_posts(spark, f"{target}/posts").count() == 0


def test_init_tables_defaults_allow_only_when_absent(spark):
    target = scratch_path(spark, "t-init2")
    seed = read_table(spark, SMALL, "communities").drop("allow")
    out = sink.init_tables(spark, seed, f"{target}/c", f"{target}/p")
    assert {r.allow for r in out.collect()} == {True}


def test_append_posts_once_per_round(spark):
    target = scratch_path(spark, "t-posts")
    posts = read_table(spark, SMALL, "posts")
    assert sink.append_posts(posts, target, "a")
    assert sink.append_posts(posts, target, "a")
    assert not sink.append_posts(posts.limit(0), target, "b")
    assert not sink.append_posts(posts.limit(0), f"{target}-new", "a")
    assert sink.read_posts(spark, f"{target}-new").count() == 0
    assert rows(sink.read_posts(spark, target)) == rows(posts)
    sink.append_posts(posts.limit(3), target, "c")
    assert sink.read_posts(spark, target).count() == posts.count() + 3


def test_write_links_once_per_batch(spark):
    target = scratch_path(spark, "t-links")
    links = read_table(spark, SMALL, "photo_links")
    assert rows(store.write_links(spark, SMALL, target)) == rows(links)
    sink.write_links(links, target, "dbserver1.public.posts", 1)
    assert sink.read_links(spark, target).count() == 2 * links.count()


def test_write_images_files_and_hashes(spark):
    target = scratch_path(spark, "t-images")
    out = store.write_images(spark, SMALL, target).collect()
    stored = read_placed(spark, SMALL, "stored_images")
    winners = image_ops.write_winners(stored).collect()
    assert len(out) == len(winners)
    for r in out:
        rel = r.path[len("/data/images/"):]
        with open(os.path.join(local(target), rel), "rb") as fh:
            data = fh.read()
        assert hashlib.md5(data).hexdigest() == r.md5 and len(data) == r.n_bytes
        assert "/" not in r.target and ".." not in r.target


def test_link_stream_equals_replay_and_batch(spark):
    streamed = rows(store.link_stream(spark, SMALL))
    replayed = rows(store.link_replay(spark, SMALL))
    batch = rows(changes.inserted_links(spark, SMALL))
    assert streamed == replayed == batch
    assert sum(batch.values()) > 0


def test_scan_changes_delivers_every_record_once(spark):
    got = rows(store.scan_changes(spark, SMALL))
    want = rows(read_table(spark, SMALL, "change_records").where(F.col("topic").rlike("^dbserver1.public.*$")))
    assert got == want


def test_crawl_round_stores_the_assigned_rows(spark):
    target = scratch_path(spark, "t-round")
    stored = crawl_round.crawl_round(spark, SMALL, target)
    n_stored = stored.count()
    # Offsets grow by the posts stored; the original of a repost comes on top.
    before = {r.domain: r.offset or 0 for r in read_table(spark, SMALL, "communities").collect()}
    after = {r.domain: r.offset or 0 for r in sink.CursorStore(spark, f"{target}/cursors").read().collect()}
    posts = Counter(r.domain for r in stored.collect())
    posts.subtract(r.domain for r in stored.where("repost_post_id_from <> ''").collect())
    assert +posts == +Counter({d: after[d] - before[d] for d in after}) and n_stored > 0
    got = stored.select("id_increment").collect()
    base = read_table(spark, SMALL, "posts").agg(F.max("id_increment")).collect()[0][0]
    assert sorted(r.id_increment for r in got) == list(range(base + 1, base + 1 + len(got)))
    # A second call over the same folder is a new round from the moved cursors.
    crawl_round.crawl_round(spark, SMALL, target)
    all_ids = [r.id_increment for r in sink.read_posts(spark, f"{target}/posts").collect()]
    assert len(all_ids) == len(set(all_ids)) and len(all_ids) >= n_stored


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_cursors_after_a_round_match_sql(spark, folder):
    path = table_folder(folder)
    assert_same_rows(crawl_round.crawl_round_cursors(spark, path), sql_frame(duck(path), crawl_round.CRAWL_ROUND_CURSORS_SQL))


def wall_page(snapshot: int, dates: list[int], start: int, stop: int):
    """A made-up page of a wall whose posts have the given dates, which are their ids too."""
    items = [{"id": d, "date": d} for d in dates[start:stop]]
    return ("wall", snapshot, start, stop - start, dt.datetime(2024, 1, snapshot),
            json.dumps({"response": {"count": len(dates), "items": items}}))


def test_posts_behind_a_missing_page_are_stored_later(spark):
    root = scratch_path(spark, "t-gap")
    cursor = [("wall", "n", None, 3, "photo", True, 100)]
    spark.createDataFrame(cursor, schemas.COMMUNITIES).write.parquet(f"{root}/communities.parquet")
    spark.createDataFrame([], schemas.POSTS).write.parquet(f"{root}/posts.parquet")
    first, second = list(range(120, 90, -1)), list(range(125, 90, -1))
    pages = [wall_page(1, first, 0, 5), wall_page(1, first, 10, 30), wall_page(2, second, 0, 20), wall_page(2, second, 20, 35)]
    spark.createDataFrame(pages, schemas.WALL_PAGES).write.parquet(f"{root}/wall_pages.parquet")
    held = crawl_round.crawl_round_cursors(spark, root).first()
    assert (held.offset, held.last_post_timestamp) == (3, 100)
    target = scratch_path(spark, "t-gap-out")
    final = crawl_round.crawl_catchup(spark, root, target).first()
    # 25 new posts, then 5 below the offset of 3.
    assert (final.offset, final.last_post_timestamp) == (3 + 25 + 5, 125)
    stored = sorted(r.id for r in sink.read_posts(spark, f"{target}/posts").collect())
    assert stored == [*range(93, 98), *range(101, 126)]


def test_crawl_catchup_keeps_every_cursor_row(spark):
    final = crawl_round.crawl_catchup(spark, SMALL, max_rounds=3)
    assert final.count() == read_table(spark, SMALL, "communities").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catching_up_equals_single_rounds(spark, folder):
    root, together, single = table_folder(folder), scratch_path(spark, "t-together"), scratch_path(spark, "t-single")
    final = crawl_round.crawl_catchup(spark, root, together, max_rounds=3)
    for n in (1, 2, 3):
        crawl_round.crawl_round(spark, root, single, round_no=n)
    assert rows(final) == rows(sink.CursorStore(spark, f"{single}/cursors").read())
    assert rows(sink.read_posts(spark, f"{together}/posts")) == rows(sink.read_posts(spark, f"{single}/posts"))


def test_many_snapshots_need_no_more_jobs(spark):
    """Made-up walls: one post more in each snapshot, and a missing page in every fifth."""
    def jobs(snapshots: int) -> int:
        root = scratch_path(spark, "t-many")
        spark.createDataFrame([("wall", "n", None, 1, "photo", True, 500)], schemas.COMMUNITIES).write.parquet(f"{root}/communities.parquet")
        spark.createDataFrame([], schemas.POSTS).write.parquet(f"{root}/posts.parquet")
        pages = [wall_page(n, list(range(500 + n, 0, -1)), int(n % 5 == 0), 600) for n in range(1, snapshots + 1)]
        spark.createDataFrame(pages, schemas.WALL_PAGES).write.parquet(f"{root}/wall_pages.parquet")
        spark.sparkContext.setJobGroup(root, "")
        final = crawl_round.crawl_catchup(spark, root).first()
        newest = snapshots - (snapshots % 5 == 0)
        assert (final.offset, final.last_post_timestamp) == (1 + newest + 5 * (snapshots - snapshots // 5), 500 + newest)
        found = len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return found

    assert jobs(24) <= jobs(4) + 10


def test_replayed_link_batch_adds_nothing(spark):
    from feedlake.streaming.links import make_batch_writer
    target = scratch_path(spark, "t-replay")
    batch = read_table(spark, SMALL, "change_records")
    process = make_batch_writer(f"{target}/links", f"{target}/rejects")
    process(batch, 0)
    once = rows(sink.read_links(spark, f"{target}/links"))
    process(batch, 0)
    assert rows(sink.read_links(spark, f"{target}/links")) == once
    assert once == rows(changes.inserted_links(spark, SMALL))


def test_replayed_image_batch_adds_nothing(spark):
    from feedlake.sources.streams import link_queue
    from feedlake.streaming.images import read_store, run_image_stream
    target = scratch_path(spark, "t-img")
    # Made-up queued links for the test: data links, a disallowed scheme and an unsafe label.
    links = spark.createDataFrame(
        [(1, "photo", "d", 0, 10, "data:,img-10"), (2, "photo", "d", 0, 10, "data:,img-10b"),
         (3, "painting", "d", 0, 11, "ftp://x.example/11.jpg"), (4, "../etc", "d", 0, 12, "data:,img-12")],
        "id_increment long, target string, domain string, timestamp long, id long, link string")

    def process():
        run_image_stream(link_queue(spark, f"{target}/queue"), f"{target}/store", f"{target}/files", f"{target}/checkpoint",
                         display_root="/data/images", allowed_schemes=("data",))

    links.coalesce(1).write.parquet(f"{target}/queue")
    process()
    first = rows(read_store(spark, f"{target}/store"))
    process()
    assert rows(read_store(spark, f"{target}/store")) == first
    got = {(r.target, r.id): (r.status, r.id_increment, r.content) for r in read_store(spark, f"{target}/store").collect()}
    assert got == {("photo", 10): ("ok", 2, b"img-10b"), ("painting", 11): ("rejected", 3, None),
                   ("../etc", 12): ("rejected", 4, None)}
    # A later batch with the same links skips the stored photo and retries the others, however often.
    for times in (2, 3):
        links.coalesce(1).write.mode("append").parquet(f"{target}/queue")
        process()
        later = Counter((r.target, r.id, r.status) for r in read_store(spark, f"{target}/store").collect())
        assert later == Counter({("photo", 10, "ok"): 1, ("painting", 11, "rejected"): times, ("../etc", 12, "rejected"): times})
    with open(f"{local(target)}/files/photo_2/img_10.jpg", "rb") as fh:
        assert fh.read() == b"img-10b"
