"""The image stream over queue files that arrive one after another."""

from __future__ import annotations

import pytest

from feedlake import schemas
from feedlake.session import scratch_path
from feedlake.sources.streams import link_queue
from feedlake.streaming.images import read_store, run_image_stream


def run(spark, queue, out, existing):
    found = run_image_stream(link_queue(spark, queue, max_files_per_trigger=1), f"{out}/store", f"{out}/files", f"{out}/checkpoint",
                             existing=existing, allowed_schemes=("data",))
    return {(r.target, r.id): (r.id_increment, r.link, r.status) for r in found.collect()}


def test_only_newer_links_are_fetched(spark):
    # Made-up queue and store for the test.
    queue, out = scratch_path(spark, "queue"), scratch_path(spark, "images")
    stored = spark.createDataFrame([("photo", 1, 5, "data:,old", "p", "ok", None, b"old"), ("photo", 2, 5, "data:,bad", "p", "failed", None, None)],
                                   schemas.STORED_IMAGES)

    def add(*rows):
        table = spark.createDataFrame([(inc, target, "d", 1, photo, link) for target, photo, inc, link in rows], schemas.PHOTO_LINKS)
        table.coalesce(1).write.mode("append").parquet(queue)

    add(("photo", 1, 5, "data:,same post"), ("photo", 2, 5, "data:,again"), ("photo", 3, 7, "data:,b"), ("photo", 3, 7, "data:,a"), (None, 4, 1, "data:,x"))
    first = {("photo", 2): (5, "data:,again", "ok"), ("photo", 3): (7, "data:,b", "ok")}
    assert run(spark, queue, out, stored) == first
    assert run(spark, queue, out, stored) == first
    add(("photo", 3, 7, "data:,c"), ("photo", 2, 4, "data:,z"), ("photo", 1, 6, "data:,new post"), ("photo/..", 1, 1, "data:,x"), ("photo", 5, 1, "ftp:x"))
    second = first | {("photo", 3): (7, "data:,c", "ok"), ("photo", 1): (6, "data:,new post", "ok"), ("photo/..", 1): (1, "data:,x", "rejected"),
                      ("photo", 5): (1, "ftp:x", "rejected")}
    assert run(spark, queue, out, stored) == second
    last = read_store(spark, f"{out}/store")
    assert last.count() == 6  # each batch wrote its own photos only
