"""The labelled dataset, refreshed counters and photo delivery."""

from __future__ import annotations

import pytest

from feedlake import schemas
from feedlake.operators import images
from feedlake.plans import refresh, store
from feedlake.session import scratch_path
from feedlake.sinks.commits import CommitLog
from feedlake.sources.tables import with_place
from tests.compare import assert_same_rows, sql_frame
from tests.conftest import duck, table_folder

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("name", FOLDERS)
def test_labelled_images_equal_sql(spark, name):
    assert_same_rows(store.labelled_images(spark, table_folder(name)), sql_frame(duck(table_folder(name)), store.LABELLED_IMAGES_SQL))


def test_larger_content_wins_among_equal_links(spark):
    # Made-up fetch results for the test.
    rows = [("photo", 1, 5, "a", "p", "ok", None, b"\x01"), ("photo", 1, 5, "a", "p", "ok", None, b"\xff"), ("photo", 1, 5, "a", "p", "ok", None, b"\x7f\x01"),
            ("photo", 1, 5, None, "p", "ok", None, b"\xff\xff"), ("photo", 1, 9, "z", "p", "failed", None, b"no"), ("photo", 2, 1, None, "p", "ok", None, b"b")]
    path = scratch_path(spark, "images")
    spark.createDataFrame(rows, schemas.STORED_IMAGES).write.parquet(path)
    posts = spark.createDataFrame([], schemas.POSTS)
    found = images.labelled_images(with_place(spark.read.parquet(path)), posts)
    assert {(r.id, bytes(r.content)) for r in found.collect()} == {(1, b"\xff"), (2, b"b")}


@pytest.mark.parametrize("name", FOLDERS)
def test_refreshed_counters_equal_sql_and_settle(spark, name):
    root, target = table_folder(name), scratch_path(spark, "posts")
    expected = sql_frame(duck(root), refresh.REFRESH_COUNTERS_SQL)
    assert_same_rows(refresh.refresh_counters(spark, root, target), expected)
    assert_same_rows(refresh.refresh_counters(spark, root, target), expected)
    assert CommitLog(spark, f"{target}/commits").latest()[0] == 1
