"""JDBC round trip of the cursor and posts tables through embedded Derby
(an in-process database; no server is started)."""

from __future__ import annotations

import uuid
from collections import Counter

from feedlake.sinks import jdbc
from feedlake.sinks.tables import merge_cursor_updates
from feedlake.sources.tables import read_table
from tests.conftest import table_folder

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url() -> str:
    return f"jdbc:derby:memory:feedlake{uuid.uuid4().hex[:8]};create=true"


def test_posts_round_trip(spark):
    url = derby_url()
    posts = read_table(spark, table_folder("sf0.001"), "posts").limit(50)
    jdbc.append_posts(posts, url, "posts", DRIVER)
    jdbc.append_posts(posts.limit(0), url, "posts", DRIVER)
    back = jdbc.read_posts(spark, url, "posts", DRIVER, num_partitions=4, lower_bound=0, upper_bound=1000)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in posts.collect())


def test_cursor_merge_through_jdbc(spark):
    url = derby_url()
    cursors = read_table(spark, table_folder("sf0.001"), "communities")
    jdbc.write_cursors(cursors, url, "groups", DRIVER)
    read = jdbc.read_cursors(spark, url, "groups", DRIVER)
    assert Counter(tuple(r) for r in read.collect()) == Counter(tuple(r) for r in cursors.collect())
    updates = spark.createDataFrame([(cursors.first().domain, 77), ("zz_unknown", 1)], "domain string, offset int")
    merged = merge_cursor_updates(read, offsets=updates)
    rows = merged.collect()
    assert len(rows) == cursors.count()
    assert all(r.offset == 77 for r in rows if r.domain == cursors.first().domain)
