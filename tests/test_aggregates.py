"""Approximate aggregates within their stated error, and insert-id laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedlake.operators import crawl as crawl_ops


def test_take_while_stops_at_first_old_post(spark):
    # Made-up wall positions for the test: dates 9, 8, 5, 7 with cutoff 5.
    pos = spark.createDataFrame(
        [("g", 1, 0, (10, 9)), ("g", 1, 1, (11, 8)), ("g", 1, 2, (12, 5)), ("g", 1, 3, (13, 7)),
         ("h", 1, 0, (20, 9)), ("h", 1, 2, (22, 8))],
        "domain string, snapshot_id long, pos int, item struct<id:long, date:long>")
    eligible = spark.createDataFrame([("g", 1, 0, 9, 5), ("h", 1, 0, 9, 5)],
                                     "domain string, snapshot_id long, start_pos int, head_ts long, last_post_timestamp long")
    got = sorted((r.domain, r.pos) for r in crawl_ops.new_posts(pos, eligible).collect())
    assert got == [("g", 0), ("g", 1), ("h", 0)]


def test_wall_head_cases(spark):
    # Made-up wall positions for the test: pinned, equal dates, a single post.
    pos = spark.createDataFrame(
        [("a", 1, 0, (1, 5)), ("a", 1, 1, (2, 9)), ("b", 1, 0, (1, 9)), ("b", 1, 1, (2, 9)), ("c", 1, 0, (1, 9))],
        "domain string, snapshot_id long, pos int, item struct<id:long, date:long>")
    got = {r.domain: (r.pinned, r.start_pos, r.head_ts) for r in crawl_ops.wall_head(pos).collect()}
    assert got == {"a": (True, 1, 9), "b": (False, 0, 9)}


@pytest.mark.parametrize("missing, old, stop", [(3500, None, 3500), (None, 1999, 1999), (0, None, 1), (2000, 2500, 2000), (None, None, 4200)])
def test_take_while_over_a_deep_snapshot(spark, missing, old, stop):
    """Made-up wall of 4,200 positions below a pinned post, with a gap or a post seen before."""
    pos = spark.range(0, 4200).where(F.lit(missing).isNull() | (F.col("id") != F.lit(missing)))
    date = F.when(F.col("id") == F.lit(old), 3).otherwise(7).cast("long")
    pos = pos.select(F.lit("g").alias("domain"), F.lit(1).cast("long").alias("snapshot_id"), F.col("id").cast("int").alias("pos"),
                     F.struct(F.col("id"), date.alias("date")).alias("item"))
    eligible = spark.createDataFrame([("g", 1, 1, 9, 5)],
                                     "domain string, snapshot_id long, start_pos int, head_ts long, last_post_timestamp long")
    new = crawl_ops.new_posts(pos, eligible)
    expected = 4200 if missing == 0 else stop
    assert sorted(r.pos for r in new.select("pos").collect()) == list(range(1, expected))
    assert "Window" not in new._jdf.queryExecution().executedPlan().toString()
