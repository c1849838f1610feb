"""Hand-built rows for the odd cases of stored responses and posts."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import crawl, posts
from feedlake.sources import wall


def pages(spark, bodies):
    rows = [("d", 1, off, 5, None, body) for off, body in bodies]
    return spark.createDataFrame(rows, schemas.WALL_PAGES)


def test_page_status_cases(spark):
    # Made-up stored responses for the test: empty page, expired token, other
    # error and a body cut off mid-text.
    df = pages(spark, [
        (10, '{"response":{"count":10,"items":[]}}'),
        (10, '{"error":{"error_code":5,"error_msg":"User authorization failed: access_token has expired."}}'),
        (10, '{"error":{"error_code":6,"error_msg":"Too many requests per second"}}'),
        (10, '{"response":{"count":10,"items":[{"id":1,"da'),
    ])
    rows, rejects = wall.page_status(df)
    got = [(r.status, r.n_items, r.next_offset) for r in rows.collect()]
    assert got == [("ok", 0, 10), ("token_expired", None, -1), ("error", None, -1), ("error", None, -1)]
    assert rejects.count() == 3 and "body" in rejects.columns


def test_empty_history_is_not_a_repost(spark):
    # Made-up stored page for the test: an empty copy_history list and a repost.
    body = ('{"response":{"count":2,"items":[{"id":1,"date":5,"copy_history":[]},'
            '{"id":2,"date":4,"copy_history":[{"id":12,"from_id":-34,"date":1}]}]}}')
    pos = wall.wall_positions(pages(spark, [(0, body)]))
    got = sorted((r.pos, r.kind, r.id, r.repost_post_id_from) for r in posts.expand_reposts(pos).collect())
    assert got == [(0, "post", 1, ""), (1, "original", 12, ""), (1, "post", 2, "12-34")]
    assert [r.high_water for r in crawl.high_water(pos).collect()] == [5]


def test_missing_fields_take_defaults(spark):
    # Made-up stored page for the test: a post without text, from_id or views.
    body = '{"response":{"count":1,"items":[{"id":3,"date":7,"likes":{"count":2},"views":5}]}}'
    pos = wall.wall_positions(pages(spark, [(0, body)]))
    r = posts.normalize_posts(pos).first()
    assert (r.text, r.from_id, r.views_count, r.likes_count, r.post_source) == ("", None, 0.0, 2.0, "")


def test_size_choice_cases(spark):
    # Made-up photo size lists for the test.
    cases = [[(0, 0, "a")], [(1208, 10, "b")], [(1207, 10, "c")], [(600, 10, None)], [],
             [(75, 40, "s"), (130, 60, "m"), (604, 300, "x"), (807, 400, "y"), (1280, 640, "z")]]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)],
                               "k int, sizes array<struct<height:long,width:long,url:string>>")
    from feedlake.functions import sizes
    near = sizes.pick_nearest(F.col("sizes"))
    comp = sizes.pick_compat(F.col("sizes"))
    got = {r.k: (r.n, r.c) for r in df.select("k", near["url"].alias("n"),
                                               F.when(comp["won"], comp["url"]).alias("c")).collect()}
    assert got == {0: (None, None), 1: (None, None), 2: ("c", "c"), 3: (None, None), 4: (None, None), 5: ("x", "z")}


def test_the_smaller_of_two_whole_bodies_wins(spark):
    # Made-up stored pages for the test, alike for more than 128 characters, of one fetch time and size.
    body = '{"response":{"count":1,"note":"' + "x" * 300 + '","items":[{"id":%d,"date":7}]}}'
    when = datetime.datetime(2024, 5, 1)
    rows = [("d", 1, 0, 5, when, body % i) for i in (35, 31, 39, 31)] + [("d", 1, 1, 5, when, body % 50), ("d", 1, 1, 9, when, body % 60)]
    for order in (rows, rows[::-1]):
        pos = wall.wall_positions(spark.createDataFrame(order, schemas.WALL_PAGES))
        assert sorted((r.pos, r["item"].id) for r in pos.collect()) == [(0, 31), (1, 60)]
