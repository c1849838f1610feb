"""Property tests: the column expressions against short Python models."""

from __future__ import annotations

import ast

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions import sizes
from feedlake.operators import crawl as crawl_ops

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

size_lists = st.lists(
    st.tuples(st.integers(0, 2600), st.integers(0, 2600), st.one_of(st.none(), st.text(max_size=5))),
    max_size=6)


def nearest_model(items, target=604):
    best = None
    for i, (h, w, url) in enumerate(items):
        d = abs(max(h, w) - target)
        if d < target and (best is None or d < best[0]):
            best = (d, i, max(h, w), url)
    return (None, None) if best is None else (best[2], best[3])


def compat_model(items, target=604):
    best, side, url, won = target, None, None, False
    for h, w, u in items:
        s = h if h > w else w
        if abs(s - target) < best:
            best, side, url, won = s, s, u, True
    return (side, url) if won else (None, None)


@SETTINGS
@given(st.lists(size_lists, min_size=1, max_size=8))
def test_size_choice_matches_models(spark, photos):
    rows = [(i, [(h, w, u) for h, w, u in p]) for i, p in enumerate(photos)]
    df = spark.createDataFrame(rows, "k int, sizes array<struct<height:long,width:long,url:string>>")
    near = sizes.pick_nearest(F.col("sizes"))
    comp = sizes.pick_compat(F.col("sizes"))
    out = df.select("k", near["side"].alias("ns"), near["url"].alias("nu"),
                    F.when(comp["won"], comp["side"]).alias("cs"), F.when(comp["won"], comp["url"]).alias("cu")).collect()
    for r in sorted(out, key=lambda r: r.k):
        assert (r.ns, r.nu) == nearest_model(photos[r.k])
        assert (r.cs, r.cu) == compat_model(photos[r.k])


walls = st.lists(st.one_of(st.none(), st.integers(0, 20)), min_size=2, max_size=12)


def take_while_model(dates, present, start, cutoff):
    out = []
    p = start
    while p < len(dates) and present[p] and dates[p] is not None and dates[p] > cutoff:
        out.append(p)
        p += 1
    return out


@SETTINGS
@given(walls, st.lists(st.booleans(), min_size=12, max_size=12), st.integers(0, 1), st.integers(0, 15))
def test_take_while_matches_model(spark, dates, present, start, cutoff):
    present = [True if i == start else present[i] for i in range(len(dates))]
    rows = [("d", 1, i, (i, dates[i])) for i in range(len(dates)) if present[i]]
    pos = spark.createDataFrame(rows, "domain string, snapshot_id long, pos int, item struct<id:long, date:long>")
    eligible = spark.createDataFrame([("d", 1, start, 99, cutoff)],
                                     "domain string, snapshot_id long, start_pos int, head_ts long, last_post_timestamp long")
    got = sorted(r.pos for r in crawl_ops.new_posts(pos, eligible).collect())
    assert got == take_while_model(dates, present, start, cutoff)
