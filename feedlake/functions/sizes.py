"""Choosing one image size per photo.

A photo lists several renditions (``sizes``: height, width, url).  The crawl
keeps one URL per photo: the rendition whose longer side is nearest a target of
604 px, among those less than 604 px away, the earliest on ties.  The original
crawler's loop stored the side instead of the distance as its running best;
``pick_compat`` reproduces that fold for rebuilding its recorded links.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer-side target, in pixels, of the rendition the crawl keeps.
TARGET_SIDE = 604


def longer_side(size: Column) -> Column:
    return F.greatest(size["height"], size["width"])


def pick_nearest(sizes: Column, target: int = TARGET_SIDE) -> Column:
    """Struct ``(dist, idx, side, url)`` of the winning size, NULL when none
    qualifies (distance must be below ``target``)."""
    candidates = F.transform(
        sizes,
        lambda s, i: F.struct(
            F.abs(longer_side(s) - F.lit(target)).alias("dist"),
            i.alias("idx"),
            longer_side(s).alias("side"),
            s["url"].alias("url")),
    )
    qualified = F.filter(candidates, lambda c: c["dist"] < F.lit(target))
    return F.array_min(qualified)


def pick_compat(sizes: Column, target: int = TARGET_SIDE) -> Column:
    """Struct ``(best, side, url, won)`` after the original crawler's fold:
    a size wins when ``|side - target| < best``, and ``best`` then becomes the
    side itself.  NULL when ``sizes`` is NULL."""
    zero = F.struct(
        F.lit(target).cast("long").alias("best"),
        F.lit(None).cast("long").alias("side"),
        F.lit(None).cast("string").alias("url"),
        F.lit(False).alias("won"))

    def step(acc: Column, s: Column) -> Column:
        side = F.when(s["height"] > s["width"], s["height"]).otherwise(s["width"])
        better = F.abs(side - F.lit(target)) < acc["best"]
        return F.when(better, F.struct(
            side.alias("best"), side.alias("side"), s["url"].alias("url"),
            F.lit(True).alias("won"))).otherwise(acc)

    return F.aggregate(sizes, zero, step)
