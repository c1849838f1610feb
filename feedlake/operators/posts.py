"""Flattening wall posts into the stored row shape.

Every function here takes wall positions, i.e. a DataFrame of
``(domain, snapshot_id, pos, item)`` as produced by
:func:`feedlake.sources.wall.wall_positions`, and stays a narrow projection or
generator over it: no shuffle is added, so these steps fuse into the stage
that parses the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import pyliteral, sizes
from feedlake.functions.common import decimal_text

POSITION_KEYS = ["domain", "snapshot_id", "pos"]

# Text fields stored as the JSON value's text, '' when missing.
TEXT_FIELDS = ("marked_as_ads", "is_favorite", "post_type", "text")
COUNTERS = ("likes", "views", "reposts")

# Folder root and layout of the path a stored attachment records.
ATTACHMENT_ROOT = "/data/images"


def counter(item: Column, name: str) -> Column:
    """``<name>.count`` of a post as double, 0 when absent."""
    return F.coalesce(item[name]["count"].cast("double"), F.lit(0.0))


def engagement_columns(item: Column) -> list[Column]:
    return [counter(item, c).alias(f"{c}_count") for c in COUNTERS]


def text_columns(item: Column) -> list[Column]:
    return [F.coalesce(item[f], F.lit("")).alias(f) for f in TEXT_FIELDS]


def post_source_text(item: Column) -> Column:
    """The post_source object as compact JSON text, '' when missing."""
    return F.coalesce(item["post_source"], F.lit(""))


def normalize_posts(positions: DataFrame) -> DataFrame:
    """The stored scalar fields of each top-level post."""
    item = F.col("item")
    return positions.select(
        *POSITION_KEYS,
        item["id"].alias("id"), item["from_id"].alias("from_id"),
        item["owner_id"].alias("owner_id"), item["date"].alias("date"),
        *text_columns(item),
        post_source_text(item).alias("post_source"),
        *engagement_columns(item),
    )


def engagement_counts(positions: DataFrame) -> DataFrame:
    """Like, view and repost counters of each top-level post as columns."""
    item = F.col("item")
    return positions.select(*POSITION_KEYS, item["id"].alias("id"), *engagement_columns(item))


def nested_to_text(positions: DataFrame) -> DataFrame:
    """post_source of each post as JSON text."""
    return positions.select(*POSITION_KEYS, post_source_text(F.col("item")).alias("post_source"))


def repost_key(item: Column) -> Column:
    """For a repost: the original's id followed by its author id, without
    separator; '' for other posts.  Ambiguous for positive authors, so it is
    a label, never a join key."""
    first = F.get(item["copy_history"], 0)
    has = F.coalesce(F.size(item["copy_history"]) > 0, F.lit(False))
    return F.when(has, F.concat(decimal_text(first["id"]), decimal_text(first["from_id"]))).otherwise(F.lit(""))


def repost_keys(positions: DataFrame) -> DataFrame:
    return positions.select(*POSITION_KEYS, repost_key(F.col("item")).alias("repost_post_id_from"))


def expand_reposts(positions: DataFrame) -> DataFrame:
    """A repost becomes two rows, the original (first history element) then
    the repost itself; other posts stay one row.  All rows keep the wall
    position of the reposting community."""
    item = F.col("item")
    first = F.get(item["copy_history"], 0)
    has = F.coalesce(F.size(item["copy_history"]) > 0, F.lit(False))

    def row(kind: str, post: Column, key: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), post["id"].alias("id"), post["from_id"].alias("from_id"),
            post["owner_id"].alias("owner_id"), post["date"].alias("date"),
            key.alias("repost_post_id_from"))

    rows = F.when(has, F.array(row("original", first, F.lit("")), row("post", item, repost_key(item)))) \
        .otherwise(F.array(row("post", item, F.lit(""))))
    return positions.select(*POSITION_KEYS, F.inline(rows))


# ----------------------------------------------------------- photo attachments

def photo_entries(item: Column, compat: bool = False) -> Column:
    """The post's photos in order as ``{id, date, link}``, one chosen link each.

    Photos whose chosen link is NULL or empty are dropped.  With ``compat`` the
    link comes from the original crawler's fold and ``date`` repeats the
    photo id, as that crawler recorded it.
    """
    photos = F.filter(item["attachments"], lambda a: a["type"] == "photo")

    def entry(a: Column) -> Column:
        p = a["photo"]
        if compat:
            link = F.when(sizes.pick_compat(p["sizes"])["won"], sizes.pick_compat(p["sizes"])["url"])
            date = p["id"]
        else:
            link = sizes.pick_nearest(p["sizes"])["url"]
            date = p["date"]
        return F.struct(p["id"].alias("id"), date.alias("date"), link.alias("link"))

    chosen = F.transform(photos, entry)
    return F.filter(chosen, lambda e: e["link"].isNotNull() & (e["link"] != ""))


def photo_attachments(positions: DataFrame, compat: bool = False) -> DataFrame:
    """One row per kept photo of each post, ``idx`` counting kept photos."""
    kept = positions.select(*POSITION_KEYS, photo_entries(F.col("item"), compat).alias("photos"))
    return kept.select(*POSITION_KEYS, F.posexplode("photos").alias("idx", "p")).select(
        *POSITION_KEYS, F.col("idx").cast("int").alias("idx"),
        F.col("p.id").alias("id"), F.col("p.date").alias("date"), F.col("p.link").alias("link"))


def pick_image_size(positions: DataFrame, compat: bool = False) -> DataFrame:
    """The chosen rendition of every photo attachment; ``att_idx`` is the
    attachment's index among all of the post's attachments."""
    atts = positions.select(*POSITION_KEYS, F.posexplode(F.col("item.attachments")).alias("att_idx", "a"))
    photos = atts.where(F.col("a.type") == "photo")
    s = F.col("a.photo.sizes")
    if compat:
        win = sizes.pick_compat(s)
        side = F.when(win["won"], win["side"])
        link = F.when(win["won"], win["url"])
    else:
        win = sizes.pick_nearest(s)
        side, link = win["side"], win["url"]
    return photos.select(
        *POSITION_KEYS, F.col("att_idx").cast("int").alias("att_idx"),
        F.col("a.photo.id").alias("photo_id"),
        F.when(s.isNull(), F.lit(0)).otherwise(F.size(s)).cast("int").alias("n_sizes"),
        side.cast("int").alias("win_side"), link.alias("link"))


def image_path(root: str, target: Column, photo_id: Column) -> Column:
    """Path a stored attachment records: ``root/target/img_<id>.jpg``."""
    return F.concat(F.lit(root + "/"), target, F.lit("/img_"), photo_id.cast("string"), F.lit(".jpg"))


def attachments_text(item: Column, target: Column, root: str = ATTACHMENT_ROOT,
                     compat: bool = False) -> Column:
    """The posts table's attachments text for one post: '' without an
    attachments key, '[]' without kept photos, else the literal list."""
    photos = photo_entries(item, compat)
    label = F.coalesce(target, F.lit(""))
    entries = F.transform(photos, lambda e: F.struct(
        e["id"].alias("id"), e["date"].alias("date"), e["link"].alias("link"),
        image_path(root, label, e["id"]).alias("path")))
    return F.when(item["attachments"].isNull(), F.lit("")).otherwise(pyliteral.encode(entries))


def community_labels(communities: DataFrame) -> DataFrame:
    """``(domain, target)``: the class label of each domain when all of its
    rows give the same non-null type, else NULL."""
    g = communities.groupBy("domain").agg(
        F.min("type").alias("lo"), F.max("type").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.count("type").alias("n_typed"))
    return g.select("domain", F.when((F.col("lo") == F.col("hi")) & (F.col("n") == F.col("n_typed")),
                                     F.col("lo")).alias("target"))


def tag_posts(positions: DataFrame, labels: DataFrame) -> DataFrame:
    """Each post with its community's class label as ``target``."""
    return (positions.join(labels, "domain", "left")
            .select(*POSITION_KEYS, F.col("item.id").alias("id"), "target"))


def encode_attachments(positions: DataFrame, labels: DataFrame, root: str = ATTACHMENT_ROOT) -> DataFrame:
    """Each post's kept photos as the stored attachments text."""
    return (positions.join(labels, "domain", "left")
            .select(*POSITION_KEYS, attachments_text(F.col("item"), F.col("target"), root).alias("attachments")))
