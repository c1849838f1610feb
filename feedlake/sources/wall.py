"""Stored wall responses: page status and one row per wall position.

A stored response is ``(domain, snapshot_id, offset, count, fetched_at, body)``.
Item ``i`` of a usable page (its body parses and has a ``response.items``
array) sits at wall position ``offset + i``.  Retried pages, and the two-post
probe that overlaps the first page, cover some positions twice; each position
is then taken from the page row with the latest ``fetched_at``, then the larger
``count``, then the smaller body.

Scale notes.  The body is parsed once, against a schema pruned to the fields a
job needs.  Duplicate positions are resolved by a grouped ``min_by`` keyed by
``(domain, snapshot_id, pos)``: map-side partial aggregation drops most
duplicates before the shuffle, and because the key includes the position a
very deep snapshot of the hot community spreads over many tasks.  Bodies do not
travel through the shuffle.  They are compared, whole, only where a snapshot has
several pages of the same fetch time and size; whether it has shows in the narrow
columns alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.functions.common import n_elements
from feedlake.session import materialize

PAGE_KEYS = ["domain", "snapshot_id", "offset", "count", "fetched_at"]
POSITION_KEYS = ["domain", "snapshot_id", "pos"]

# Message fragment by which an expired-token response is recognised.
TOKEN_EXPIRED_TEXT = "access_token has expired"

# Pages that only their bodies tell apart have these in common.
_TIE_KEYS = ["domain", "snapshot_id", "fetched_at", "count"]


def parse_pages(pages: DataFrame, item_schema: T.StructType | None = None) -> DataFrame:
    """Page rows with the parsed body in column ``page``.

    ``page.response.items`` is NULL unless the body parses and holds an items
    array; cut-off bodies and error responses therefore never yield items.
    """
    item_schema = item_schema or schemas.post_fields("id")
    return pages.withColumn("page", F.from_json("body", schemas.wall_body(item_schema)))


def _status(page: Column) -> Column:
    items = page["response"]["items"]
    msg = page["error"]["error_msg"]
    return (F.when(items.isNotNull(), F.lit("ok"))
            .when(F.coalesce(msg.contains(TOKEN_EXPIRED_TEXT), F.lit(False)), F.lit("token_expired"))
            .otherwise(F.lit("error")))


def page_status(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify every stored response; returns ``(status rows, rejects)``.

    ``ok`` when the items array is present (an empty one included), otherwise
    ``token_expired`` when the error message says so, otherwise ``error``.
    ``next_offset`` is the offset to request next, or -1 after a failure.
    Rejects are the failed rows with their body, for inspection or replay.
    """
    parsed = parse_pages(pages).select(
        *PAGE_KEYS, "body", F.col("page"))
    n_items = F.size(F.col("page.response.items"))
    status = _status(F.col("page"))
    out = parsed.select(
        *PAGE_KEYS,
        status.alias("status"),
        F.when(status == "ok", n_items).cast("int").alias("n_items"),
        F.when(status == "ok", F.col("offset") + n_items).otherwise(F.lit(-1)).cast("int").alias("next_offset"),
        "body",
    )
    rows = out.drop("body")
    rejects = out.where(F.col("status") != "ok").drop("n_items", "next_offset")
    return rows, rejects


def _body_order(pages: DataFrame) -> DataFrame | None:
    """The place of each body, in byte order, among the different bodies of tied pages;
    None when no pages are tied."""
    tied = pages.groupBy(*_TIE_KEYS).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    if tied.isEmpty():
        return None
    bodies = pages.join(tied, _TIE_KEYS, "left_semi").select(*_TIE_KEYS, "body", F.xxhash64("body").alias("hash")).distinct()
    order = F.row_number().over(Window.partitionBy(*_TIE_KEYS).orderBy("body"))
    return materialize(bodies.withColumn("body_order", order).drop("body"), "body-order")


def page_items(pages: DataFrame, item_schema: T.StructType) -> DataFrame:
    """Every item of every usable page: page keys, ``pos``, ``item`` and ``rank``, by which
    the best page for a position sorts first (before duplicate positions are resolved)."""
    order = _body_order(pages)
    if order is None:
        pages = pages.withColumn("body_order", F.lit(0))
    else:
        pages = pages.withColumn("hash", F.xxhash64("body")).join(order, [*_TIE_KEYS, "hash"], "left")
    rank = F.struct((-F.unix_micros("fetched_at")).alias("t"), (-F.col("count")).alias("c"), "body_order")
    parsed = parse_pages(pages, item_schema).select(
        "domain", "snapshot_id", "offset", rank.alias("rank"),
        F.col("page.response.items").alias("items"))
    return (parsed.where(F.col("items").isNotNull())
            .select("domain", "snapshot_id", "offset", "rank",
                    F.posexplode("items").alias("i", "item"))
            .select("domain", "snapshot_id",
                    (F.col("offset") + F.col("i")).cast("int").alias("pos"),
                    "rank", "item"))


def wall_positions(pages: DataFrame, item_schema: T.StructType | None = None) -> DataFrame:
    """One row per ``(domain, snapshot_id, pos)`` with the chosen ``item``."""
    item_schema = item_schema or schemas.WALL_POST
    items = page_items(pages, item_schema)
    return (items.groupBy(*POSITION_KEYS)
            .agg(F.min_by("item", "rank").alias("item")))


def wall_lengths(pages: DataFrame) -> DataFrame:
    """``(domain, snapshot_id, wall_length)``: how many posts the wall held, as
    the usable pages of each snapshot report it."""
    usable = parse_pages(pages).where(F.col("page.response.items").isNotNull())
    return usable.groupBy("domain", "snapshot_id").agg(F.max("page.response.count").alias("wall_length"))


def scan_wall(pages: DataFrame) -> DataFrame:
    """One row per wall position with the post's ids, date, pin flag and
    the length of its repost history."""
    schema = schemas.post_fields("id", "from_id", "owner_id", "date", "is_pinned",
                                 history=("id",))
    pos = wall_positions(pages, schema)
    item = F.col("item")
    return pos.select(
        *POSITION_KEYS,
        item["id"].alias("id"), item["from_id"].alias("from_id"),
        item["owner_id"].alias("owner_id"), item["date"].alias("date"),
        F.coalesce(item["is_pinned"] == 1, F.lit(False)).alias("is_pinned"),
        n_elements(item["copy_history"]).cast("int").alias("n_history"),
    )


# DuckDB form of the wall positions, for checking the jobs against SQL over
# the same tables: ``wall(domain, snapshot_id, pos, item JSON)``.
WALL_POSITIONS_CTE = """
wall_usable AS (
  SELECT * FROM (
    SELECT domain, snapshot_id, "offset" AS page_offset, "count" AS page_count, fetched_at, body,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.response.items') END AS items
    FROM wall_pages)
  WHERE json_type(items) = 'ARRAY'
),
wall_items AS (
  SELECT domain, snapshot_id, page_offset, page_count, fetched_at, body,
         unnest(json_extract(items, '$[*]')) AS item,
         unnest(generate_series(0, CAST(json_array_length(items) AS BIGINT) - 1)) AS i
  FROM wall_usable
),
wall_ranked AS (
  SELECT *, CAST(page_offset + i AS INTEGER) AS pos,
         row_number() OVER (PARTITION BY domain, snapshot_id, page_offset + i
                            ORDER BY fetched_at DESC, page_count DESC, body) AS rn
  FROM wall_items
),
wall AS (SELECT domain, snapshot_id, pos, item FROM wall_ranked WHERE rn = 1)
"""


def sql_int(json_expr: str, path: str) -> str:
    """DuckDB: an integer member of a JSON value, NULL when missing or not an integer."""
    return (f"(CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({json_expr}, '{path}') AS BIGINT) END)")
