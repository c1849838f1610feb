"""Jobs of the incremental crawl: cursors, head probe, new posts, backfill.

All steps read the cursor table (``communities``) and stored wall snapshots
(``wall_pages``).  The full round that also stores rows and publishes new
cursors is :mod:`feedlake.plans.crawl_round`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.operators import crawl as ops
from feedlake.session import materialize
from feedlake.sources import wall
from feedlake.sources.tables import read_table, scan_groups as select_cursor_columns

# Item fields the crawl decisions need (ids, dates, repost history).
DECISION_FIELDS = schemas.post_fields("id", "date", history=("id", "date"))


@dataclass
class RoundFrames:
    """The intermediate tables of one crawl round (all lazy)."""
    positions: DataFrame
    cursors: DataFrame
    head: DataFrame
    eligible: DataFrame
    new: DataFrame
    snapshots: DataFrame
    shifted: DataFrame
    backfill: DataFrame


def round_frames(communities: DataFrame, pages: DataFrame | None,
                 item_schema: T.StructType = DECISION_FIELDS,
                 batch: int = ops.DEFAULT_BATCH, compat: bool = False,
                 materialize_positions: bool = True, positions: DataFrame | None = None,
                 cursors: DataFrame | None = None) -> RoundFrames:
    """All intermediate tables of one round.  The resolved wall positions feed
    the head probe, the take-while, the snapshot list and the backfill page;
    by default they are written once to the checkpoint folder so the pages are
    parsed once (this runs a Spark job).  Already resolved ``positions`` may
    be passed instead of ``pages``, and ``cursors`` of single snapshots instead of
    those in ``communities``."""
    if positions is None:
        positions = wall.wall_positions(pages, item_schema)
        if materialize_positions:
            positions = materialize(positions, "positions")
    if cursors is None:
        cursors = ops.crawl_cursors(communities)
    head = ops.wall_head(positions)
    eligible = ops.groups_with_new_posts(head, cursors)
    new = ops.new_posts(positions, eligible)
    snapshots = ops.snapshots_of_active(positions, cursors)
    shifted = ops.shift_offsets(snapshots, new, compat=compat)
    backfill = ops.backfill_page(positions, shifted, batch)
    return RoundFrames(positions, cursors, head, eligible, new, snapshots, shifted, backfill)


def _frames(spark: SparkSession, root: str, **kw) -> RoundFrames:
    return round_frames(read_table(spark, root, "communities"),
                        read_table(spark, root, "wall_pages"), **kw)


def active_groups(spark: SparkSession, root: str) -> DataFrame:
    """Communities whose crawl switch is on, rows unchanged."""
    return ops.active_groups(read_table(spark, root, "communities"))


def crawl_mode(spark: SparkSession, root: str) -> DataFrame:
    """Per community row: does the next round resume or start from the top."""
    return ops.crawl_mode(read_table(spark, root, "communities"))


def scan_groups(spark: SparkSession, root: str) -> DataFrame:
    """The cursor table reduced to the columns the crawl needs."""
    return select_cursor_columns(read_table(spark, root, "communities"))


def wall_head(spark: SparkSession, root: str) -> DataFrame:
    """Pinned-post detection and newest date per wall snapshot."""
    positions = wall.wall_positions(read_table(spark, root, "wall_pages"), schemas.post_fields("date"))
    return ops.wall_head(positions)


def cursor_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each active community's cursor trails its newest stored snapshot."""
    positions = wall.wall_positions(read_table(spark, root, "wall_pages"), schemas.post_fields("date"))
    cursors = ops.crawl_cursors(read_table(spark, root, "communities"))
    return ops.cursor_lag(ops.wall_head(positions), cursors)


def groups_with_new_posts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of active incremental communities with posts newer than the cursor."""
    return _frames(spark, root, item_schema=schemas.post_fields("date")).eligible


def new_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts newer than the cursor, by take-while from the top of each snapshot."""
    f = _frames(spark, root)
    return f.new.select(*ops.POSITION_KEYS, F.col("item.id").alias("id"), F.col("item.date").alias("date"))


def _shift(spark: SparkSession, root: str, compat: bool) -> DataFrame:
    f = _frames(spark, root, compat=compat)
    return f.shifted.select(*ops.SNAPSHOT_KEYS, "offset", "n_new", "shifted_offset")


def shift_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Backfill offset of each active snapshot moved down by its new posts."""
    return _shift(spark, root, compat=False)


def shift_offsets_compat(spark: SparkSession, root: str) -> DataFrame:
    """The offset shift counting stored rows, as the original crawler did."""
    return _shift(spark, root, compat=True)


def backfill_page(spark: SparkSession, root: str, batch: int = ops.DEFAULT_BATCH) -> DataFrame:
    """The next page of older posts below the shifted offset."""
    f = _frames(spark, root, batch=batch)
    return f.backfill.select(*ops.POSITION_KEYS, F.col("item.id").alias("id"), F.col("item.date").alias("date"))


def initial_high_water(spark: SparkSession, root: str, batch: int = ops.DEFAULT_BATCH) -> DataFrame:
    """First saved timestamp of communities crawled for the first time."""
    f = _frames(spark, root)
    return ops.high_water(ops.bootstrap_page(f.positions, f.cursors, batch))


def combine_pages(spark: SparkSession, root: str) -> DataFrame:
    """New posts and the backfill page of each snapshot, stacked."""
    f = _frames(spark, root)
    c = ops.combine_pages(f.new, f.backfill)
    return c.select(*ops.SNAPSHOT_KEYS, "phase", "pos", F.col("item.id").alias("id"), F.col("item.date").alias("date"))


def assign_post_ids(spark: SparkSession, root: str) -> DataFrame:
    """Insert ids for every row a round would store, after the stored maximum."""
    f = _frames(spark, root)
    rows = ops.expand_for_storage(ops.combine_pages(f.new, f.backfill))
    post = F.when(F.col("sub") == 0, F.get(F.col("item.copy_history"), 0)["id"]).otherwise(F.col("item.id"))
    rows = rows.select(*ops.SNAPSHOT_KEYS, F.col("phase").cast("int").alias("phase"), "pos",
                       F.col("sub").cast("int").alias("sub"), post.alias("id"))
    stored_max = read_table(spark, root, "posts").select(F.max("id_increment")).scalar()
    return ops.assign_post_ids(rows, stored_max).select(
        *ops.SNAPSHOT_KEYS, "phase", "pos", "sub", "id", "id_increment")


# ------------------------------------------------------ results as SQL
# DuckDB over the same tables (views named after them).  The take-while is
# written here with a running window, independently of the aggregate form
# the job uses.

ACTIVE_GROUPS_SQL = "SELECT * FROM communities WHERE allow"

CRAWL_MODE_SQL = """
SELECT domain, "offset", last_post_timestamp,
       CASE WHEN coalesce("offset", 0) > 0 AND last_post_timestamp IS NOT NULL
            THEN 'incremental' ELSE 'bootstrap' END AS mode
FROM communities
"""

SCAN_GROUPS_SQL = 'SELECT domain, "offset", type, allow, last_post_timestamp FROM communities'

ROUND_CTE = wall.WALL_POSITIONS_CTE + f""",
cur AS (
  SELECT domain, any_value("offset") AS "offset", any_value(type) AS type, any_value(allow) AS allow,
         any_value(last_post_timestamp) AS last_post_timestamp
  FROM (SELECT DISTINCT * FROM communities) GROUP BY domain HAVING count(*) = 1
),
active AS (
  SELECT domain, CAST(coalesce("offset", 0) AS INTEGER) AS offset0, last_post_timestamp, type,
         coalesce("offset", 0) > 0 AND last_post_timestamp IS NOT NULL AS incremental
  FROM cur WHERE allow
),
pos AS (
  SELECT domain, snapshot_id, pos, {wall.sql_int('item', '$.id')} AS id, {wall.sql_int('item', '$.date')} AS date,
         coalesce(json_array_length(json_extract(item, '$.copy_history')), 0) > 0 AS has_history,
         {wall.sql_int('item', '$.copy_history[0].date')} AS orig_date
  FROM wall
),
head AS (
  SELECT domain, snapshot_id, d1 > d0 AS pinned, CASE WHEN d1 > d0 THEN 1 ELSE 0 END AS start_pos,
         greatest(d0, d1) AS head_ts
  FROM (SELECT domain, snapshot_id, max(CASE WHEN pos = 0 THEN date END) AS d0,
               max(CASE WHEN pos = 1 THEN date END) AS d1
        FROM pos WHERE pos < 2 GROUP BY domain, snapshot_id)
  WHERE d0 IS NOT NULL AND d1 IS NOT NULL
),
eligible AS (
  SELECT h.domain, h.snapshot_id, h.start_pos, h.head_ts, a.last_post_timestamp
  FROM head h JOIN active a ON h.domain = a.domain
  WHERE a.incremental AND h.head_ts > a.last_post_timestamp
),
walk AS (
  SELECT p.*, p.pos - e.start_pos AS k,
         row_number() OVER (PARTITION BY p.domain, p.snapshot_id ORDER BY p.pos) - 1 AS rk,
         sum(CASE WHEN p.date IS NULL OR p.date <= e.last_post_timestamp THEN 1 ELSE 0 END)
           OVER (PARTITION BY p.domain, p.snapshot_id ORDER BY p.pos ROWS UNBOUNDED PRECEDING) AS fails
  FROM pos p JOIN eligible e ON p.domain = e.domain AND p.snapshot_id = e.snapshot_id
  WHERE p.pos >= e.start_pos
),
new AS (SELECT domain, snapshot_id, pos, id, date, has_history, orig_date FROM walk WHERE k = rk AND fails = 0),
snaps AS (
  SELECT s.domain, s.snapshot_id, a.offset0, a.incremental
  FROM (SELECT DISTINCT domain, snapshot_id FROM pos) s JOIN active a ON s.domain = a.domain
),
shift AS (
  SELECT s.domain, s.snapshot_id, s.offset0 AS "offset",
         CAST(count(n.pos) AS INTEGER) AS n_new,
         CAST(count(n.pos) + count(CASE WHEN n.has_history THEN 1 END) AS INTEGER) AS n_new_compat
  FROM snaps s LEFT JOIN new n ON s.domain = n.domain AND s.snapshot_id = n.snapshot_id
  GROUP BY s.domain, s.snapshot_id, s.offset0
),
backfill AS (
  SELECT p.domain, p.snapshot_id, p.pos, p.id, p.date
  FROM pos p JOIN shift s ON p.domain = s.domain AND p.snapshot_id = s.snapshot_id
  WHERE p.pos >= s."offset" + s.n_new AND p.pos < s."offset" + s.n_new + 5
)
"""

WALL_HEAD_SQL = "WITH " + ROUND_CTE + "SELECT domain, snapshot_id, pinned, start_pos, head_ts FROM head"

GROUPS_WITH_NEW_POSTS_SQL = "WITH " + ROUND_CTE + """
SELECT domain, snapshot_id, start_pos, head_ts, last_post_timestamp FROM eligible
"""

NEW_POSTS_SQL = "WITH " + ROUND_CTE + "SELECT domain, snapshot_id, pos, id, date FROM new"

SHIFT_OFFSETS_SQL = "WITH " + ROUND_CTE + """
SELECT domain, snapshot_id, "offset", n_new, CAST("offset" + n_new AS INTEGER) AS shifted_offset FROM shift
"""

SHIFT_OFFSETS_COMPAT_SQL = "WITH " + ROUND_CTE + """
SELECT domain, snapshot_id, "offset", n_new_compat AS n_new,
       CAST("offset" + n_new_compat AS INTEGER) AS shifted_offset FROM shift
"""

BACKFILL_PAGE_SQL = "WITH " + ROUND_CTE + "SELECT domain, snapshot_id, pos, id, date FROM backfill"

INITIAL_HIGH_WATER_SQL = "WITH " + ROUND_CTE + """
SELECT domain, snapshot_id, max(d) AS high_water FROM (
  SELECT p.domain, p.snapshot_id, unnest([p.date, p.orig_date]) AS d
  FROM pos p JOIN active a ON p.domain = a.domain
  WHERE NOT a.incremental AND p.pos >= a.offset0 AND p.pos < a.offset0 + 5)
GROUP BY domain, snapshot_id HAVING max(d) IS NOT NULL
"""

CURSOR_LAG_SQL = "WITH " + ROUND_CTE + """
SELECT h.domain, h.snapshot_id, h.head_ts, a.last_post_timestamp,
       h.head_ts - a.last_post_timestamp AS lag_seconds,
       a.last_post_timestamp IS NULL OR h.head_ts > a.last_post_timestamp AS behind
FROM (SELECT domain, max(snapshot_id) AS snapshot_id FROM head GROUP BY domain) l
JOIN head h ON h.domain = l.domain AND h.snapshot_id = l.snapshot_id
JOIN active a ON a.domain = h.domain
"""

COMBINE_PAGES_SQL = "WITH " + ROUND_CTE + """
SELECT domain, snapshot_id, 'new' AS phase, pos, id, date FROM new
UNION ALL
SELECT domain, snapshot_id, 'backfill' AS phase, pos, id, date FROM backfill
"""
