"""A full crawl round, and repeated rounds until the cursors settle.

One round takes, for every community, one stored snapshot of its wall and the
current cursor table, and produces:

* the rows to store: new posts then the backfill page, each repost preceded
  by its original, flattened to the posts table's 17 columns with dense
  insert ids after the stored maximum;
* the new cursors: ``offset`` moves to the end of the backfill page,
  ``last_post_timestamp`` to the head date when new posts were found, or to
  the first page's newest date for a community crawled the first time.  Where a
  missing page hides new posts, the cursor stays and nothing is stored.

Rows are written under the round id first; the new cursor version is
published afterwards in one write, so a failure in between repeats the round
(replacing its rows) instead of losing or doubling posts.

Repeated rounds are one set of Spark jobs, however many snapshots a wall has: the
cursors that each snapshot is met with are worked out first, from the dates of the
posts alone, and then all snapshots are read at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import crawl as ops
from feedlake.operators import posts as post_ops
from feedlake.plans.crawl import ROUND_CTE, round_frames
from feedlake.session import materialize, scratch_path
from feedlake.sinks import tables as sink
from feedlake.sources import wall
from feedlake.sources.tables import read_table


def snapshot_order(pages: DataFrame) -> DataFrame:
    """``(domain, snapshot_id, round_no)``: each domain's snapshots numbered
    1, 2, ... in snapshot order.  One row per snapshot."""
    snaps = pages.select("domain", "snapshot_id").distinct()
    w = Window.partitionBy("domain").orderBy("snapshot_id")
    return snaps.withColumn("round_no", F.row_number().over(w))


def round_pages(pages: DataFrame, order: DataFrame, round_no: int) -> DataFrame:
    """The stored pages of each domain's ``round_no``-th snapshot."""
    chosen = order.where(F.col("round_no") == round_no).select("domain", "snapshot_id")
    return pages.join(chosen, ["domain", "snapshot_id"], "left_semi")


def stored_columns(post: Column, item: Column, is_original: Column, target: Column,
                   attachments: Column | None = None) -> list[Column]:
    """The posts table's columns (without the insert id) for one stored row.
    ``attachments`` defaults to the post's chosen photos as stored text."""
    key = F.when(is_original, F.lit("")).otherwise(post_ops.repost_key(item))
    if attachments is None:
        attachments = post_ops.attachments_text(post, target)
    return [
        target.alias("target"),
        F.col("domain"),
        post["id"].alias("id"), post["from_id"].alias("from_id"), post["owner_id"].alias("owner_id"),
        post["date"].alias("date"),
        *post_ops.text_columns(post),
        attachments.alias("attachments"),
        F.coalesce(post["post_source"], F.lit("")).alias("post_source"),
        key.alias("repost_post_id_from"),
        *post_ops.engagement_columns(post),
    ]


def round_rows(page: DataFrame, cursors: DataFrame, stored_max: Column) -> DataFrame:
    """Rows a round stores, with insert ids and their wall position.  Where ``cursors``
    has a ``round_no``, the ids rise by it first."""
    rows = ops.expand_for_storage(page)
    first = [c for c in ["round_no"] if c in cursors.columns]
    keys = ops.cursor_keys(cursors)
    rows = rows.join(cursors.select(*keys, *first, F.col("type").alias("target")), keys)
    is_original = F.col("sub") == 0
    post = F.when(is_original, F.get(F.col("item.copy_history"), 0)).otherwise(
        F.col("item").dropFields("copy_history"))
    cols = stored_columns(post, F.col("item"), is_original, F.col("target"))
    flat = rows.select(*first, "snapshot_id", "phase", "pos", "sub", *cols)
    return ops.assign_post_ids(flat, stored_max, (*first, *ops.SNAPSHOT_KEYS, "phase", "pos", "sub"))


def run_round(spark: SparkSession, root: str, pages: DataFrame | None, cursor_store: sink.CursorStore,
              posts_path: str, batch: int = ops.DEFAULT_BATCH,
              positions: DataFrame | None = None, wall_lengths: DataFrame | None = None,
              cursors: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Run one round over ``pages`` (one snapshot per domain), or over resolved
    ``positions`` with the ``wall_lengths`` of their snapshots.  These may be several
    snapshots per domain if ``cursors`` has the cursor that each is met with.  Returns
    the rows written for the round and the number of cursors that moved.

    The round id is the cursor version the round starts from: a round that
    failed before publishing its cursors is rerun under the same id and
    replaces its rows; a later round gets a new id.
    """
    version = cursor_store.versions()[-1]
    round_id = f"from-v{version:09d}"
    stored_max = _stored_max(spark, root, posts_path, round_id)
    cursor_table = cursor_store.read(version)
    frames = round_frames(cursor_table, pages, item_schema=schemas.WALL_POST, batch=batch, positions=positions,
                          cursors=cursors)
    lengths = wall.wall_lengths(pages) if wall_lengths is None else wall_lengths
    steps = materialize(ops.round_steps(frames.positions, frames.shifted, frames.head, lengths, batch), "steps")
    rows = round_rows(ops.round_page(frames.positions, steps), frames.cursors, stored_max)
    sink.append_posts(rows.drop("round_no", "snapshot_id", "phase", "pos", "sub"), posts_path, round_id)
    updates = (steps.groupBy("domain").agg(F.max_by(F.struct("offset", "last_post_timestamp"), "snapshot_id").alias("last"))
               .select("domain", "last.*"))
    old = ops.consistent_cursors(cursor_table).select("domain", F.col("offset").alias("o0"),
                                                      F.col("last_post_timestamp").alias("t0"))
    moved = (updates.join(old, "domain")
             .where(~F.col("offset").eqNullSafe(F.col("o0")) | ~F.col("last_post_timestamp").eqNullSafe(F.col("t0")))
             .count())
    if moved:
        merged = sink.merge_cursor_updates(
            cursor_table, offsets=updates.select("domain", "offset"),
            timestamps=updates.select("domain", "last_post_timestamp"))
        cursor_store.publish(merged)
    written = spark.read.schema(schemas.POSTS).parquet(sink.posts_round_path(posts_path, round_id)) \
        if sink.exists(sink.posts_round_path(posts_path, round_id)) else spark.createDataFrame([], schemas.POSTS)
    return written, moved


def _prepare(spark: SparkSession, root: str, target: str | None):
    target = target or scratch_path(spark, "crawl")
    store = sink.CursorStore(spark, f"{target}/cursors")
    posts_path = f"{target}/posts"
    sink.init_tables(spark, read_table(spark, root, "communities"), store.path, posts_path)
    return store, posts_path


def _stored_max(spark: SparkSession, root: str, posts_path: str, round_id: str) -> Column:
    given = read_table(spark, root, "posts").select("id_increment")
    ours = sink.read_posts(spark, posts_path, except_round=round_id).select("id_increment")
    return given.unionByName(ours).select(F.max("id_increment")).scalar()


def crawl_round(spark: SparkSession, root: str, target: str | None = None, round_no: int = 1) -> DataFrame:
    """One round over each community's ``round_no``-th stored snapshot; returns
    the rows it stored."""
    store, posts_path = _prepare(spark, root, target)
    pages = read_table(spark, root, "wall_pages")
    chosen = round_pages(pages, snapshot_order(pages), round_no)
    rows, _ = run_round(spark, root, chosen, store, posts_path)
    return rows


def crawl_round_cursors(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The cursor table after one round over each community's first stored snapshot."""
    target = target or scratch_path(spark, "crawl")
    crawl_round(spark, root, target)
    return sink.CursorStore(spark, f"{target}/cursors").read()


def crawl_catchup(spark: SparkSession, root: str, target: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """Rounds over all successive snapshots; returns the final cursor table.
    A round in which no cursor moves, as after failed pages, does not end the
    run: a later snapshot may hold new posts.

    The posts of all rounds are stored together, with the insert ids that they would
    get round by round; then the last cursors are published."""
    store, posts_path = _prepare(spark, root, target)
    pages = read_table(spark, root, "wall_pages")
    order = snapshot_order(pages)
    if max_rounds is not None:
        order = order.where(F.col("round_no") <= max_rounds)
        pages = pages.join(order, ops.SNAPSHOT_KEYS, "left_semi")
    positions = materialize(wall.wall_positions(pages, schemas.WALL_POST), "positions")
    lengths = materialize(wall.wall_lengths(pages), "wall-lengths")
    cursors = ops.cursors_by_snapshot(positions, ops.crawl_cursors(store.read()), lengths)
    cursors = materialize(cursors.join(order, ops.SNAPSHOT_KEYS), "cursors-by-snapshot")
    run_round(spark, root, None, store, posts_path, positions=positions, wall_lengths=lengths, cursors=cursors)
    return store.read()


# The cursors after one round, as DuckDB states them over the same tables.
CRAWL_ROUND_CURSORS_SQL = "WITH " + ROUND_CTE + """,
firsts AS (SELECT domain, min(snapshot_id) AS snapshot_id FROM wall_pages GROUP BY domain),
lengths AS (
  SELECT domain, snapshot_id, max(CAST(json_extract(body, '$.response.count') AS BIGINT)) AS wall_length
  FROM wall_usable GROUP BY domain, snapshot_id
),
counted AS (SELECT domain, snapshot_id, count(*) AS n_new FROM new GROUP BY domain, snapshot_id),
runs AS (
  SELECT a.*, f.snapshot_id, h.start_pos, h.head_ts, l.wall_length, coalesce(c.n_new, 0) AS n_new,
         a.offset0 + coalesce(c.n_new, 0) AS back_from
  FROM active a JOIN firsts f ON a.domain = f.domain
  LEFT JOIN head h ON h.domain = f.domain AND h.snapshot_id = f.snapshot_id
  LEFT JOIN lengths l ON l.domain = f.domain AND l.snapshot_id = f.snapshot_id
  LEFT JOIN counted c ON c.domain = f.domain AND c.snapshot_id = f.snapshot_id
),
below AS (
  SELECT r.domain, p.pos - r.back_from AS i, greatest(p.date, p.orig_date) AS d,
         row_number() OVER (PARTITION BY r.domain ORDER BY p.pos) - 1 AS k
  FROM runs r JOIN pos p ON p.domain = r.domain AND p.snapshot_id = r.snapshot_id
  WHERE p.pos >= r.back_from AND p.pos < r.back_from + 5
),
backfilled AS (SELECT domain, count(*) AS n_back, max(d) AS newest FROM below WHERE i = k GROUP BY domain),
moved AS (
  SELECT r.domain, r.back_from + coalesce(b.n_back, 0) AS new_offset,
         CASE WHEN NOT r.incremental THEN coalesce(b.newest, r.last_post_timestamp)
              WHEN r.head_ts > r.last_post_timestamp THEN r.head_ts ELSE r.last_post_timestamp END AS new_seen
  FROM runs r LEFT JOIN backfilled b ON b.domain = r.domain
  LEFT JOIN pos s ON s.domain = r.domain AND s.snapshot_id = r.snapshot_id AND s.pos = r.start_pos + r.n_new
  WHERE r.n_new + coalesce(b.n_back, 0) > 0
    AND (NOT r.incremental OR r.head_ts <= r.last_post_timestamp
         OR (r.head_ts IS NOT NULL AND (s.date <= r.last_post_timestamp OR r.start_pos + r.n_new >= r.wall_length)))
)
SELECT c.domain, c.name, c.description,
       CAST(CASE WHEN m.domain IS NULL THEN c."offset" ELSE m.new_offset END AS INTEGER) AS "offset", c.type, c.allow,
       CASE WHEN m.domain IS NULL THEN c.last_post_timestamp ELSE m.new_seen END AS last_post_timestamp
FROM communities c LEFT JOIN moved m ON m.domain = c.domain
"""
