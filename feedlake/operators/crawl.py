"""One incremental crawl step, as set operations over wall snapshots.

Inputs are the cursor table (``communities``) and wall positions
``(domain, snapshot_id, pos, item)`` of stored snapshots.  For each active
community and snapshot a round computes:

* the head probe: is the top post pinned (the second post is strictly newer),
  where do real posts start (``start_pos``) and how new is the wall
  (``head_ts``);
* new posts: from ``start_pos`` down the wall while positions are present and
  newer than the cursor's ``last_post_timestamp``, stopping at the first
  failure (take-while, not a filter);
* the shifted offset (new posts push old ones down) and the next backfill
  page below it;
* the rows to store, their insert ids, and the new cursor values.

Scale notes.  No step holds a whole snapshot in one task: the head probe
only looks at positions 0 and 1, the take-while stop is a minimum over ranges
of positions, and the snapshot-level tables (one row per snapshot) are what
gets joined back to positions.  Joins with the cursor table are plain equi-joins; adaptive
execution broadcasts the cursor side when its measured size allows and
splits the hot community's partitions otherwise.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.common import n_elements
from feedlake.session import materialize

SNAPSHOT_KEYS = ["domain", "snapshot_id"]
POSITION_KEYS = ["domain", "snapshot_id", "pos"]

# Positions whose presence one row of a grouping holds.
RANGE_POSITIONS = 1000

# Posts taken per backfill page.
DEFAULT_BATCH = 5

CURSOR_COLUMNS = ["domain", "name", "description", "offset", "type", "allow", "last_post_timestamp"]


# -------------------------------------------------------------------- cursors

def active_groups(communities: DataFrame) -> DataFrame:
    """Rows whose crawl switch is on (NULL counts as off)."""
    return communities.where(F.coalesce(F.col("allow"), F.lit(False)))


def is_incremental(offset: Column, last_ts: Column) -> Column:
    """A cursor resumes (rather than starting from the top) when it has an
    offset above 0 and a saved timestamp."""
    return (F.coalesce(offset, F.lit(0)) > 0) & last_ts.isNotNull()


def crawl_mode(communities: DataFrame) -> DataFrame:
    """'incremental' when the cursor has an offset above 0 and a timestamp,
    else 'bootstrap'."""
    mode = F.when(is_incremental(F.col("offset"), F.col("last_post_timestamp")),
                  F.lit("incremental")).otherwise(F.lit("bootstrap"))
    return communities.select("domain", "offset", "last_post_timestamp", mode.alias("mode"))


def consistent_cursors(communities: DataFrame) -> DataFrame:
    """One cursor row per domain: identical repeats collapse, and a domain
    whose rows disagree is left out (its state is ambiguous)."""
    distinct = communities.select(*CURSOR_COLUMNS).distinct()
    agg = distinct.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.first(F.struct(*[c for c in CURSOR_COLUMNS if c != "domain"])).alias("c"))
    return agg.where(F.col("n_versions") == 1).select("domain", "c.*")


def crawl_cursors(communities: DataFrame) -> DataFrame:
    """Active cursors with ``offset0`` (NULL as 0) and the ``incremental`` flag."""
    c = consistent_cursors(communities)
    return active_groups(c).select(
        "domain", "type",
        F.coalesce(F.col("offset"), F.lit(0)).alias("offset0"),
        "last_post_timestamp",
        is_incremental(F.col("offset"), F.col("last_post_timestamp")).alias("incremental"))


def cursor_keys(cursors: DataFrame) -> list[str]:
    """What cursors meet wall snapshots by: the domain, and the snapshot where each
    has its own cursor (see :func:`cursors_by_snapshot`)."""
    return [k for k in SNAPSHOT_KEYS if k in cursors.columns]


# ----------------------------------------------------------------- head probe

def wall_head(positions: DataFrame) -> DataFrame:
    """Per snapshot with dated posts at positions 0 and 1: ``pinned`` (second
    strictly newer), ``start_pos`` and ``head_ts`` (the later date)."""
    top = positions.where(F.col("pos") < 2).select(*SNAPSHOT_KEYS, "pos", F.col("item.date").alias("date"))
    g = top.groupBy(*SNAPSHOT_KEYS).agg(
        F.max(F.when(F.col("pos") == 0, F.col("date"))).alias("d0"),
        F.max(F.when(F.col("pos") == 1, F.col("date"))).alias("d1"))
    g = g.where(F.col("d0").isNotNull() & F.col("d1").isNotNull())
    pinned = F.col("d1") > F.col("d0")
    return g.select(*SNAPSHOT_KEYS, pinned.alias("pinned"),
                    F.when(pinned, F.lit(1)).otherwise(F.lit(0)).alias("start_pos"),
                    F.greatest("d0", "d1").alias("head_ts"))


def cursor_lag(head: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per active community: its newest snapshot with a head, that head's date,
    the saved timestamp, how many seconds the cursor trails and whether the
    community has unseen posts."""
    latest = head.groupBy("domain").agg(F.max_by(F.struct("snapshot_id", "head_ts"), "snapshot_id").alias("h"))
    j = latest.join(cursors.select("domain", "last_post_timestamp"), "domain")
    lag = F.col("h.head_ts") - F.col("last_post_timestamp")
    behind = F.col("last_post_timestamp").isNull() | (F.col("h.head_ts") > F.col("last_post_timestamp"))
    return j.select("domain", F.col("h.snapshot_id").alias("snapshot_id"), F.col("h.head_ts").alias("head_ts"),
                    "last_post_timestamp", lag.alias("lag_seconds"), behind.alias("behind"))


def groups_with_new_posts(head: DataFrame, cursors: DataFrame) -> DataFrame:
    """Snapshots of active incremental communities whose head is strictly newer
    than the saved timestamp."""
    keys = cursor_keys(cursors)
    inc = cursors.where(F.col("incremental")).select(*keys, "last_post_timestamp")
    return (head.join(inc, keys)
            .where(F.col("head_ts") > F.col("last_post_timestamp"))
            .select(*SNAPSHOT_KEYS, "start_pos", "head_ts", "last_post_timestamp"))


def _first_absent(numbers: Column, first: Column, last: Column) -> Column:
    """The smallest whole number from ``first`` to ``last`` that an array lacks, or NULL."""
    return F.array_min(F.array_except(F.sequence(first, last), numbers))


def run_ends(positions: DataFrame, failed: Column) -> DataFrame:
    """Where the unbroken run of positions that begins at ``start_pos`` ends, per snapshot:
    ``stop``, the first position that is missing or ``failed``.

    Positions meet by ranges first, so that a very deep snapshot is spread over many
    tasks; per snapshot only one number a range is left.
    """
    size = F.lit(RANGE_POSITIONS)
    in_range = F.floor(F.col("pos") / size).cast("int")
    ranges = (positions.where(F.col("pos") >= F.col("start_pos")).groupBy(*SNAPSHOT_KEYS, "start_pos", in_range.alias("range"))
              .agg(F.collect_set("pos").alias("present"), F.min(F.when(failed, F.col("pos"))).alias("failure")))
    first = F.col("range") * size
    gap = _first_absent(F.col("present"), F.greatest(first, F.col("start_pos")), first + size - 1)
    found = ranges.withColumn("gap", gap).groupBy(*SNAPSHOT_KEYS, "start_pos").agg(
        F.min(F.least("failure", "gap")).alias("stop"), F.collect_set("range").alias("ranges"), F.max("range").alias("last"))
    absent = _first_absent(F.col("ranges"), F.floor(F.col("start_pos") / size).cast("int"), F.col("last") + 1)
    return found.select(*SNAPSHOT_KEYS, F.least("stop", F.greatest(absent * size, "start_pos")).cast("int").alias("stop"))


def new_posts(positions: DataFrame, eligible: DataFrame) -> DataFrame:
    """Take-while over each eligible snapshot: positions from ``start_pos``
    while present and newer than the cursor.

    ``eligible`` is :func:`groups_with_new_posts`.  Returns positions
    ``(domain, snapshot_id, pos, item)`` of the new posts.
    """
    seen = eligible.select(*SNAPSHOT_KEYS, "start_pos", "last_post_timestamp")
    date = F.col("item.date")
    ends = run_ends(positions.join(seen, SNAPSHOT_KEYS), date.isNull() | (date <= F.col("last_post_timestamp")))
    return (positions.join(seen.join(ends, SNAPSHOT_KEYS), SNAPSHOT_KEYS)
            .where((F.col("pos") >= F.col("start_pos")) & (F.col("pos") < F.col("stop")))
            .select(*POSITION_KEYS, "item"))


def snapshots_of_active(positions: DataFrame, cursors: DataFrame) -> DataFrame:
    """Snapshots (with at least one wall position) of active communities, with
    their cursor."""
    snaps = positions.select(*SNAPSHOT_KEYS).distinct()
    return snaps.join(cursors, cursor_keys(cursors))


def shift_offsets(snapshots: DataFrame, new: DataFrame, compat: bool = False) -> DataFrame:
    """``offset``, ``n_new`` and ``shifted_offset`` per active snapshot.

    New posts push older ones down the wall, so the backfill continues at
    ``offset + n_new``.  With ``compat`` every new repost counts twice, as in
    the original crawler, which counted stored rows.
    """
    weight = F.lit(1)
    if compat:
        weight = F.lit(1) + F.when(n_elements(F.col("item.copy_history")) > 0, F.lit(1)).otherwise(F.lit(0))
    counts = new.groupBy(*SNAPSHOT_KEYS).agg(F.sum(weight).alias("n_new"))
    out = snapshots.join(counts, SNAPSHOT_KEYS, "left")
    n_new = F.coalesce(F.col("n_new"), F.lit(0))
    return out.select(*SNAPSHOT_KEYS, F.col("offset0").cast("int").alias("offset"),
                      n_new.cast("int").alias("n_new"),
                      (F.col("offset0") + n_new).cast("int").alias("shifted_offset"),
                      *[c for c in out.columns if c not in (*SNAPSHOT_KEYS, "offset0", "n_new")])


def backfill_page(positions: DataFrame, shifted: DataFrame, batch: int = DEFAULT_BATCH) -> DataFrame:
    """Present positions ``shifted_offset <= pos < shifted_offset + batch``."""
    s = shifted.select(*SNAPSHOT_KEYS, "shifted_offset")
    return (positions.join(s, SNAPSHOT_KEYS)
            .where((F.col("pos") >= F.col("shifted_offset"))
                   & (F.col("pos") < F.col("shifted_offset") + F.lit(batch)))
            .select(*POSITION_KEYS, "item"))


def bootstrap_page(positions: DataFrame, cursors: DataFrame, batch: int = DEFAULT_BATCH) -> DataFrame:
    """First backfill page of snapshots of active communities crawled for the
    first time: positions ``offset <= pos < offset + batch``."""
    boot = cursors.where(~F.col("incremental")).select("domain", "offset0")
    return (positions.join(boot, "domain")
            .where((F.col("pos") >= F.col("offset0")) & (F.col("pos") < F.col("offset0") + F.lit(batch)))
            .select(*POSITION_KEYS, "item"))


def high_water(page: DataFrame) -> DataFrame:
    """Largest date of a page's posts and their originals, per snapshot;
    snapshots without any date give no row."""
    orig = F.get(F.col("item.copy_history"), 0)["date"]
    dates = page.select(*SNAPSHOT_KEYS, F.greatest(F.col("item.date"), orig).alias("d"))
    return (dates.groupBy(*SNAPSHOT_KEYS).agg(F.max("d").alias("high_water"))
            .where(F.col("high_water").isNotNull()))


def round_steps(positions: DataFrame, shifted: DataFrame, head: DataFrame, wall_lengths: DataFrame,
                batch: int = DEFAULT_BATCH) -> DataFrame:
    """What one round reads of each snapshot and where its cursor goes, one row each.

    New posts run from ``start_pos`` for ``n_new`` positions, the backfill from
    ``shifted_offset`` for ``n_backfill``, which ends before the first missing
    position.  A snapshot is left out, so that a later one can bring its posts,
    when its head is unknown, or when the run of new posts ended neither at a post
    already seen nor at the end of the wall: a page is missing there, and moving
    the cursor would lose what it held.
    """
    s = (shifted.join(head.select(*SNAPSHOT_KEYS, "start_pos", "head_ts"), SNAPSHOT_KEYS, "left")
         .join(wall_lengths, SNAPSHOT_KEYS, "left")
         .withColumn("end_pos", F.coalesce("start_pos", F.lit(0)) + F.col("n_new")))
    page = F.sequence(F.col("shifted_offset"), F.col("shifted_offset") + F.lit(batch - 1))
    wanted = s.select(*SNAPSHOT_KEYS, F.explode(F.array_distinct(F.concat(F.array("end_pos"), page))).alias("pos"))
    date, original = F.col("item.date"), F.get(F.col("item.copy_history"), 0)["date"]
    dates = positions.select(*POSITION_KEYS, F.struct(date.alias("date"), F.greatest(date, original).alias("newest")).alias("d"))
    found = (wanted.join(dates, POSITION_KEYS).groupBy(*SNAPSHOT_KEYS)
             .agg(F.map_from_entries(F.collect_list(F.struct("pos", "d"))).alias("found")))
    s = s.join(found, SNAPSHOT_KEYS, "left")

    present = lambda i: F.coalesce(F.map_contains_key("found", F.col("shifted_offset") + i), F.lit(False))
    s = s.withColumn("n_backfill", F.array_min(F.filter(
        F.sequence(F.lit(0), F.lit(batch)), lambda i: (i == batch) | ~present(i))))
    read = F.filter(F.sequence(F.lit(0), F.lit(batch - 1)), lambda i: i < F.col("n_backfill"))
    newest = F.array_max(F.transform(read, lambda i: F.try_element_at("found", F.col("shifted_offset") + i)["newest"]))
    seen = F.col("last_post_timestamp")
    run_ended = (F.coalesce(F.try_element_at("found", F.col("end_pos"))["date"] <= seen, F.lit(False))
                 | F.coalesce(F.col("end_pos") >= F.col("wall_length"), F.lit(False)))
    safe = ~F.col("incremental") | F.coalesce((F.col("head_ts") <= seen) | (F.col("head_ts").isNotNull() & run_ended), F.lit(False))
    new_seen = (F.when(F.col("incremental"), F.greatest("head_ts", seen)).otherwise(F.coalesce(newest, seen)))
    return s.where(safe & (F.col("n_new") + F.col("n_backfill") > 0)).select(
        *SNAPSHOT_KEYS, "start_pos", "n_new", "shifted_offset", "n_backfill",
        (F.col("shifted_offset") + F.col("n_backfill")).cast("int").alias("offset"),
        new_seen.cast("long").alias("last_post_timestamp"))


def _moved_cursor(posts: Iterator[tuple], offset: int, seen: int | None, wall_length: int | None,
                  batch: int) -> tuple[int, int | None]:
    """Where :func:`round_steps` moves the cursor ``(offset, seen)`` of one snapshot, whose
    ``posts`` ``(pos, date, newest)`` come in order and are read once, from the top."""
    top = list(itertools.islice(posts, 2))
    posts = itertools.chain(top, posts)
    new, new_seen = 0, seen
    incremental = offset > 0 and seen is not None
    if incremental:
        dates = {pos: date for pos, date, _ in top}
        first, second = dates.get(0), dates.get(1)
        if first is None or second is None:
            return offset, seen
        new_seen = max(first, second, seen)
        if new_seen > seen:
            start = end = int(second > first)
            after = None
            for after in itertools.dropwhile(lambda post: post[0] < start, posts):
                if after[0] != end or after[1] is None or after[1] <= seen:
                    break
                end, after = end + 1, None
            at_seen = after is not None and after[0] == end and after[1] is not None
            if not at_seen and (wall_length is None or end < wall_length):
                return offset, seen
            new = end - start
            posts = itertools.chain([after] if after else [], posts)
    shifted, page = offset + new, []
    for pos, _, newest in itertools.dropwhile(lambda post: post[0] < shifted, posts):
        if pos != shifted + len(page) or len(page) == batch:
            break
        page.append(newest)
    if not new and not page:
        return offset, seen
    if not incremental:
        new_seen = max((d for d in page if d is not None), default=seen)
    return shifted + len(page), new_seen


def cursors_by_snapshot(positions: DataFrame, cursors: DataFrame, wall_lengths: DataFrame,
                        batch: int = DEFAULT_BATCH) -> DataFrame:
    """The cursor with which each snapshot of an active community is met when its
    snapshots are crawled one after another: the columns of ``cursors`` and ``snapshot_id``.

    Each cursor follows from the one before, so a community's snapshots pass one task
    in order.  Only places and dates of its posts do, as a stream of which one post at
    a time is held; the posts themselves stay where they are.
    """
    date, original = F.col("item.date"), F.get(F.col("item.copy_history"), 0)["date"]
    posts = (positions.select(*POSITION_KEYS, date.alias("date"), F.greatest(date, original).alias("newest"))
             .join(cursors.select("domain", "offset0", "last_post_timestamp"), "domain")
             .join(wall_lengths.select(*SNAPSHOT_KEYS, "wall_length"), SNAPSHOT_KEYS, "left")
             .select(*POSITION_KEYS, "date", "newest", "offset0", "last_post_timestamp", "wall_length"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        domain, found = None, []
        for (name, snapshot), group in itertools.groupby(rows, lambda row: row[:2]):
            top = next(group)
            if name != domain:
                domain, offset, seen = name, top[5], top[6]
            found.append((name, snapshot, offset, seen))
            offset, seen = _moved_cursor((row[2:5] for row in itertools.chain([top], group)), offset, seen, top[7], batch)
            if len(found) == 10_000:
                yield _cursor_batch(found)
                found = []
        yield _cursor_batch(found)

    met = (posts.repartition("domain").sortWithinPartitions(*POSITION_KEYS)
           .mapInArrow(follow, "domain string, snapshot_id long, offset0 int, last_post_timestamp long"))
    return (met.withColumn("incremental", is_incremental(F.col("offset0"), F.col("last_post_timestamp")))
            .join(cursors.select("domain", "type"), "domain"))


def _cursor_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"domain": pa.string(), "snapshot_id": pa.int64(), "offset0": pa.int32(), "last_post_timestamp": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))


def round_page(positions: DataFrame, steps: DataFrame) -> DataFrame:
    """The positions that :func:`round_steps` lets a round read, with their
    ``phase`` (new or backfill)."""
    within = lambda start, n: (F.col("pos") >= F.col(start)) & (F.col("pos") < F.col(start) + F.col(n))
    phase = F.when(within("start_pos", "n_new"), "new").when(within("shifted_offset", "n_backfill"), "backfill")
    return (positions.join(steps.drop("offset", "last_post_timestamp"), SNAPSHOT_KEYS)
            .withColumn("phase", phase).where(F.col("phase").isNotNull()).select(*POSITION_KEYS, "item", "phase"))


def combine_pages(new: DataFrame, backfill: DataFrame) -> DataFrame:
    """The round's rows to store: new posts then the backfill page, keeping
    duplicates (a post can be in both)."""
    return (new.withColumn("phase", F.lit("new"))
            .unionByName(backfill.withColumn("phase", F.lit("backfill"))))


def expand_for_storage(combined: DataFrame) -> DataFrame:
    """Stored rows of a round: each post yields its original first (``sub`` 0)
    when it is a repost, then itself (``sub`` 1).  ``phase`` becomes 0 for
    new posts and 1 for backfill."""
    item = F.col("item")
    has = n_elements(item["copy_history"]) > 0
    phase = F.when(F.col("phase") == "new", F.lit(0)).otherwise(F.lit(1))
    rows = F.when(has, F.array(
        F.struct(F.lit(0).alias("sub"), F.lit("original").alias("kind")),
        F.struct(F.lit(1).alias("sub"), F.lit("post").alias("kind")))).otherwise(
        F.array(F.struct(F.lit(1).alias("sub"), F.lit("post").alias("kind"))))
    return combined.select(*POSITION_KEYS, phase.alias("phase"), "item", F.inline(rows))


def assign_post_ids(rows: DataFrame, stored_max: Column, order: tuple[str, ...] = (*SNAPSHOT_KEYS, "phase", "pos", "sub")) -> DataFrame:
    """Dense insert ids after ``stored_max``, rising in ``order``.

    ``stored_max`` is a scalar column (e.g. a scalar subquery over the posts
    table).  The rows are sorted over many tasks and stored; a row's id is its
    place within its task after the rows of the tasks before it.  The driver
    adds up one count for each task.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(placed, "sorted-rows").withColumn("_task", F.shiftright("_at", 33))
    starts, before = [], 0
    for task, n in placed.groupBy("_task").agg(F.count("*")).orderBy("_task").collect():
        starts.append((task, before))
        before += n
    starts = placed.sparkSession.createDataFrame(starts, "_task long, _start long")
    within = F.col("_at") - F.shiftleft("_task", 33)
    return (placed.join(F.broadcast(starts), "_task")
            .withColumn("id_increment", (F.coalesce(stored_max, F.lit(0)) + F.col("_start") + within + 1).cast("long"))
            .drop("_task", "_at", "_start"))
