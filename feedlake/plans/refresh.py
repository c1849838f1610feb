"""Bringing the counters of stored posts up to date from newer wall snapshots.

The posts table is versioned as a list of its files (see :mod:`feedlake.sinks.commits`).  A
refresh writes anew only the files that hold a changed row and then publishes the next list
in one step, so readers see the whole old version or the whole new one, and the older files,
which hardly change any more, stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import files, schemas
from feedlake.operators import posts as post_ops
from feedlake.session import materialize, scratch_path
from feedlake.sinks.commits import CommitLog
from feedlake.sources import wall
from feedlake.sources.tables import read_table, table_path

COUNTERS = [f"{name}_count" for name in post_ops.COUNTERS]
COUNTER_FIELDS = schemas.post_fields("id", "owner_id", *post_ops.COUNTERS)


def newest_counters(positions: DataFrame) -> DataFrame:
    """The counters of each wall post in the newest snapshot that shows it, highest up."""
    item = F.col("item")
    shown = positions.select("domain", item["id"].alias("id"), item["owner_id"].alias("owner_id"),
                             F.struct(*post_ops.engagement_columns(item)).alias("counters"), F.struct("snapshot_id", -F.col("pos")).alias("shown"))
    return shown.groupBy("domain", "id", "owner_id").agg(F.max_by("counters", "shown").alias("newest"))


def _read(spark: SparkSession, paths: list[str], *extra) -> DataFrame:
    return spark.read.parquet(*paths).select(*(F.col(f.name).cast(f.dataType) for f in schemas.POSTS.fields), *extra)


def refresh_counters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh the posts table of ``target``, which starts as the given one; returns it whole."""
    target = target or scratch_path(spark, "posts-versions")
    log = CommitLog(spark, f"{target}/commits")
    number, state = log.latest()
    paths = state.get("files") or sorted(spark.read.parquet(table_path(root, "posts")).inputFiles())
    by_name = {path.rsplit("/", 1)[1]: path for path in paths}

    place = F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    newest = newest_counters(wall.wall_positions(read_table(spark, root, "wall_pages"), COUNTER_FIELDS))
    matched = _read(spark, paths, *place).select("_file", "_row", "domain", "id", "owner_id", *COUNTERS).join(newest, ["domain", "id", "owner_id"])
    changed = materialize(matched.where(~F.struct(*COUNTERS).eqNullSafe(F.col("newest"))).select("_file", "_row", "newest"), "changed-counters")
    touched = {r[0] for r in changed.select("_file").distinct().collect()}

    if touched:
        folder = f"{target}/refresh-{uuid.uuid4().hex[:12]}"
        rows = _read(spark, [by_name[name] for name in touched], *place).join(changed, ["_file", "_row"], "left")
        counters = {c: F.coalesce(F.col("newest")[c], F.col(c)) for c in COUNTERS}
        rows.withColumns(counters).select(schemas.POSTS.names).write.parquet(folder)
        written = [f"{folder}/{name}" for name in files.names(spark, folder) if name.endswith(".parquet")]
        paths = [path for name, path in by_name.items() if name not in touched] + written
    if touched or not number:
        log.publish(number, {"files": paths})
    return _read(spark, paths)


# The refreshed table, as DuckDB states it over the same tables.
REFRESH_COUNTERS_SQL = "WITH " + wall.WALL_POSITIONS_CTE + f""",
shown AS (
  SELECT domain, {wall.sql_int("item", "$.id")} AS id, {wall.sql_int("item", "$.owner_id")} AS owner_id, item,
         row_number() OVER (PARTITION BY domain, {wall.sql_int("item", "$.id")}, {wall.sql_int("item", "$.owner_id")}
                            ORDER BY snapshot_id DESC, pos) AS rn
  FROM wall
)
SELECT p.* REPLACE (
  {", ".join(f'''CASE WHEN s.domain IS NULL THEN p.{name}_count
    ELSE coalesce(CAST({wall.sql_int("item", f"$.{name}.count")} AS DOUBLE), 0) END AS {name}_count''' for name in post_ops.COUNTERS)})
FROM posts p LEFT JOIN shown s ON s.rn = 1 AND s.domain = p.domain AND s.id = p.id AND s.owner_id = p.owner_id
"""
