"""Shards of nearly equal size, with equal texts kept together.

Longest-processing-time scheduling: parts are taken by falling size, and each goes
to the shard with the least load so far, which a heap gives.  A group of equal texts
that outweighs an average part is a part of its own; smaller groups are dealt to a
fixed number of parts by the hash of their text.  The schedule therefore has at most
``2 * PARTS`` entries at any input size, and no shard differs from another by more
than about one part.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import number_rows
from feedlake.session import cut_lineage

PARTS = 32_768


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """The shard of each part; ties go by name and to the lower shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for part in sorted(sizes, key=lambda p: (-sizes[p], p)):
        load, placed[part] = heapq.heappop(loads)
        heapq.heappush(loads, (load + sizes[part], placed[part]))
    return placed


def shard_documents(docs: DataFrame, shards: int, keep: list[str] | None = None,
                    text: str = "text", parts: int = PARTS) -> DataFrame:
    """Columns ``keep`` (all, if not given) with ``size``, ``shard`` and ``slot``.

    ``size`` is the length of the text in UTF-8 bytes plus one; a null text counts as
    an empty one.  ``slot`` numbers the rows of a shard from 0 without gaps.  Columns
    of these names in the input are replaced.
    """
    spark = docs.sparkSession
    keep = [c for c in keep or docs.columns if c not in ("size", "shard", "slot")]
    body = F.coalesce(F.col(text), F.lit(""))
    rows = cut_lineage(docs.select(*keep, (F.octet_length(body) + F.lit(1).cast("long")).alias("size"),
                                   F.md5(body).alias("_group")))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    part = F.concat(F.lit("part "), F.pmod(F.xxhash64("_group"), F.lit(parts)))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"))
    own = F.col("size") * parts > total
    sizes = (groups.groupBy(F.when(own, F.col("_group")).otherwise(part).alias("part"))
             .agg(F.sum("size").alias("size")))
    placed = schedule({r["part"]: r["size"] for r in sizes.toLocalIterator()}, shards)
    table = lambda key, is_part: F.broadcast(spark.createDataFrame(  # at most 2 * parts rows
        [(p, s) for p, s in placed.items() if p.startswith("part ") == is_part], f"{key} string, {key}_shard int"))
    rows = (rows.withColumn("_part", part).join(table("_group", False), "_group", "left")
            .join(table("_part", True), "_part", "left")
            .withColumn("shard", F.coalesce("_group_shard", "_part_shard")))
    return number_rows(cut_lineage(rows.select(*keep, "size", "shard")), "shard", "slot")
