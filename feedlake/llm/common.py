"""Steps that several operators share: gapless numbers and connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake import files
from feedlake.session import cut_lineage, scratch_path

ROWS_PER_CELL = 20_000
EDGES_IN_ONE_TASK = 200_000
BROADCAST_ROWS = 500_000


def return_memory() -> None:
    """Give freed memory of this worker back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """``rows`` stored in the shared folder until the block ends.  What is made of them and
    outlives the block must be stored itself."""
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        files.remove(spark, path)


def join_notes(docs: DataFrame, notes: DataFrame, how: str) -> DataFrame:
    """Join documents with a few short columns per ``doc_id``.  The notes are stored and
    counted first: up to ``BROADCAST_ROWS`` they go to the documents, so that whole texts
    needn't be shuffled; beyond that both sides are."""
    notes = cut_lineage(notes)
    small = notes.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(notes) if small else notes, "doc_id", how)


def number_rows(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in no given order.

    ``rows`` must be stored (see ``cut_lineage``), so that reading it twice gives
    the same rows in the same places.  Rows are dealt to cells of about
    ``ROWS_PER_CELL`` whatever their group, so a group with most of the rows is
    numbered by many tasks; only the counts of the cells meet per group.
    """
    cells = max(1, -(-rows.count() // ROWS_PER_CELL))
    dealt = rows.withColumn("_at", F.monotonically_increasing_id())
    dealt = dealt.withColumn("_cell", F.pmod(F.xxhash64("_at"), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_cell").agg(F.count("*").alias("_n"))
              .select(group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_cell").orderBy("_at")) - 1
    return (dealt.join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + within).drop("_at", "_cell", "_start"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())],
                                     names=["node", "component"])


def connected_components(edges: DataFrame, in_one_task: int = EDGES_IN_ONE_TASK) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that
    has an edge.  ``edges`` has two long columns.

    While more than ``in_one_task`` edges are left, every node is merged into the
    neighbour with the lowest random rank and the edges are mapped to what remains;
    the ranks are new in each round, so that long chains shrink by a constant factor.
    Minima are combined before they are shuffled, so a node with very many edges is
    no burden to one task.  The last edges, whose number is then known to be small,
    are joined up by one task.
    """
    a, b = edges.columns
    left = cut_lineage(edges.where(F.col(a) != F.col(b))
                       .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    merged: list[DataFrame] = []
    while left.count() > in_one_task:
        salt = F.lit(len(merged))
        ranked = lambda node: F.struct(F.xxhash64(node, salt).alias("rank"), F.col(node).alias("node"))
        both = (left.select(F.col("a").alias("node"), ranked("b").alias("to"))
                .union(left.select(F.col("b").alias("node"), ranked("a").alias("to"))))
        into = both.groupBy("node").agg(F.min("to").alias("to"))
        into = cut_lineage(into.select("node", F.least("to", ranked("node"))["node"].alias("into")))
        merged.append(into)
        left = cut_lineage(
            left.join(into.withColumnsRenamed({"node": "a", "into": "a2"}), "a")
            .join(into.withColumnsRenamed({"node": "b", "into": "b2"}), "b").where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
    found = left.coalesce(1).mapInArrow(_union_find, "node long, component long")
    if not merged:
        return found
    for into in reversed(merged):  # from the last round back to the nodes of the edges
        found = (into.join(found.withColumnRenamed("node", "into"), "into", "left")
                 .select("node", F.coalesce("component", "into").alias("component")))
    found = cut_lineage(found)
    least = found.groupBy("component").agg(F.min("node").alias("least"))
    return found.join(least, "component").select("node", F.col("least").alias("component"))


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes joined by the pairs (a, b), the smallest node of each one's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new[a] == new[b]).all():
            return new
        label = new
