"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

A node stands for the first turns of one or more conversations; the root stands for none.
Texts are read once: a turn becomes a key of 16 bytes, a conversation the path of its
keys, so that paths in byte order are the trie from left to right.

The trie is built as a burst trie.  All paths start in containers under their first turn.
A container that holds too much bursts: its paths move to containers one turn below the
turns they all share, until every container is small.  Each is then sorted and swept into
nodes by one task.  What remains above the containers is a small trie of its own, swept
last.  Equal conversations are joined before they meet, so that a conversation with very
many copies is a few rows.

Defined results: null roles and texts are empty; turns without a number come first; turns
of equal number are ordered by role, the first 64 characters of their text and their key;
a repeated turn counts as often as it occurs; rows without a ``conv_id`` are left out; no
conversations give no nodes.  Other columns are ignored.  One row holds the keys of one
conversation (24 bytes a turn), never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import cut_lineage, materialize

KEY_BYTES = 16
TURNS_IN_CONTAINER = 200_000
IDS_IN_ROW = 500
NODES_IN_BATCH = 10_000

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order: the ``key`` of role and text, and the text's
    ``size`` in bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), key.alias("key"),
                    F.octet_length(text).cast("long").alias("size"))
    found = conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


def _join_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of path and id: one row for up to ``IDS_IN_ROW`` equal paths."""
    schema = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("n", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    path, sizes, ids = None, None, []
    for batch in batches:
        done = []
        for row_path, row_sizes, conv_id in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "conv_id"))):
            if ids and (row_path != path or len(ids) == IDS_IN_ROW):
                done.append((path, sizes, len(ids), ids[0], ",".join(map(str, ids))))
                ids = []
            path, sizes = row_path, row_sizes
            ids.append(conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
    if ids:
        last = (path, sizes, len(ids), ids[0], ",".join(map(str, ids)))
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, schema.types)], schema=schema)


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many keys two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // KEY_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * KEY_BYTES] == b[:middle * KEY_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    __slots__ = ("n", "first", "leaves", "saved", "children", "ends", "size", "done")

    def __init__(self, size: int):
        self.n = self.leaves = self.saved = self.children = 0
        self.first = None
        self.ends = None
        self.size = size
        self.done = []

    def add(self, n: int, first: int, leaves: int, saved: int) -> None:
        self.n += n
        self.first = first if self.first is None else min(self.first, first)
        self.leaves += leaves
        self.saved += saved


SWEPT = pa.schema([(c, pa.int64()) for c in NODE_COLUMNS[:-1]]
                  + [("ends_sha256", pa.string()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64()))])
SWEPT_SQL = ", ".join(f"{c} long" for c in NODE_COLUMNS[:-1]) + ", ends_sha256 string, path binary, sizes array<long>"


def _sweep(all_paths: bool):
    """Turns rows in order of path into nodes.  Open nodes are a stack along the current
    path; a node's children are given out when it closes, as only then its smallest
    conversation is known.  The top of each container keeps its path, for the trie above;
    with ``all_paths`` every node does."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        stack: list[_Node] = []
        path, sizes, top = b"", [], None

        def close(depth: int) -> None:
            node = stack.pop()
            leaves = node.leaves or 1
            saved = node.saved + (node.n - 1) * node.size
            ends = node.ends.hexdigest() if node.ends else hashlib.sha256().hexdigest()
            rows.extend((*done[:2], node.first, *done[2:]) for done in node.done)
            known = all_paths or not stack
            row = (node.first, depth, node.n, node.children, leaves, saved, ends,
                   path[:depth * KEY_BYTES] if known else None, sizes[:depth] if known else None)
            if stack:
                stack[-1].add(node.n, node.first, leaves, saved)
                stack[-1].children += 1
                stack[-1].done.append(row)
            else:
                rows.append((*row[:2], None, *row[2:]))

        def close_to(depth: int) -> None:
            while stack and top + len(stack) - 1 > depth:
                close(top + len(stack) - 1)

        def batch_of(some: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), SWEPT.types)], schema=SWEPT)

        for batch in batches:
            for row in batch.to_pylist():
                shared = _shared_turns(path, row["path"])
                if stack and (row["top"] != top or shared < top):
                    close_to(-1)
                close_to(shared)
                path, sizes, top = row["path"], row["sizes"], row["top"]
                for depth in range(top + len(stack), len(path) // KEY_BYTES + 1):
                    stack.append(_Node(sizes[depth - 1] if depth else 0))
                stack[-1].add(row["n"], row["first"], row["leaves"], row["saved"])
                stack[-1].children += row["children"]
                if row["ids"] is not None:
                    if stack[-1].ends is None:
                        stack[-1].ends = hashlib.sha256(row["ids"].encode())
                    else:
                        stack[-1].ends.update(b"," + row["ids"].encode())
                while len(rows) >= NODES_IN_BATCH:
                    yield batch_of(rows[:NODES_IN_BATCH])
                    del rows[:NODES_IN_BATCH]
        close_to(-1)
        for at in range(0, len(rows), NODES_IN_BATCH):
            yield batch_of(rows[at:at + NODES_IN_BATCH])

    return sweep


def _burst(paths: DataFrame, most_turns: int) -> DataFrame:
    """Give every path the depth of its container's ``top``.  A container with more than
    ``most_turns`` turns in different paths bursts below the turns that all of them share
    (these are the ones that its first and last path share)."""
    rows = paths.withColumn("top", F.lit(1))
    at = lambda path, i: F.substring(path, i * KEY_BYTES + 1, F.lit(KEY_BYTES))
    while True:
        head = F.substring("path", F.lit(1), F.col("top") * KEY_BYTES)
        held = (rows.where(F.length("path") >= F.col("top") * KEY_BYTES).groupBy(head.alias("head"), "top")
                .agg(F.sum(F.length("path") / KEY_BYTES).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"))
                .where((F.col("turns") > most_turns) & (F.col("low") != F.col("high"))))
        differ = F.filter(F.sequence(F.col("top"), (F.length("high") / KEY_BYTES).cast("int")),
                          lambda i: at(F.col("low"), i) != at(F.col("high"), i))
        held = cut_lineage(held.select("head", "top", (F.array_min(differ) + 1).alias("below")))
        if held.isEmpty():
            return rows
        rows = (rows.withColumn("head", head).join(held, ["head", "top"], "left")
                .withColumn("top", F.coalesce("below", "top")).drop("head", "below"))


def prefix_nodes(sequences: DataFrame, most_turns: int = TURNS_IN_CONTAINER) -> DataFrame:
    """One row per node, of ``conv_id`` and ``turns`` (see :func:`turn_sequences`).

    ``conv_id`` is the smallest conversation that starts with the node's ``depth`` turns,
    ``n_convs`` the number of them, ``parent_conv_id`` that of the node above (null for the
    root), ``n_leaves`` the number of nodes without children from here down,
    ``saved_tokens`` the bytes of text that need not be stored or read again from here
    down, and ``ends_sha256`` the digest of the conversations that end here.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))
    sized = materialize(sequences.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes")), "paths")
    in_order = sized.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    paths = materialize(in_order.mapInArrow(_join_copies, "path binary, sizes array<long>, n long, first long, ids string"), "joined-paths")

    rows = _burst(paths, most_turns)
    for column in ("leaves", "saved", "children"):
        rows = rows.withColumn(column, F.lit(0).cast("long"))
    inside = F.length("path") >= F.col("top") * KEY_BYTES
    contained = (rows.where(inside).withColumn("head", F.substring("path", F.lit(1), F.col("top") * KEY_BYTES))
                 .repartition("head").sortWithinPartitions("path", "first").drop("head"))
    swept = materialize(contained.mapInArrow(_sweep(False), SWEPT_SQL), "swept")

    above = F.substring("path", F.lit(1), F.length("path") - KEY_BYTES)
    tops = swept.where(F.col("path").isNotNull()).withColumn("above", above)
    summed = tops.groupBy("above").agg(
        F.any_value("sizes").alias("sizes"), F.sum("n_convs").alias("n"), F.min("conv_id").alias("first"), F.lit(None).cast("string").alias("ids"),
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.count("*").alias("children"))
    heads = summed.withColumnRenamed("above", "path").unionByName(rows.where(~inside).drop("top")).withColumn("top", F.lit(0))
    # One row for every container that burst, and those that end above one: few, whatever the input.
    upper = materialize(heads.repartition(1).sortWithinPartitions("path", "first").mapInArrow(_sweep(True), SWEPT_SQL), "upper-nodes")

    parents = upper.select(F.col("path").alias("above"), F.col("conv_id").alias("parent"))
    joined = tops.join(parents, "above").withColumn("parent_conv_id", F.col("parent"))
    return (swept.where(F.col("path").isNull()).select(NODE_COLUMNS).unionByName(joined.select(NODE_COLUMNS))
            .unionByName(upper.select(NODE_COLUMNS)))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of all ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``)."""
    return prefix_nodes(turn_sequences(conversations))
