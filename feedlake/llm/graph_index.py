"""Links between similar vectors of one label, found with navigable small-world graphs.

The vectors of a label are dealt to shards of bounded size.  Each shard gets a
hierarchical navigable small-world graph, and every vector of the label is searched in
every shard.  Candidates are verified by cosine in double precision; groups that hang
together within a pair of shards are compared in full, so that dense groups do not
depend on the width of the beam.  A search is audited against brute force on a sample
and repeated with beams twice as wide until it finds enough of the sample's links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import connected_components, local_components
from feedlake.llm.vectors import blocks, unpack, usable
from feedlake.session import cut_lineage

SHARD_VECTORS = 4096
NEIGHBOURS = 12
BUILD_BEAM, SEARCH_BEAM = 48, 48
AUDITED, AUDIT_RECALL = 64, 0.99
AT_ONCE = 512
STEPS = 4


class SmallWorldGraph:
    """Graph over unit vectors.  Nodes come in random order, and each layer
    holds a prefix of them; ``layers[0]`` holds all."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        if layers is not None:
            self.layers = layers
            return
        sizes = self.layer_sizes(len(vectors))
        self.layers = [np.full((n, 2 * NEIGHBOURS if i == 0 else NEIGHBOURS), -1, dtype=np.int32) for i, n in enumerate(sizes)]
        for layer in range(len(sizes) - 1, -1, -1):
            self._build(layer)

    @staticmethod
    def layer_sizes(n: int) -> list[int]:
        sizes = [n]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(sizes[-1] // NEIGHBOURS)
        return sizes

    def _build(self, layer: int) -> None:
        n, done = len(self.layers[layer]), 0
        while done < n:
            new = np.arange(done, min(n, done + min(AT_ONCE, max(done, 2 * NEIGHBOURS))))
            asked = self.vectors[new]
            among = asked @ asked.T
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, axis=1)[:, :2 * NEIGHBOURS]
            ids, sims = new[near], np.take_along_axis(among, near, axis=1)
            if done:
                found, found_sims = self.search(asked, BUILD_BEAM, layer, done)
                ids, sims = np.hstack([found, ids]), np.hstack([found_sims, sims])
            self.layers[layer][new] = self._spread(ids, sims, NEIGHBOURS, self.layers[layer].shape[1])
            self._link_back(layer, new)
            done = int(new[-1]) + 1

    def _spread(self, ids: np.ndarray, sims: np.ndarray, most: int, width: int) -> np.ndarray:
        """Up to ``most`` neighbours for each row: first those nearer to the row than to
        any neighbour chosen before, then the nearest of the others."""
        order = np.argsort(-sims, axis=1)
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        real = np.isfinite(sims) & (ids >= 0)
        x = self.vectors[ids]
        between = x @ x.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, dtype=bool)
        nearest_chosen = np.full(ids.shape, -np.inf, dtype=np.float32)
        for c in range(ids.shape[1]):
            take = real[:, c] & (sims[:, c] > nearest_chosen[:, c]) & (chosen.sum(1) < most)
            chosen[:, c] = take
            nearest_chosen = np.where(take[:, None], np.maximum(nearest_chosen, between[:, c]), nearest_chosen)
        place = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :most]
        out = np.full((len(ids), width), -1, dtype=np.int32)
        out[:, :place.shape[1]] = np.where(np.take_along_axis(real, place, 1), np.take_along_axis(ids, place, 1), -1)
        return out

    def _link_back(self, layer: int, new: np.ndarray) -> None:
        table = self.layers[layer]
        source = np.repeat(new, table.shape[1])
        target = table[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-sims, target))
        source, target = source[order], target[order]
        touched, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        few = place < table.shape[1]
        added = np.full((len(touched), table.shape[1]), -1, dtype=np.int32)
        added[np.searchsorted(touched, target[few]), place[few]] = source[few]
        for start in range(0, len(touched), AT_ONCE):
            at = touched[start:start + AT_ONCE]
            ids = self._without_repeats(np.hstack([table[at], added[start:start + AT_ONCE]]))
            table[at] = self._spread(ids, self._similar(ids, self.vectors[at]), table.shape[1], table.shape[1])

    def search(self, asked: np.ndarray, beam: int, layer: int = 0, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes met for each query, with their similarities (-inf: none),
        among the first ``size`` nodes of a layer."""
        size = len(self.layers[layer]) if size is None else size
        if layer + 1 < len(self.layers):
            entry = self.search(asked, 4, layer + 1, min(size, len(self.layers[layer + 1])))[0]
        else:
            entry = np.tile(np.arange(min(size, 4), dtype=np.int32), (len(asked), 1))
        met = np.zeros((len(asked), size + 1), dtype=bool)  # the last column takes the places without a node
        met[np.arange(len(asked))[:, None], entry] = True
        met[:, -1] = False
        missing = max(0, beam - entry.shape[1])
        ids = np.pad(entry, ((0, 0), (0, missing)), constant_values=-1)
        sims = self._similar(ids, asked)
        opened = np.zeros(ids.shape, dtype=bool)
        active = np.arange(len(asked))
        while True:
            fresh = ~opened[active] & (sims[active] > -np.inf)
            fresh &= np.cumsum(fresh, axis=1) <= STEPS  # the beam is sorted: its best nodes not opened yet
            going = fresh.any(axis=1)
            active, fresh = active[going], fresh[going]
            if not len(active):
                return ids, sims
            opened[active] |= fresh
            pick = np.argsort(~fresh, axis=1, kind="stable")[:, :STEPS]
            node = np.where(np.take_along_axis(fresh, pick, 1), np.take_along_axis(ids[active], pick, 1), -1)
            near = np.where(node[:, :, None] >= 0, self.layers[layer][node], -1).reshape(len(active), -1)
            near[near >= size] = -1
            near = self._without_repeats(near)
            near[met[active[:, None], near]] = -1
            met[active[:, None], near] = True
            met[:, -1] = False
            all_ids = np.hstack([ids[active], near])
            all_sims = np.hstack([sims[active], self._similar(near, asked[active])])
            order = np.argsort(-all_sims, axis=1)[:, :ids.shape[1]]
            ids[active], sims[active] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_sims, order, 1)
            opened[active] = np.take_along_axis(np.hstack([opened[active], np.zeros(near.shape, dtype=bool)]), order, 1)

    def _similar(self, ids: np.ndarray, asked: np.ndarray) -> np.ndarray:
        return np.where(ids >= 0, np.matmul(self.vectors[ids], asked[:, :, None])[:, :, 0], -np.inf)

    @staticmethod
    def _without_repeats(ids: np.ndarray) -> np.ndarray:
        ids = np.sort(ids, axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        return ids

    def to_bytes(self) -> bytes:
        return b"".join(layer.tobytes() for layer in self.layers)

    @classmethod
    def from_bytes(cls, vectors: np.ndarray, stored: bytes) -> SmallWorldGraph:
        layers, flat = [], np.frombuffer(stored, dtype=np.int32)
        for i, n in enumerate(cls.layer_sizes(len(vectors))):
            width = 2 * NEIGHBOURS if i == 0 else NEIGHBOURS
            layers.append(flat[:n * width].reshape(n, width))
            flat = flat[n * width:]
        return cls(vectors, layers)


def _links(graph: SmallWorldGraph, left: np.ndarray, right: np.ndarray, same: bool, least: float,
           beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified pairs (row of ``left``, row of ``right``) with cosine >= ``least``.
    ``left`` is what the graph holds; ``same`` says that both are one shard."""
    asked, found = [], []
    for start in range(0, len(right), AT_ONCE):
        ids, sims = graph.search(right[start:start + AT_ONCE].astype(np.float32), beam)
        row, place = np.nonzero(sims >= least - 1e-4)
        asked.append(row + start)
        found.append(ids[row, place])
    asked, found = np.concatenate(asked), np.concatenate(found)
    shift = 0 if same else len(left)
    group = local_components(shift + len(right), found, asked + shift)
    pairs = [(np.zeros(0, np.int64),) * 2]
    order = np.argsort(group, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(members) > 1:
            a, b = (members, members) if same else (members[members < shift], members[members >= shift] - shift)
            for start in range(0, len(a), AT_ONCE):
                part = a[start:start + AT_ONCE]
                i, j = np.nonzero(left[part] @ right[b].T >= least)
                pairs.append((part[i], b[j]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    return (a[a != b], b[a != b]) if same else (a, b)


def _shard_links(graph: SmallWorldGraph, left: np.ndarray, right: np.ndarray, same: bool,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of two shards, with beams wide enough to pass the audit."""
    sample = np.unique(np.linspace(0, len(right) - 1, AUDITED).astype(int))
    truth = (right[sample] @ left.T >= least).sum() - (len(sample) if same else 0)
    beam = SEARCH_BEAM
    while True:
        a, b = _links(graph, left, right, same, least, beam)
        if np.isin(b, sample).sum() >= AUDIT_RECALL * truth or beam >= len(left):
            return a, b
        beam *= 2


def similar_groups(rows: DataFrame, least: float) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` for every row of ``id`` (distinct
    integers), ``label`` (integer) and ``vector``.

    Rows are linked when their labels are equal and their cosine is at least ``least``.
    Rows without a label, and vectors that are null, zero or hold null or non-finite
    components, have no links and are components of their own.  Equal vectors of one
    label act through the smallest id among them, so copies are counted, not paired.
    """
    body = ["label", "_hash", "_hash2"]
    given = cut_lineage(rows.where(F.col("label").isNotNull() & usable("vector")).select(
        "id", "label", "vector", F.xxhash64("vector").alias("_hash"), F.xxhash64(F.reverse("vector")).alias("_hash2")))
    classes = cut_lineage(given.groupBy(*body).agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    distinct = (given.join(classes.select(F.col("first_id").alias("id"), "copies"), "id")
                .withColumn("width", F.size("vector")))
    shards = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    dealt = distinct.join(shards, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = unpack(row["id"], row["vector"])
                order = np.random.default_rng(0).permutation(len(ids))
                vectors = vectors[order] / np.linalg.norm(vectors[order], axis=1, keepdims=True)
                row |= {"id": ids[order].tobytes(), "vector": vectors.tobytes(), "graph": SmallWorldGraph(vectors).to_bytes(),
                        "copies": np.frombuffer(row["copies"], dtype=np.int64)[order].tobytes()}
                yield pa.RecordBatch.from_pylist([row])

    keys = ["label", "width", "shards", "shard"]
    stored = cut_lineage(blocks(dealt, keys, ["id", "copies"]).mapInArrow(
        index, "label long, width long, shards long, shard long, id binary, copies binary, vector binary, graph binary"))
    # Each pair of shards of a label once: the vectors of the later one are searched in the earlier one.
    left = stored.select("label", "width", F.col("shard").alias("i"), F.explode(F.sequence("shard", F.col("shards") - 1)).alias("j"),
                         "id", "copies", "vector", "graph")
    right = stored.select("label", "width", F.explode(F.sequence(F.lit(0).cast("long"), "shard")).alias("i"), F.col("shard").alias("j"),
                          F.col("id").alias("id2"), F.col("copies").alias("copies2"), F.col("vector").alias("vector2"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, x), (ids2, y) = unpack(row["id"], row["vector"]), unpack(row["id2"], row["vector2"])
                copies, copies2 = (np.frombuffer(row[c], dtype=np.int64) for c in ("copies", "copies2"))
                same = row["i"] == row["j"]
                a, b = _shard_links(SmallWorldGraph.from_bytes(x, row["graph"]), x, y, same, least)
                n = np.bincount(a, copies2[b], len(ids))
                if same:
                    label, n_all, all_ids = local_components(len(ids), a, b), n, ids
                else:
                    label = local_components(len(ids) + len(ids2), a, b + len(ids))
                    n_all, all_ids = np.append(n, np.bincount(b, copies[a], len(ids2))), np.append(ids, ids2)
                hit = np.flatnonzero(n_all)
                yield pa.RecordBatch.from_arrays([pa.array(all_ids[hit]), pa.array(n_all[hit].astype(np.int64)),
                                                  pa.array(all_ids[label[hit]])], names=["id", "n", "other"])

    found = cut_lineage(left.join(right, ["label", "width", "i", "j"]).mapInArrow(search, "id long, n long, other long"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    joined = connected_components(found.select("id", "other")).withColumnRenamed("node", "id")
    classes = (classes.withColumnRenamed("first_id", "id").join(links, "id", "left").join(joined, "id", "left")
               .select(*body, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = given.join(classes, body).select("id", "n_links", "component_id")
    return rows.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
