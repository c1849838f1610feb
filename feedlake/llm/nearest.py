"""Nearest vectors by inner product, as a block matrix join.

Queries and candidates are cut into blocks, and each pair of blocks is one tile.
Vectors are quantised to 8-bit integers; the integer products of a tile, with a bound
on the quantisation error of every pair, tell which pairs can be among the k nearest.
Those are computed again in double precision, and heaps merge the tiles of a query.
The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.vectors import blocks, unpack, usable
from feedlake.session import cut_lineage

QUERIES_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 8192
QUERIES_AT_ONCE = 256


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the scale of each row, and the norms of what they
    stand for and of the rounding error."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    near = whole * scale[:, None]
    return whole.astype(np.int8), scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k nearest of one tile: query id, id and inner product."""
    if queries.shape[1] != vectors.shape[1]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    b, b_scale, b_norm, b_error = quantised(vectors)
    # Products of these integers are whole numbers that single precision holds exactly up to
    # 1,040 dimensions; wider vectors are multiplied in double precision.
    kind = np.float32 if vectors.shape[1] <= 1040 else np.float64
    b = b.astype(kind).T
    found = []
    for start in range(0, len(query_ids), QUERIES_AT_ONCE):
        own, asked = query_ids[start:start + QUERIES_AT_ONCE], queries[start:start + QUERIES_AT_ONCE]
        a, a_scale, a_norm, a_error = quantised(asked)
        near = (a.astype(kind) @ b) * a_scale[:, None] * b_scale
        slack = a_error[:, None] * (b_norm + b_error) + a_norm[:, None] * b_error
        slack += 1e-9 * a_norm[:, None] * b_norm
        near[own[:, None] == ids] = -np.inf
        least = np.full(len(own), -np.inf)
        if len(ids) > k:
            least = np.partition(near - slack, len(ids) - k, axis=1)[:, len(ids) - k]
        i, j = np.nonzero((near + slack >= least[:, None]) & (near > -np.inf))
        exact = np.einsum("ij,ij->i", asked[i], vectors[j])
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        found.append((own[i[place < k]], ids[j[place < k]], exact[place < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both inputs have ``id`` (distinct integers) and ``vector``.  Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id.  A query is no
    candidate of its own.  Vectors that are null, zero or hold null or non-finite
    components take no part, nor do pairs of unequal length.
    """
    asked = cut_lineage(queries.where(usable("vector")).select("id", "vector"))
    given = cut_lineage(candidates.where(usable("vector")).select("id", "vector"))
    rows, columns = -(-asked.count() // QUERIES_PER_BLOCK), -(-given.count() // CANDIDATES_PER_BLOCK)
    deal = lambda df, n: blocks(df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, n))))
                                .withColumn("width", F.size("vector")), ["block", "width"], ["id"])
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, n) - 1).cast("long")))
    left = deal(asked, rows).select("width", F.col("block").alias("i"), every(columns).alias("j"),
                                    F.col("id").alias("query_id"), F.col("vector").alias("query"))
    right = deal(given, columns).select("width", F.col("block").alias("j"), every(rows).alias("i"), "id", "vector")

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(len(batch)):
                q, x, c, y = (batch.column(n)[tile].as_py() for n in ("query_id", "query", "id", "vector"))
                found = tile_nearest(*unpack(q, x), *unpack(c, y), k)
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], names=["query_id", "id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, other, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = best.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -other))
        rows = [(q, r, -i, s) for q, heap in best.items() for r, (s, i) in enumerate(sorted(heap, reverse=True), 1)]
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         names=["query_id", "rank", "id", "score"])

    found = left.join(right, ["width", "i", "j"]).mapInArrow(tiles, "query_id long, id long, score double")
    return found.repartition("query_id").mapInArrow(merge, "query_id long, rank int, id long, score double")
