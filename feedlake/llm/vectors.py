"""What the vector operators share: valid vectors, and blocks of them as binary rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True unless the vector is null, empty or zero or has a null or non-finite component."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, odd), F.lit(False))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def blocks(rows: DataFrame, keys: list[str], marks: list[str]) -> DataFrame:
    """One row per block: its ``keys``, and as bytes its ``marks`` (longs) and ``vector``
    (doubles).  The keys must deal out the rows so that a block fits a task."""

    def pack(key: tuple, block: pa.Table) -> pa.Table:
        packed = {k: [v.as_py()] for k, v in zip(keys, key)}
        packed |= {m: [block.column(m).to_numpy().tobytes()] for m in marks}
        return pa.table(packed | {"vector": [matrix(block.column("vector")).tobytes()]}, schema=types)

    types = pa.schema([(k, pa.int64()) for k in keys] + [(m, pa.binary()) for m in [*marks, "vector"]])
    longs = rows.select(*(F.col(k).cast("long").alias(k) for k in [*keys, *marks]), "vector")
    return longs.groupBy(*keys).applyInArrow(pack, ", ".join([f"{k} long" for k in keys] + [f"{m} binary" for m in [*marks, "vector"]]))


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, dtype=np.int64)
    return found, np.frombuffer(vectors, dtype=np.float64).reshape(len(found), -1)
