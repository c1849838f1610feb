"""Documents packed into token sequences of fixed capacity.

Non-negative least squares over length patterns: patterns of one to three pieces
that fill a sequence exactly are enumerated, their repeat counts are fitted to the
histogram of piece lengths, rounded, and what is left over is packed best-fit from
the histogram.  The plan depends on the histogram alone, which has one entry for each
length up to the capacity, so it is as large for a billion documents as for a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import bpe
from feedlake.llm.common import number_rows
from feedlake.session import cut_lineage

TRIPLES_PER_LENGTH = 12
FIT_ROUNDS = 400

#: (first sequence, number of sequences, piece lengths in order)
Run = tuple[int, int, list[int]]


def patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Triples of lengths with sum ``capacity``; 0 stands for no piece."""
    has = np.zeros(capacity + 1, dtype=bool)
    has[present] = True
    has[0] = True
    shortest = np.arange(capacity // 3 + 1)
    spread = np.linspace(0, 1, TRIPLES_PER_LENGTH)
    middle = (shortest[:, None] + np.floor(spread * ((capacity - shortest) // 2 - shortest)[:, None])).astype(int)
    middle[0] = 0
    pairs = np.arange(capacity // 2 + 1)
    found = np.concatenate([np.stack([np.repeat(shortest, TRIPLES_PER_LENGTH), middle.ravel()], 1),
                            np.stack([np.zeros_like(pairs), pairs], 1)])
    found = np.column_stack([found, capacity - found.sum(1)])
    return np.unique(found[has[found].all(1)], axis=0)


def fit(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that bring the pieces used nearest to ``counts`` in least
    squares, by multiplicative updates."""
    wanted = counts.astype(float).copy()
    wanted[0] = 0
    weigh = lambda v: np.where(found > 0, v[found], 0).sum(1)
    used = lambda x: np.bincount(found.ravel(), np.repeat(x, 3), len(counts)) * (np.arange(len(counts)) > 0)
    x = np.full(len(found), counts.sum() / max(1, len(found)))
    target = weigh(wanted)
    for _ in range(FIT_ROUNDS):
        x *= target / np.maximum(weigh(used(x)), 1e-12)
    return x


def plan(counts: np.ndarray) -> list[Run]:
    """Runs of equal sequences that hold ``counts[n]`` pieces of each length n."""
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    runs: list[Run] = []
    done = 0
    found = patterns(np.flatnonzero(counts), capacity)
    if len(found):
        # Fractions are carried on from pattern to pattern, so that few documents get patterns too.
        repeats = np.diff(np.floor(np.concatenate([[0], np.cumsum(fit(found, counts))]) + 0.5)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] <= 0:
                break
            lengths = [n for n in found[i].tolist() if n]
            n = min(int(repeats[i]), *(int(left[k]) // lengths.count(k) for k in lengths))
            if n > 0:
                runs.append((done, n, lengths[::-1]))
                done += n
                for k in lengths:
                    left[k] -= n
    # Best fit, longest first; open_[r] lists runs with room for r more tokens.
    open_: list[list[Run]] = [[] for _ in range(capacity + 1)]
    rooms = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            fits = np.flatnonzero(rooms[length:])
            room = length + int(fits[0]) if len(fits) else capacity
            if len(fits):
                first, n, lengths = open_[room].pop()
                rooms[room] = bool(open_[room])
            else:
                each = capacity // length
                first, n, lengths = done, -(-todo // each), []
                done += n
            each = min(room // length, todo)
            full = min(n, todo // each)
            todo -= full * each
            now = [(first, full, lengths + [length] * each, room - length * each)]
            if full < n:
                now.append((first + full, n - full, lengths, room))
            for start, size, held, rest in now:
                if size:
                    open_[rest].append((start, size, held))
                    rooms[rest] = True
    return runs + [run for held in open_ for run in held]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 text: str = "text") -> DataFrame:
    """Every document's ids and ``end_id`` after them, cut only where a document is
    longer than ``capacity``.

    Returns the other columns with ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids).
    A null text gives ``end_id`` alone.
    """
    kept = [c for c in docs.columns if c not in (text, "piece", "start", "length", "tokens")]
    end = F.lit(bytearray(np.array([end_id], dtype="<u4").tobytes()))
    ids = bpe.replace_by_packed_ids(docs.select(*kept, F.col(text).alias("_text")), "_text", tokenizer, "_ids")
    ids = ids.withColumn("_ids", F.concat("_ids", end))
    n = (F.octet_length("_ids") / 4).cast("long")
    cut = ids.select("*", n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / capacity).cast("int"))).alias("piece"))
    start = F.col("piece").cast("long") * capacity
    return cut.select(*kept, "piece", start.alias("start"), F.least(F.col("_n") - start, F.lit(capacity)).alias("length"),
                      F.substring(F.col("_ids"), (start * 4 + 1).cast("int"), F.lit(capacity * 4)).alias("tokens"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; all other columns are
    carried along.
    """
    stored = cut_lineage(pieces.drop("sequence_id", "offset"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in stored.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    # Places by length: the k-th piece of a length goes to the run whose range holds k.
    places, given = [], np.zeros(capacity + 1, dtype=np.int64)
    for first, n, lengths in plan(counts):
        at = 0
        for length in lengths:
            places.append((length, given[length], first, at))
            given[length] += n
            at += length
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    shared = stored.sparkSession.sparkContext.broadcast(table)  # bounded: grows with the capacity only
    numbered = number_rows(stored, "length", "_rank")
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = runs[:, 0] * 2**44 + runs[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("_rank").to_numpy()
            run = np.searchsorted(keys, length * 2**44 + rank, side="right") - 1
            columns = [batch.column(f.name) for f in schema.fields[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(runs[run, 2] + rank - runs[run, 1]), pa.array(runs[run, 3])],
                names=schema.names)

    return numbered.mapInArrow(place, schema)
