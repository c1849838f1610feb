"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; each is the majority vote of the hashes of all word
shingles.  Documents whose fingerprints differ in at most ``max_bits`` bits are
linked.  Two such fingerprints agree in at least one of ``max_bits + 1`` blocks of
bits, so they are dealt to cells by the leading bits of each block.  A cell is
searched with a hierarchical index: fingerprints are sorted by Gray rank, groups of
neighbours hand the bits they share up to a common node, and a search leaves out
whole groups once the differences gathered on the way exceed the limit.

A null or empty text has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import connected_components, join_notes, local_components
from feedlake.session import cut_lineage

SEED = 42
FAN_OUT = 16
PER_CELL = 1024
QUERIES_AT_ONCE = 1024


def text_fingerprint(text: str | None, words: int) -> int:
    """Fingerprint of one text.  A-Z are lower-cased; words lie between ASCII white
    space; shingles count as often as they occur."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """Fingerprints as signed 64-bit integers."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_py(), words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return of(text)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray code, in which neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def links_within(found: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) of distinct fingerprints at most ``max_bits`` apart."""
    order = np.argsort(gray_rank(found))
    # A level is (values, shared bits); the first has single fingerprints, the last the roots.
    levels = [(found[order], np.full(len(found), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        value, shared = levels[-1]
        first = np.arange(0, len(value), FAN_OUT)
        ones = np.bitwise_and.reduceat(value, first)
        same = np.bitwise_and.reduceat(shared, first) & ~(ones ^ np.bitwise_or.reduceat(value, first))
        levels.append((ones & same, same))
    pairs = []
    for start in range(0, len(found), QUERIES_AT_ONCE):
        asked = np.arange(start, min(start + QUERIES_AT_ONCE, len(found)))
        roots = len(levels[-1][0])
        query, node = np.repeat(asked, roots), np.tile(np.arange(roots), len(asked))
        bits_seen, apart = np.zeros(len(node), dtype=np.uint64), np.zeros(len(node), dtype=np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            value, shared = levels[depth]
            new = shared[node] & ~bits_seen  # bits that the nodes above do not hold
            apart = apart + np.bitwise_count((found[order[query]] ^ value[node]) & new)
            near = apart <= max_bits
            query, node, apart, bits_seen = query[near], node[near], apart[near], shared[node[near]]
            if depth:
                size = len(levels[depth - 1][0])
                child = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, apart, bits_seen = (np.repeat(x, FAN_OUT) for x in (query, apart, bits_seen))
                real = child < size
                query, node, apart, bits_seen = query[real], child[real], apart[real], bits_seen[real]
        once = query < node  # every pair is met from both sides
        pairs.append((order[query[once]], order[node[once]]))
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def near_duplicates(docs: DataFrame, words: int, max_bits: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest
    id reachable over links, for every document.  Ids are distinct integers."""
    marked = cut_lineage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(F.col(text), words).alias("fingerprint")))
    # Equal fingerprints act through one document.
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    width = 64 // (max_bits + 1)
    lead = min(width, max(4, (distinct.count() // PER_CELL).bit_length()))
    cells = F.array(*(F.lit(i * 2**width) + F.shiftrightunsigned("fingerprint", i * width + width - lead)
                      .bitwiseAND(F.lit(2**lead - 1)) for i in range(max_bits + 1)))

    def join_up(cell: pa.Table) -> pa.Table:
        ids = cell.column("first_id").to_numpy()
        a, b = links_within(cell.column("fingerprint").to_numpy().view(np.uint64), max_bits)
        label = local_components(len(ids), a, b)
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    edges = (distinct.select("fingerprint", "first_id", F.explode(cells).alias("cell"))
             .groupBy("cell").applyInArrow(join_up, "a long, b long"))
    found = connected_components(edges).withColumnRenamed("node", "first_id")
    classes = distinct.join(found, "first_id", "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """The document with the smallest id of every group, with all its columns.  Documents
    with a null id take no part and all stay."""
    known = docs.where("doc_id is not null")
    stay = near_duplicates(known, words, max_bits).where("doc_id = component_id").select("doc_id")
    return join_notes(known, stay, "left_semi").select(docs.columns).union(docs.where("doc_id is null"))
