"""Log probability of texts under a bigram model kept in a log-frequency Bloom filter.

The filter holds the quantised count of every word and word pair of the training texts:
an n-gram of level q is stored as its members 1 to q, and its count is read back by
testing one member after the other until one is missing.  The filter is built in parts,
one for each range of n-gram hashes, and broadcast.  Probabilities interpolate pairs
with words.

Words lie between ASCII white space, with A-Z lower-cased; every text ends with one end
token.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import cut_lineage

BYTES_PER_PART = 8 * 2**20
BITS_PER_MEMBER, PROBES = 8, 5
LEVEL_BASE = 1.5
#: The filter never outgrows this: beyond it, members get fewer bits and errors rise.
MOST_FILTER_BYTES = 2**30
#: Words whose exact counts are broadcast, the most frequent ones; the others are joined.
MOST_COMMON_WORDS = 2**20
PAIR_WEIGHT = 0.3

_END = np.uint64(xxhash.xxh64_intdigest(b" end "))  # no word holds a space
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts in a row, and the number of tokens of each."""
    found = [np.append(np.fromiter(map(xxhash.xxh64_intdigest, (t or "").encode("utf-8", "replace").lower().split()), dtype=np.uint64), _END)
             for t in texts]
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), np.array([len(f) for f in found], dtype=np.int64)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token together with the one before; the first follows an end."""
    return mixed(np.append(_END, tokens[:-1])[:len(tokens)] * _MIX2 + tokens)


def level(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def typical_count(levels: np.ndarray) -> np.ndarray:
    """The count that stands for all counts of a level; 0 for level 0."""
    middle = LEVEL_BASE ** (levels - 1.0) * np.where(levels > 2, (1 + LEVEL_BASE) / 2, 1)
    return np.where(levels > 0, middle, 0)


class CountFilter:
    """The parts of the filter one after the other; ``starts`` in bits."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes.astype(np.uint64)
        self.starts = (np.cumsum(sizes) - sizes).astype(np.uint64)
        self.shift = np.uint64(64 - (len(sizes).bit_length() - 1))

    @staticmethod
    def places(keys: np.ndarray, member: int, size: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
        first = mixed(keys + np.uint64(member * int(_MIX2) % 2**64))
        step = mixed(first) | np.uint64(1)
        for i in range(PROBES):
            yield mixed(first + step * np.uint64(i)) % size

    @classmethod
    def part(cls, keys: np.ndarray, levels: np.ndarray, most_bytes: int) -> np.ndarray:
        size = 64 + 8 * min(int(levels.sum()) * BITS_PER_MEMBER // 8, most_bytes)
        bits = np.zeros(size, dtype=bool)
        for member in range(1, int(levels.max(initial=0)) + 1):
            keys = keys[levels >= member]
            levels = levels[levels >= member]
            for place in cls.places(keys, member, np.uint64(size)):
                bits[place] = True
        return np.packbits(bits, bitorder="little")

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate counts; 0 for n-grams not seen, but for rare false hits."""
        part = (keys >> self.shift).astype(np.int64) if len(self.sizes) > 1 else np.zeros(len(keys), dtype=np.int64)
        levels, left, member = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 1
        while len(left):
            start, size = self.starts[part[left]], self.sizes[part[left]]
            held = np.ones(len(left), dtype=bool)
            for place in self.places(keys[left], member, size):
                at = start + place
                held &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[held]
            levels[left] = member
            member += 1
        return typical_count(levels)


def _grouped(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sum of their counts (1 each, if not given)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sums = np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first) if len(keys) else counts
    return keys[first], sums


def count_ngrams(texts: DataFrame, parts: int, most_filter_bytes: int) -> DataFrame:
    """A row per range of hashes: the part of the filter, and the exact word counts."""
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate([token_hashes(batch.column(0).slice(i, 512).to_pylist())[0] for i in range(0, len(batch), 512)])
            for pairs, keys in ((False, tokens), (True, pair_hashes(tokens))):
                keys, counts = _grouped(keys)
                ends = np.searchsorted(keys >> shift if parts > 1 else np.zeros_like(keys), np.arange(parts + 1).astype(np.uint64))
                for part in np.flatnonzero(np.diff(ends)):
                    own = slice(ends[part], ends[part + 1])
                    yield pa.RecordBatch.from_pylist([{"part": int(part), "pairs": pairs, "keys": keys[own].tobytes(),
                                                       "counts": counts[own].astype(np.uint32).tobytes()}])

    def build(group: pa.Table) -> pa.Table:
        row, everything = {"part": group.column("part")[0].as_py()}, []
        for pairs in (False, True):
            own = group.filter(pa.compute.equal(group.column("pairs"), pairs))
            keys = np.frombuffer(b"".join(own.column("keys").to_pylist()), dtype=np.uint64)
            counts = np.frombuffer(b"".join(own.column("counts").to_pylist()), dtype=np.uint32).astype(np.int64)
            keys, counts = _grouped(keys, counts)
            everything.append((keys, level(counts)))
            if not pairs:
                row |= {"tokens": int(counts.sum()), "types": len(keys), "once": int((counts == 1).sum()), "words": keys.tobytes(),
                        "counts": counts.tobytes(), "by_level": np.bincount(level(counts), minlength=128).tolist()}
        keys, levels = (np.concatenate(x) for x in zip(*everything))
        row["filter"] = CountFilter.part(keys, levels, most_filter_bytes // parts).tobytes()
        return pa.Table.from_pylist([row], schema=kinds)

    kinds = pa.schema([("part", pa.int64()), ("tokens", pa.int64()), ("types", pa.int64()), ("once", pa.int64()), ("words", pa.binary()),
                       ("counts", pa.binary()), ("by_level", pa.list_(pa.int64())), ("filter", pa.binary())])
    counted = texts.mapInArrow(count, "part long, pairs boolean, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(
        build, "part long, tokens long, types long, once long, words binary, counts binary, by_level array<long>, filter binary")


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                most_filter_bytes: int = MOST_FILTER_BYTES, most_common: int = MOST_COMMON_WORDS) -> DataFrame:
    """Score every text with a model of the texts where ``training`` is true.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (add-one unigram model with exact counts) and
    ``score``, both log10 probabilities of the whole text.  Ids are distinct.
    """
    context = docs.sparkSession.sparkContext
    taught = docs.where(training).select(text)
    size = taught.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = 2 ** (size // BYTES_PER_PART).bit_length()
    table = cut_lineage(count_ngrams(taught, parts, most_filter_bytes))
    built = {r["part"]: np.frombuffer(r["filter"], dtype=np.uint8) for r in table.select("part", "filter").toLocalIterator()}
    built = [built.get(p, np.zeros(8, dtype=np.uint8)) for p in range(parts)]
    total = table.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "types", "once"))).first()
    by_level = table.select(F.posexplode("by_level").alias("level", "n")).groupBy("level").agg(F.sum("n").alias("n")).collect()
    from_level, held = 128, 0  # the lowest level from which on the words are few enough to broadcast
    for row in sorted(by_level, key=lambda r: -r["level"]):
        held += row["n"]
        if held > most_common:
            break
        from_level = row["level"]

    def words(common: bool) -> DataFrame:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys, counts in zip(batch.column(0), batch.column(1)):
                    keys, counts = np.frombuffer(keys.as_py(), dtype=np.int64), np.frombuffer(counts.as_py(), dtype=np.int64)
                    own = (level(counts) >= from_level) == common
                    yield pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(counts[own])], names=["word", "n"])

        return table.select("words", "counts").mapInArrow(unpack, "word long, n long")

    common = words(True).toArrow()
    keys = common.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = context.broadcast((np.concatenate(built), np.array([len(b) * 8 for b in built]),
                                keys[order], common.column(1).to_numpy()[order]))
    n, types, unseen = total["tokens"], total["types"], (total["once"] + 1) / (total["tokens"] + 2)
    unit = float(np.log10(n + types + 1))
    # Quantised counts add up to this instead of ``n``; shares of it never add up to more than 1.
    mass = max(1.0, sum(row["n"] * float(typical_count(np.array(row["level"]))) for row in by_level))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sizes, known, known_counts = shared.value
        counts = CountFilter(bits, sizes)

        def looked_up(keys: np.ndarray) -> np.ndarray:
            distinct, at = np.unique(keys, return_inverse=True)
            return counts.counts(distinct)[at]

        for batch in batches:
            for start in range(0, len(batch), 2048):
                own = batch.slice(start, 2048)
                tokens, lengths = token_hashes(own.column(1).to_pylist())
                first = np.cumsum(lengths) - lengths
                single = looked_up(tokens)
                before = np.append(looked_up(np.array([_END])), single[:-1])
                pair = np.minimum(looked_up(pair_hashes(tokens)), before)
                alone = np.where(single > 0, (1 - unseen) * np.minimum(single / mass, 1), unseen)
                weight = np.where(before > 0, PAIR_WEIGHT, 0)
                chance = weight * pair / np.maximum(before, 1) + (1 - weight) * alone
                at = np.minimum(np.searchsorted(known, tokens), max(0, len(known) - 1))
                hit = known[at] == tokens if len(known) else np.zeros(len(tokens), dtype=bool)
                exact = np.where(hit, known_counts[at], 0) if len(known) else np.zeros(len(tokens), dtype=np.int64)
                rest = np.add.reduceat(~hit, first, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    own.column(0), pa.array(lengths), pa.array(np.add.reduceat(hit, first, dtype=np.int64)),
                    pa.array(np.add.reduceat(np.log10(exact + 1), first)), pa.array(np.add.reduceat(np.log10(chance), first)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rest)).astype(np.int32)), pa.array(tokens[~hit].view(np.int64)))],
                    names=["doc_id", "n_tokens", "n_known", "log_counts", "score", "rare"])

    scored = cut_lineage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<long>"))
    rare = (scored.select("doc_id", F.explode("rare").alias("word")).join(words(False), "word")
            .groupBy("doc_id").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"), "score")
