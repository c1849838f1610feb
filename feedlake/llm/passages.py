"""Long passages that repeat across documents: similar paragraphs, and equal runs of words.

Paragraphs are lines of at least ``MIN_WORDS`` words.  MinHash bands of their word
shingles bring similar ones together, candidates are verified by exact Jaccard
similarity, and connected components form clusters, of which the first paragraph stays.
Equal paragraphs act through one of them.

Runs are at least ``RUN_WORDS`` words that stand in several documents, wherever they begin
and however their lines are broken.  Every window of ``RUN_WORDS`` words has an anchor, the
least hash of the short word sequences in it, so equal windows have equal anchors.  Only
windows whose anchor is in several documents are compared, by their hash; those found
repeated are joined up to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.common import connected_components, join_notes, local_components, temporary_table
from feedlake.session import cut_lineage

MIN_WORDS = 40
RUN_WORDS = 50
#: A window holds 31 sequences of this length, about one in 16 of which is an anchor.
ANCHOR_WORDS = 20
SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: At a similarity of 0.8, 9 bands of 3 values bring together 99.8 % of the pairs.
BANDS, ROWS = 9, 3
#: A bucket's members are first compared with those of the smallest and largest hash under
#: each mask, which is a random choice; then with all members not linked to them by then.
MASKS = (0, 0x5A3C96E10F7B2D48)
#: Up to so many members of a bucket are compared with each other, or with as many others, at once.
BLOCK = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _signatures(words: np.ndarray, lengths: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For paragraphs given as one row of word hashes: the shingles of each, as sorted
    distinct 32-bit hashes, and its band values."""
    rng = np.random.default_rng(7)
    shingles = np.zeros(len(words) - SHINGLE_WORDS + 1, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * _MIX + words[i:i + len(shingles)]
    shingles ^= shingles >> np.uint64(32)
    starts = np.cumsum(lengths) - lengths
    # Windows that begin in the last words of a paragraph run into the next one.
    real = np.ones(len(words), dtype=bool)
    for i in range(1, SHINGLE_WORDS):
        real[starts + lengths - i] = False
    shingles = shingles[real[:len(shingles)]]
    counts = lengths - SHINGLE_WORDS + 1
    first = np.cumsum(counts) - counts
    bands = np.zeros((len(lengths), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        for _ in range(ROWS):
            factor, shift = rng.integers(1, 2**63, 2, dtype=np.uint64)
            least = np.minimum.reduceat(shingles * (factor | np.uint64(1)) + shift, first)
            bands[:, band] = (bands[:, band] ^ (least >> np.uint64(17)) ^ least) * _MIX
        bands[:, band] += np.uint64(band)
    short = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
    return [np.unique(s) for s in np.split(short, first[1:])], bands


def paragraphs(docs: DataFrame) -> DataFrame:
    """Long paragraphs of ``doc_id`` and ``text``: ``start`` and ``end`` in the text (end
    exclusive), the hash of their words, shingles and bands.  Null texts have none."""
    names = ["doc_id", "start", "end", "content", "shingles", "bands"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 1024):
                found, hashes = [], []
                part = batch.slice(offset, 1024)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    start = 0
                    for line in (text or "").split("\n"):
                        words = line.encode("utf-8", "replace").lower().split() if len(line) >= 2 * MIN_WORDS - 1 else []
                        if len(words) >= MIN_WORDS:
                            found.append((doc_id, start, start + len(line), xxhash.xxh64_intdigest(b" ".join(words)) - 2**63))
                            hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)))
                        start += len(line) + 1
                if found:
                    shingles, bands = _signatures(np.concatenate(hashes), np.array([len(h) for h in hashes]))
                    ends = np.append(0, np.cumsum([len(s) for s in shingles])).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c, pa.int64()) for c in zip(*found)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(shingles))),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel()))],
                        names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, start long, end long, content long, shingles array<int>, bands array<long>")


def _sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` words in a row, given the hashes of all words."""
    powers, inverse = (np.cumprod(np.full(len(words), base, dtype=np.uint64)) for base in (_BASE, _BASE_INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    found = (sums[n:] - sums[:-n]) * inverse[:len(words) - n + 1]
    found = (found ^ (found >> np.uint64(31))) * _MIX
    return found ^ (found >> np.uint64(29))


def _anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window of ``RUN_WORDS`` words."""
    least, width, whole = _sequence_hashes(words, ANCHOR_WORDS), 1, RUN_WORDS - ANCHOR_WORDS + 1
    while width < whole:
        step = min(width, whole - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least.view(np.int64)


def _word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word, in code points."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    inside = np.concatenate([[False], (points != 32) & ((points < 9) | (points > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def repeated_runs(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Equal runs of at least ``RUN_WORDS`` words in several documents: ``doc_id``, ``start``,
    ``end``, ``first_doc_id`` and ``removed``, as in ``repeated_passages``.

    ``gone`` has the paragraphs (``doc_id``, ``start``, ``end``) that are removed anyway, and
    whether an ``equal`` one stays.  Windows inside them are left out, and so are those that
    reach into one of which only a similar one stays: no run is removed for the sake of
    words that go themselves.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = _word_hashes(text.as_py())
                if len(words) >= RUN_WORDS:
                    own = np.unique(_anchors(words))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), doc_id.as_py())), pa.array(own)], names=["doc_id", "anchor"])

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, wanted, gone in zip(*batch.columns):
                text = text.as_py()
                words, (starts, ends) = _word_hashes(text), _word_places(text)
                starts, ends = starts[:len(words) - RUN_WORDS + 1], ends[RUN_WORDS - 1:]
                asked = np.isin(_anchors(words), wanted.values.to_numpy())
                for span in gone.as_py() or []:
                    inside = (starts >= span["start"]) & (ends <= span["end"])
                    asked &= ~(inside if span["equal"] else (starts < span["end"]) & (ends > span["start"]))
                hashes = _sequence_hashes(words, RUN_WORDS)[asked].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), doc_id.as_py())), pa.array(starts[asked].astype(np.int32)), pa.array(ends[asked].astype(np.int32)),
                     pa.array(hashes)], names=["doc_id", "start", "end", "content"])

    with temporary_table(texts.mapInArrow(anchor, "doc_id long, anchor long"), "anchors") as anchors:
        shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
        notes = (anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
                 .join(gone.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "equal")).alias("gone")), "doc_id", "left"))
        marked = join_notes(texts, notes, "inner").select("doc_id", "text", "anchors", "gone")
    with temporary_table(marked.mapInArrow(window, "doc_id long, start int, end int, content long"), "windows") as windows:
        return cut_lineage(_joined_windows(windows))


def _joined_windows(windows: DataFrame) -> DataFrame:
    """Runs of the windows whose content is in several documents.

    There may be about as many windows as words, so they are shuffled only once, and before
    anything is added to them.
    """
    equal = Window.partitionBy("content")
    shared = (windows.repartition("content")
              .withColumns({"first": F.min(F.struct("doc_id", "start")).over(equal), "last": F.max("doc_id").over(equal)})
              .where("last > first.doc_id"))
    removed = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))
    found = (shared.groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id"), removed.alias("removed"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("w")))
    # Windows that overlap are one run: it begins where none before reaches, and ends where none follows.
    begins = F.filter("w", lambda x, i: (i == 0) | (x["start"] > F.get("w", i - 1)["end"]))
    stops = F.filter("w", lambda x, i: (i == F.size("w") - 1) | (F.get("w", i + 1)["start"] > x["end"]))
    runs = F.zip_with(begins, stops, lambda a, b: F.struct(a["start"].cast("long").alias("start"), b["end"].cast("long").alias("end")))
    return found.select("doc_id", F.explode(runs).alias("run"), "first_doc_id", "removed").select(
        "doc_id", "run.start", "run.end", "first_doc_id", "removed")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every long paragraph that occurs, exactly or nearly, in several documents, and every
    long run of words that does so exactly.

    Returns ``doc_id``, ``start``, ``end``, ``first_doc_id`` (where the passage stands first)
    and ``removed`` (false for that place alone).  Passages of one document may overlap.
    """
    found = repeated_paragraphs(docs)
    gone = found.where("removed").select("doc_id", "start", "end", "equal")
    return found.drop("equal").union(repeated_runs(docs, gone))


def _links_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join up the similar paragraphs of two blocks, or of one if the second is null."""
    for batch in batches:
        for left, right in zip(*batch.columns):
            both = [block.values for block in (left, right) if block.is_valid]
            content, component = (np.concatenate([b.field(f).to_numpy() for b in both]) for f in ("content", "component"))
            sets = [s.values.to_numpy() for b in both for s in b.field("shingles")]
            sizes = np.array([len(s) for s in sets])
            values, shingles = np.unique(np.concatenate(sets), return_inverse=True)
            starts, held = np.cumsum(sizes) - sizes, np.zeros(len(values), dtype=np.int32)
            a, b = [], []
            for i in range(len(both[0])):
                own = shingles[starts[i]:starts[i] + sizes[i]]
                # What comes before in the first block has been compared already.
                after = i + 1 if len(both) == 1 else len(both[0])
                if after < len(sets) and (component[after:] != component[i]).any():
                    held[own] = 1
                    shared = np.add.reduceat(held[shingles[starts[after]:]], starts[after:] - starts[after])
                    held[own] = 0
                    near = np.flatnonzero(shared >= LEAST_SIMILARITY * (sizes[i] + sizes[after:] - shared)) + after
                    a.append(np.full(len(near), i))
                    b.append(near)
            if a:
                label = local_components(len(sets), np.concatenate(a), np.concatenate(b))
                moved = np.flatnonzero(label != np.arange(len(sets)))
                yield pa.RecordBatch.from_arrays([pa.array(content[moved]), pa.array(content[label[moved]])], names=["a", "b"])


def _links_left(members: DataFrame, joined: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between ``members`` (``content``, ``bucket``) of one bucket that are not in one
    component by ``joined`` (``content``, ``component``).

    A component with many members in a bucket has blocks of its own, which are not compared
    with each other, so a large group of near copies costs as much as it has members.
    """
    known = cut_lineage(members.join(joined, "content", "left").select("content", "bucket", F.coalesce("component", "content").alias("component")))
    mixed = known.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("bucket")
    known = cut_lineage(known.join(mixed, "bucket"))
    large = (known.groupBy("bucket", "component").agg(F.count("*").alias("n")).where(F.col("n") >= BLOCK)
             .select("bucket", "component", F.col("component").alias("own")))
    dealt = known.join(large, ["bucket", "component"], "left").withColumn("own", F.coalesce("own", F.lit(0)))
    blocks = dealt.groupBy("bucket", "own").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = dealt.join(blocks, ["bucket", "own"]).withColumn("block", F.struct("own", F.pmod(F.xxhash64("content"), "blocks").alias("i")))
    stored = cut_lineage(dealt.join(sets, "content").groupBy("bucket", "block")
                         .agg(F.collect_list(F.struct("content", "component", "shingles")).alias("members")))
    alone = stored.where("block.own = 0").select("members", F.lit(None).cast(stored.schema["members"].dataType).alias("others"))
    across = (stored.join(stored.select("bucket", F.col("block").alias("block2"), F.col("members").alias("others")), "bucket")
              .where("block < block2 and (block.own <> block2.own or block.own = 0)").select("members", "others"))
    return alone.union(across).mapInArrow(_links_of_blocks, "a long, b long")


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """The paragraphs among ``repeated_passages``, and whether each is ``equal`` to the first
    of its cluster."""
    with temporary_table(paragraphs(docs), "paragraphs") as found:
        return cut_lineage(_clustered(found))


def _bucket_members(found: DataFrame) -> DataFrame:
    """``content`` and ``bucket`` of different ``paragraphs`` that share a bucket, with the
    number ``n`` of its members and its ``leaders``, with which all are compared."""
    members = found.select("content", "bands").dropDuplicates(["content"]).select("content", F.explode("bands").alias("bucket")).repartition("bucket")
    bucket = Window.partitionBy("bucket")
    leaders = [end(F.col("content").bitwiseXOR(F.lit(m))).over(bucket).bitwiseXOR(F.lit(m)) for m in MASKS for end in (F.min, F.max)]
    return (members.select("content", "bucket", F.count("*").over(bucket).alias("n"), F.array(*leaders).alias("leaders"))
            .where("n > 1").withColumn("leaders", F.array_distinct("leaders")))


def _clusters(found: DataFrame, members: DataFrame) -> DataFrame:
    """``content`` and ``component`` of the ``paragraphs`` that are similar to others, given
    their ``_bucket_members``."""
    pairs = cut_lineage(members.select("content", F.explode("leaders").alias("leader"))
                        .where("content <> leader").select(F.least("content", "leader").alias("a"), F.greatest("content", "leader").alias("b")).distinct())
    needed = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    sets = cut_lineage(found.select("content", "shingles").join(needed, "content", "left_semi").dropDuplicates(["content"]))
    shared = F.size(F.array_intersect("sa", "sb"))
    edges = (pairs.join(sets.withColumnsRenamed({"content": "a", "shingles": "sa"}), "a")
             .join(sets.withColumnsRenamed({"content": "b", "shingles": "sb"}), "b")
             .where(shared >= LEAST_SIMILARITY * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))
    edges = cut_lineage(edges)
    joined = connected_components(edges).withColumnRenamed("node", "content")
    # Of up to three members, each pair has a leader.
    left = _links_left(members.where("n > 3").select("content", "bucket"), joined, sets)
    return connected_components(edges.union(left)).withColumnRenamed("node", "content")


def _clustered(found: DataFrame) -> DataFrame:
    """Those of ``paragraphs`` whose cluster is in several documents."""
    with temporary_table(_bucket_members(found), "buckets") as members:
        joined = cut_lineage(_clusters(found, members))
    spans = found.select("doc_id", "start", "end", "content").join(joined, "content", "left").withColumn(
        "cluster", F.coalesce("component", "content"))
    first = (spans.groupBy("cluster").agg(F.min(F.struct("doc_id", "start", "content")).alias("first"), F.max("doc_id").alias("last"))
             .where("last > first.doc_id").select("cluster", "first"))
    return spans.join(first, "cluster").select(
        "doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"),
        ((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))).alias("removed"),
        (F.col("content") == F.col("first.content")).alias("equal"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without the repeated passages; other text and columns stay as
    they are, and so does a document of which nothing is left."""
    spans = (repeated_passages(docs).where("removed").groupBy("doc_id")
             .agg(F.sort_array(F.collect_set(F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")))).alias("_spans")))

    def keep(done: Column, s: Column) -> Column:
        # The space or line break behind a passage goes too, unless it ends a line that begins with other text.
        line_stays = (s["start"] > 0) & (F.substring("text", s["start"], F.lit(1)) != "\n") & (F.substring("text", s["end"] + 1, F.lit(1)) == "\n")
        kept = F.concat(done["kept"], F.substring("text", done["at"] + 1, s["start"] - done["at"]))
        return F.struct(kept.alias("kept"), F.greatest(done["at"], s["end"] + F.when(line_stays, 0).otherwise(1)).alias("at"))

    text = F.aggregate("_spans", F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")), keep,
                       lambda done: F.concat(done["kept"], F.substring("text", done["at"] + 1, F.length("text"))))
    cut = join_notes(docs, spans, "left")
    return cut.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text)).select(docs.columns)
