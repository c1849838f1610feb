"""Byte-pair encoding and decoding of whole texts as Spark columns.

Texts are cut into chunks that a tokenizer treats independently: at white space and,
where the tokenizer drops that, between letters, digits and symbols too, so that a
word is the same chunk whatever punctuation touches it.  Each different chunk of a
few texts is looked up once.  Those a worker has not met are encoded together: the
symbols of all their words lie in one flat array, and each merge round finds the
lowest-ranked adjacent pair of every word by binary search over the sorted pair keys.
A bounded cache keeps the ids of chunks already met; it empties once a worker has
other work, as workers outlive the job that filled it.

Null texts encode like empty ones, to no ids.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import threading
import time
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import return_memory

# White space as the tokenizers see it: Python's \s also takes the four separators
# U+001C to U+001F, which split patterns count as symbols.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# The split pattern of byte-level tokenizers that keep white space.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SYMBOL, _LETTER, _DIGIT, _SPACE, _APOSTROPHE = range(5)
_NO_PAIR = np.iinfo(np.int32).max
CACHED_CHUNKS = 300_000
IDLE_SECONDS = 3
TEXTS_AT_ONCE = 256


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others are numbered
    upwards from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _ends(lengths: Iterable[int]) -> np.ndarray:
    """Where consecutive items of these lengths begin and end, from 0."""
    return np.cumsum([0, *lengths], dtype=np.int64)


@functools.cache
def character_kinds() -> np.ndarray:
    """For each code point whether split patterns take it for a letter, a digit, white
    space, an apostrophe or another symbol."""
    kinds = np.full(0x110000, _SYMBOL, dtype=np.uint8)
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _DIGIT), (r"[^\S\x1c-\x1f]+", _SPACE), ("'", _APOSTROPHE)):
        for found in regex.finditer(pattern, every):
            kinds[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    return kinds


class BytePairCoder:
    """Encoder and decoder for one tokenizer file (JSON, model type BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self._lower_case = self.suffix != ""
        split = next((p["pattern"]["Regex"] for p in (spec["pre_tokenizer"].get("pretokenizers") or [])
                      if p["type"] == "Split"), _BYTE_LEVEL_SPLIT)
        # Oniguruma's \s leaves out U+001C to U+001F.
        self._split = regex.compile(split.replace(r"[^\s\p{L}\p{N}]+", r"(?:[^\s\p{L}\p{N}]|[\x1c-\x1f])+"))
        symbols = byte_symbols()
        # Ids of single bytes: first those inside a word, then those at its end.
        self._single = np.array([vocab.get(s + end, -1) for end in ("", self.suffix) for s in symbols], dtype=np.int64)
        self._size = max([*vocab.values(), *self.specials.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self._size + vocab[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._by_rank = keys[order], order.astype(np.int32), merged
        pairs_of_bytes = self._single[np.indices((512, 512)).reshape(2, -1).T.ravel()]
        self._byte_ranks = self._rank(pairs_of_bytes, np.repeat(np.arange(512 * 512), 2),
                                      np.arange(0, 2 * 512 * 512, 2)).reshape(512, 512)
        of_symbol = {s: b for b, s in enumerate(symbols)}
        self._bytes: list[bytes] = [b""] * self._size
        for token, i in vocab.items():
            text = token.removesuffix(self.suffix) if self.suffix else token
            self._bytes[i] = bytes(of_symbol[c] for c in text) + (b" " if text != token else b"")
        for token, i in self.specials.items():
            self._bytes[i] = token.encode()
        self._cache: dict[str, bytes] = {}
        self._in_use = threading.Lock()
        self._last_used = time.monotonic()
        self._watched = False

    def _forget_when_idle(self) -> None:
        while True:
            time.sleep(IDLE_SECONDS)
            with self._in_use:
                if time.monotonic() - self._last_used >= IDLE_SECONDS:
                    self._cache, self._watched = {}, False
                    return_memory()
                    return

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        return self.encode_to_arrow(texts).to_pylist()

    def encode_to_arrow(self, texts: list[str | None]) -> pa.BinaryArray:
        """The same as an Arrow array."""
        with self._in_use:
            if not self._watched:
                self._watched = True
                threading.Thread(target=self._forget_when_idle, daemon=True).start()
            try:
                return self._encode(texts)
            finally:
                self._last_used = time.monotonic()

    def _encode(self, texts: list[str | None]) -> pa.BinaryArray:
        if len(self._cache) > CACHED_CHUNKS:  # the chunks met first are the most frequent ones
            self._cache = dict(itertools.islice(self._cache.items(), CACHED_CHUNKS // 2))
        parts, bounds = self._chunks([t or "" for t in texts])
        # Python sees each different chunk once; Arrow finds them and puts their ids in order.
        found = parts.dictionary_encode()
        chunks = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self._cache.get, chunks))
        new = [i for i, ids in enumerate(known) if ids is None]
        self._learn([chunks[i] for i in new])
        for i in new:
            known[i] = self._cache[chunks[i]]
        ids = pa.array(known, pa.binary()).take(found.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, dtype=np.int32)[bounds] if len(ids) else np.zeros(len(texts) + 1, dtype=np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _chunks(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """Chunks of all texts in order, and where each text begins and ends among them."""
        if any(s in text for s in self.specials for text in texts):
            parts = [[p for p in self._special_pattern.split(text) if p] for text in texts]
        else:
            parts = [[text] for text in texts]
        if self._lower_case:
            return self._words(parts)
        chunks = [[c for part in found for c in ([part] if part in self.specials else _CHUNK.findall(part))] for found in parts]
        return pa.array(itertools.chain.from_iterable(chunks), pa.string()), _ends(map(len, chunks))

    def _words(self, parts: list[list[str]]) -> tuple[pa.StringArray, np.ndarray]:
        """Chunks where white space only separates: runs of letters, runs of symbols, single
        digits.  What an apostrophe joins stays together, as split patterns know contractions."""
        flat = [part if part in self.specials else self._normal(part) for found in parts for part in found]
        ends = _ends(map(len, flat))
        joined = "".join(flat)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        kind = character_kinds()[codes]
        cut = np.ones(len(codes) + 1, dtype=bool)
        cut[1:-1] = ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)) & (kind[1:] != _APOSTROPHE) & (kind[:-1] != _APOSTROPHE)
        cut[ends] = True
        for i in np.flatnonzero([part in self.specials for found in parts for part in found]):
            cut[ends[i] + 1:ends[i + 1]] = False
        at = np.flatnonzero(cut)
        text_ends = np.searchsorted(at, ends[_ends(map(len, parts))])
        data = joined.encode()
        if len(data) > len(codes):  # from characters to bytes
            at = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.int8) >= -64), len(data))[at]
        return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)), text_ends

    @staticmethod
    def _normal(text: str) -> str:
        # Case is mapped character by character, so a final sigma is not special.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks together and keep their ids."""
        # Letters alone are one word.
        found = [[c] if c.isalpha() and c.isascii() else self._split.findall(c) for c in chunks]
        ids, lengths = self._merge(pa.array(itertools.chain.from_iterable(found), pa.string()))
        ends = np.append(0, np.cumsum(lengths))[_ends(map(len, found))] * 4
        flat, ends = ids.astype("<u4").tobytes(), ends.tolist()
        self._cache.update(zip(chunks, [flat[a:b] for a, b in itertools.pairwise(ends)]))
        for special, i in self.specials.items():
            if special in self._cache:
                self._cache[special] = np.array([i], dtype="<u4").tobytes()

    def _merge(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        if not len(words):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        _, ends, data = words.buffers()
        sizes = np.diff(np.frombuffer(ends, dtype=np.int32)[:len(words) + 1]).astype(np.int64)
        raw = np.frombuffer(data, dtype=np.uint8)[:sizes.sum()]
        single = raw.astype(np.int64)
        single[np.cumsum(sizes) - 1] += 256
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self._single[single]
        if (symbols < 0).any():
            single, word, symbols = single[symbols >= 0], word[symbols >= 0], symbols[symbols >= 0]
        rank = np.full(len(symbols), _NO_PAIR, dtype=np.int32)
        rank[:-1] = np.where(word[1:] == word[:-1], self._byte_ranks[single[:-1], single[1:]], _NO_PAIR)
        done = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            span = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), span)
            open_ = lowest < _NO_PAIR
            if not open_.all():
                done.append((word[~open_], symbols[~open_]))
                word, symbols, rank, lowest = word[open_], symbols[open_], rank[open_], lowest[open_]
                if not len(symbols):
                    break
            at = rank == lowest
            # Of overlapping equal pairs (as in "aaa") every other one merges, from the left.
            hits = np.flatnonzero(at)
            new_run = np.concatenate([[True], np.diff(hits) > 1])
            run_start = hits[new_run][np.cumsum(new_run) - 1]
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self._by_rank[rank[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            stale = np.zeros(len(symbols), dtype=bool)
            stale[hits] = True
            before = hits - 1
            before = before[before >= 0]
            stale[np.where(keep[before], before, before - 1)] = True
            symbols, word, rank, stale = symbols[keep], word[keep], rank[keep], stale[keep]
            changed = np.flatnonzero(stale)
            rank[changed] = self._rank(symbols, word, changed)
        if not done:
            return np.zeros(0, dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        return np.concatenate([s for _, s in done])[order], np.bincount(word, minlength=len(words))

    def _rank(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pairs that begin at the positions ``at``."""
        out = np.full(len(at), _NO_PAIR, dtype=np.int32)
        inner = np.flatnonzero(at < len(symbols) - 1)
        inner = inner[word[at[inner]] == word[at[inner] + 1]]
        i = at[inner]
        key = symbols[i] * self._size + symbols[i + 1]
        found = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        hit = self._keys[found] == key
        out[inner[hit]] = self._ranks[found[hit]]
        return out


@functools.lru_cache(maxsize=4)
def coder(path: str) -> BytePairCoder:
    """One coder per worker process and tokenizer file."""
    return BytePairCoder(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Ids of each text as an array; ``tokenizer`` is the path of a tokenizer
    file that every worker can read."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _as_lists(_encoded(texts, tokenizer))

    return ids(text)


def _encoded(texts: pa.Array, tokenizer: str) -> list[bytes]:
    found = []
    for start in range(0, len(texts), 512):
        found += coder(tokenizer).encode(texts.slice(start, 512).to_pylist())
    return found


def _as_lists(packed: list[bytes]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(f) // 4 for f in packed])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """The ``ids`` of each text and the ``decoded`` text that they stand for.  Both in one
    step: as two columns, :func:`encode` would run again for :func:`decode`."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        packed = _encoded(texts, tokenizer)
        decoded = [coder(tokenizer).decode(np.frombuffer(ids, dtype="<u4")) for ids in packed]
        return pa.StructArray.from_arrays([_as_lists(packed), pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return both(text)


def encode_packed(text: Column, tokenizer: str) -> Column:
    """Ids of each text as binary: little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(_encoded(texts, tokenizer), type=pa.binary())

    return ids(text)


def packed_in_portions(batches: Iterator[pa.RecordBatch], text: str, tokenizer: str, name: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with binary ids in column ``name`` instead of ``text``,
    handed on as soon as a few texts are encoded."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            ids = coder(tokenizer).encode_to_arrow(part.column(text).to_pylist())
            kept = [c for c in part.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), ids], names=[*kept, name])
        return_memory()


def replace_by_packed_ids(rows: DataFrame, text: str, tokenizer: str, name: str) -> DataFrame:
    """``rows`` with the ids of :func:`encode_packed` as last column ``name`` instead of
    ``text``.  Neither Spark nor the worker holds the texts and ids of a whole batch
    beside each other, as they must where ids are one column among others."""
    schema = rows.drop(text).schema.add(name, "binary")
    return rows.mapInArrow(lambda batches: packed_in_portions(batches, text, tokenizer, name), schema)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text that an array of ids stands for; null stays null.  Bytes that are
    not UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        flat = arrays.values.to_numpy(zero_copy_only=False)
        ends = arrays.offsets.to_numpy()
        valid = arrays.is_valid().to_numpy(zero_copy_only=False)
        return pa.array([coder(tokenizer).decode(flat[a:b]) if ok else None
                         for a, b, ok in zip(ends[:-1], ends[1:], valid)], type=pa.string())

    return text(ids)
