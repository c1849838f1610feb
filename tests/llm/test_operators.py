"""Operators on small tables, against brute force and exact round trips.  All texts are made up."""

import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import (bpe, common, disclosure, graph_index, language_model, nearest, packing, passages, sharding, simhash,
                          toxicity, transducers)

ODD_TEXTS = [None, "", " ", "one", "a b c d e f g", "Same text here", "Same text here", "aaa aaaa  aaaaa\n\n", "it's <|endoftext|> ΣΑΣ é 日本 😀",
             "word " * 3000]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "extra", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, length int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizer(odd, name):
    path = tokenizer(name)
    real = Tokenizer.from_file(path)
    for row in odd.select("text", bpe.encode(F.col("text"), path).alias("ids")).collect():
        assert row.ids == real.encode(row.text or "", add_special_tokens=False).ids


def test_known_words_are_not_encoded_again_beside_punctuation(monkeypatch):
    coder = bpe.BytePairCoder(tokenizer("word_bpe_49k.json"))
    coder.encode(["some known words 1 2"])
    merged, merge = [], coder._merge
    monkeypatch.setattr(coder, "_merge", lambda words: merged.extend(words.to_pylist()) or merge(words))
    coder.encode(['"Some, known (words)... 12,21\n'])
    assert sorted(merged) == ['"', "(", ")...", ","]


def test_words_are_cut_as_the_tokenizer_cuts_them():
    path = tokenizer("word_bpe_49k.json")
    texts = ["it's, 'sun' ''re l'été. don't've", "a1b22\t٣½c", "x\x1cy\u00a0z\u2028", "<|ENDOFTEXT|> a<|endoftext|>b's", "日本,語😀!", "", "(é)'ll"]
    real, coder = Tokenizer.from_file(path), bpe.BytePairCoder(path)
    for some in (texts, texts[:3], ["", None], []):
        want = [real.encode(t or "", add_special_tokens=False).ids for t in some]
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in coder.encode(some)] == want


def test_decoding_returns_the_text(odd):
    path = tokenizer("byte_bpe_50k.json")
    ids = odd.select("text", bpe.encode(F.col("text"), path).alias("ids"))
    for row in ids.select("text", bpe.decode(F.col("ids"), path).alias("back")).collect():
        assert row.back == (row.text or "")


def test_encoding_and_decoding_in_one_step_agree_with_both(odd):
    path = tokenizer("byte_bpe_50k.json")
    for row in odd.select("text", bpe.encode(F.col("text"), path).alias("ids"), bpe.encode_and_decode(F.col("text"), path).alias("both")).collect():
        assert row.both.ids == row.ids and row.both.decoded == (row.text or "")


def test_packed_ids_are_handed_on_in_portions():
    path, texts = tokenizer("word_bpe_49k.json"), [f"text {i} of many" if i % 7 else None for i in range(1000)]
    rows = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": texts})
    portions = list(bpe.packed_in_portions(iter([rows]), "text", path, "ids"))
    assert max(p.num_rows for p in portions) <= bpe.TEXTS_AT_ONCE < 1000
    assert [i for p in portions for i in p.column("doc_id").to_pylist()] == list(range(1000))
    assert [i for p in portions for i in p.column("ids").to_pylist()] == bpe.coder(path).encode(texts)


def test_an_idle_encoder_forgets_and_goes_on(monkeypatch):
    monkeypatch.setattr(bpe, "IDLE_SECONDS", 0.05)
    coder = bpe.BytePairCoder(tokenizer("byte_bpe_50k.json"))
    for _ in range(3):
        first = coder.encode(["some words", "more words"])
        assert coder._cache
        time.sleep(0.3)
        assert not coder._cache and coder.encode(["some words", "more words"]) == first
        time.sleep(0.3)


def test_shards_keep_equal_texts_together_and_number_their_rows(odd):
    rows = sharding.shard_documents(odd, 3).collect()
    assert len(rows) == len(ODD_TEXTS)
    by_text = {}
    for row in rows:
        by_text.setdefault(row.text or "", set()).add(row.shard)
    assert all(len(shards) == 1 for shards in by_text.values())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard_documents(odd.limit(0), 3).count() == 0


def test_schedule_gives_the_largest_part_to_the_least_loaded_shard():
    assert sharding.schedule({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


@pytest.mark.parametrize("n", [0, 1, 7, 3000])
def test_plan_holds_every_piece_and_nears_the_bound(n):
    lengths = np.clip(np.random.default_rng(1).lognormal(4, 1, n).astype(int), 1, 256)
    counts = np.bincount(lengths, minlength=257)
    runs = packing.plan(counts)
    used = np.zeros(257, dtype=int)
    for _, size, held in runs:
        assert sum(held) <= 256
        for length in held:
            used[length] += size
    assert (used == counts).all()
    assert sum(size for _, size, _ in runs) <= -(-int(lengths.sum()) // 256) * 1.01 + 1


def test_packed_pieces_fill_sequences_without_gaps(odd):
    packed = packing.pack(packing.token_pieces(odd, tokenizer("word_bpe_49k.json"), 64), 64).collect()
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        assert len(row.tokens) == 4 * row.length
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    assert {r.doc_id for r in packed} == set(range(len(ODD_TEXTS)))


def test_components_are_the_same_in_one_task_and_in_rounds(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    edges = spark.createDataFrame(chain, "a long, b long")
    want = {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 140)}}
    for limit in (1000, 5):
        assert {r.node: r.component for r in common.connected_components(edges, limit).collect()} == want


def test_fingerprint_links_equal_brute_force():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    found = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(12))]))
    a, b = simhash.links_within(found, 4)
    near = np.triu(np.bitwise_count(found[:, None] ^ found) <= 4, 1)
    assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_near_duplicates_of_odd_texts(odd):
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd, 4, 4).collect()}
    assert rows[0].fingerprint == rows[1].fingerprint == rows[2].fingerprint == 0
    assert rows[6].component_id == 5
    assert simhash.drop_near_duplicates(odd, 4, 4).columns == odd.columns


def test_documents_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "one text here"), (None, "one text here"), (3, "one text here"), (4, "one text here")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(docs, 4, 4).collect()) == ["3", "None", "None"]


def test_passages_across_documents(spark):
    rng = np.random.default_rng(5)
    line = lambda n: " ".join(f"w{rng.integers(10**6)}" for _ in range(n))
    shared, own = line(60), line(60)
    near = shared.rsplit(" ", 2)[0] + " other end"
    docs = spark.createDataFrame([(1, f"intro\n{shared}\nend"), (2, f"{near}"), (3, own), (4, None), (5, f"{shared}\n{line(50)}")], "doc_id long, text string")
    found = {(r.doc_id, r.first_doc_id, r.removed) for r in passages.repeated_passages(docs).collect()}
    assert found == {(1, 1, False), (2, 1, True), (5, 1, True)}
    cut = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert cut[1].startswith("intro") and cut[2] == "" and cut[3] == own and cut[4] is None and shared not in cut[5]


def test_pairs_in_a_large_family_of_paragraphs(spark, monkeypatch):
    # Paragraphs from one template, too different to be one group; each has one near copy.
    monkeypatch.setattr(passages, "BLOCK", 64)
    rng = np.random.default_rng(8)
    other = lambda n: [f"w{rng.integers(10**9)}" for _ in range(n)]
    template, texts = other(174), []
    for _ in range(150):
        words = template + other(10)
        texts += [" ".join(words + other(16)), " ".join(words + other(16))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.first_doc_id) for r in passages.repeated_paragraphs(docs).collect()}
    assert found == {(i, i - i % 2) for i in range(300)}


def test_runs_of_words_across_lines_and_inside_longer_lines(spark):
    rng = np.random.default_rng(6)
    line = lambda n: " ".join(f"w{rng.integers(10**6)}" for _ in range(n))
    short = [line(12) for _ in range(5)]
    inner, own = line(55), [line(70) for _ in range(6)]
    texts = ["\n".join([own[0], *short, "end é"]), " ".join(["日本", own[1], *short]) + "\n" + own[2], f"{own[3]} {inner} {own[4]}", f"{inner} {own[5]}",
             " ".join(short[:4]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, texts[r.doc_id][r.start:r.end], r.first_doc_id, r.removed) for r in passages.repeated_passages(docs).collect()}
    assert found == {(0, "\n".join(short), 0, False), (1, " ".join(short), 0, True), (2, inner, 2, False), (3, inner, 2, True)}
    cut = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert cut == {0: texts[0], 1: f"日本 {own[1]} \n{own[2]}", 2: texts[2], 3: own[5], 4: texts[4], 5: None}


def test_windows_and_bucket_members_are_shuffled_once(spark, capsys):
    def shuffles(rows, key):
        rows.explain()
        return capsys.readouterr().out.count(f"Exchange hashpartitioning({key}#")

    windows = [(1, 0, 300, 7), (1, 6, 306, 8), (2, 40, 340, 7), (2, 46, 346, 8), (2, 52, 352, 9), (2, 400, 700, 9)]
    runs = passages._joined_windows(spark.createDataFrame(windows, "doc_id long, start int, end int, content long"))
    assert shuffles(runs, "content") == 1
    assert {tuple(r) for r in runs.collect()} == {(1, 0, 306, 1, False), (2, 40, 346, 1, True)}
    members = passages._bucket_members(spark.createDataFrame([(5, [1, 2]), (5, [1, 2]), (6, [1, 3]), (-7, [1, 4])], "content long, bands array<long>"))
    assert shuffles(members, "bucket") == 1
    assert {(r.content, r.bucket, r.n) for r in members.collect()} == {(5, 1, 3), (6, 1, 3), (-7, 1, 3)}
    assert all({-7, 6} <= set(r.leaders) <= {-7, 5, 6} for r in members.collect())


def test_terms_that_disclose_an_entity_are_removed(spark):
    texts = [f"note {i} by nightowl alias box{i}@mail.example then" for i in range(3)]
    texts += [f"filler{i} nightowl wrote to owl@mail.example about topic{i}" for i in range(5)] + ["wrote about nothing", None, ""] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in disclosure.find_disclosures(docs).collect()}
    assert len(found) == len(texts) and found[9].spans == []
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    # "wrote", "nightowl", "to" and "about" stand with this address more often than anywhere else.
    assert clean[3] == "filler0 [term] [term] [term] [email] [term] topic0"
    assert clean[0] == "note 0 by [term] alias [email] then"
    assert clean[8] == "[term] [term] nothing" and clean[9] is None


def test_short_and_distant_terms_are_removed_in_every_text(spark):
    # Made-up names and addresses.
    texts = [f"Li {'far away ' * 20}x{i} li@mail.example" for i in range(4)] + ["far away x9"] * 9 + ["ask LI, not Lina", "li@mail.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert clean[0] == f"[term] {'far away ' * 20}x0 [email]"
    assert clean[4] == "far away x9" and clean[13] == "ask [term], not Lina" and clean[14] == "[email]"


def plain_spans(text):
    """Entities by Python's own patterns, checked one by one."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, valid) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if valid(m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_entities_equal_plain_patterns(spark):
    # Made-up numbers and addresses, whole and broken, joined at random.
    parts = ["ann@mail.example", "a@b", "@", ".", "x.y@z-1.example.", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "010.020.030.040", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "0329408264589786", "+1 (162) 555-6820", "+44 20", "+", "7", " ", "é", "😀", "\n", "word"]
    rng = np.random.default_rng(8)
    texts = [None, ""] + ["".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("text", disclosure.written(disclosure.entities(F.col("text"))).alias("spans")).collect()
    assert all((r.spans or "") == plain_spans(r.text) for r in found)


def test_names_spelled_out_by_an_address_go_at_once(spark):
    # Made-up names; each address occurs once.
    texts = ["Anna Bergson answers at anna.bergson7@mail.example today", "info is at info@mail.example", "more info today", "info answers at noon", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert clean == {0: "[term] [term] answers at [email] today", 1: "info is at [email]", **{i: texts[i] for i in range(2, 6)}}


def test_a_line_of_very_many_addresses(spark):
    # Made-up addresses.
    line = " ".join(f"u{i}@mail.example seen" for i in range(3_000))
    clean = disclosure.sanitise(spark.createDataFrame([(1, line), (2, "seen")] + [(i, "seen here") for i in range(3, 300)], "doc_id long, text string"))
    assert clean.where("doc_id = 1").first().text.count("[email]") == 3_000


def test_grammar_tells_denied_and_reported_matches():
    run = lambda *symbols: [m for _, m in transducers.grammar().run(symbols) if m in transducers.MATCHES]
    assert run("word", "insult") == ["insult"]
    assert run("target", "insult") == ["aimed insult"]
    assert run("threat", "target") == ["threat"]
    assert run("not", "insult", "end", "insult") == ["denied", "insult"]
    assert run("said", "insult", "end") == ["reported"]


def test_toxicity_is_learned_from_labels(spark):
    rng = np.random.default_rng(2)
    text = lambda bad: " ".join([f"w{rng.integers(50)}" for _ in range(30)] + (["grumblefoot"] if bad else []))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(r[0], r[2]) for r in rows[:300]] + [(5000, None)], "doc_id long, toxic int"))
    assert all((model.score(t) >= 0.7) == bool(y) for _, t, y in rows[300:])
    assert model.score(None) == model.score("") < 0.7


def test_language_model_counts_exactly_and_prefers_known_text(spark):
    rows = [(i, "the cat sat on the mat") for i in range(30)] + [(100, "zebra quilt"), (101, None), (102, "the cat sat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 100, most_common=2).collect()}
    assert found[0].train_tokens == 210 and found[100].n_known == 1 and found[101].n_tokens == 1
    assert found[102].base_score == pytest.approx(np.log10(61 / 217) + 3 * np.log10(31 / 217))
    assert found[102].score / 4 > found[100].score / 3


def test_scores_are_log_probabilities(spark):
    for texts in ([""] * 100, ["one"] * 7 + ["one one one"] * 5 + [None]):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert all(r.score <= 0 and r.base_score <= 0 for r in language_model.score_texts(docs, F.lit(True)).collect())


def test_vector_links_and_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x[:60] = x[0] + rng.normal(size=(60, 16)) * 0.05
    x[60:70] = x[60]
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, 0, None), (901, 0, [0.0] * 16), (902, 1, [float("nan")] * 16), (903, None, x[0].tolist()), (904, 1, [None] * 16)]
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    found = {r.id: r for r in graph_index.similar_groups(df, 0.98).collect()}
    assert [found[i].n_links for i in range(300)] == (near.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 905))
    top = nearest.nearest(df.where("id < 3"), df.where("id < 300"), 5).orderBy("query_id", "rank").collect()
    for q in range(3):
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-float(x[q] @ x[i]), i))[:5]
        assert [r.id for r in top if r.query_id == q] == best
