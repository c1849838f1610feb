"""Web archives, the trie of conversations and whitening, against brute force.  All texts,
pages and chat turns are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import conversation_trie, web_archive, whitening
from feedlake.session import scratch_path

# ------------------------------------------------------------ conversations

TURNS = "conv_id long, turn long, role string, text string, depth int, path string"


def turn_rows():
    """Openings of very different popularity, copies, prefixes of others, and odd rows."""
    rows = []
    for conv in range(120):
        said = ["hello"] * (conv % 3 > 0) + [f"topic {conv % 7}", "go on", f"détail {conv % 2}"][:conv % 4 + 1] * (conv % 5 > 0)
        rows += [(conv, i, "user" if i % 2 == 0 else "assistant", text, 1, "x") for i, text in enumerate(said)]
    rows += [(200, None, None, None, 1, "x"), (200, None, "user", "b", 1, "x"), (200, 3, "user", None, 1, "x")]
    rows += [(201, 0, "user", "again", 1, "x")] * 3 + [(None, 0, "user", "nobody's", 1, "x")]
    rows += [(300, i, "user", f"turn {i}", 1, "x") for i in range(60)] + [(301, i, "user", f"turn {i}", 1, "x") for i in range(50)]
    return rows


def expected_nodes(rows):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in convs.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    for node, convs_here in members.items():
        ends = ",".join(map(str, sorted(c for c in convs_here if paths[c] == node)))
        out.add((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here), len(children[node]),
                 leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("most_turns", [1, 50, conversation_trie.TURNS_IN_CONTAINER])
def test_trie_equals_brute_force_however_containers_burst(spark, most_turns):
    rows = turn_rows()
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    found = [tuple(r) for r in conversation_trie.prefix_nodes(conversation_trie.turn_sequences(table), most_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_nodes(rows)


def test_many_copies_of_a_conversation_are_one_path(spark):
    table = spark.range(3000).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit("hi").alias("text"))
    ends = hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()
    none = hashlib.sha256().hexdigest()
    assert {tuple(r) for r in conversation_trie.conversation_trie(table).collect()} == {
        (0, 0, None, 3000, 1, 1, 2999 * 2, none), (0, 1, 0, 3000, 0, 1, 2999 * 2, ends)}


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


# -------------------------------------------------------------------- pages

PAGES = "page_id long, url string, html string, key string, offset int"
LONG, OTHER = "<p>é</p>" * 200, "<p>b</p>" * 200
PAGE_ROWS = [(1, "https://www.news.example.org/a#top", LONG), (2, "http://shop.example.com:8080/b?c=1", LONG), (9, "http://example.com", LONG),
             (3, None, OTHER), (4, "not a\nlink", OTHER), (5, "https://news.example.org/a", "short"), (6, "https://news.example.org/a", "short"),
             (7, "https://пример.example/ü", None), (8, "", ""), (None, "http://example.com", LONG), (10, "http://x.example", "twice" * 300),
             (10, "http://x.example", "twice" * 300)]


def through_archives(spark, rows, payloads=True):
    pages = spark.createDataFrame([(*r, "k", 1) for r in rows], PAGES).repartition(3)
    folder = scratch_path(spark, "test-archive")
    index = web_archive.write_index(web_archive.write_archives(web_archive.mark_revisits(pages), folder), folder)
    wanted = pages.select(web_archive.url_key(F.col("url")).alias("key"), "page_id")
    return web_archive.read_captures(web_archive.find_captures(wanted, index, folder), folder, payloads), index, folder


def test_archives_give_back_every_page(spark):
    found = through_archives(spark, PAGE_ROWS)[0].collect()
    largest = {}
    for page, _, html in PAGE_ROWS:
        if page is not None:
            largest[html] = max(page, largest.get(html, page))
    expected = []
    for page, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        original = largest.get(html) if page is not None and len(payload) >= 1000 and largest[html] != page else None
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if original else "response", original,
                         None if original else payload))
    key = lambda r: (r[0] is None, r[0], r[1])
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload != b"" else b"") for r in found]
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_captures_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CAPTURES_IN_BLOCK", 2)
    rows = [(1, "http://example.com/same", str(i)) for i in range(7)] + [(i, f"http://example.com/{i}", str(i)) for i in range(2, 9)]
    found, index, folder = through_archives(spark, rows)
    assert sorted(bytes(r.payload) for r in found.collect()) == sorted(r[2].encode() for r in rows)
    absent = spark.createDataFrame([("com,example)/none", 1), ("com,example)/2", 3), ("", 0), ("zz", 1)], "key string, page_id long")
    assert web_archive.find_captures(absent, index, folder).count() == 0


def test_no_pages_give_no_archives(spark):
    assert through_archives(spark, [])[0].count() == 0


def test_url_keys_keep_sites_together(spark):
    urls = {"https://www.News.example.org:443/a?b#c": "org,example,news)/a?b", "http://x.org": "org,x)/", None: "", "odd text": "odd text"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", web_archive.url_key(F.col("url")).alias("key")).collect()
    assert {r.url: r.key for r in rows} == urls


# ------------------------------------------------------------------ vectors

def vector_table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id long, vector array<double>, block string").repartition(4)


@pytest.mark.parametrize("n, length, wanted", [(400, 40, 4), (300, 6, 6), (5, 8, 8)])
def test_whitening_equals_the_eigenvectors(spark, n, length, wanted):
    random = np.random.default_rng(n)
    vectors = random.standard_normal((n, length)) * np.linspace(3, 0.5, length) + 1e6
    centred = vectors - vectors.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    rank = min(wanted, n - 1)
    values, directions = values[::-1][:rank], directions[:, ::-1][:, :rank]
    table = vector_table(spark, vectors.tolist())
    model = whitening.fit(table, wanted)
    np.testing.assert_allclose(model.variances, values, rtol=1e-7)
    assert model.identity_error < 1e-8
    assert model.total_variance == pytest.approx((centred ** 2).sum() / n)
    found = np.array([r[0] for r in table.select("id", "vector").orderBy("id").select(whitening.whiten(F.col("vector"), model)).collect()])
    expected = centred @ directions / np.sqrt(values)
    np.testing.assert_allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-5)


def test_a_flat_spectrum_is_certified(spark):
    values, directions = whitening.leading_eigenvectors(lambda block: block * 2.0, 100, 5)
    np.testing.assert_allclose(values, 2.0)
    slow = np.diag(np.linspace(1, 1.001, 80))
    values, directions = whitening.leading_eigenvectors(lambda block: slow @ block, 80, 5)
    np.testing.assert_allclose(values, np.diag(slow)[::-1][:5], rtol=1e-12)


def test_unusable_vectors_give_null(spark):
    odd = [[1.0, 2.0], [3.0, 1.0], [0.0, 0.0], None, [1.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], []]
    table = vector_table(spark, odd)
    model = whitening.fit(table, 2)
    assert model.n == 3
    found = {r.id: r.w for r in table.select("id", whitening.whiten(F.col("vector"), model).alias("w")).collect()}
    assert [i for i, w in found.items() if w is not None and len(w) == 2] == [i for i in found if i < 3]
    assert all(found[i] is None for i in range(3, 9))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[4.0, 4.0]] * 3])
def test_no_variance_has_no_components(spark, vectors):
    table = vector_table(spark, vectors)
    model = whitening.fit(table, 2)
    assert model is None or not len(model.variances)
    assert table.select(whitening.whiten(F.col("vector"), model).alias("w")).where("w is not null").count() == 0
