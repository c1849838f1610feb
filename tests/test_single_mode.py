"""Single mode against a plain Python version, and what a failed run leaves behind."""

from __future__ import annotations

import ast
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake import files
from feedlake.plans import crawl_round, single_mode
from feedlake.session import scratch_path
from feedlake.sinks.commits import CommitLog
from feedlake.sources.wall import WALL_POSITIONS_CTE
from tests.compare import assert_same_rows, sql_frame
from tests.conftest import duck, table_folder


def source(link, photo_id):
    """Made-up downloads for the test: every 50th photo cannot be reached."""
    return F.when(photo_id % 50 == 0, "unreachable:").otherwise(F.concat(F.lit("data:,img-"), photo_id.cast("string")))


def run(spark, root, target):
    return single_mode.run_single_mode(spark, root, target, source, allowed_schemes=("data",))


def photos_of(post):
    kept = []
    for a in post.get("attachments") or []:
        if a.get("type") == "photo":
            near = [(abs(max(s["height"], s["width"]) - 604), i, s.get("url")) for i, s in enumerate(a["photo"].get("sizes") or [])
                    if abs(max(s["height"], s["width"]) - 604) < 604]
            if near and min(near)[2]:
                kept.append((a["photo"]["id"], a["photo"].get("date"), min(near)[2]))
    return kept


def expected_rows(con):
    """``{(domain, pos, kind): (id, photos, label)}`` by the rules of one round."""
    walls = defaultdict(dict)
    for domain, snapshot, pos, item in con.execute(f"WITH {WALL_POSITIONS_CTE} SELECT domain, snapshot_id, pos, item::VARCHAR FROM wall").fetchall():
        walls[domain, snapshot][pos] = json.loads(item)
    first = dict(con.execute("SELECT domain, min(snapshot_id) FROM wall_pages GROUP BY 1").fetchall())
    lengths = defaultdict(int)
    for domain, snapshot, body in con.execute("SELECT domain, snapshot_id, body FROM wall_pages WHERE json_valid(body)").fetchall():
        response = json.loads(body).get("response") or {}
        if isinstance(response.get("items"), list):
            lengths[domain, snapshot] = max(lengths[domain, snapshot], response.get("count") or 0)
    cursors = con.execute('SELECT DISTINCT domain, "offset", type, allow, last_post_timestamp, name, description FROM communities').fetchall()
    out = {}
    for domain, offset, label, allow, seen, *_ in cursors:
        wall = walls.get((domain, first.get(domain)), {})
        if not allow or sum(c[0] == domain for c in cursors) > 1:
            continue
        taken, start = [], 0
        if (offset or 0) > 0 and seen is not None:
            d0, d1 = (wall.get(i, {}).get("date") for i in (0, 1))
            if d0 is None or d1 is None:
                continue
            if max(d0, d1) > seen:
                at = start = int(d1 > d0)
                while at in wall and (wall[at].get("date") or seen) > seen:
                    taken.append(at)
                    at += 1
                if at < lengths[domain, first[domain]] and (wall.get(at, {}).get("date") or seen + 1) > seen:
                    continue
        at = (offset or 0) + len(taken)
        for pos in range(at, at + 5):
            if pos not in wall:
                break
            taken.append(pos)
        for pos in taken:
            rows = [("original", h) for h in (wall[pos].get("copy_history") or [])[:1]] + [("post", wall[pos])]
            if not any(p[0] % 50 == 0 for _, post in rows for p in photos_of(post)):
                out |= {(domain, pos, kind): (post.get("id"), photos_of(post), label or "", "attachments" in post) for kind, post in rows}
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_a_run_stores_posts_photos_and_cursors_together(spark, name):
    root, target, con = table_folder(name), scratch_path(spark, "single"), duck(table_folder(name))
    folder = run(spark, root, target)
    rows = single_mode.stored_rows(spark, folder).collect()
    expected = expected_rows(con)
    assert {(r.domain, r.pos, r.kind) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        post_id, photos, label, has_key = expected[r.domain, r.pos, r.kind]
        paths = [f"data/images/{label}/img_{p[0]}.jpg" for p in photos]
        assert (r.id, r.n_photos, r.first_path) == (post_id, len(photos), paths[0] if paths else None)
        if has_key:
            assert ast.literal_eval(r.attachments) == [{"id": p, "date": d, "link": link, "path": path} for (p, d, link), path in zip(photos, paths)]
        else:
            assert r.attachments == ""
    last = con.execute("SELECT coalesce(max(id_increment), 0) FROM posts").fetchall()[0][0]
    in_order = sorted(rows, key=lambda r: (r.domain, r.pos, r.kind))
    assert sorted(r.id_increment for r in rows) == list(range(last + 1, last + 1 + len(rows)))
    assert all(a.domain != b.domain or a.id_increment < b.id_increment for a, b in zip(in_order, in_order[1:]))
    assert_same_rows(single_mode.read_cursors(spark, root, target), sql_frame(con, crawl_round.CRAWL_ROUND_CURSORS_SQL))
    for image in spark.read.parquet(f"{folder}/images").where("status = 'ok'").limit(5).collect():
        assert files.read_text(spark, f"{folder}/files/{image.path}") == f"img-{image.id}"
    assert spark.read.parquet(f"{folder}/rejects").where("reason IS NULL").count() == 0


def test_a_failed_run_changes_nothing_and_is_done_again(spark, monkeypatch):
    root, target = table_folder("sf0.001"), scratch_path(spark, "single")
    first = run(spark, root, target)
    posts, cursors = (sorted(map(tuple, t.collect()), key=str) for t in (single_mode.read_posts(spark, target), single_mode.read_cursors(spark, root, target)))

    def crash(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(CommitLog, "publish", crash)
        with pytest.raises(OSError):
            run(spark, root, target)
    assert sorted(map(tuple, single_mode.read_posts(spark, target).collect()), key=str) == posts
    assert sorted(map(tuple, single_mode.read_cursors(spark, root, target).collect()), key=str) == cursors
    second = run(spark, root, target)
    ids = [r.id_increment for folder in (first, second) for r in single_mode.stored_rows(spark, folder).collect()]
    assert len(ids) == len(set(ids)) == single_mode.read_posts(spark, target).count() >= len(posts)


def test_commit_records_do_not_overwrite_each_other(spark):
    log = CommitLog(spark, scratch_path(spark, "log"))
    assert log.latest() == (0, {})
    assert log.publish(0, {"a": "é"}) == 1
    with pytest.raises(FileExistsError):
        log.publish(0, {"a": 2})
    assert log.latest() == (1, {"a": "é"})
