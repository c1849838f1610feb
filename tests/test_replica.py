"""The copy of the posts table that is kept from its change topic."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import cdc
from feedlake.plans import changes, store
from feedlake.session import scratch_path
from feedlake.sources.tables import read_table
from feedlake.streaming import replica
from tests.conftest import table_folder

FIELDS = [name for name, _ in cdc.CREATED_ROW_COLUMNS]


def expected_copy(records) -> dict[int, tuple]:
    newest = {}
    for r in records:
        text = bytes(r.value).decode() if r.value is not None and r.topic == cdc.POSTS_TOPIC else "null"
        try:
            payload = (json.loads(text) or {}).get("payload") or {}
        except ValueError:
            continue
        image = payload.get("before" if payload.get("op") == "d" else "after") or {}
        if payload.get("op") not in ("c", "r", "u", "d") or image.get("id_increment") is None:
            continue
        lsn = (payload.get("source") or {}).get("lsn")
        place = (lsn is not None, lsn or 0, r.timestamp, r.partition, r.offset)
        held = newest.get(image["id_increment"])
        if held is None or place > held[0]:
            newest[image["id_increment"]] = place, payload["op"], tuple(image.get(f) for f in FIELDS)
    return {key: row for key, (_, op, row) in newest.items() if op != "d"}


def stream(spark, queue):
    return spark.readStream.schema(schemas.CHANGE_RECORDS).option("maxFilesPerTrigger", 2).parquet(queue)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_late_and_repeated_changes_never_undo_newer_ones(spark, name):
    records = read_table(spark, table_folder(name), "change_records")
    parts = records.withColumn("part", F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)))
    queue, folder = scratch_path(spark, "changes"), scratch_path(spark, "replica")
    late_first = lambda part: parts.where(F.col("part") == part).drop("part").orderBy(F.desc("offset")).repartition(3)
    late_first(0).write.parquet(queue)
    replica.update_replica(stream(spark, queue), folder)
    for rows in (late_first(1), late_first(2), records):  # each a restart; the last delivers all again
        rows.write.mode("append").parquet(queue)
        found = replica.update_replica(stream(spark, queue), folder)
    taken = spark.read.parquet(f"{folder}/changes").count()
    assert {r.id_increment: tuple(r) for r in found.collect()} == expected_copy(records.collect())
    assert found.columns == FIELDS
    records.write.mode("append").parquet(queue)
    replica.update_replica(stream(spark, queue), folder)
    assert spark.read.parquet(f"{folder}/changes").count() == taken


def change(op, lsn, before=None, after=None):
    return json.dumps({"schema": None, "payload": {"op": op, "before": before, "after": after, "source": {"lsn": lsn}}})


def test_deletes_are_remembered_and_unusable_changes_set_aside(spark):
    """Changes made up for the test."""
    row = lambda key, text: {"id_increment": key, "text": text}
    values = [change("d", 9, before=row(1, "old")), change("u", 5, after=row(1, "late")), change("c", None, after=row(2, "unlogged")),
              change("u", 1, after=row(2, "logged \\ 'é' \n")), change("c", 3), change("u", 3, after={"text": "no key"}), change("t", 3, after=row(3, "x")),
              '{"payload": {"op": "c", "after": {"id_inc', "null", None, "7", change("c", 4, after=row(4, "kept"))]
    now = datetime.datetime(2024, 5, 1)
    queue, folder = scratch_path(spark, "changes"), scratch_path(spark, "replica")
    for i, value in enumerate(values):
        data = [(None, None if value is None else value.encode(), cdc.POSTS_TOPIC, i % 2, i, now)]
        spark.createDataFrame(data, schemas.CHANGE_RECORDS).coalesce(1).write.mode("append").parquet(queue)
    found = replica.update_replica(stream(spark, queue), folder)
    assert {r.id_increment: r.text for r in found.collect()} == {2: "logged \\ 'é' \n", 4: "kept"}
    assert sorted(r.offset for r in replica.read_rejects(spark, folder).collect()) == [4, 5, 6, 7, 10]


def test_an_empty_topic_gives_an_empty_copy(spark):
    queue = scratch_path(spark, "changes")
    spark.createDataFrame([], schemas.CHANGE_RECORDS).write.parquet(queue)
    assert replica.update_replica(stream(spark, queue), scratch_path(spark, "replica")).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_drift_names_every_disagreement(spark, name):
    root = table_folder(name)
    copy = expected_copy(read_table(spark, root, "change_records").collect())
    images = {json.loads(bytes(r.value))["payload"]["before"]["id_increment"] for r in read_table(spark, root, "change_records").collect()
              if r.value and r.topic == cdc.POSTS_TOPIC and b'"op":"d"' in bytes(r.value)}
    columns = schemas.POSTS.names
    posts = {r.id_increment: tuple(r) for r in read_table(spark, root, "posts").collect()}
    expected = {}
    for key in posts.keys() | copy.keys():
        if key not in posts:
            expected[key] = copy[key][2], "extra", ""
        elif key not in copy:
            expected[key] = posts[key][2], "deleted" if key in images else "uncaptured", ""
        elif changed := [c for c, a, b in zip(columns, posts[key], copy[key]) if a != b]:
            expected[key] = posts[key][2], "differs", ",".join(changed)
    found = store.replica_drift(spark, root).collect()
    assert {r.id_increment: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
