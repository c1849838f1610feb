"""Change-record jobs without a SQL statement of their result, checked against Python's json."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.operators import cdc
from feedlake.plans import changes
from feedlake.sources.tables import read_table
from tests.conftest import table_folder


def canon(value):
    """Canonical text of a JSON value; numbers compare by value (5 == 5.0)."""
    if value is None:
        return None
    return json.dumps(json.loads(json.dumps(value), parse_int=float, parse_float=float), sort_keys=True)


def members(raw):
    """(schema, payload) of an envelope by Python's json, as canonical text."""
    if raw is None:
        return None, None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except ValueError:
        return None, None
    if not isinstance(obj, dict):
        return None, None
    return canon(obj.get("schema")), canon(obj.get("payload"))


def reparse(text):
    return None if text is None else canon(json.loads(text, parse_int=float, parse_float=float))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def records(request, spark):
    folder = table_folder(request.param)
    return folder, read_table(spark, folder, "change_records").collect()


def test_split_envelope(spark, records):
    folder, rows = records
    want = Counter()
    for r in rows:
        ks, kp = members(r.key)
        vs, vp = members(r.value)
        want[(r.topic, r.partition, r.offset, ks, kp, vs, vp)] += 1
    got = Counter((r.topic, r["partition"], r.offset, reparse(r.key_schema), reparse(r.key_payload),
                   reparse(r.value_schema), reparse(r.value_payload))
                  for r in changes.split_envelope(spark, folder).collect())
    assert got == want


def test_topic_schemas(spark, records):
    folder, rows = records
    groups = {}
    for r in rows:
        ks, _ = members(r.key)
        vs, _ = members(r.value)
        g = groups.setdefault((r.topic, ks, vs), [0, r.timestamp])
        g[0] += 1
        g[1] = min(g[1], r.timestamp)
    want = Counter((t, k, v, k is not None, n, ts) for (t, k, v), (n, ts) in groups.items())
    got = Counter((r.topic, reparse(r.key_schema), reparse(r.value_schema), r.has_key, r.n_records, r.first_timestamp)
                  for r in changes.topic_schemas(spark, folder).collect())
    assert got == want


def test_schema_fields(spark, records):
    folder, rows = records
    first = {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        vs, _ = members(r.value)
        if vs is not None and (r.topic, vs) not in first:
            first[(r.topic, vs)] = len([k for k in first if k[0] == r.topic]) + 1
    want = Counter()
    for compat, mapping in ((False, cdc.WIRE_TYPES), (True, cdc.WIRE_TYPES_COMPAT)):
        for (topic, vs), version in first.items():
            fields = [f for f in json.loads(vs)["fields"] if f["field"] not in ("source", "transaction")]
            for i, f in enumerate(fields):
                t = f["type"]
                want[(compat, topic, version, "", f["field"], i, t,
                      "struct" if t == "struct" else mapping.get(t, "string"))] += 1
                if t == "struct":
                    for j, g in enumerate(f.get("fields", [])):
                        want[(compat, topic, version, f["field"], g["field"], j, g["type"],
                              mapping.get(g["type"], "string"))] += 1
    got = Counter()
    for compat, job in ((False, changes.schema_fields), (True, changes.schema_fields_compat)):
        for r in job(spark, folder).collect():
            got[(compat, r.topic, r.version, r.parent, r.field, r.ordinal, r.wire_type, r.spark_type)] += 1
    assert got == want


def test_schema_conflict_fails_clearly(spark):
    # Made-up change records for the test: two versions disagree on a type.
    def value(t):
        return json.dumps({"schema": {"type": "struct", "fields": [
            {"type": "struct", "field": "after", "fields": [{"type": t, "field": "n"}]},
            {"type": "string", "field": "op"}]}, "payload": {"after": {"n": 1}, "op": "c"}}).encode()
    df = spark.createDataFrame(
        [(None, value("int32"), "db.public.t", 0, 0, None), (None, value("string"), "db.public.t", 0, 1, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    with pytest.raises(cdc.SchemaConflictError, match="after.n"):
        cdc.decode_changes(df)


def test_column_added_mid_batch_survives(spark):
    # Made-up change records for the test: the second version adds a column.
    def value(fields, after):
        return json.dumps({"schema": {"type": "struct", "fields": [
            {"type": "struct", "field": "after", "fields": [{"type": t, "field": n} for n, t in fields]},
            {"type": "string", "field": "op"}]}, "payload": {"after": after, "op": "c"}}).encode()
    v1 = value([("id_increment", "int32")], {"id_increment": 1})
    v2 = value([("id_increment", "int32"), ("comments_count", "double")], {"id_increment": 2, "comments_count": 3.0})
    df = spark.createDataFrame(
        [(None, v1, "dbserver1.public.posts", 0, 0, None), (None, v2, "dbserver1.public.posts", 0, 1, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = sorted((r.after_id_increment, r.after_comments_count) for r in cdc.decode_changes(df).collect())
    assert got == [(1, None), (2, 3.0)]
    rows, _ = cdc.created_rows(df)
    assert sorted((r.id_increment, r.comments_count) for r in rows.collect()) == [(1, None), (2, 3.0)]


def test_tombstones_and_routing(spark):
    # Made-up change records for the test.
    df = spark.createDataFrame(
        [(None, None, "dbserver1.public.posts", 0, 0, None), (None, b"null", "dbserver1.public.posts", 0, 1, None),
         (None, b"{}", "dbserver1.public.posts", 0, 2, None), (None, b"{}", "dbserver1.Public.posts", 0, 3, None),
         (None, b"{}", "short", 0, 4, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [r.offset for r in cdc.drop_tombstones(df).collect()] == [2, 3, 4]
    assert [(r.offset, r.table_name) for r in cdc.route_topics(df).collect()] == [(0, "posts"), (1, "posts"), (2, "posts")]
    assert df.select(cdc.table_name(F.col("topic"))).collect()[-1][0] is None
