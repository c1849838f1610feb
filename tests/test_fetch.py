"""Requests keep to their time limit, and a host's links to one task.  Servers are made up
for the tests by functions; nothing is sent over a network."""

from __future__ import annotations

import io
import time
import urllib.error

import pytest
from pyspark.sql import functions as F

from feedlake.operators import images


class Response(io.BytesIO):
    def __init__(self, body, wait=0.0):
        super().__init__(body)
        self.wait = wait

    def read1(self, size=-1):
        time.sleep(self.wait)
        return super().read1(1 if self.wait else size)


def slow_headers(link, timeout):
    time.sleep(3)
    return Response(b"late")


def missing(link, timeout):
    raise urllib.error.HTTPError(link, 404, "gone", None, None)


@pytest.mark.parametrize("server, status", [
    (slow_headers, "failed"), (lambda link, timeout: Response(b"abcdefgh", 0.1), "failed"), (missing, "http_error"),
    (lambda link, timeout: Response(b"abc"), "ok")])
def test_a_request_ends_in_time(monkeypatch, server, status):
    monkeypatch.setattr(images.urllib.request, "urlopen", server)
    start = time.monotonic()
    found = images._fetch_one("http://host.example/a", 0.4)
    assert found[0] == status and found[2] == (b"abc" if status == "ok" else None)
    assert time.monotonic() - start < 1.5


def test_every_host_has_one_task(spark):
    hosts = F.array(*map(F.lit, ["http://one.example/", "https://ONE.example:8080/", "http://u@two.example/", "data:,", "ftp://three.example/"]))
    links = spark.range(500).select("id", F.col("id").alias("id_increment"), F.concat(F.get(hosts, F.col("id") % 5), F.col("id").cast("string")).alias("link"))
    dealt = images.deal_by_host(links, 7).withColumn("task", F.spark_partition_id())
    tasks = dict(dealt.groupBy(F.regexp_extract(F.lower("link"), "(one|two|three|data)", 1).alias("host")).agg(F.count_distinct("task")).collect())
    assert (tasks["one"], tasks["two"], tasks["three"]) == (1, 1, 1) and tasks["data"] == 7
    assert dealt.count() == 500
