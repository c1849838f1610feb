"""Keyed state of streams, kept on disk by Spark's state store."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CHANGE_LOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ON_DISK = {STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider", CHANGE_LOG: "true"}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started here look keys up in sorted files with Bloom filters, and a micro-batch
    adds a log of its own keys only; other streams keep the session's settings."""
    before = {key: spark.conf.get(key, None) for key in ON_DISK}
    for key, value in ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
