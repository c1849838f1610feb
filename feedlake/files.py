"""Folders and small files on the file system that Spark itself uses for a path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    system, where = _at(spark, path)
    return system.exists(where)


def names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in a folder, by name; nothing when there is no such folder."""
    system, where = _at(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(where)) if system.exists(where) else []


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the same run has made."""
    system, where = _at(spark, folder)
    system.delete(where, True)


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Move a complete folder to ``path``.  What was there is kept beside it, under a new name."""
    system, where = _at(spark, path)
    if system.exists(where):
        system.rename(where, _at(spark, f"{path}.before-{uuid.uuid4().hex[:12]}")[1])
    else:
        system.mkdirs(where.getParent())
    if not system.rename(_at(spark, new)[1], where):
        raise OSError(f"{new} cannot be moved to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    system, where = _at(spark, path)
    with_bytes = system.open(where)
    try:
        return bytes(with_bytes.readAllBytes()).decode()
    finally:
        with_bytes.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that readers see whole or not at all; fails if there is one."""
    system, where = _at(spark, path)
    _, draft = _at(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = system.create(draft, False)
    try:
        out.write(text.encode())
    finally:
        out.close()
    if system.exists(where) or not system.rename(draft, where):
        system.delete(draft, False)
        raise FileExistsError(path)
