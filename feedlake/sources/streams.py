"""Streaming sources: the change topic and the link queue.

In production the change topic is read from the broker (every topic of the
source database, from the earliest retained offset, tolerating offsets lost
to retention).  Offline, and for replays, the same records are read as a
Parquet file stream with the broker's columns.  The link queue is a folder of
Parquet part files, picked up oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.cdc import TOPIC_PATTERN


def _is_dir(uri: str) -> bool:
    from feedlake.sinks.tables import filesystem_for
    from pyarrow import fs
    filesystem, base = filesystem_for(uri)
    return filesystem.get_file_info(base).type == fs.FileType.Directory


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream: ``<root>/<name>.parquet`` as a
    folder of part files, or as a single file in ``root``."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def broker_changes(spark: SparkSession, bootstrap_servers: str, pattern: str = TOPIC_PATTERN,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Change records from the broker: every topic matching ``pattern``, from
    the earliest offset, skipping offsets lost before they were read.
    Needs the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribePattern", pattern)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def matching_topics(records: DataFrame, pattern: str = TOPIC_PATTERN) -> DataFrame:
    """Records whose whole topic name matches the regular expression."""
    return records.where(F.col("topic").rlike(f"^(?:{pattern})$"))


def link_queue(spark: SparkSession, queue_path: str, max_files_per_trigger: int | None = None,
               clean_source: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Link files (``part*``) of a queue folder as a stream, oldest first.

    ``clean_source`` may be ``archive`` (with ``archive_dir``) or ``delete``
    to remove consumed files; the checkpoint alone already guarantees that a
    restart neither repeats nor skips a file.
    """
    reader = (spark.readStream.schema(schemas.PHOTO_LINKS)
              .option("pathGlobFilter", "part*")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    return reader.parquet(queue_path)
