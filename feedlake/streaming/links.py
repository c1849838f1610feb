"""Change topic to photo link files, as a restartable stream or a replay.

Per micro-batch (``foreachBatch``): keep the posts table's topic, drop
tombstones, set aside unreadable values, find the batch's schema versions,
decode inserted rows with them, parse the stored attachments text and write
one link row per photo.  Links go to ``<links_root>/<table>/batch_id=<n>``
and rejects to ``<rejects_root>/...`` with the same layout; a batch that is
replayed after a failure overwrites its own folder, so it adds nothing.

The batch is persisted while it is used by the schema scan and the decode,
and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import files
from feedlake.functions import pyliteral
from feedlake.operators import cdc
from feedlake.session import scratch_path
from feedlake.sinks.tables import links_folder, read_links, write_links
from feedlake.sources.streams import matching_topics

LINK_REJECT_COLUMNS = ["topic", "partition", "offset", "id_increment", "domain", "attachments"]

# Micro-batch interval of the link stream.
DEFAULT_TRIGGER = "30 seconds"


def extract_links(records: DataFrame, topic: str = cdc.POSTS_TOPIC, ops=("c",)) -> tuple[DataFrame, DataFrame]:
    """``(links, rejects)`` for one batch of change records.  Runs a small job
    to discover the batch's schema versions."""
    rows, bad_values = cdc.created_rows(records, ops=ops, topic=topic)
    d = pyliteral.with_decoded(rows.select("topic", "partition", "offset", "id_increment", "target", "domain",
                                           "date", "attachments"))
    links = (d.select("id_increment", "target", "domain", F.col("date").alias("timestamp"),
                      F.explode_outer("entries").alias("e"))
             .where(F.col("e.id").isNotNull() & (F.col("e.id") != 0))
             .select("id_increment", "target", "domain", "timestamp",
                     F.col("e.id").alias("id"), F.col("e.link").alias("link")))
    rejects = d.where(F.col("malformed")).select(*LINK_REJECT_COLUMNS)
    bad = bad_values.select("topic", "partition", "offset", F.lit(None).cast("long").alias("id_increment"),
                            F.lit(None).cast("string").alias("domain"),
                            F.col("value_text").alias("attachments"))
    return links, rejects.unionByName(bad)


def _write_outputs(records: DataFrame, links_root: str, rejects_root: str, topic: str, batch_id) -> None:
    """Decode once (persisted while both outputs are written), then write the
    links and the rejects of one batch."""
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        links, rejects = extract_links(records, topic)
        write_links(links, links_root, topic, batch_id)
        rejects.write.mode("overwrite").parquet(f"{links_folder(rejects_root, topic)}/batch_id={batch_id}")
    finally:
        records.unpersist()


def make_batch_writer(links_root: str, rejects_root: str, topic: str = cdc.POSTS_TOPIC):
    def process(batch: DataFrame, batch_id: int) -> None:
        _write_outputs(batch, links_root, rejects_root, topic, batch_id)
    return process


def start_link_stream(records: DataFrame, links_root: str, rejects_root: str, checkpoint: str,
                      trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                      topic: str = cdc.POSTS_TOPIC):
    """Start the stream over a streaming DataFrame of change records."""
    writer = (records.writeStream.foreachBatch(make_batch_writer(links_root, rejects_root, topic))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_link_stream(records: DataFrame, links_root: str, rejects_root: str, checkpoint: str,
                    available_now: bool = True, time_limit: float | None = None,
                    topic: str = cdc.POSTS_TOPIC) -> DataFrame:
    """Run until caught up (or for ``time_limit`` seconds) and return the
    links folder of the topic's table."""
    query = start_link_stream(records, links_root, rejects_root, checkpoint,
                              available_now=available_now, topic=topic)
    if time_limit is None:
        query.awaitTermination()
    elif not query.awaitTermination(time_limit):
        query.stop()
    table = links_folder(links_root, topic).rsplit("/", 1)[1]
    return read_links(records.sparkSession, links_root, table)


def replay_links(records: DataFrame, links_root: str, rejects_root: str,
                 topic: str = cdc.POSTS_TOPIC) -> DataFrame:
    """Rebuild a table's link folder from the retained topic in one batch,
    replacing the folder as a whole: the new one is complete before it takes the
    old one's place.  Returns the folder's rows."""
    folder = links_folder(links_root, topic)
    records = records.where(F.col("topic") == topic).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        links, rejects = extract_links(records, topic)
        for rows, final in ((links, folder), (rejects, links_folder(rejects_root, topic))):
            draft = scratch_path(records.sparkSession, "replayed")
            rows.write.parquet(f"{draft}/batch_id=0")
            files.put_in_place(records.sparkSession, draft, final)
    finally:
        records.unpersist()
    return read_links(records.sparkSession, links_root, folder.rsplit("/", 1)[1])


def run_change_capture(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                       time_limit: float | None = None) -> DataFrame:
    """Land every record of the source database's topics unchanged as Parquet
    (exactly once through the file sink's log) and return what was landed."""
    writer = (matching_topics(records).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT_TRIGGER)
    q = writer.start(out_path)
    if time_limit is None:
        q.awaitTermination()
    elif not q.awaitTermination(time_limit):
        q.stop()
    spark: SparkSession = records.sparkSession
    return spark.read.parquet(out_path)


def run_queue_scan(links: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Deliver every row of every queued link file once to ``out_path``."""
    writer = links.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT_TRIGGER)
    writer.start(out_path).awaitTermination()
    return links.sparkSession.read.parquet(out_path)
