"""Queued photo links to stored images, as a restartable stream.

Keyed state remembers, per (label, photo id), the newest link taken: the highest
insert id, then the larger link.  It begins with what an existing store holds.  A
micro-batch looks up and changes only the keys it brings, however many photos are
stored; links that are newer go on to be fetched, and each image file is written
atomically.  The same link queued again is tried again unless one of the batches
that tried it stored it.  Status rows go to ``<store_root>/batch_id=<n>``; a replayed batch
starts from the same state and rewrites its own folder and the same files, so a
restart adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from feedlake import schemas
from feedlake.operators import images, links
from feedlake.session import cut_lineage
from feedlake.sinks.tables import exists
from feedlake.streaming.state import state_on_disk

DEFAULT_TRIGGER = "15 seconds"

# Where Spark tells tasks the number of their micro-batch.
BATCH_PROPERTY = "streaming.sql.batchId"

STORE_COLUMNS = [f.name for f in schemas.STORED_IMAGES.fields]


def read_store(spark: SparkSession, store_root: str, batches: set[int] | None = None) -> DataFrame:
    """Status rows stored so far, or those of some ``batches``."""
    if not exists(store_root):
        return spark.createDataFrame([], schemas.STORED_IMAGES)
    folders = [f"{store_root.rstrip('/')}/batch_id={b}" for b in ("*" if batches is None else batches)]
    return spark.read.schema(schemas.STORED_IMAGES).option("basePath", store_root).parquet(*folders).select(STORE_COLUMNS)


class NewestLink(StatefulProcessor):
    """Lets the newest link of a photo through if it is newer than the one taken before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = handle.getValueState("taken", "id_increment BIGINT, link STRING, batches ARRAY<BIGINT>")

    def handleInitialState(self, key, stored: Row, timerValues) -> None:
        # A stored image counts for every link of its post, so its link is left open.
        self.taken.update((stored["stored_id_increment"], None, []))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest = max(rows, key=lambda row: (row["id_increment"], row["link"].encode()))
        tried = []
        if self.taken.exists():
            last, link, batches = self.taken.get()
            if newest["id_increment"] < last or newest["id_increment"] == last and (link is None or newest["link"].encode() < link.encode()):
                return
            if (newest["id_increment"], newest["link"]) == (last, link):
                tried = list(batches)
        batch = int(TaskContext.get().getLocalProperty(BATCH_PROPERTY))
        self.taken.update((newest["id_increment"], newest["link"], [*tried, batch]))
        yield Row(**{c: newest[c] for c in ("target", "id", "id_increment", "link")}, tried=tried)

    def close(self) -> None:
        pass


def links_to_fetch(queue: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The links of a queue stream that are newer than all taken or stored before."""
    keyed = (queue.where(F.col("link").isNotNull() & F.col("target").isNotNull()).select("target", "id", "id_increment", "link")
             .groupBy("target", "id"))
    known = None if existing is None else links.stored_high_water(existing).groupBy("target", "id")
    return keyed.transformWithState(NewestLink(), "target STRING, id BIGINT, id_increment BIGINT, link STRING, tried ARRAY<BIGINT>", "Update", "None", known)


def make_batch_writer(store_root: str, files_root: str, display_root: str | None, allowed_schemes, partitions: int | None, **fetch_options):
    """Fetch and store the links of a batch; its status rows lie under the batch id."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)  # so that the state is asked once
        before = {b for row in batch.select(F.explode("tried")).distinct().collect() for b in row}
        if before:
            stored = read_store(batch.sparkSession, store_root, before).where("status = 'ok'").select("target", "id", "id_increment")
            batch = batch.join(stored, ["target", "id", "id_increment"], "left_anti")
        fetched = images.fetch_and_store(batch, files_root, display_root, allowed_schemes=allowed_schemes,
                                         partitions=partitions, **fetch_options)
        fetched.select(STORE_COLUMNS).write.mode("overwrite").parquet(f"{store_root.rstrip('/')}/batch_id={batch_id}")
    return process


def run_image_stream(queue: DataFrame, store_root: str, files_root: str, checkpoint: str,
                     existing: DataFrame | None = None, display_root: str | None = None,
                     allowed_schemes=images.DEFAULT_SCHEMES, partitions: int | None = None,
                     available_now: bool = True, trigger: str = DEFAULT_TRIGGER, **fetch_options) -> DataFrame:
    """Run the image stream over a streaming DataFrame of link rows and return
    the status rows it stored, latest per (label, photo id)."""
    writer = (links_to_fetch(queue, existing).writeStream.outputMode("update")
              .foreachBatch(make_batch_writer(store_root, files_root, display_root, allowed_schemes, partitions, **fetch_options))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    with state_on_disk(queue.sparkSession):
        q = writer.start()
    if available_now:
        q.awaitTermination()
    rows = read_store(queue.sparkSession, store_root)
    best = rows.groupBy("target", "id").agg(
        F.max_by(F.struct(*STORE_COLUMNS), F.struct("id_increment", "link")).alias("r"))
    return best.select("r.*")
