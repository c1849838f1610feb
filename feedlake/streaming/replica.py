"""A live copy of the posts table, kept from its change topic.

Changes of one row can arrive late, twice or out of order, as they are spread over broker
partitions.  The stream remembers the log position of the last change it took of every row,
deletes included, and lets a change through only if its position is higher.  What it lets
through lies in an append-only folder; :func:`read_replica` takes the newest change of each
row and leaves deleted rows out.  State holds one position a row, never its texts.

Values that cannot be used (no JSON, another operation, no row image or no
``id_increment``) go to a reject folder by a stream of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from feedlake import schemas
from feedlake.functions.common import utf8_text
from feedlake.operators import cdc
from feedlake.streaming.state import state_on_disk

DEFAULT_TRIGGER = "30 seconds"

ENVELOPE = "payload STRUCT<op: STRING, source: STRUCT<lsn: BIGINT>, before: STRING, after: STRING>"
IMAGE = ", ".join(f"{name} {kind}" for name, kind in cdc.CREATED_ROW_COLUMNS)
# What orders the changes of a row: the source's log number, then the broker's time and place.
POSITION = ["lsn", "micros", "partition", "offset"]
POSITION_SQL = "lsn BIGINT, micros BIGINT, partition INT, offset BIGINT"
CHANGE = f"id_increment BIGINT, op STRING, image STRING, {POSITION_SQL}"


def row_changes(records: DataFrame, topic: str = cdc.POSTS_TOPIC) -> DataFrame:
    """The changes of a topic: operation, log position, row image as JSON text and its
    ``id_increment``; ``value_text`` and whether the change is ``usable``."""
    on_topic = cdc.drop_tombstones(records.where(F.col("topic") == topic)).withColumn("value_text", utf8_text(F.col("value")))
    parsed = on_topic.withColumn("payload", F.from_json("value_text", ENVELOPE)["payload"])
    image = F.when(F.col("payload.op") == "d", F.col("payload.before")).otherwise(F.col("payload.after"))
    id_increment = F.from_json(image, "id_increment BIGINT")["id_increment"]
    usable = cdc.is_readable(F.col("value_text")) & F.col("payload.op").isin("c", "r", "u", "d") & id_increment.isNotNull()
    return parsed.select(id_increment.alias("id_increment"), F.col("payload.op").alias("op"), image.alias("image"),
                         F.col("payload.source.lsn").alias("lsn"), F.unix_micros("timestamp").alias("micros"), *cdc.RECORD_KEYS,
                         "timestamp", "value_text", F.coalesce(usable, F.lit(False)).alias("usable"))


def _order(change) -> tuple:
    """The position of a change, to be compared; a missing log number is lowest."""
    lsn, *rest = (change[c] for c in POSITION)
    return lsn is not None, lsn or 0, *rest


class NewestChange(StatefulProcessor):
    """Lets the newest change of a row through if it is newer than all before it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = handle.getValueState("taken", POSITION_SQL)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest = max(rows, key=_order)
        taken = self.taken.get()
        if taken is None or _order(newest) > _order(dict(zip(POSITION, taken))):
            self.taken.update(tuple(newest[c] for c in POSITION))
            yield Row(**{c: newest[c] for c in ("id_increment", "op", "image", *POSITION)})

    def close(self) -> None:
        pass


def start_replica(records: DataFrame, folder: str, available_now: bool = False, trigger: str = DEFAULT_TRIGGER) -> list:
    """Start the two streams over a streaming DataFrame of change records; everything they
    keep lies below ``folder``."""
    changes = row_changes(records)
    newest = (changes.where("usable").select("id_increment", "op", "image", *POSITION).groupBy("id_increment")
              .transformWithState(NewestChange(), CHANGE, "Append", "None"))
    rejects = changes.where(~F.col("usable")).select(*cdc.RECORD_KEYS, "timestamp", "value_text")
    started = []
    with state_on_disk(records.sparkSession):
        for name, rows in (("changes", newest), ("rejects", rejects)):
            writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{folder}/checkpoint-{name}")
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
            started.append(writer.start(f"{folder}/{name}"))
    return started


def _newest(spark: SparkSession, folder: str) -> DataFrame:
    """The last change taken of every row: its ``op`` and the ``row`` it left."""
    changes = spark.read.schema(CHANGE).parquet(f"{folder}/changes")
    newest = changes.groupBy("id_increment").agg(F.max_by(F.struct("op", "image"), F.struct(*POSITION)).alias("c"))
    return newest.select("id_increment", "c.op", F.from_json("c.image", IMAGE).alias("row"))


def read_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The posts table as of the last change taken."""
    return _newest(spark, folder).where("op <> 'd'").select("row.*")


def drift(posts: DataFrame, folder: str) -> DataFrame:
    """Rows on which the posts table and its copy disagree, and how: ``deleted`` or
    ``uncaptured`` if only the table has them, ``extra`` if only the copy has, and
    ``differs`` with the names of the columns in ``changed``."""
    columns = [c for c in schemas.POSTS.names if c != "id_increment"]
    table = posts.select("id_increment", F.struct(*columns).alias("stored"))
    both = table.join(_newest(posts.sparkSession, folder), "id_increment", "full")
    differing = F.concat_ws(",", *(F.when(~F.col("stored")[c].eqNullSafe(F.col("row")[c]), c) for c in columns))
    status = (F.when(F.col("stored").isNull(), F.when(F.col("op") != "d", "extra"))
              .when(F.col("op").isNull(), "uncaptured").when(F.col("op") == "d", "deleted").when(differing != "", "differs"))
    changed = F.when(F.col("status") == "differs", differing).otherwise("")
    domain = F.when(F.col("stored").isNull(), F.col("row.domain")).otherwise(F.col("stored.domain"))
    return both.withColumn("status", status).where("status IS NOT NULL").select("id_increment", domain.alias("domain"), "status", changed.alias("changed"))


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value_text STRING").parquet(f"{folder}/rejects")


def update_replica(records: DataFrame, folder: str) -> DataFrame:
    """Take every change there is now and return the copy."""
    for query in start_replica(records, folder, available_now=True):
        query.awaitTermination()
    return read_replica(records.sparkSession, folder)
