"""The cursor and posts tables in a relational database, through Spark's
JDBC source and sink.

Reads are split over ``num_partitions`` range queries on a numeric column
when one is given (``id_increment`` for posts), so a large table is not read
by a single task.  Appends write each Spark partition in its own
transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas


def read_cursors(spark: SparkSession, url: str, table: str = "groups", properties: dict | None = None) -> DataFrame:
    """The cursor table with the declared column types."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    lower = {c.lower(): c for c in df.columns}
    return df.select([F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schemas.COMMUNITIES.fields])


def read_posts(spark: SparkSession, url: str, table: str = "posts", properties: dict | None = None,
               num_partitions: int = 1, lower_bound: int = 0, upper_bound: int = 0) -> DataFrame:
    """The posts table, split into ``num_partitions`` ranges of id_increment."""
    if num_partitions > 1:
        df = spark.read.jdbc(url, table, column="id_increment", lowerBound=lower_bound, upperBound=upper_bound,
                             numPartitions=num_partitions, properties=properties or {})
    else:
        df = spark.read.jdbc(url, table, properties=properties or {})
    lower = {c.lower(): c for c in df.columns}
    return df.select([F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schemas.POSTS.fields])


def append_posts(rows: DataFrame, url: str, table: str = "posts", properties: dict | None = None) -> None:
    """Append stored rows (the 17 posts columns); an empty batch writes nothing."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.POSTS.fields]
    out = rows.select(cols)
    if out.isEmpty():
        return
    out.write.jdbc(url, table, mode="append", properties=properties or {})


def write_cursors(cursors: DataFrame, url: str, table: str = "groups", properties: dict | None = None) -> None:
    """Replace the cursor table with a merged version in one write."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.COMMUNITIES.fields]
    cursors.select(cols).coalesce(1).write.jdbc(url, table, mode="overwrite", properties=properties or {})
