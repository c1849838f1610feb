"""Batch readers for the crawl's stored tables.

Each table is one Parquet dataset below a root folder (``<root>/<name>.parquet``,
either a file or a folder of part files).  Columns are selected and cast to the
declared schema so that later projections prune the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared column types."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_place(rows: DataFrame) -> DataFrame:
    """Rows just read from Parquet with their ``place``, the file and row they come from, by
    which wide rows can be picked without moving them first."""
    return rows.withColumn("place", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def read_placed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table with the ``place`` of every row."""
    rows = with_place(spark.read.parquet(table_path(root, name)))
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields] + ["place"])


def scan_groups(communities: DataFrame) -> DataFrame:
    """The cursor columns the crawl needs; name and description are dropped."""
    return communities.select("domain", "offset", "type", "allow", "last_post_timestamp")
