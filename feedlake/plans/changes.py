"""Jobs over the change topic of the source database (``change_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions import pyliteral
from feedlake.operators import cdc
from feedlake.session import scratch_path
from feedlake.sources.tables import read_table
from feedlake.streaming.links import extract_links


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_records")


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Key and value of every record as text, with broker position."""
    return cdc.decode_records(_records(spark, root))


def drop_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Records that carry a value (deletion markers removed)."""
    return cdc.drop_tombstones(_records(spark, root))


def split_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Embedded schema and payload of key and value as JSON text."""
    return cdc.split_envelope(_records(spark, root))


def route_topics(spark: SparkSession, root: str) -> DataFrame:
    """Records of the posts table's topic, with the table name."""
    return cdc.route_topics(_records(spark, root))


def distinct_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topics present and their record counts."""
    return cdc.distinct_topics(_records(spark, root))


def topic_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Distinct key and value schema versions per topic."""
    return cdc.topic_schemas(_records(spark, root))


def schema_fields(spark: SparkSession, root: str) -> DataFrame:
    """Column types of every embedded value schema version."""
    return cdc.schema_fields(cdc.schema_versions(_records(spark, root)))


def schema_fields_compat(spark: SparkSession, root: str) -> DataFrame:
    """Column types under the original consumer's type mapping."""
    return cdc.schema_fields(cdc.schema_versions(_records(spark, root)), compat=True)


def decode_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change payload decoded with its topic's schema versions."""
    return cdc.decode_changes(_records(spark, root))


def created_rows(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Inserted posts rows from the change topic, flattened.

    Unreadable values are appended to ``rejects_path`` (default: a new
    folder below the checkpoint folder).
    """
    rows, rejects = cdc.created_rows(_records(spark, root))
    rejects.write.mode("append").parquet(rejects_path or scratch_path(spark, "change-rejects"))
    return rows


def change_op_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and operation, tombstones and unreadable values included."""
    return cdc.change_op_counts(_records(spark, root))


def inserted_links(spark: SparkSession, root: str) -> DataFrame:
    """Which images do newly inserted posts refer to: one link row per photo
    of every inserted posts row on the change topic (no files written)."""
    links, _ = extract_links(_records(spark, root))
    return links


def link_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Inserted posts whose attachments text cannot be parsed, as the link stream sets them aside."""
    rows, _ = cdc.created_rows(_records(spark, root))
    return pyliteral.with_decoded(rows).where("malformed").select(*cdc.RECORD_KEYS, "id_increment", "attachments")


# ------------------------------------------------------ results as SQL
# DuckDB over the same tables (views named after them).

DECODE_RECORDS_SQL = """
SELECT decode(key) AS key_text, decode(value) AS value_text, topic, "partition", "offset" FROM change_records
"""

DROP_TOMBSTONES_SQL = """
SELECT * FROM change_records WHERE value IS NOT NULL AND decode(value) <> 'null'
"""

ROUTE_TOPICS_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN len(string_split(topic, '.')) >= 3 THEN string_split(topic, '.')[3] END AS table_name
FROM change_records WHERE topic = 'dbserver1.public.posts'
"""

DISTINCT_TOPICS_SQL = "SELECT topic, count(*) AS n_records FROM change_records GROUP BY topic"

CHANGE_OP_COUNTS_SQL = """
SELECT topic, op, count(*) AS n_records, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (
  SELECT topic, "timestamp",
         CASE WHEN value IS NULL OR decode(value) = 'null' THEN 'tombstone'
              WHEN NOT json_valid(decode(value)) THEN 'unreadable'
              ELSE coalesce(json_extract_string(decode(value), '$.payload.op'), 'unreadable') END AS op
  FROM change_records)
GROUP BY topic, op
"""

_AFTER_INT = "(CASE WHEN json_type(v, '$.payload.after.{0}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.payload.after.{0}') AS BIGINT) END) AS {0}"
_AFTER_TEXT = "json_extract_string(v, '$.payload.after.{0}') AS {0}"
_AFTER_NUM = "TRY_CAST(json_extract(v, '$.payload.after.{0}') AS DOUBLE) AS {0}"

CREATED_ROWS_SQL = f"""
SELECT topic, "partition", "offset",
       {_AFTER_INT.format('id_increment')}, {_AFTER_TEXT.format('target')}, {_AFTER_TEXT.format('domain')},
       {_AFTER_INT.format('id')}, {_AFTER_INT.format('from_id')}, {_AFTER_INT.format('owner_id')},
       {_AFTER_INT.format('date')}, {_AFTER_TEXT.format('marked_as_ads')}, {_AFTER_TEXT.format('is_favorite')},
       {_AFTER_TEXT.format('post_type')}, {_AFTER_TEXT.format('text')}, {_AFTER_TEXT.format('attachments')},
       {_AFTER_TEXT.format('post_source')}, {_AFTER_TEXT.format('repost_post_id_from')},
       {_AFTER_NUM.format('likes_count')}, {_AFTER_NUM.format('views_count')},
       {_AFTER_NUM.format('reposts_count')}, {_AFTER_NUM.format('comments_count')}
FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM change_records
      WHERE topic = 'dbserver1.public.posts' AND value IS NOT NULL AND decode(value) <> 'null')
WHERE json_extract_string(v, '$.payload.op') = 'c' AND json_type(v, '$.payload.after') = 'OBJECT'
"""

DECODE_CHANGES_SQL = """
SELECT topic, "partition", "offset",
       json_extract_string(v, '$.payload.op') AS op,
       CAST(json_extract(v, '$.payload.ts_ms') AS BIGINT) AS ts_ms,
       keyed AS has_key,
       CASE WHEN keyed THEN CAST(json_extract(kj, '$.payload.id_increment') AS BIGINT) END AS key_id_increment,
       CASE WHEN k IS NOT NULL AND NOT keyed THEN k END AS key_text,
       CAST(json_extract(v, '$.payload.before.id_increment') AS BIGINT) AS before_id_increment,
       CAST(json_extract(v, '$.payload.after.id_increment') AS BIGINT) AS after_id_increment,
       json_extract_string(v, '$.payload.after.domain') AS after_domain,
       TRY_CAST(json_extract(v, '$.payload.after.likes_count') AS DOUBLE) AS after_likes_count,
       TRY_CAST(json_extract(v, '$.payload.after.comments_count') AS DOUBLE) AS after_comments_count
FROM (
  SELECT *, coalesce(json_type(kj) = 'OBJECT' AND json_type(kj, '$.schema') NOT IN ('NULL'), false) AS keyed
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, decode(key) AS k,
               CASE WHEN json_valid(decode(key)) THEN decode(key) END AS kj
        FROM change_records)
  WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'OBJECT')
"""
