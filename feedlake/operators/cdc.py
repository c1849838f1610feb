"""Change records of the source database, as read from the message broker.

A record is ``(key, value, topic, partition, offset, timestamp)``; key and value
are UTF-8 JSON envelopes ``{"schema": ..., "payload": ...}`` or NULL.  The
value payload holds ``before``, ``after``, ``source``, ``op``, ``ts_ms`` and
``transaction``.  The schema travels inside every record, and a table can gain
a column mid-stream, so decoding is done in two steps:

1. :func:`schema_versions` finds the distinct embedded schemas per topic, and
   :func:`schema_fields` maps each to column types; the driver gets one row per
   distinct field and type, however many versions there are;
2. :func:`decode_payloads` parses every record once with the union of its
   topic's versions.  Fields a record's version lacks come back NULL, and two
   versions giving one field different types fail with a clear message.

Embedded schemas are compared as parsed JSON values (member order and spacing
do not matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.functions.common import utf8_text

RECORD_KEYS = ["topic", "partition", "offset"]

# Topics of the source database's posts table.
POSTS_TOPIC = "dbserver1.public.posts"
# Pattern of every change topic of the source database.
TOPIC_PATTERN = "dbserver1.public.*"

# Embedded wire type -> Spark type.
WIRE_TYPES = {
    "int16": "smallint", "int32": "int", "int64": "bigint", "boolean": "boolean",
    "datetime64[ns]": "timestamp", "null": "void", "string": "string",
    "float32": "float", "float64": "double", "double": "double", "float": "float",
}
# The original consumer's mapping: float32 and float64 swapped, double and
# float unmapped (they fall back to string).
WIRE_TYPES_COMPAT = {
    "int16": "smallint", "int32": "int", "int64": "bigint", "boolean": "boolean",
    "datetime64[ns]": "timestamp", "null": "void", "string": "string",
    "float32": "double", "float64": "float",
}
# Envelope members the decoder leaves out.
METADATA_FIELDS = ("source", "transaction")


class SchemaConflictError(ValueError):
    """Two versions of a topic's schema give one field different types."""


# ------------------------------------------------------------ raw records

def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as text; broker position kept for ordering."""
    return records.select(utf8_text(F.col("key")).alias("key_text"),
                          utf8_text(F.col("value")).alias("value_text"),
                          "topic", "partition", "offset")


def is_tombstone(value: Column) -> Column:
    """A value that is NULL or the text ``null`` carries no change."""
    return value.isNull() | (utf8_text(value) == "null")


def drop_tombstones(records: DataFrame) -> DataFrame:
    return records.where(~is_tombstone(F.col("value")))


def _member_text(v: Column, member: str) -> Column:
    got = F.try_variant_get(v, f"$.{member}", "variant")
    return F.when(got.isNotNull() & ~F.is_variant_null(got), F.to_json(got))


def envelope(text: Column) -> tuple[Column, Column]:
    """``(schema, payload)`` members of an envelope as canonical JSON text
    (NULL for text that does not parse, is not an object or lacks them)."""
    v = F.try_parse_json(text)
    return _member_text(v, "schema"), _member_text(v, "payload")


def raw_member(text: Column, member: str) -> Column:
    """A member of a JSON object as the reader writes it back (compact, member
    order kept); NULL when the text does not parse or lacks the member.
    Cheaper than canonical text: canonicalise after reducing to distinct values."""
    return F.get_json_object(text, f"$.{member}")


def is_readable(text: Column) -> Column:
    """True when the text parses as a JSON object or array."""
    return F.json_object_keys(text).isNotNull() | F.json_array_length(text).isNotNull()


def split_envelope(records: DataFrame) -> DataFrame:
    ks, kp = envelope(utf8_text(F.col("key")))
    vs, vp = envelope(utf8_text(F.col("value")))
    return records.select(*RECORD_KEYS, ks.alias("key_schema"), kp.alias("key_payload"),
                          vs.alias("value_schema"), vp.alias("value_payload"))


def table_name(topic: Column) -> Column:
    """Third dot-separated part of a topic name, NULL when there is none."""
    return F.try_element_at(F.split(topic, r"\."), F.lit(3))


def route_topics(records: DataFrame, topics=(POSTS_TOPIC,)) -> DataFrame:
    return (records.where(F.col("topic").isin(*topics))
            .select(*RECORD_KEYS, table_name(F.col("topic")).alias("table_name")))


def distinct_topics(records: DataFrame) -> DataFrame:
    return records.groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"))


def topic_schemas(records: DataFrame) -> DataFrame:
    """Distinct (key schema, value schema) pairs per topic.

    Records are first grouped by the schemas' raw text (cheap, partial
    aggregation); only the few distinct texts are then canonicalised and
    regrouped, so equal schemas written differently still meet."""
    s = records.select("topic", raw_member(utf8_text(F.col("key")), "schema").alias("k"),
                       raw_member(utf8_text(F.col("value")), "schema").alias("v"), "timestamp")
    raw = s.groupBy("topic", "k", "v").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t"))
    canon = raw.select("topic", F.to_json(F.try_parse_json("k")).alias("key_schema"),
                       F.to_json(F.try_parse_json("v")).alias("value_schema"), "n", "t")
    return (canon.groupBy("topic", "key_schema", "value_schema")
            .agg(F.sum("n").alias("n_records"), F.min("t").alias("first_timestamp"))
            .select("topic", "key_schema", "value_schema", F.col("key_schema").isNotNull().alias("has_key"),
                    "n_records", "first_timestamp"))


def change_op_counts(records: DataFrame) -> DataFrame:
    """Records per topic and operation; tombstones and unreadable values are
    their own operations."""
    op = F.get_json_object(utf8_text(F.col("value")), "$.payload.op")
    kind = (F.when(is_tombstone(F.col("value")), F.lit("tombstone"))
            .when(op.isNull(), F.lit("unreadable")).otherwise(op))
    return (records.select("topic", kind.alias("op"), "timestamp")
            .groupBy("topic", "op")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp")))


# ---------------------------------------------------------- schema versions

def schema_versions(records: DataFrame) -> DataFrame:
    """``(topic, version, schema)``: distinct value schemas per topic numbered
    1, 2, ... by first appearance in (timestamp, partition, offset) order."""
    s = (records.select("topic", raw_member(utf8_text(F.col("value")), "schema").alias("raw"),
                        F.struct("timestamp", "partition", "offset").alias("at"))
         .where(F.col("raw").isNotNull()))
    per_text = s.groupBy("topic", "raw").agg(F.min("at").alias("first_at"))
    first = (per_text.select("topic", F.to_json(F.try_parse_json("raw")).alias("schema"), "first_at")
             .groupBy("topic", "schema").agg(F.min("first_at").alias("first_at")))
    w = Window.partitionBy("topic").orderBy("first_at")
    return first.select("topic", F.row_number().over(w).cast("int").alias("version"), "schema")


def _map_type(wire: Column, mapping: dict[str, str], top_level: bool) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.coalesce(F.try_element_at(lookup, wire), F.lit("string"))
    if top_level:
        return F.when(wire == "struct", F.lit("struct")).otherwise(mapped)
    return mapped


def schema_fields(versions: DataFrame, compat: bool = False) -> DataFrame:
    """One row per field of each schema version: top-level fields (parent '')
    and the fields of top-level structs.  ``source`` and ``transaction`` are
    left out."""
    mapping = WIRE_TYPES_COMPAT if compat else WIRE_TYPES
    parsed = versions.select("topic", "version", F.from_json("schema", schemas.CONNECT_SCHEMA).alias("s"))
    top = parsed.select("topic", "version", F.posexplode("s.fields").alias("ordinal", "f"))
    top = top.where(~F.col("f.field").isin(*METADATA_FIELDS))
    outer = top.select("topic", "version", F.lit("").alias("parent"), F.col("f.field").alias("field"),
                       F.col("ordinal").cast("int").alias("ordinal"), F.col("f.type").alias("wire_type"),
                       _map_type(F.col("f.type"), mapping, True).alias("spark_type"))
    inner = (top.where(F.col("f.type") == "struct")
             .select("topic", "version", F.col("f.field").alias("parent"),
                     F.posexplode("f.fields").alias("ordinal", "g"))
             .select("topic", "version", "parent", F.col("g.field").alias("field"),
                     F.col("ordinal").cast("int").alias("ordinal"), F.col("g.type").alias("wire_type"),
                     _map_type(F.col("g.type"), mapping, False).alias("spark_type")))
    both = outer.unionByName(inner)
    # Ordinals count the kept fields from 0 within each parent.
    w = Window.partitionBy("topic", "version", "parent").orderBy("ordinal")
    return both.withColumn("ordinal", (F.row_number().over(w) - 1).cast("int"))


def merged_payload_schemas(fields: DataFrame, strict: bool = True) -> dict[str, T.StructType]:
    """Per topic, the union of all its versions' payload fields as a Spark
    schema.  Versions are merged before anything is collected, so the driver
    gets one row per distinct field and type, however many versions there are.

    Two types for one field raise ``SchemaConflictError``; if not ``strict``, the
    wider type is taken.
    """
    rows = (fields.groupBy("topic", "parent", "field", "spark_type")
            .agg(F.min(F.struct("version", "ordinal")).alias("first"))
            .orderBy("topic", "first", "parent", "field", "spark_type").collect())
    per_topic: dict[str, dict] = {}
    for r in rows:
        top = per_topic.setdefault(r.topic, {})
        key = (r.field,) if r.parent == "" else (r.parent, r.field)
        seen = top.get(key)
        if seen is None:
            top[key] = (r.spark_type, r.first.version)
        elif strict:
            raise SchemaConflictError(
                f"topic {r.topic}: field {'.'.join(key)} is {seen[0]} in version {seen[1]} "
                f"but {r.spark_type} in version {r.first.version}")
        elif _width(r.spark_type) > _width(seen[0]):
            top[key] = (r.spark_type, seen[1])
    out = {}
    for topic, cols in per_topic.items():
        structs: dict[str, list] = {}
        order: list[str] = []
        for key, (typ, _) in cols.items():
            if len(key) == 1:
                order.append(key[0])
                if typ == "struct":
                    structs.setdefault(key[0], [])
            else:
                structs.setdefault(key[0], []).append(T.StructField(key[1], _spark_type(typ)))
        fields_out = []
        for name in order:
            typ = cols[(name,)][0]
            if typ == "struct":
                fields_out.append(T.StructField(name, T.StructType(structs.get(name, []))))
            else:
                fields_out.append(T.StructField(name, _spark_type(typ)))
        out[topic] = T.StructType(fields_out)
    return out


def _width(name: str) -> int:
    """Order of the types by what they can hold; text holds anything."""
    order = ("void", "boolean", "smallint", "int", "bigint", "float", "double")
    return order.index(name) if name in order else len(order)


def _spark_type(name: str) -> T.DataType:
    return {"smallint": T.ShortType(), "int": T.IntegerType(), "bigint": T.LongType(),
            "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "void": T.NullType(),
            "string": T.StringType(), "float": T.FloatType(), "double": T.DoubleType()}.get(name, T.StringType())


def decode_payloads(records: DataFrame, payload_schemas: dict[str, T.StructType]) -> DataFrame:
    """Records with their parsed ``payload`` struct, each topic parsed with its
    own merged schema, and the text of the schema each record carries as
    ``declared``.  Of topics without any schema only the operation and its time
    are read."""
    records = records.withColumn("declared", F.get_json_object(utf8_text(F.col("value")), "$.schema"))
    plain = records.where(~F.col("topic").isin(*payload_schemas)) if payload_schemas else records
    parts = [plain.withColumn("payload", F.from_json(
        utf8_text(F.col("value")), "payload STRUCT<op: STRING, ts_ms: BIGINT>")["payload"])]
    for topic, schema in sorted(payload_schemas.items()):
        body = T.StructType([T.StructField("payload", schema)])
        parts.append(records.where(F.col("topic") == topic)
                     .withColumn("payload", F.from_json(utf8_text(F.col("value")), body)["payload"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def field_or_null(df: DataFrame, path: str, dtype: str) -> Column:
    """``path`` of a nested struct column cast to ``dtype``, or a typed NULL
    when no schema version has the field."""
    node: T.DataType = df.schema
    for part in path.split("."):
        if not isinstance(node, T.StructType) or part not in node.fieldNames():
            return F.lit(None).cast(dtype)
        node = node[part].dataType
    # The merged schema may know fields that this record's own schema lacks.
    own = F.col("declared").isNull() | F.contains("declared", F.lit(f'"field":"{path.split(".")[-1]}"'))
    return F.when(own, F.col(path).cast(dtype))


def discover_payload_schemas(records: DataFrame, compat: bool = False, strict: bool = True) -> dict[str, T.StructType]:
    return merged_payload_schemas(schema_fields(schema_versions(records), compat=compat), strict)


def decode_changes(records: DataFrame, payload_schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Every record whose value is a JSON object with a payload, decoded with
    its topic's schema versions."""
    if payload_schemas is None:
        payload_schemas = discover_payload_schemas(records)
    d = decode_payloads(records, payload_schemas).where(F.col("payload").isNotNull())
    key_text = utf8_text(F.col("key"))
    key = F.from_json(key_text, "schema STRING, payload STRUCT<id_increment: BIGINT>")
    keyed = key["schema"].isNotNull() & (key["schema"] != "null")
    return d.select(
        *RECORD_KEYS,
        field_or_null(d, "payload.op", "string").alias("op"),
        field_or_null(d, "payload.ts_ms", "bigint").alias("ts_ms"),
        F.coalesce(keyed, F.lit(False)).alias("has_key"),
        F.when(keyed, key["payload"]["id_increment"]).alias("key_id_increment"),
        F.when(key_text.isNotNull() & ~F.coalesce(keyed, F.lit(False)), key_text).alias("key_text"),
        field_or_null(d, "payload.before.id_increment", "bigint").alias("before_id_increment"),
        field_or_null(d, "payload.after.id_increment", "bigint").alias("after_id_increment"),
        field_or_null(d, "payload.after.domain", "string").alias("after_domain"),
        field_or_null(d, "payload.after.likes_count", "double").alias("after_likes_count"),
        field_or_null(d, "payload.after.comments_count", "double").alias("after_comments_count"),
    )


# Stored posts columns (plus the later comments_count) of an inserted row.
CREATED_ROW_COLUMNS = [(f.name, f.dataType.simpleString()) for f in schemas.POSTS.fields] + [
    ("comments_count", "double")]


def created_rows(records: DataFrame, payload_schemas: dict[str, T.StructType] | None = None,
                 ops=("c",), topic: str = POSTS_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Inserted rows of a table's topic, flattened; returns ``(rows, rejects)``.

    Rejects are the records whose value is not readable JSON.
    """
    on_topic = drop_tombstones(records.where(F.col("topic") == topic))
    readable = is_readable(utf8_text(F.col("value")))
    rejects = on_topic.where(~readable).select(*RECORD_KEYS, "timestamp", utf8_text(F.col("value")).alias("value_text"))
    good = on_topic.where(readable)
    if payload_schemas is None:
        payload_schemas = discover_payload_schemas(good, strict=False)
    schema = {topic: payload_schemas[topic]} if topic in payload_schemas else {}
    d = decode_payloads(good, schema)
    op = field_or_null(d, "payload.op", "string")
    d = d.where(op.isin(*ops) & F.col("payload.after").isNotNull()) if schema else d.limit(0)
    cols = [field_or_null(d, f"payload.after.{name}", typ).alias(name) for name, typ in CREATED_ROW_COLUMNS]
    return d.select(*RECORD_KEYS, *cols), rejects
