"""Declared schemas of every table and nested payload the jobs read or write.

Nothing is inferred: JSON and literal payloads are parsed against these types, so
a field that is missing or of the wrong kind comes back as NULL instead of
changing the shape of the result.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- stored tables

COMMUNITIES = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("allow", T.BooleanType()),
    T.StructField("last_post_timestamp", T.LongType()),
])

WALL_PAGES = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("id_increment", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("from_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("date", T.LongType()),
    T.StructField("marked_as_ads", T.StringType()),
    T.StructField("is_favorite", T.StringType()),
    T.StructField("post_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("attachments", T.StringType()),
    T.StructField("post_source", T.StringType()),
    T.StructField("repost_post_id_from", T.StringType()),
    T.StructField("likes_count", T.DoubleType()),
    T.StructField("views_count", T.DoubleType()),
    T.StructField("reposts_count", T.DoubleType()),
])

CHANGE_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

PHOTO_LINKS = T.StructType([
    T.StructField("id_increment", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("link", T.StringType()),
])

STORED_IMAGES = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_increment", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

TABLES = {
    "communities": COMMUNITIES,
    "wall_pages": WALL_PAGES,
    "posts": POSTS,
    "change_records": CHANGE_RECORDS,
    "photo_links": PHOTO_LINKS,
    "stored_images": STORED_IMAGES,
}

# ------------------------------------------------------------ wall API payload

PHOTO_SIZE = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("width", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("url", T.StringType()),
])

PHOTO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("date", T.LongType()),
    T.StructField("sizes", T.ArrayType(PHOTO_SIZE)),
])

ATTACHMENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("photo", PHOTO),
])

COUNTER = T.StructType([T.StructField("count", T.LongType())])

# Fields of a post that the crawl stores.  Flags, text and post_source are
# declared as strings: the JSON parser then returns numbers and booleans as
# their decimal/`true`/`false` text and objects as compact JSON text.
_POST_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("from_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("date", T.LongType()),
    T.StructField("marked_as_ads", T.StringType()),
    T.StructField("is_favorite", T.StringType()),
    T.StructField("post_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("post_source", T.StringType()),
    T.StructField("is_pinned", T.LongType()),
    T.StructField("attachments", T.ArrayType(ATTACHMENT)),
    T.StructField("likes", COUNTER),
    T.StructField("views", COUNTER),
    T.StructField("reposts", COUNTER),
]

ORIGINAL_POST = T.StructType(list(_POST_FIELDS))

WALL_POST = T.StructType(list(_POST_FIELDS) + [
    T.StructField("copy_history", T.ArrayType(ORIGINAL_POST)),
])


def post_fields(*names: str, history: tuple[str, ...] | None = None) -> T.StructType:
    """A pruned post schema holding only ``names`` (and, when given, the
    ``history`` fields of each ``copy_history`` element).

    Parsing against a narrow schema keeps the JSON reader from building the
    large nested attachment lists when a job only needs ids and dates.
    """
    by_name = {f.name: f for f in WALL_POST.fields}
    fields = [by_name[n] for n in names]
    if history is not None:
        orig = {f.name: f for f in ORIGINAL_POST.fields}
        fields.append(T.StructField(
            "copy_history", T.ArrayType(T.StructType([orig[n] for n in history]))))
    return T.StructType(fields)


def wall_body(item_schema: T.StructType) -> T.StructType:
    """Schema of one stored wall response with the given item schema."""
    return T.StructType([
        T.StructField("response", T.StructType([
            T.StructField("count", T.LongType()),
            T.StructField("items", T.ArrayType(item_schema)),
        ])),
        T.StructField("error", T.StructType([
            T.StructField("error_code", T.LongType()),
            T.StructField("error_msg", T.StringType()),
        ])),
    ])


# ----------------------------------------------------- stored attachment list

ATTACHMENT_ENTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("path", T.StringType()),
])

ATTACHMENT_LIST = T.ArrayType(ATTACHMENT_ENTRY)

# ------------------------------------------------- change-capture envelopes

# A field of an embedded change schema, two levels deep.  Deeper structures are
# kept as JSON text; they are mapped to strings anyway.
_CONNECT_LEAF = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("optional", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("fields", T.StringType()),
])

CONNECT_FIELD = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("optional", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("fields", T.ArrayType(_CONNECT_LEAF)),
])

CONNECT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fields", T.ArrayType(CONNECT_FIELD)),
])

ENVELOPE_TEXT = T.StructType([
    T.StructField("schema", T.StringType()),
    T.StructField("payload", T.StringType()),
])
