"""The operators applied to whole tables.

Every job takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import (bpe, disclosure, graph_index, language_model, nearest, packing, passages, sharding, simhash,
                          toxicity, web_archive)
from feedlake.session import scratch_path

SHARDS = 8
SEQUENCE_TOKENS = 2048
SIMHASH_WORDS, SIMHASH_BITS = 4, 4
NEIGHBOURS = 20
LEAST_COSINE = 0.98
TOXIC_FROM = 0.7


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have nearly equal numbers of bytes."""
    docs = documents(spark, sf_dir).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    found = sharding.shard_documents(docs, SHARDS, keep=["doc_id", "text_crc32"])
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), SEQUENCE_TOKENS)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    path = tokenizer_path("byte_bpe_50k.json")
    found = documents(spark, sf_dir).select("doc_id", bpe.encode_and_decode(F.col("text"), path).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(documents(spark, sf_dir), SIMHASH_WORDS, SIMHASH_BITS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    rows = embeddings(spark, sf_dir).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest.nearest(rows.where(F.col("id") % 20 == 0), rows, NEIGHBOURS)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links of every vector to near copies with its label, and which vector of a group is kept."""
    rows = embeddings(spark, sf_dir).select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    found = graph_index.similar_groups(rows, LEAST_COSINE).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; one in seven is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = language_model.score_texts(documents(spark, sf_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_model(docs: DataFrame, spark: SparkSession, sf_dir: str) -> toxicity.Model:
    """Learned from two thirds of the labels; the others are held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    return toxicity.train(docs, labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = documents(spark, sf_dir)
    scored = docs.select("doc_id", toxicity.score(F.col("text"), toxicity_model(docs, spark, sf_dir)).alias("score"))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long paragraphs that occur in several documents, and which of them to remove."""
    return passages.repeated_passages(documents(spark, sf_dir))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document, and the terms that would disclose it."""
    found = disclosure.find_disclosures(documents(spark, sf_dir))
    count = lambda kind: F.size(F.filter("entities", lambda e: e["order"] == disclosure.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, disclosure.PATTERNS), F.sha2(disclosure.written(F.col("entities")), 256).alias("base_sha256"),
                        disclosure.written(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives and read it back through their index."""
    folder = scratch_path(spark, "web-archive")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    index = web_archive.write_index(web_archive.write_archives(web_archive.mark_revisits(pages), folder), folder)
    wanted = pages.select(web_archive.url_key(F.col("url")).alias("key"), "page_id")
    found = web_archive.read_captures(web_archive.find_captures(wanted, index, folder), folder, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
