"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on everything the stage before it
kept: toxic documents go, one document of each group of near copies stays, passages
that repeat across documents are cut out, personal data is generalised, and what is
left is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import disclosure, jobs, packing, passages, simhash, toxicity
from feedlake.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = jobs.toxicity_model(docs, spark, sf_dir)
    return docs.where(toxicity.score(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, jobs.SIMHASH_WORDS, jobs.SIMHASH_BITS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return passages.remove_repeated_passages(docs)


def generalise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return disclosure.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents in the sequences, with a checksum of their tokens."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), jobs.tokenizer_path("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", generalise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; between two stages the documents are a Parquet
    table below the checkpoint folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
