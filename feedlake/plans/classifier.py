"""Learning a post's class label (painting or photo) from its text.

The labelled image dataset inherits each photo's label from the community
that posted it, so a text model helps find posts whose community label is
wrong for them.  Training is a Spark ML pipeline (word and word-pair tokens,
hashed term counts, multinomial naive Bayes): one aggregation pass over the
training rows, whose integer counts make the model independent of row order
and partitioning.  Text
is compared after Unicode NFC and lower-casing, so composed and decomposed
letters and case do not matter; that normalisation is a small vectorised
pandas UDF because Spark SQL has no Unicode normaliser.

Every row whose ``id_increment`` is a multiple of 5 is held out: the model
never sees it during training, and the job returns predictions for exactly
those rows.  The fitted pipeline is saved; :func:`score_posts` scores held-out and
new posts alike with the reloaded model.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.session import scratch_path
from feedlake.sources.tables import read_table

LABELS = ("painting", "photo")
HOLDOUT_MODULUS = 5


@F.pandas_udf(T.StringType())
def nfc_lower(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def labelled_posts(posts: DataFrame) -> DataFrame:
    """Rows with a known label and non-blank text, normalised, with ``label``
    (1.0 for painting) and the ``held_out`` flag."""
    p = posts.where(F.col("target").isin(*LABELS) & F.regexp_like(F.col("text"), F.lit(r"(?U)\S")))
    return p.select(
        "id_increment", "target", nfc_lower(F.col("text")).alias("norm_text"),
        F.when(F.col("target") == "painting", F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        ((F.col("id_increment") % HOLDOUT_MODULUS) == 0).alias("held_out"))


def build_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    tokens = RegexTokenizer(inputCol="norm_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}#]+",
                            gaps=True, toLowercase=False, minTokenLength=1)
    bigrams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    both = SQLTransformer(statement="SELECT *, concat(tokens, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[tokens, bigrams, both, tf, nb])


def train(posts: DataFrame, model_path: str) -> bool:
    """Fit on the rows that are not held out and save the model; False when there are none."""
    data = labelled_posts(posts).where(~F.col("held_out"))
    if data.isEmpty():
        return False
    build_pipeline().fit(data).write().overwrite().save(model_path)
    return True


def score_posts(posts: DataFrame, model_path: str) -> DataFrame:
    """Posts as stored, labelled or not, with the ``predicted`` label and ``p_painting``."""
    scored = PipelineModel.load(model_path).transform(posts.withColumn("norm_text", nfc_lower(F.coalesce("text", F.lit("")))))
    p = vector_to_array("probability")[1]
    return scored.select(*posts.columns, F.when(p >= 0.5, F.lit("painting")).otherwise(F.lit("photo")).alias("predicted"), p.alias("p_painting"))


def target_text_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on the non-held-out posts, save the model, and return its
    predictions for the held-out posts.  Without posts to learn from, both
    labels are equally likely."""
    model_path = model_path or scratch_path(spark, "text-model")
    posts = read_table(spark, root, "posts")
    held = posts.join(labelled_posts(posts).where("held_out").select("id_increment"), "id_increment", "left_semi")
    if train(posts, model_path):
        return score_posts(held.select("id_increment", "target", "text"), model_path).drop("text")
    return held.select("id_increment", "target", F.lit("painting").alias("predicted"), F.lit(0.5).alias("p_painting"))
