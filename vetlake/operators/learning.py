"""Lightweight models trained on warehouse data: a text classifier and a photo tagger.

Both train in a single aggregation pass, so cost grows linearly with the data and label skew cannot overload a task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import let
from vetlake.functions.embeddings import is_valid_embedding
from vetlake.functions.text import word_bigrams, words
from vetlake.operators.similarity import knn_search
from vetlake.schemas import EMBEDDING_SIZE

N_FEATURES = 1 << 15


def _unigrams_and_bigrams(text: Column) -> Column:
    """Tokenise text into unigrams and bigrams. Bigrams distinguish "no appetite" from "appetite"."""
    return let(words(text), lambda tokens: F.concat(tokens, word_bigrams(tokens)))


def train_text_classifier(examples: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """Train a Naive Bayes classifier on hashed terms. Requires at least one row with non-null ``text`` and ``label``."""
    stages = [
        StringIndexer(
            inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
        ),
        NaiveBayes(labelCol="label_index", smoothing=smoothing),
    ]
    return Pipeline(stages=stages).fit(
        examples.select("label", _unigrams_and_bigrams(F.col("text")).alias("terms"))
    )


def classify_texts(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted`` label for each ``text`` and its probability as ``confidence``."""
    labels = F.array(*map(F.lit, model.stages[0].labels))
    scored = model.transform(
        df.select(
            F.struct("*").alias("row"),
            _unigrams_and_bigrams(F.col("text")).alias("terms"),
        )
    )
    return scored.select(
        "row.*",
        labels[F.col("prediction").cast("int")].alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def compute_mean_embeddings(vectors: DataFrame, key: str) -> DataFrame:
    """Average valid, L2-normalised embeddings per ``key``. If they cancel out, fall back to one of the inputs."""
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    mean = F.expr(
        f"array({', '.join(f'float(avg(embedding[{i}] / length))' for i in range(EMBEDDING_SIZE))})"
    )
    means = (
        vectors.withColumn("length", norm)
        .groupBy(key)
        .agg(mean.alias("mean"), F.min("embedding").alias("any"))
    )
    return means.select(
        key,
        F.when(is_valid_embedding(F.col("mean")), F.col("mean"))
        .otherwise(F.col("any"))
        .alias("embedding"),
    )


def train_photo_tagger(photos: DataFrame) -> DataFrame:
    """Train a nearest-centroid tagger by computing the mean normalised photo embedding for each tag in ``tags``."""
    return compute_mean_embeddings(
        photos.select(F.explode("tags").alias("tag"), "embedding"), "tag"
    )


def suggest_tags(photos: DataFrame, tagger: DataFrame) -> DataFrame:
    """Add ``predicted_tag``, the tag whose centroid is most similar to the photo, or null if the tagger is empty."""
    nearest_tags = knn_search(
        photos.select(F.col("asset_id").alias("query_id"), "embedding"), tagger, k=1
    )
    return photos.join(
        nearest_tags.selectExpr("query_id AS asset_id", "tag AS predicted_tag"),
        "asset_id",
        "left",
    )
