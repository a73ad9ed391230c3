"""Train models on rows with ``split = 'train'``, save them, and predict with the reloaded models."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.learning import (
    classify_texts,
    suggest_tags,
    train_photo_tagger,
    train_text_classifier,
)
from vetlake.schemas import TableSpec
from vetlake.sources.filesystem import Location
from vetlake.sources.scratch import materialise
from vetlake.sources.warehouse import Warehouse

PHOTO_TAGGER = TableSpec(
    "models/photo_tags",
    "tag string NOT NULL, embedding array<float> NOT NULL",
    key=("tag",),
)


def train_and_predict_text_labels(
    df: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Train a model to predict ``label`` from ``text``, save it under ``name``, and add predictions to every row."""
    df = materialise(df)
    train_df = df.filter(F.col("split") == "train")
    if train_df.isEmpty():
        return df.withColumns(
            {
                "predicted": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    save_text_classifier(train_text_classifier(train_df), warehouse, name)
    return classify_texts(df, load_text_classifier(warehouse, name))


def save_text_classifier(model: PipelineModel, warehouse: Warehouse, name: str) -> None:
    """Save a new model version alongside the earlier ones. It is committed once its marker file exists."""
    path = f"{warehouse.location}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
    model.save(path)
    Location(warehouse.spark, f"{path}.saved").create_file()


def load_text_classifier(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest committed version of the model saved under ``name``."""
    model_dir = f"{warehouse.location}/models/{name}"
    markers = [
        child
        for child in Location(warehouse.spark, model_dir).children()
        if child.endswith(".saved")
    ]
    if not markers:
        raise FileNotFoundError(f"No model has been saved in {model_dir}.")
    return PipelineModel.load(f"{model_dir}/{markers[-1].removesuffix('.saved')}")


def train_and_predict_photo_tags(photos: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train a model to predict ``tags`` from ``embedding``, save it, and add ``predicted_tag`` to every photo."""
    photos = materialise(photos)
    tagger_table = warehouse[PHOTO_TAGGER]
    tagger_table.replace(train_photo_tagger(photos.filter(F.col("split") == "train")))
    return suggest_tags(photos, tagger_table.read())
