"""Model training queries. Each trains on rows before a cut-off date and holds out later rows as the test set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.text import has_text, normalise_labels
from vetlake.functions.times import utc_date
from vetlake.operators.groups import union_all
from vetlake.operators.photos import get_embedded_photos
from vetlake.plans import training
from vetlake.queries.defaults import WarehouseLocation, open_warehouse
from vetlake.schemas import EVENT_TYPES, URGENCY_LEVELS
from vetlake.sources.folder import SourceFolder

TEST_FROM = date(2026, 4, 1)


def _train_test_split(date_col: Column, test_from: date) -> Column:
    return F.when(date_col < test_from, "train").otherwise("test")


def _build_examples(
    df: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    valid_labels: tuple[str, ...],
    test_from: date,
) -> DataFrame:
    """Return deduplicated examples with ``split``, ``label`` and ``text``. Unknown labels are treated as missing."""
    is_labelled = F.col(label_col).isin(*valid_labels)
    split = F.when(
        is_labelled, _train_test_split(utc_date(F.col("created_at")), test_from)
    ).otherwise("unlabelled")
    known_label = F.when(is_labelled, F.col(label_col))
    return df.select(
        key_col,
        split.alias("split"),
        known_label.alias("label"),
        F.col(text_col).alias("text"),
    ).distinct()


def learn_triage_urgency(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train an urgency classifier on the text of past triage questions, and predict the urgency of every session."""
    source = SourceFolder(spark, data_dir)
    sessions = _build_examples(
        source["triage_sessions"],
        "session_id",
        "user_query",
        "urgency_level",
        URGENCY_LEVELS,
        test_from,
    )
    return training.train_and_predict_text_labels(
        sessions, open_warehouse(source, location), "triage_urgency"
    ).drop("text")


def learn_event_type(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train an event type classifier on event descriptions, and predict the type of every event and scan with text."""
    source = SourceFolder(spark, data_dir)
    events_with_text = (
        source["health_events"]
        .filter(has_text(F.col("description")))
        .withColumnRenamed("event_id", "item_id")
    )
    events = _build_examples(
        events_with_text, "item_id", "description", "event_type", EVENT_TYPES, test_from
    )
    scans_with_text = source["document_texts"].filter(has_text(F.col("ocr_text")))
    scans = scans_with_text.selectExpr(
        "string(scan_id) AS item_id", "'scan' AS split", "ocr_text AS text"
    )
    predictions = training.train_and_predict_text_labels(
        union_all(events, scans), open_warehouse(source, location), "event_type"
    )
    return predictions.select("split", "item_id", "label", "predicted")


def learn_photo_tags(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a tag classifier on the embeddings of tagged photos, and predict one tag for every photo."""
    source = SourceFolder(spark, data_dir)
    photos = get_embedded_photos(
        source["media_assets"], source["vector_updates"], "auto_tags", "upload_date"
    )
    split = F.when(
        F.size("tags") > 0, _train_test_split(F.col("upload_date"), test_from)
    ).otherwise("untagged")
    examples = photos.withColumn(
        "tags", normalise_labels(F.col("auto_tags"))
    ).withColumn("split", split)
    predictions = training.train_and_predict_photo_tags(
        examples, open_warehouse(source, location)
    )
    return predictions.select("asset_id", "split", "tags", "predicted_tag")
