"""Test results that have no exact reference SQL: sketches against exact values, and models against held-out rows."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, at, day, run_sql, values, vector, write_source_folder
from vetlake.operators.learning import classify_texts
from vetlake.operators.monitoring import active_pet_counts
from vetlake.plans.training import load_text_classifier
from vetlake.queries import learning, quality, quality_sql, triage, triage_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_pet_counts_are_within_tolerance_for_every_day(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(quality_sql.EXACT_ACTIVE_PETS, data_dir).to_pylist()
    )
    expected = [
        (date, pytest.approx(daily, rel=0.05), pytest.approx(monthly, rel=0.05))
        for date, daily, monthly in exact
    ]
    assert values(quality.active_pet_counts(spark, data_dir)) == expected


def test_approx_active_pet_counts_are_within_tolerance_at_high_cardinality(spark):
    activity_df = spark.range(600_000).select(
        (F.col("id") % 300_000).cast("string").alias("pet_id")
    )
    [(_, daily, monthly)] = values(
        active_pet_counts(activity_df.withColumn("created_at", F.lit(NOON)))
    )
    assert (daily, monthly) == pytest.approx((300_000, 300_000), rel=0.03)


def test_latency_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    groups = run_sql(triage_sql.SORTED_LATENCIES, data_dir).to_pylist()
    exact = {
        (group["month"], group["model_version"]): group["latencies"] for group in groups
    }
    for month, version, n, *estimates, max_latency in values(
        triage.triage_latency_percentiles(spark, data_dir)
    ):
        latencies = exact.pop((month, version))
        assert (n, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            tolerance = 0.005 * n + 1
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            assert (
                estimate in latencies
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
    assert not exact


@pytest.mark.parametrize(
    "query", [learning.learn_triage_urgency, learning.learn_event_type]
)
def test_text_classifiers_beat_majority_class_baseline_on_test_split(
    spark, sample_dir, query
):
    predictions = query(spark, sample_dir).toArrow().to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert len(test) >= 50 and predictions.predicted.isin(train.label).all()
    assert (test.predicted == test.label).mean() >= (
        test.label == train.label.mode()[0]
    ).mean() + 0.2


def test_photo_tagger_beats_most_frequent_tag_baseline_on_test_split(spark, sample_dir):
    predictions = learning.learn_photo_tags(spark, sample_dir).toArrow().to_pandas()
    baseline_tag = predictions[predictions.split == "train"].tags.explode().mode()[0]
    test = predictions[predictions.split == "test"]
    gains = [
        int(predicted in tags) - int(baseline_tag in tags)
        for predicted, tags in zip(test.predicted_tag, test.tags)
    ]
    assert len(gains) >= 50 and sum(gains) >= 0.2 * len(gains)


def test_model_trains_only_on_labelled_rows_before_cutoff_and_can_be_reloaded(
    spark, tmp_path, warehouse
):
    def make_session(text, urgency, days):
        return {
            "user_query": text,
            "urgency_level": urgency,
            "created_at": at(days=days),
        }

    early_sessions = [
        make_session("bleeding", "emergency", -99),
        make_session("sneezed", "routine", -99),
        make_session("", "Routine", -99),
    ]
    data_dir = write_source_folder(
        tmp_path,
        {
            "triage_sessions": [
                *early_sessions,
                *[make_session("BLEEDING", "monitor", 0)] * 3,
            ]
        },
    )
    predictions_df = learning.learn_triage_urgency(spark, data_dir, warehouse.location)
    assert (
        values(predictions_df.where("split = 'test'"), "predicted") == ["emergency"] * 3
    )
    assert values(
        predictions_df.where("split = 'unlabelled'"), "label", "confidence"
    ) == [(None, 0.5)]

    new_questions_df = spark.createDataFrame([("sneezed twice",)], "text string")
    model = load_text_classifier(warehouse, "triage_urgency")
    assert values(classify_texts(new_questions_df, model), "predicted") == ["routine"]


def test_predictions_are_null_without_training_data(spark, tmp_path):
    tables = {
        "document_texts": [{"ocr_text": "Flu"}],
        "media_assets": [
            {"asset_type": "photo", "embedding_id": "x", "auto_tags": ["sofa"]}
        ],
        "vector_updates": [{"embedding": vector(1)}],
    }
    data_dir = write_source_folder(tmp_path, tables)
    assert values(learning.learn_event_type(spark, data_dir)) == [
        ("scan", "0", None, None)
    ]
    assert values(learning.learn_photo_tags(spark, data_dir)) == [
        ("0", "test", ["sofa"], None)
    ]


def test_single_class_is_predicted_even_with_uninformative_features(spark, tmp_path):
    photo = {
        "asset_type": "photo",
        "auto_tags": [" Sofa", None],
        "upload_date": day(-99),
    }
    tables = {
        "triage_sessions": [
            {"user_query": "?", "urgency_level": "urgent", "created_at": at(days=-99)}
        ],
        "media_assets": [{**photo, "embedding_id": str(value)} for value in (1, -5)],
        "vector_updates": [
            {"embedding_id": str(value), "embedding": vector(value)}
            for value in (1, -5)
        ],
    }
    data_dir = write_source_folder(tmp_path, tables)
    assert values(
        learning.learn_triage_urgency(spark, data_dir), "predicted", "confidence"
    ) == [("urgent", 1.0)]
    assert values(learning.learn_photo_tags(spark, data_dir), "predicted_tag") == [
        "sofa",
        "sofa",
    ]
