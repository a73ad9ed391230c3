"""Test the positive-unlabelled quality classifier, which trains on trusted and unlabelled texts only."""

from random import Random

import numpy as np
import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
    split_on_whitespace,
)
from tests.support import get_physical_plan, values
from vetlake.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    profile_documents,
    compute_text_profile,
)


def generate_mixed_corpus(seed, n_good, n_bad):
    """Generate high-quality texts with non-negative ids and low-quality texts with negative ids."""
    rng = Random(seed)
    good_rows = [
        (i, generate_prose(rng, rng.randrange(30, 300))) for i in range(n_good)
    ]
    return good_rows + [(-1 - i, generate_low_quality_text(rng)) for i in range(n_bad)]


def fit(spark, corpus, rows, trusted_ids):
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in trusted_ids], "doc_id bigint"
    )
    return fit_quality_model(
        profile_documents(corpus(rows)), trusted_df, sample_rows=500
    )


@pytest.mark.parametrize(("n_good", "n_bad"), [(1000, 0), (900, 100), (400, 600)])
def test_estimates_class_prior_and_classifies_held_out_texts(
    spark, corpus, n_good, n_bad
):
    model = fit(
        spark, corpus, generate_mixed_corpus(1, n_good, n_bad), range(0, n_good, 3)
    )
    assert model.prior == pytest.approx(n_good / (n_good + n_bad), abs=0.04)

    filtered_df = filter_by_quality(
        corpus(generate_mixed_corpus(2, 200, 200 if n_bad else 0)), model
    )
    ids = np.array(values(filtered_df, "doc_id"))
    assert (ids >= 0).sum() >= 196 and (ids < 0).sum() <= 4
    assert set(values(filtered_df, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    } and "Exchange" not in get_physical_plan(filtered_df)


def test_fit_uses_all_unlabelled_texts_regardless_of_driver_sample_size(spark, corpus):
    # Keep low-quality texts only in the upper hash range, which a 200-row sample does not reach.
    profiles = profile_documents(corpus(generate_mixed_corpus(4, 600, 200))).filter(
        "doc_id >= 0 OR xxhash64(profile) > 0"
    )
    trusted_df = spark.range(0, 600, 3).toDF("doc_id")
    sampled_model, full_model = (
        fit_quality_model(profiles, trusted_df, sample_rows)
        for sample_rows in (200, 1000)
    )

    passing_ids = np.array(
        values(profiles.filter(sampled_model.score(profiles.profile) >= 0.3), "doc_id")
    )
    assert (passing_ids < 0).sum() == 0 and (passing_ids >= 0).sum() >= 594
    assert sampled_model.prior == pytest.approx(
        full_model.prior
    ) and sampled_model.weights == pytest.approx(full_model.weights, abs=1e-6)


def test_scoring_is_robust_to_edge_cases_and_heavy_duplication(spark, corpus):
    rows = generate_mixed_corpus(3, 300, 60)
    rows += [(1000 + i, rows[1][1]) for i in range(300)] + edge_case_rows()
    model = fit(spark, corpus, rows, [None, 0, *range(0, 300, 2), 5000])
    scored = corpus(rows).select("text", compute_text_profile("text").alias("profile"))
    scored = scored.select("*", model.score(scored.profile).alias("score")).collect()

    assert scored[1].score > 0.9 and all(
        row.score == 0 for row in scored if not split_on_whitespace(row.text)
    )
    profiles, scores = zip(
        *((row.profile, row.score) for row in scored if split_on_whitespace(row.text))
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(-model.deviations(np.array(profiles)) @ model.weights))
    )


def test_drops_only_blank_texts_without_usable_trusted_examples(spark, corpus):
    rows = [(1, "Some words."), (2, "$$$"), (3, " ")]
    assert values(
        filter_by_quality(corpus(rows), fit(spark, corpus, rows, [3])), "doc_id"
    ) == [1, 2]
