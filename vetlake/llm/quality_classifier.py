"""Text quality classifier trained without negative examples, by positive-unlabelled learning (Kiryo et al., 2017).

The corpus is a mixture of good (positive) and bad (negative) text, and the trusted documents are a sample of the
positives. Given the class prior, the negative loss is the corpus loss minus the prior-weighted loss on trusted text.
The classifier minimises this unbiased risk, clamped at zero. The prior is also estimated from the corpus (Garg et al.,
2021).

Each text is represented by a *profile*: a vector of character, word and line features independent of language and
topic. The model is linear in each feature's deviation above or below its typical range for trusted texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import let
from vetlake.llm.corpus import select_id_and_text, stored_steps, iter_text_slices
from vetlake.llm.words import (
    LINE_PATTERN,
    NON_WHITESPACE_PATTERN,
    TokenizedTexts,
    distinct_within_groups,
    gram_hashes,
    lists,
    run_start_mask,
    sum_by_group,
)
from vetlake.operators.groups import skew_aware_join
from vetlake.sources.scratch import materialise

_BYTE_CLASSES = (
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb" ",
    rb"\n",
    rb"\.",
    rb"[,;:]",
    rb"[!?]",
    rb"[#*$%&@^~]",
    rb"[|<>{}\[\]\\/=_]",
    rb"['\"()-]",
    rb"[\x00-\x09\x0b-\x1f]",
)
_PHRASE_WORDS = (1, 2, 5)
_MIN_SPREAD = 0.01
_SCORE_BINS = 1000
_WEIGHT_DECAY = 2e-4
_CONVERGENCE_TOLERANCE = 1e-8

# Maps a batch of model inputs and their fold ids to statistics that can be summed across batches.
_SummaryFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """``low`` and ``high`` bound the typical features of trusted texts. ``prior`` is the estimated positive fraction."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float

    def deviations(self, profiles: np.ndarray) -> np.ndarray:
        """Return the model inputs: each feature's deviation below its typical range, then above, then an intercept."""
        spread = np.tile(self.high - self.low + _MIN_SPREAD, 2)
        deviation = np.maximum(
            np.hstack([self.low - profiles, profiles - self.high]), 0
        )
        return np.column_stack([np.log1p(deviation / spread), np.ones(len(profiles))])

    def score(self, profile: Column) -> Column:
        """Return a score from 0 to 1, higher for texts more similar to the trusted ones. A null profile scores 0."""
        n_features = len(self.low)
        columns = (
            self.low,
            self.high,
            self.high - self.low + _MIN_SPREAD,
            self.weights[:n_features],
            self.weights[n_features:-1],
        )
        feature_params = F.lit(np.column_stack(columns).tolist()).cast(
            "array<array<double>>"
        )

        def compute_contribution(value: Column, params: Column) -> Column:
            low, high, spread, weight_below, weight_above = (
                params[i] for i in range(len(columns))
            )
            deviation = F.greatest(low - value, value - high, F.lit(0.0))
            return F.when(value < low, weight_below).otherwise(weight_above) * F.log1p(
                deviation / spread
            )

        margin = F.aggregate(
            F.zip_with(profile, feature_params, compute_contribution),
            F.lit(float(self.weights[-1])),
            lambda acc, x: acc + x,
        )
        return F.coalesce(
            let(margin, lambda value: 1 / (1 + F.exp(-value))), F.lit(0.0)
        )


def compute_text_profile(text: Column | str) -> Column:
    """Compute the feature array of a full text, without truncation. Return null if the text is null or has no words."""
    return F.arrow_udf(_compute_profiles, "array<float>")(F.coalesce(text, F.lit("")))


def profile_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``profile`` for each row of ``docs``, materialised for reuse in fitting and scoring."""
    return materialise(
        select_id_and_text(docs).select(
            "doc_id", compute_text_profile("text").alias("profile")
        )
    )


def fit_quality_model(
    profiles: DataFrame, trusted_ids: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Fit a model from ``profile_documents`` output and the ``doc_id`` of trusted texts. All texts count as unlabelled.

    At most ``sample_rows`` trusted texts are collected to the driver. The unlabelled loss is aggregated over all texts,
    with one pass over the profiles per iteration, and the prior is also estimated over all texts. Duplicate texts and
    rows count once, so a large duplicate group cannot dominate the fit. Null ids are never trusted. If no trusted text
    contains a word, as in an empty corpus, the model is uninformative and every text with a word scores 0.5.
    """
    labels = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    labelled = skew_aware_join(
        profiles.select("doc_id", "profile").dropna(subset="profile"),
        labels,
        ["doc_id"],
    )
    with stored_steps(profiles.sparkSession) as store:
        texts = store(
            labelled.groupBy("profile").agg((F.count("trusted") > 0).alias("trusted"))
        )
        texts = texts.withColumn("half", F.pmod(F.hash("profile"), F.lit(2)))
        n_texts, n_trusted = texts.agg(F.count("*"), F.count_if("trusted")).first()
        if not n_trusted:
            dummy_profile = _compute_features(pa.array(["text"]))[0][0]
            return QualityModel(
                dummy_profile,
                dummy_profile,
                np.zeros(2 * len(dummy_profile) + 1),
                prior=1.0,
            )

        trusted_profiles, trusted_folds = _sample_profiles(
            texts.filter("trusted"), n_trusted, sample_rows
        )
        model = QualityModel(
            *np.quantile(trusted_profiles, [0.1, 0.9], axis=0),
            np.zeros(2 * trusted_profiles.shape[1] + 1),
            prior=1.0,
        )
        positive_inputs = model.deviations(trusted_profiles)
        aggregate_corpus = _make_corpus_aggregator(texts, model, n_texts, sample_rows)

        # In-sample scores of trusted texts are biased upwards, so score each fold with the model fitted on the other.
        fold_weights = _fit_logistic_regression(
            positive_inputs, trusted_folds, aggregate_corpus
        )
        first_model_score, second_model_score = (
            replace(model, weights=weights).score(F.col("profile"))
            for weights in fold_weights
        )
        prior = _estimate_prior(
            texts,
            F.when(F.col("half") == 0, second_model_score).otherwise(first_model_score),
        )
        return replace(
            model,
            weights=_minimise_risk(
                positive_inputs, aggregate_corpus, prior, np.mean(fold_weights, axis=0)
            ),
            prior=prior,
        )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows whose text scores at least ``threshold``. Preserves all columns and requires no shuffle."""
    return docs.filter(model.score(compute_text_profile("text")) >= threshold)


def _compute_profiles(texts: pa.Array) -> pa.Array:
    batch_results = [
        _compute_features(batch["text"])
        for batch in iter_text_slices(pa.record_batch({"text": texts}))
    ]
    features, has_words = map(np.concatenate, zip(*batch_results))
    profiles = lists(
        features.astype(np.float32).ravel(), np.full(len(features), features.shape[1])
    )
    return profiles.take(pa.array(np.arange(len(texts)), mask=~has_words))


def _compute_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and a mask of the texts that contain a word."""
    words = TokenizedTexts(texts, NON_WHITESPACE_PATTERN)
    lines = TokenizedTexts(texts, LINE_PATTERN)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    lengths = words.stops - words.starts

    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, words.text_starts[1:])[:-1]
        ]
    )
    byte_freqs = byte_counts / byte_counts.sum(axis=1, keepdims=True)
    features = [
        byte_freqs[:, list(b"".join(re.findall(byte_class, bytes(range(256)))))].sum(1)
        for byte_class in _BYTE_CLASSES
    ]
    features.append(-(byte_freqs * np.log(np.maximum(byte_freqs, 1e-12))).sum(axis=1))

    for ngram_size in _PHRASE_WORDS:
        starts, counts = words.windows(ngram_size)
        features.append(
            (
                counts
                - distinct_within_groups(
                    gram_hashes(hashes, ngram_size)[starts], counts
                )[1]
            )
            / n_words
        )
    word_features = (
        lengths,
        lengths == 1,
        lengths <= 3,
        lengths > 24,
        ~run_start_mask(hashes, words.counts),
    )
    features += [
        sum_by_group(values, words.counts) / n_words for values in word_features
    ]

    n_duplicate_lines = (
        lines.counts - distinct_within_groups(lines.hashes(), lines.counts)[1]
    )
    features += [
        n_duplicate_lines / n_lines,
        np.log(n_words / n_lines),
        np.log(n_words),
    ]
    return np.column_stack(features), words.counts > 0


def _sample_profiles(
    texts: DataFrame, n_texts: int, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the profiles with the lowest hashes and their fold ids. The pre-filter limits the rows that tasks send."""
    sample_key = F.xxhash64("profile") / 2.0**64 + 0.5
    sample = (
        texts.filter(sample_key <= (2 * sample_rows + 100) / n_texts)
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    profiles = (
        sample["profile"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    return profiles.astype(float), sample["half"].to_numpy()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _make_corpus_aggregator(
    texts: DataFrame, model: QualityModel, n_texts: int, max_driver_rows: int
) -> Callable[[_SummaryFn], np.ndarray]:
    """Return a function that sums statistics over all texts, on the driver if they fit and otherwise on executors."""
    if n_texts <= max_driver_rows:
        profiles, folds = _sample_profiles(texts, n_texts, n_texts)
        inputs = model.deviations(profiles)
        return lambda summary_fn: summary_fn(inputs, folds)

    def aggregate_corpus(summary_fn: _SummaryFn) -> np.ndarray:
        zero_value = summary_fn(np.empty((0, len(model.weights))), np.empty(0))

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = zero_value
            for batch in batches:
                profiles = (
                    batch["profile"].flatten().to_numpy().reshape(-1, len(model.low))
                )
                total = total + summary_fn(
                    model.deviations(profiles), batch["half"].to_numpy()
                )
            yield pa.record_batch(
                {"place": np.arange(total.size), "part": total.ravel()}
            )

        partial_sums = texts.select("profile", "half").mapInArrow(
            aggregate_partition, "place bigint, part double"
        )
        totals = sorted(partial_sums.groupBy("place").sum("part").collect())
        return np.reshape([total for _, total in totals], zero_value.shape)

    return aggregate_corpus


def _sum_loss_terms(
    inputs: np.ndarray,
    loss: np.ndarray,
    first_derivative: np.ndarray,
    second_derivative: np.ndarray,
) -> np.ndarray:
    """Return the row count and summed loss, gradient and Hessian, given derivatives with respect to the margin."""
    return np.concatenate(
        [
            [len(inputs), loss.sum()],
            first_derivative @ inputs,
            ((inputs.T * second_derivative) @ inputs).ravel(),
        ]
    )


def _average_loss_terms(
    loss_terms: np.ndarray, n_weights: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss, gradient and Hessian. All are zero for empty input."""
    means = loss_terms[1:] / max(loss_terms[0], 1)
    return (
        means[0],
        means[1 : n_weights + 1],
        means[n_weights + 1 :].reshape(n_weights, n_weights),
    )


def _logistic_loss(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed logistic loss terms for the negative class. Negate the inputs for the positive class."""
    margins = inputs @ weights
    scores = _sigmoid(margins)
    return _sum_loss_terms(
        inputs, np.logaddexp(0, margins), scores, scores * (1 - scores)
    )


def _sigmoid_loss(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed sigmoid loss terms, where each text's loss is its score."""
    scores = _sigmoid(inputs @ weights)
    derivatives = scores * (1 - scores)
    return _sum_loss_terms(inputs, scores, derivatives, derivatives * (1 - 2 * scores))


def _fit_logistic_regression(
    positive_inputs: np.ndarray,
    positive_folds: np.ndarray,
    aggregate_corpus: Callable[[_SummaryFn], np.ndarray],
) -> np.ndarray:
    """Fit a trusted-versus-unlabelled logistic regression per fold by Newton's method. Its scores only rank texts."""
    n_weights = positive_inputs.shape[1]
    fold_weights = np.zeros((2, n_weights))

    def compute_fold_losses(inputs: np.ndarray, folds: np.ndarray) -> np.ndarray:
        return np.array(
            [
                _logistic_loss(inputs[folds == fold], fold_weights[fold])
                for fold in (0, 1)
            ]
        )

    for _ in range(12):
        predicted_decrease = 0.0
        for weights, positive_terms, unlabelled_terms in zip(
            fold_weights,
            compute_fold_losses(-positive_inputs, positive_folds),
            aggregate_corpus(compute_fold_losses),
        ):
            decay = _WEIGHT_DECAY + 1 / (positive_terms[0] + 1)
            _, loss_gradient, hessian = map(
                np.add,
                _average_loss_terms(positive_terms, n_weights),
                _average_loss_terms(unlabelled_terms, n_weights),
            )
            gradient = loss_gradient + decay * weights
            step = np.linalg.solve(hessian + decay * np.eye(n_weights), gradient)
            weights -= step
            predicted_decrease += gradient @ step / 2
        if predicted_decrease < _CONVERGENCE_TOLERANCE:
            break
    return fold_weights


def _estimate_prior(texts: DataFrame, score: Column) -> float:
    """Estimate the class prior as the ratio of the corpus fraction to the trusted fraction above a score threshold.

    The ratio equals the prior at a threshold that almost no negatives reach. The threshold is chosen to minimise an
    upper confidence bound on the ratio.
    """
    bins = (
        texts.groupBy(F.floor(score * _SCORE_BINS))
        .agg(F.count("*"), F.count_if("trusted"))
        .collect()
    )
    counts = np.cumsum([row[1:] for row in sorted(bins, reverse=True)], axis=0)
    corpus_fraction, trusted_fraction = (counts / counts[-1])[counts[:, 1] > 0].T
    error_bound = np.sqrt(np.log(40) / (2 * counts[-1])).sum()
    best = np.argmin((corpus_fraction + error_bound) / trusted_fraction)
    return min(float(corpus_fraction[best] / trusted_fraction[best]), 1.0)


def _minimise_risk(
    positive_inputs: np.ndarray,
    aggregate_corpus: Callable[[_SummaryFn], np.ndarray],
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative risk with the sigmoid loss: ``prior * loss + max(0, score - prior * (1 - loss))``.

    ``loss`` is the mean loss on trusted texts, and ``score`` is the mean score of all texts. Each iteration costs a
    pass over the corpus, so this takes damped Newton steps until the predicted decrease is negligible. A step that does
    not reduce the risk enough is retried with more damping.
    """
    n_weights = len(initial_weights)
    decay = np.append(np.full(n_weights - 1, _WEIGHT_DECAY), 0)

    def evaluate_risk(weights: np.ndarray) -> tuple[float, tuple, tuple]:
        """Return the total risk, and the value, gradient and Hessian of its positive and negative components."""
        trusted_terms = [
            prior * mean
            for mean in _average_loss_terms(
                _sigmoid_loss(positive_inputs, weights), n_weights
            )
        ]
        unlabelled_terms = _average_loss_terms(
            aggregate_corpus(lambda inputs, _: _sigmoid_loss(inputs, weights)),
            n_weights,
        )
        pos_terms = tuple(
            map(
                np.subtract,
                (prior + decay @ weights**2 / 2, decay * weights, np.diag(decay)),
                trusted_terms,
            )
        )
        neg_terms = tuple(map(np.subtract, unlabelled_terms, trusted_terms))
        return pos_terms[0] + max(neg_terms[0], 0), pos_terms, neg_terms

    weights, current, damping, multiplier = (
        initial_weights,
        evaluate_risk(initial_weights),
        0.03,
        1.0,
    )
    while True:
        risk, (_, pos_gradient, pos_hessian), (neg_risk, neg_gradient, neg_hessian) = (
            current
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            pos_hessian + multiplier * neg_hessian
        )
        inverse_hessian = (
            eigenvectors / (np.abs(eigenvalues) + damping)
        ) @ eigenvectors.T

        # The Lagrange multiplier is 1 if the negative risk stays above zero and 0 if it stays below. Otherwise it is
        # chosen so that the step brings that risk to zero, and re-solved once the step's second-order term is known.
        step = np.zeros(n_weights)
        sensitivity = max(neg_gradient @ inverse_hessian @ neg_gradient, 1e-30)
        for _ in range(3):
            unconstrained_neg_risk = (
                neg_risk
                + step @ neg_hessian @ step / 2
                - neg_gradient @ inverse_hessian @ pos_gradient
            )
            multiplier = np.clip(unconstrained_neg_risk / sensitivity, 0, 1)
            step = -inverse_hessian @ (pos_gradient + multiplier * neg_gradient)
        predicted_decrease = (
            max(neg_risk, 0)
            - multiplier * neg_risk
            - (pos_gradient + multiplier * neg_gradient) @ step / 2
        )
        if not predicted_decrease >= _CONVERGENCE_TOLERANCE:
            return weights

        trial = evaluate_risk(weights + step)
        if risk - trial[0] >= predicted_decrease / 10:
            weights, current, damping = weights + step, trial, damping / 3
        else:
            damping *= 8
