"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

A word's emission score for a language is the sum of the weights for its affixes, its byte n-grams, the word itself and
the lexicons that contain it. Learned transition weights penalise language switches, and the forward-backward algorithm
combines both into each word's marginal probabilities given the whole text. Labels are only available per document, so
code-switched training sequences are synthesised by concatenating passages from labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.llm.corpus import Columns, select_id_and_text, map_texts, stored_steps
from vetlake.llm.words import (
    ALPHABETIC_PATTERN,
    TokenizedTexts,
    counts_to_offsets,
    lists,
    concat_ranges,
    positions_within_groups,
    run_start_mask,
    sum_by_group,
)

UNDETERMINED = "und"

_FEATURE_BITS = 17
_AFFIX_BYTES = (2, 3, 4)
_NGRAM_BYTES = (2, 3)
_PASSAGE_CHARS = 160
_PASSAGES_PER_CHAIN = 3
_CHAINS_PER_STEP = 48
_TRAINING_STEPS = 120
_LEARNING_RATE = 0.1

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint, lang: string>>"
_RESULT_SCHEMA = f"doc_id bigint, lang_pred string, score double, spans {_SPANS_TYPE}"


@dataclass
class LanguageModel:
    """CRF parameters. ``lexicons`` holds word hashes per language. ``weights`` has shape (languages, features)."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    sample_passages: int = 12_000,
    lexicon_words: int = 20_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the rows with non-null ``text`` and ``lang``. If there are none, the model has no languages.

    Each language's lexicon is built from all its texts. It contains the words with a relative frequency of at least
    1 / ``lexicon_words``, so it has at most ``lexicon_words`` entries. The weights are fitted on at most
    ``sample_passages`` passages of 160 characters, sampled from anywhere in the texts and roughly balanced across
    languages. The model takes 1 MiB per language, so more than ``max_languages`` labels raise a ``ValueError``.
    """
    labelled = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    with stored_steps(labelled.sparkSession) as store:
        partial_counts = map_texts(
            labelled, _count_words, "lang string, word bigint, n bigint", 4 << 20
        )
        counts = store(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        totals = dict(
            counts.groupBy("lang").sum("n").orderBy("lang").head(max_languages + 1)
        )
        if len(totals) > max_languages:
            raise ValueError(f"There are more than {max_languages} languages.")
        total = F.try_element_at(
            F.map_from_arrays(F.lit(list(totals)), F.lit(list(totals.values()))), "lang"
        )
        frequent_words = (
            counts.filter(F.col("n") * lexicon_words >= total).toArrow()
            if totals
            else None
        )

    lexicons = [
        frequent_words.filter(pc.field("lang") == lang)["word"]
        .to_numpy()
        .view(np.uint64)
        for lang in totals
    ]
    n_langs = len(totals)
    model = LanguageModel(
        list(totals),
        lexicons,
        np.zeros((n_langs, (1 << _FEATURE_BITS) + n_langs)),
        np.zeros((n_langs, n_langs)),
    )
    if n_langs > 1:
        _train(
            model,
            _sample_training_passages(
                labelled.withColumn("total", total).dropna(), sample_passages
            ),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` and the language ``spans`` for each row of ``docs``.

    ``lang_pred`` is the language with the highest expected fraction of the text's words, and ``score`` is that
    fraction. Ties are broken by language name. A span is a run of words with the same most likely language, given as
    zero-based character offsets.

    Each text is decoded as a single sequence regardless of length. A text that is null or has no letters gets ``und``
    with score 0 and no spans, as does every text if the model has no languages. Predictions depend only on the text, so
    ``doc_id`` may be null or duplicated. Empty input returns an empty result.
    """
    text = F.when(
        F.col("text").rlike(r"\p{L}") & F.lit(bool(model.languages)), F.col("text")
    )
    predict = partial(
        _predict_batch,
        shared_model=docs.sparkSession.sparkContext.broadcast(vars(model)),
    )
    return map_texts(
        select_id_and_text(docs).withColumn("text", text),
        predict,
        _RESULT_SCHEMA,
        3 << 20,
    )


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts for sequences of the given ``lengths``.

    ``scores`` has shape (words, labels). Words are packed in time-major order, longest sequence first, so that each
    vectorised step advances all sequences that are still active.
    """
    n_active = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    sequence_starts = counts_to_offsets(lengths)[:-1][
        np.argsort(-lengths, kind="stable")
    ]
    packed_order = sequence_starts[positions_within_groups(n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    steps = list(pairwise(counts_to_offsets(n_active).tolist()))
    exp_transitions = np.exp(transitions)
    ones = np.ones_like(transitions)
    potentials = np.exp(
        (scores - scores.max(axis=1, keepdims=True, initial=-np.inf))[packed_order]
    )

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for (prev_start, _), (start, stop) in pairwise(steps):
        current = forward[start:stop]
        current *= forward[prev_start : prev_start + stop - start].dot(exp_transitions)
        current /= current.dot(ones)
    for (start, stop), (prev_start, _) in pairwise(reversed(steps)):
        weighted_backward = potentials[start:stop] * backward[start:stop]
        np.divide(
            weighted_backward.dot(exp_transitions.T),
            weighted_backward.dot(ones),
            backward[prev_start : prev_start + stop - start],
        )

    backward *= forward
    backward /= backward.dot(ones)
    prev_forward = forward[
        concat_ranges(counts_to_offsets(n_active)[:-2], n_active[1:])
    ]
    expected_transitions = exp_transitions * prev_forward.T.dot(
        backward[len(packed_order) - len(prev_forward) :]
        / prev_forward.dot(exp_transitions)
    )
    potentials[packed_order] = backward
    return potentials, expected_transitions


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), ALPHABETIC_PATTERN)


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = _words(batch["text"])
    langs = batch["lang"].dictionary_encode()
    occurrences = pa.table(
        {
            "lang": np.repeat(langs.indices.to_numpy(), words.counts),
            "word": words.hashes().view(np.int64),
        }
    )
    counts = occurrences.group_by(["lang", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    lang, word, n = (
        counts[name].combine_chunks() for name in ("lang", "word", "count_all")
    )
    return {"lang": langs.dictionary.take(lang), "word": word, "n": n}


def _sample_training_passages(labelled: DataFrame, sample_passages: int) -> pa.Table:
    """Return the passages with the lowest hash-based sampling keys (column ``ticket``).

    Keys are scaled by each language's ``total`` word count to balance the sample across languages.
    """
    passages = labelled.selectExpr(
        "lang", "total", "xxhash64(text) AS seed", "concat(' ', text, ' ') AS text"
    )
    passages = passages.selectExpr(
        "*", f"explode(sequence(1, length(text), {_PASSAGE_CHARS})) AS start"
    )
    sampling_key = (F.xxhash64("seed", "start") / 2.0**64 + 0.5) * F.col("total")
    trimmed_text = F.regexp_replace(
        F.substring("text", "start", _PASSAGE_CHARS), r"^\S{0,30}\s|\s\S{0,30}$", ""
    )
    sampled = passages.filter(sampling_key < sample_passages * _PASSAGE_CHARS / 2)
    sampled = sampled.select(
        sampling_key.alias("ticket"), "lang", trimmed_text.alias("text")
    ).distinct()
    return sampled.orderBy(*sampled.columns).limit(sample_passages).toArrow()


def _extract_features(
    words: TokenizedTexts, lexicons: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's vocabulary id, and the vocabulary's sparse features as parallel word and feature id arrays."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    hashes = encoded.dictionary.to_numpy()
    example_positions = np.empty(len(hashes), np.int64)
    vocab_ids = np.arange(len(hashes))
    example_positions[token_ids] = np.arange(len(token_ids))
    starts = words.starts[example_positions]
    stops = words.stops[example_positions]

    features = [(vocab_ids, hashes)]
    for size in _AFFIX_BYTES:
        length = np.minimum(stops - starts, size)
        features += [
            (vocab_ids, words.peek(starts, length)),
            (vocab_ids, words.peek(stops - length, length)),
        ]
    for size in _NGRAM_BYTES:
        n_grams = np.maximum(stops - starts - size + 1, 0)
        features.append(
            (
                np.repeat(vocab_ids, n_grams),
                words.peek(concat_ranges(starts, n_grams), size),
            )
        )
    features = [
        (
            word_ids,
            (
                (values + (template_idx << 32)) * 0x9E3779B97F4A7C15
                >> (64 - _FEATURE_BITS)
            ).view(np.int64),
        )
        for template_idx, (word_ids, values) in enumerate(features)
    ]
    for lang_idx, lexicon in enumerate(lexicons):
        matched_ids = (
            pc.indices_nonzero(pc.is_in(hashes, pa.array(lexicon)))
            .to_numpy()
            .view(np.int64)
        )
        features.append(
            (matched_ids, np.full(len(matched_ids), (1 << _FEATURE_BITS) + lang_idx))
        )
    return token_ids, *map(np.concatenate, zip(*features))


def _compute_emission_scores(
    model: LanguageModel, word_ids: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    return np.stack(
        [np.bincount(word_ids, weights[feature_ids]) for weights in model.weights],
        axis=1,
    )


def _train(model: LanguageModel, sample: pa.Table) -> None:
    """Maximise the conditional likelihood of concatenated passages with AdaGrad. A segment may be a single word."""
    if not sample.num_rows:
        return
    rng = np.random.default_rng(0)
    passages = [text.split() for text in sample["text"].to_pylist()]
    labels = pc.index_in(sample["lang"], pa.array(model.languages)).to_numpy()
    squared_grad_sums = [
        np.full_like(model.weights, 1e-2),
        np.full_like(model.transitions, 1e-2),
    ]
    for _ in range(_TRAINING_STEPS):
        batch_indices = rng.integers(
            len(passages), size=_CHAINS_PER_STEP * _PASSAGES_PER_CHAIN
        )
        segments = [
            passages[i][int(rng.random() * len(passages[i])) :] for i in batch_indices
        ]
        words = _words(pa.array(map(" ".join, segments)))
        lengths = words.counts.reshape(-1, _PASSAGES_PER_CHAIN).sum(axis=1)
        gradients = _compute_gradients(
            model, words, np.repeat(labels[batch_indices], words.counts), lengths
        )
        for params, gradient, squared_grad_sum in zip(
            (model.weights, model.transitions), gradients, squared_grad_sums
        ):
            nonzero = np.nonzero(gradient)
            squared_grad_sum[nonzero] += gradient[nonzero] ** 2
            params[nonzero] += (
                _LEARNING_RATE * gradient[nonzero] / np.sqrt(squared_grad_sum[nonzero])
            )


def _compute_gradients(
    model: LanguageModel, words: TokenizedTexts, labels: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
    token_ids, word_ids, feature_ids = _extract_features(words, model.lexicons)
    probabilities, expected_transitions = forward_backward(
        _compute_emission_scores(model, word_ids, feature_ids)[token_ids],
        lengths,
        model.transitions,
    )
    one_hot = np.eye(len(model.languages))[labels]
    non_start_indices = np.flatnonzero(positions_within_groups(lengths))
    errors = (
        np.bincount(token_ids, error)[word_ids] for error in (one_hot - probabilities).T
    )
    weight_gradient = np.stack(
        [np.bincount(feature_ids, error, model.weights.shape[1]) for error in errors]
    )
    return [
        weight_gradient,
        one_hot[non_start_indices - 1].T @ one_hot[non_start_indices]
        - expected_transitions,
    ]


def _predict_batch(batch: pa.RecordBatch, shared_model: Broadcast[dict]) -> Columns:
    model = LanguageModel(**shared_model.value)
    words = _words(batch["text"])
    lang_names = pa.array([*model.languages, UNDETERMINED])
    probabilities = np.zeros((0, 1))
    if len(words.starts):
        token_ids, word_ids, feature_ids = _extract_features(words, model.lexicons)
        probabilities, _ = forward_backward(
            _compute_emission_scores(model, word_ids, feature_ids)[token_ids],
            words.counts,
            model.transitions,
        )
    lang_fractions = (
        sum_by_group(probabilities, words.counts) / np.maximum(words.counts, 1)[:, None]
    )
    labels = probabilities.argmax(1)

    is_span_start = run_start_mask(labels, words.counts)
    first_tokens = np.flatnonzero(is_span_start)
    last_tokens = np.flatnonzero(np.roll(is_span_start, -1))
    continuation_bytes = np.flatnonzero(np.frombuffer(words.data, np.int8) < -64)
    text_start, start, stop = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            words.text_starts[words.text_of(first_tokens)],
            words.starts[first_tokens],
            words.stops[last_tokens],
        )
    )
    spans = {
        "start": start - text_start,
        "stop": stop - text_start,
        "lang": lang_names.take(labels[first_tokens]),
    }
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": lang_names.take(
            np.where(
                words.counts > 0, lang_fractions.argmax(axis=1), len(model.languages)
            )
        ),
        "score": lang_fractions.max(axis=1).clip(0, 1),
        "spans": lists(spans, sum_by_group(is_span_start, words.counts)),
    }
