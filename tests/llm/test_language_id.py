"""Test the conditional random field against brute-force enumeration, and on held-out and code-switched texts."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.samples import SYLLABLES, edge_case_rows, generate_prose
from tests.support import get_physical_plan, values
from vetlake.llm.language_id import (
    fit_language_model,
    forward_backward,
    identify_languages,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    doc_counts = {"north": 200, "south": 20, "east": 5}
    rows = [
        (language, generate_prose(rng, 80, language))
        for language, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [rows[0]] * 100 + [
        (None, "unlabelled"),
        ("textless", None),
        ("letterless", "1 2 3"),
    ]
    return fit_language_model(
        spark.createDataFrame(rows, "lang string, text string"), sample_passages=60
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for chain in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = list(map(list, product(range(3), repeat=len(chain))))
        path_scores = [
            scores[chain, path].sum()
            + sum(transitions[edge] for edge in pairwise(path))
            for path in paths
        ]
        for labels, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[chain, labels] += probability
            for edge in pairwise(labels):
                transition_counts[edge] += probability
    assert forward_backward(scores, lengths, transitions) == (
        pytest.approx(marginals),
        pytest.approx(transition_counts),
    )


def test_classifies_held_out_texts_despite_class_imbalance(corpus, model):
    rng, languages = Random(2), list(SYLLABLES) * 20
    predictions = identify_languages(
        corpus([(i, generate_prose(rng, 8, lang)) for i, lang in enumerate(languages)]),
        model,
    )
    assert values(predictions, "doc_id", "lang_pred") == list(enumerate(languages))
    assert "Exchange" not in get_physical_plan(predictions)


def test_detects_code_switching_and_labels_unknown_words_from_context(corpus, model):
    parts = [
        ("north", "Skorvin aldrik qqq gruen"),
        ("east", "Жикова нуорли"),
        ("south", "lamiño tapé qqq cuzola mita"),
    ]
    text = "1. " + ", ".join(part for _, part in parts)
    [row] = identify_languages(corpus([(1, text)]), model).collect()
    assert [(span.lang, text[span.start : span.stop]) for span in row.spans] == parts
    assert (row.lang_pred, row.score) == ("south", pytest.approx(5 / 11, abs=0.05))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_only_texts_without_letters_are_undetermined(corpus, model):
    predictions = identify_languages(corpus(edge_case_rows()), model).collect()
    assert model.languages == sorted(SYLLABLES)
    for (doc_id, text), row in zip(edge_case_rows(), predictions, strict=True):
        if any(character.isalpha() for character in text or ""):
            assert (
                row.doc_id == doc_id
                and row.lang_pred in SYLLABLES
                and 1 / 3 <= row.score <= 1
            )
        else:
            assert tuple(row) == (doc_id, "und", 0.0, [])


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0.0)), ([("only", "word")], ("only", 1.0))]
)
def test_predicts_with_zero_or_one_training_language(spark, corpus, labelled, expected):
    model = fit_language_model(
        spark.createDataFrame(labelled, "lang string, text string")
    )
    assert values(
        identify_languages(corpus([(1, "Some words")]), model), "lang_pred", "score"
    ) == [expected]
