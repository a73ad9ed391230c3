"""Test text metrics against a pure Python reference, and the label model against rules of known accuracy."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.samples import (
    sort_rows,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
    word_ngrams,
    split_on_whitespace,
)
from tests.support import get_physical_plan, values
from vetlake.llm.quality_rules import (
    QUALITY_RULES,
    QualityRule,
    fit_label_model,
    evaluate_quality,
    compute_text_metrics,
)


def compute_expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    joined = "".join(words)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": len(joined),
        "n_symbols": len(re.findall("[#*$%&|<>]", joined)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_letters": sum(map(str.isalpha, joined)),
        "n_stops": len(re.findall("[.!?]", joined)),
        "n_capitals": sum(map(str.isupper, joined)),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_short_words": sum(word.isalpha() and len(word) <= 3 for word in words),
        "n_distinct_words": len(set(words)),
    }


def test_metrics_match_reference_without_python_udfs_or_shuffle(corpus):
    rng = Random(1)
    fragments = ["a ", "a ", "b ", "b ", "É.\n", "\n", "<|>\t", " \r\n"]
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(150)
    ]
    metrics_df = compute_text_metrics(corpus(rows))
    expected = sort_rows(
        (doc_id, *compute_expected_metrics(text).values()) for doc_id, text in rows
    )
    assert values(metrics_df, "doc_id", *compute_expected_metrics("")) == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(metrics_df))


def test_label_model_recovers_accuracies_and_class_prior_without_labels():
    rng = np.random.default_rng(1)
    sensitivity = [0.98, 0.9, 0.7, 0.95, 0.5]
    specificity = [0.9, 0.6, 0.8, 0.3, 0.5]
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, sensitivity, specificity
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(Counter(map(tuple, votes)), 5)
    assert model == (
        pytest.approx(0.7, abs=0.02),
        pytest.approx(sensitivity, abs=0.02),
        pytest.approx(specificity, abs=0.02),
    )


def test_random_rule_is_outvoted(corpus):
    rng = Random(2)
    rows = [(i, generate_prose(rng, 150)) for i in range(300)] + [
        (-i, generate_low_quality_text(rng)) for i in range(1, 80)
    ]
    random_rule = QualityRule(
        "coin", good="word_chars % 2 = 0", bad="word_chars % 2 = 1"
    )
    quality_df = evaluate_quality(corpus(rows), [*QUALITY_RULES, random_rule])
    assert values(quality_df.filter("kept"), "doc_id") == list(range(300))
    assert quality_df.filter("kept AND votes.coin = -1").count() > 100
    assert quality_df.filter("NOT kept AND NOT base_failed").count() > 40


def test_edge_cases_yield_one_row_each_and_base_rules_are_hard_filters(corpus):
    words = [f"word{first}{second}" for first in "abcdefgh" for second in "abcdef"]
    rows = [(1, " ".join(words[:9])), (2, " ".join(words[:10]))]
    rows += [
        (3, " ".join(words[:44] + words[:5])),
        (4, " ".join(words[:45] + words[:5])),
    ]
    quality_df = evaluate_quality(corpus(rows + edge_case_rows()))
    assert values(
        quality_df.filter("doc_id BETWEEN 1 AND 4 AND base_failed"), "doc_id"
    ) == [1, 3]
    assert quality_df.filter(
        "p_good BETWEEN 0 AND 1 AND NOT (kept AND base_failed)"
    ).count() == len(rows + edge_case_rows())
