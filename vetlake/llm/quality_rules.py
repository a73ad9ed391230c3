"""Document quality filtering with weak supervision (Dawid and Skene, 1979), using rules as labelling functions.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy on good and on bad
documents from the agreement between rules, without labelled data. Documents are filtered by their posterior probability
of being good, so a single unreliable rule can be outvoted. Metrics and scores use only built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import let, record, expand_struct
from vetlake.llm.corpus import select_id_and_text, split_words
from vetlake.llm.words import NON_WHITESPACE_PATTERN
from vetlake.sources.scratch import materialise


class QualityRule(NamedTuple):
    """SQL predicates on the columns of ``compute_text_metrics``.

    ``bad`` takes precedence over ``good``. If neither matches, the rule abstains.
    """

    name: str
    good: str
    bad: str


class LabelModel(NamedTuple):
    """The class prior for good documents, and each rule's accuracy on good and on bad documents when it votes."""

    good_share: float
    right_on_good: list[float]
    right_on_bad: list[float]


QUALITY_RULES = (
    QualityRule("length", good="n_words >= 50", bad="n_words < 10"),
    QualityRule(
        "symbols", good="n_symbols <= 0.02 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    QualityRule(
        "letters",
        good="n_letters >= 0.9 * word_chars",
        bad="n_letters < 0.75 * word_chars",
    ),
    QualityRule(
        "real_words",
        good="n_letterless_words <= 0.05 * n_words",
        bad="n_letterless_words > 0.2 * n_words + 3",
    ),
    QualityRule(
        "capitals",
        good="n_capitals <= 0.1 * n_letters",
        bad="n_capitals > 0.4 * n_letters",
    ),
    QualityRule(
        "word_length",
        good="word_chars BETWEEN 4 * n_words AND 7 * n_words",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    QualityRule(
        "function_words",
        good="n_short_words >= 0.15 * n_words",
        bad="n_short_words < 0.1 * n_words - 1",
    ),
    QualityRule(
        "sentences",
        good="n_stops BETWEEN 0.02 * n_words AND 0.2 * n_words",
        bad="n_stops NOT BETWEEN 0.01 * n_words - 1 AND 0.5 * n_words + 3",
    ),
    QualityRule(
        "vocabulary",
        good="n_distinct_words >= pow(n_words, 0.85)",
        bad="n_distinct_words < pow(n_words, 0.7)",
    ),
    QualityRule(
        "repeated_lines",
        good="n_dup_lines = 0 AND n_lines >= 3",
        bad="n_dup_lines > 0.3 * n_lines + 1",
    ),
    QualityRule(
        "repeated_phrases",
        good="n_repeat_words <= 0.05 * n_words",
        bad="n_repeat_words > 0.2 * n_words",
    ),
)

# Fitting collects one count per vote pattern, so the driver receives at most 3 ** 12 rows for any corpus size.
MAX_RULES = 12

_PHRASE_WORDS = 5
# Priors for the label model, and their weight as a pseudo-count of documents.
_ASSUMED_GOOD_SHARE = 0.8
_ASSUMED_RIGHT_ON_GOOD = 0.99
_ASSUMED_RIGHT_ON_BAD = 0.5
_ASSUMED_DOCUMENTS = 10


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``docs``, returning its text metrics, ``base_failed``, ``votes``, ``p_good`` and ``kept``.

    The metrics come from ``compute_text_metrics``. ``votes`` maps each rule to 1 (good), -1 (bad) or 0 (abstain).
    ``base_failed`` flags texts that are rejected regardless of votes: those with fewer than 10 words or with more than
    20% of their words in repeated n-grams. They are excluded from fitting. Any other text is kept if ``p_good`` is at
    least ``threshold``.

    Null and empty texts have no words and therefore fail. Long texts are not truncated. Duplicate texts and rows count
    once in fitting and get the same result, and ``doc_id`` may be null. Empty input returns an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be from 1 to {MAX_RULES} rules.")
    votes = F.array(
        *(
            F.when(F.expr(rule.bad), -1).when(F.expr(rule.good), 1).otherwise(0)
            for rule in rules
        )
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    votes_df = materialise(compute_text_metrics(docs)).withColumns(
        {"base_failed": base_failed, "votes": votes}
    )

    pattern_counts = (
        votes_df.filter("NOT base_failed")
        .select("votes", "text_hash")
        .distinct()
        .groupBy("votes")
        .count()
        .collect()
    )
    model = fit_label_model(
        dict(sorted((tuple(pattern), n) for pattern, n in pattern_counts)), len(rules)
    )
    return (
        votes_df.withColumn("p_good", _posterior(F.col("votes"), model))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
        .withColumn(
            "votes", F.map_from_arrays(F.lit([rule.name for rule in rules]), "votes")
        )
        .drop("text_hash")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and count metrics over each full text, splitting words on ASCII whitespace.

    ``word_chars`` counts characters in words, ``n_symbols`` counts ``#*$%&|<>`` and ``n_stops`` counts ``.!?``.
    ``n_short_words`` counts letter-only words of up to three letters, a proxy for function words in most alphabetic
    languages. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    parsed_text = record(
        text=text,
        words=split_words(text),
        lines=F.filter(
            F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ),
        # Collapse each run of lowercase letters to one character so that later regexes scan less text.
        outline=F.regexp_replace(text, r"\p{Ll}+", "a"),
    )
    non_letters = F.regexp_replace("outline", r"[\p{L}\x20\x09-\x0D]+", "")
    parsed_df = select_id_and_text(docs).select("doc_id", expand_struct(parsed_text))
    parsed_df = parsed_df.select(
        "*",
        expand_struct(
            record(marks=non_letters, word_chars=F.length(F.concat_ws("", "words")))
        ),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": _count_matching_chars("marks", "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(
            F.transform("words", lambda word: F.xxhash64(word)), _count_repeated_words
        ),
        "n_lines": F.size("lines"),
        "n_letters": F.col("word_chars") - F.length("marks"),
        "n_stops": _count_matching_chars("marks", ".!?"),
        "n_capitals": F.regexp_count("outline", F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count(
            "outline", F.lit(r"(?<!\S)[^\p{L}\s]++(?!\S)")
        ),
        "n_short_words": F.regexp_count(
            F.concat(F.lit(" "), "text"), F.lit(r"\s\p{L}{1,3}+(?!\S)")
        ),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    metric_cols = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    return parsed_df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *metric_cols
    )


def fit_label_model(
    pattern_counts: dict[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by running expectation-maximisation to convergence on document counts per vote pattern."""
    votes = np.array(list(pattern_counts)).reshape(-1, n_rules)
    counts = np.array(list(pattern_counts.values()))
    good_votes = (votes > 0).astype(float)
    bad_votes = (votes < 0).astype(float)

    def smooth_ratio(
        numerator: np.ndarray, denominator: np.ndarray, prior: float
    ) -> np.ndarray:
        return (numerator + prior * _ASSUMED_DOCUMENTS) / (
            denominator + _ASSUMED_DOCUMENTS
        )

    n_good = n_bad = np.zeros(len(counts))
    for _ in range(1000):
        model = LabelModel(
            float(
                smooth_ratio(
                    n_good.sum(), n_good.sum() + n_bad.sum(), _ASSUMED_GOOD_SHARE
                )
            ),
            smooth_ratio(
                n_good @ good_votes,
                n_good @ (good_votes + bad_votes),
                _ASSUMED_RIGHT_ON_GOOD,
            ).tolist(),
            smooth_ratio(
                n_bad @ bad_votes,
                n_bad @ (good_votes + bad_votes),
                _ASSUMED_RIGHT_ON_BAD,
            ).tolist(),
        )
        prior_log_odds, good_weights, bad_weights = _log_odds(model)
        prev_n_good = n_good
        n_good = counts / (
            1
            + np.exp(
                -(prior_log_odds + good_votes @ good_weights + bad_votes @ bad_weights)
            )
        )
        n_bad = counts - n_good
        if np.allclose(prev_n_good / counts, n_good / counts, rtol=0, atol=1e-9):
            break
    return model


def _log_odds(model: LabelModel) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the prior log odds of a good document, and the log-odds weights of each rule's good and bad votes.

    Weights are clipped at zero, so a vote can be ignored but never inverted.
    """
    sensitivity = np.array(model.right_on_good)
    specificity = np.array(model.right_on_bad)
    prior_log_odds = float(np.log(model.good_share / (1 - model.good_share)))
    return (
        prior_log_odds,
        np.maximum(np.log(sensitivity / (1 - specificity)), 0),
        np.minimum(np.log((1 - sensitivity) / specificity), 0),
    )


def _posterior(votes: Column, model: LabelModel) -> Column:
    prior_log_odds, good_weights, bad_weights = _log_odds(model)
    rule_weights = [
        F.lit([bad, 0.0, good])
        for good, bad in zip(good_weights.tolist(), bad_weights.tolist())
    ]
    return 1 / (
        1
        + F.exp(
            -sum(
                (weights[votes[i] + 1] for i, weights in enumerate(rule_weights)),
                F.lit(prior_log_odds),
            )
        )
    )


def _count_matching_chars(col_name: str, characters: str) -> Column:
    return F.length(col_name) - F.length(F.translate(col_name, characters, ""))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Most texts have no repeats, which a single hash-set pass detects, so only the remaining texts need a sort.
    """
    first_words = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - _PHRASE_WORDS + 1, F.lit(0))
    )
    ngrams = F.transform(
        first_words,
        lambda word, pos: F.xxhash64(
            word, *(hashes[pos + i] for i in range(1, _PHRASE_WORDS))
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                F.get(sorted_ngrams, i - 1)["phrase"],
                F.get(sorted_ngrams, i + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        disjoint_lengths = F.transform(
            starts,
            lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(_PHRASE_WORDS)),
        )
        return F.aggregate(disjoint_lengths, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(ngrams, lambda ngram, pos: record(phrase=ngram, at=pos))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return let(ngrams, count_from_ngrams)
