"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    sort_rows,
    generate_words,
    edge_case_rows,
    word_ngrams,
    split_on_whitespace,
)
from tests.support import values
from vetlake.llm import jaccard_join
from vetlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_texts,
)


def get_shingle_set(text, size):
    words = split_on_whitespace(ascii_lower(text))
    return set(word_ngrams(words, min(size, len(words)))) - {()}


def brute_force_groups(rows, threshold, size):
    shingle_sets = [get_shingle_set(text, size) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and Fraction(
            overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ) >= Fraction(str(threshold)):
            merged = groups[i] | groups[j]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_id, len(group)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def test_groups_match_brute_force_for_chained_edits_and_edge_cases(corpus):
    rng, texts = Random(1), []
    for _ in range(12):
        versions = [generate_words(rng, rng.randrange(20, 120))]
        for _ in range(14):
            versions.append(
                apply_random_edits(rng, rng.choice(versions), rng.randrange(4))
            )
        texts += map(" ".join, versions)
    # Boundary cases: a Jaccard similarity of 3/4 exactly meets the threshold; 2/3 does not.
    texts += [
        "a b c d e f g",
        "A b\tc d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "É",
        "é",
    ]
    rows = [*enumerate(rng.sample(texts, len(texts))), *edge_case_rows()]
    assert values(
        find_near_duplicate_groups(corpus(rows), block_bytes=40_000)
    ) == sort_rows(brute_force_groups(rows, 0.75, 5))


@pytest.mark.parametrize(
    ("threshold", "size", "letters"),
    [(0.75, 1, "abcdefghijklmnopqr"), (0.6, 2, "abcde")],
)
def test_groups_match_brute_force_when_all_shingles_are_frequent(
    corpus, threshold, size, letters
):
    rng = Random(2)
    rows = [
        (doc_id, " ".join(rng.choices(letters, k=rng.randrange(1, 16))))
        for doc_id in range(300)
    ]
    assert values(
        find_near_duplicate_groups(corpus(rows), threshold, size)
    ) == sort_rows(brute_force_groups(rows, threshold, size))


def test_similarity_join_returns_unique_pairs_and_row_degrees(corpus):
    rng = Random(4)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(1, 16))) for _ in range(200)]
    rows = [*enumerate(texts + texts[:20]), *edge_case_rows()]
    shingle_sets = {text: get_shingle_set(text, 2) for _, text in rows}
    min_id_by_text = {
        text: doc_id for doc_id, text in reversed(sort_rows(rows)) if doc_id is not None
    }

    def jaccard(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and overlap / (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    expected_pairs = [
        (*sorted([min_id_by_text[left], min_id_by_text[right]]), jaccard(left, right))
        for left, right in combinations(shingle_sets, 2)
        if jaccard(left, right) >= 0.6
    ]
    degrees = [
        (doc_id, max(sum(jaccard(text, other) >= 0.6 for _, other in rows) - 1, 0))
        for doc_id, text in rows
    ]
    pairs, members = find_similar_texts(corpus(rows), 0.6, 2)
    actual_pairs = pairs.selectExpr(
        "least(doc_id, other_id) AS low",
        "greatest(doc_id, other_id) AS high",
        "similarity",
    )
    assert expected_pairs and values(actual_pairs) == sort_rows(expected_pairs)
    assert values(members, "doc_id", "n_links") == sort_rows(degrees)
    assert all(result.isEmpty() for result in find_similar_texts(corpus([])))


def test_large_near_duplicate_group_needs_few_comparisons_and_repeats_none(corpus):
    rng = Random(3)
    original_verify = jaccard_join._verify
    compared_pairs = []
    original = generate_words(rng, 150)

    def verify_spy(pairs, *args):
        compared_pairs.extend(map(frozenset, values(pairs, "a", "b")))
        return original_verify(pairs, *args)

    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(600)
    ]
    # Each shingle appears earlier in one of these excerpts than in any near-duplicate, but no excerpt matches the group.
    excerpts = [
        (-1 - start, " ".join(original[start : start + 5])) for start in range(146)
    ]
    with patch.object(jaccard_join, "_verify", verify_spy):
        groups = find_near_duplicate_groups(corpus(rows + excerpts))
        assert set(
            values(groups.filter("doc_id >= 0"), "component_id", "component_size")
        ) == {(0, len(rows))}
    assert len(set(compared_pairs)) == len(compared_pairs) < 4 * len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(corpus):
    text = "one two three four five six seven eight"
    duplicates = [
        (2, text),
        (2, text),
        (2, text.upper()),
        (3, f"{text} nine"),
        (None, text),
    ]
    docs = corpus(
        [
            *duplicates,
            (None, "other"),
            (None, "other"),
            (4, None),
            (5, ""),
            (2, "unrelated"),
        ]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        values(deduped_df, *CONFLICTING_COLUMNS)
    ) == {tuple(CONFLICTING_COLUMNS)}
    expected = [(None, "other"), (2, text), (2, "unrelated"), (4, None), (5, "")]
    assert values(deduped_df.selectExpr("doc_id", "lower(text)")) == expected
