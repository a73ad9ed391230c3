"""Test that boilerplate lines, with or without variable fields, are removed while prose is preserved."""

import re
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    sort_rows,
    generate_words,
    edge_case_rows,
)
from tests.support import get_physical_plan, values
from vetlake.llm import line_dedup
from vetlake.llm.line_dedup import drop_template_lines, report_template_lines


def generate_sentence(rng, n_words=12):
    return " ".join(generate_words(rng, n_words))


def generate_name(rng):
    return "".join(rng.choices("abcdefgh", k=10))


def make_near_duplicate(rng, words, n_changes):
    changed_positions = rng.sample(range(2, len(words)), n_changes)
    return [
        generate_name(rng) if position in changed_positions else word
        for position, word in enumerate(words)
    ]


def get_unchanged_doc_ids(report):
    return values(report.filter("size(dropped_lines) = 0"), "doc_id")


def test_removes_only_recurring_template_lines(corpus):
    rng, rows, expected = Random(1), edge_case_rows(), edge_case_rows()
    for i in range(60):
        name = "".join(rng.choices("abcdefgh", k=8))
        boilerplate = [
            " Accept all\tcookies\r" if i % 2 else "Accept all cookies",
            f"Posted by {name} on 2026-06-{i} in the forum",
            f"{i} comments so far",
            *(["Seen in just enough texts"] if i < 5 else []),
        ]
        content = [
            generate_sentence(rng),
            "",
            f"Posted by {generate_sentence(rng, 6)}",
            f"{i} {i * 7}",
            *(["Seen in too few texts"] * 3 if i < 4 else []),
        ]
        lines = rng.sample(boilerplate + content, len(boilerplate + content))
        rows.append((i, "\n".join(lines)))
        expected.append((i, "\n".join(line for line in lines if line in content)))
    duplicates = [(100 + i, "Being copied\nmakes no boilerplate") for i in range(20)]
    rows += [*duplicates, *[(None, "Accept all cookies")] * 2]
    expected += [*duplicates, *[(None, "")] * 2]

    cleaned = drop_template_lines(corpus(rows))
    assert values(cleaned) == [
        (*row, *CONFLICTING_COLUMNS) for row in sort_rows(expected)
    ]
    assert not re.search("Python|Arrow", get_physical_plan(cleaned))


@pytest.mark.parametrize(
    ("n_hot", "n_others", "keep_first"),
    [(1000, 300, False), (900, 100, False), (27, 3, True)],
)
def test_removes_template_with_skewed_field_values(corpus, n_hot, n_others, keep_first):
    # The forum lines are synthetic test data.
    rng = Random(3)
    names = ["admin"] * n_hot + [generate_name(rng) for _ in range(n_others)]
    rows = [
        (i, f"{generate_name(rng)}\nPosted by {name} on 2026-06-01 in the forum")
        for i, name in enumerate(names)
    ]
    report = report_template_lines(corpus(rows), keep_first=keep_first)
    assert get_unchanged_doc_ids(report) == ([0] if keep_first else [])
    assert report.filter("array_contains(dropped_lines, 0)").isEmpty()


def test_removes_template_with_multiple_skewed_fields(corpus):
    # The forum lines are synthetic test data.
    rng, rows = Random(4), []
    for doc_id in range(600):
        author, forum, tag = (
            hot if rng.random() < 0.56 else generate_name(rng)
            for hot in ("admin", "news", "cat")
        )
        reader = generate_name(rng)
        rows.append(
            (
                doc_id,
                f"Posted by {author} in the {forum} forum with the tag {tag} for {reader} only",
            )
        )
    assert get_unchanged_doc_ids(report_template_lines(corpus(rows))) == []


def test_template_frequency_counts_documents_not_lines(corpus):
    # The forum lines are synthetic test data.
    rng = Random(5)
    rows = [
        (
            doc_id,
            "\n".join(
                f"{verb} by {generate_name(rng)} in the forum" for _ in range(10)
            ),
        )
        for doc_id, verb in enumerate(["Edited"] * 4 + ["Posted"] * 5)
    ]
    assert get_unchanged_doc_ids(report_template_lines(corpus(rows))) == [0, 1, 2, 3]


@pytest.fixture
def n_matches(monkeypatch):
    """Record the number of pairs produced by each template-matching call."""
    find_matches, counts = line_dedup._matches, []

    def matches_spy(*args):
        matches = find_matches(*args)
        counts.append(matches.count())
        return matches

    monkeypatch.setattr(line_dedup, "_matches", matches_spy)
    return counts


def test_near_duplicates_do_not_cause_quadratic_template_matching(corpus, n_matches):
    # The line and its near-duplicates are synthetic test data.
    rng = Random(6)
    words = [generate_name(rng) for _ in range(22)]
    rows = [
        (i, " ".join(make_near_duplicate(rng, words, 1 + i % 2))) for i in range(1000)
    ]
    assert get_unchanged_doc_ids(report_template_lines(corpus(rows))) == list(
        range(len(rows))
    )
    assert 0 < sum(n_matches) <= len(rows)


def test_pipeline_keeps_first_near_duplicate_without_quadratic_matching(
    spark, corpus, n_matches
):
    # The line and its near-duplicates are synthetic test data.
    rng = Random(8)
    words = [generate_name(rng) for _ in range(22)]
    lines = [
        words,
        *(
            make_near_duplicate(rng, words[:6], 1 + i % 4) + words[6:]
            for i in range(400)
        ),
    ]
    cleaned = corpus_pipeline.remove_boilerplate(
        spark, corpus(list(enumerate(map(" ".join, lines)))), ""
    )
    assert values(cleaned, "doc_id", "text") == [(0, " ".join(words))]
    assert 0 < sum(n_matches) <= len(lines)


def test_retained_near_duplicates_match_brute_force_template_search(corpus):
    # The line and its near-duplicates are synthetic test data.
    rng = Random(7)
    words = [generate_name(rng) for _ in range(22)]
    tail = [generate_name(rng) for _ in range(10)]
    lines = [
        words[:14] + make_near_duplicate(rng, tail, rng.randint(1, 7))[2:]
        for _ in range(40)
    ]
    lines += [
        make_near_duplicate(rng, words[:14] + tail[2:], rng.randint(0, 8))
        for _ in range(40)
    ]
    lines += [
        words[:14] + make_near_duplicate(rng, tail[:4], 1)[2:] + tail[4:]
        for _ in range(40)
    ]
    rng.shuffle(lines)

    slots = [set(list(enumerate(line))[2:]) for line in lines]
    support = Counter(slot for line in slots for slot in line)
    expected = set(range(len(lines)))
    for line in slots:
        baseline_support = sorted((support[slot] for slot in line), reverse=True)[11]
        fixed_slots = {
            slot for slot in line if support[slot] >= max(5, baseline_support / 2)
        }
        matching_ids = [
            doc_id for doc_id, other in enumerate(slots) if fixed_slots <= other
        ]
        if len(matching_ids) >= max(
            5, baseline_support / 4 if fixed_slots < line else 0
        ):
            expected.difference_update(matching_ids[1:])

    report = report_template_lines(
        corpus(list(enumerate(map(" ".join, lines)))), keep_first=True
    )
    assert 10 < len(expected) < 80
    assert get_unchanged_doc_ids(report) == sorted(expected)


def test_common_words_in_large_leaf_do_not_form_template(corpus):
    rng = Random(2)
    rows = [
        (doc_id, "It is " + " ".join(rng.choices(["a", "the", "of", "to"], k=7)))
        for doc_id in range(1500)
    ]
    assert (
        report_template_lines(corpus(rows)).filter("size(dropped_lines) > 0").isEmpty()
    )


def test_keep_first_retains_template_line_in_lowest_doc_id(corpus):
    ids = [None, 7, 3, 5, 9]
    rows = [
        (doc_id, f"{'own ' * n}line\nSent from my {'x' * n}phone in a hurry")
        for n, doc_id in enumerate(ids)
    ]
    report = report_template_lines(corpus([*rows, (10, None)]), keep_first=True)
    assert values(report, "doc_id", "n_lines", "dropped_lines") == [
        (None, 2, [1]),
        (3, 2, []),
        (5, 2, [1]),
        (7, 2, [1]),
        (9, 2, [1]),
        (10, 0, []),
    ]
