"""Test substring deduplication against a brute-force reference that looks up every n-gram."""

from random import Random
from unittest.mock import patch

import pytest

from tests.llm.samples import (
    sort_rows,
    generate_words,
    edge_case_rows,
    word_ngrams,
    split_on_whitespace,
)
from tests.support import values
from vetlake.llm import substring_dedup
from vetlake.llm.substring_dedup import remove_repeated_passages


def brute_force_substring_dedup(rows, size):
    first_seen = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in word_ngrams(split_on_whitespace(text), size):
            first_seen.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed = split_on_whitespace(text), set()
        for start, ngram in enumerate(word_ngrams(words, size)):
            if doc_id is not None and first_seen[ngram] < doc_id:
                removed.update(range(start, start + size))
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_reference(result_df, rows, size):
    result_rows = result_df.toArrow().to_pylist()
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            split_on_whitespace(row["text"]),
        )
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, size))
    assert_spans_match_sources(result_rows, rows)


def assert_spans_match_sources(result_rows, rows):
    def get_span_words(doc_id, start, length):
        return {
            tuple(split_on_whitespace(text)[start : start + length])
            for row_id, text in rows
            if row_id == doc_id
        }

    for row in result_rows:
        for span in row["removed"]:
            length = span["stop"] - span["start"]
            source = get_span_words(span["source_id"], span["source_start"], length)
            assert span["source_id"] < row["doc_id"] and source & get_span_words(
                row["doc_id"], span["start"], length
            )


def test_matches_reference_on_varied_passage_lengths_and_edge_cases(corpus):
    rng = Random(1)
    texts = [generate_words(rng, 200)]
    for _ in range(80):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        passage = source[start : start + rng.choice([49, 50, 51, 120])]
        texts.append(
            generate_words(rng, rng.choice([0, 30]))
            + passage * rng.choice([1, 2])
            + ["end"]
        )
    rows = [
        (doc_id, rng.choice(" \n").join(words))
        for doc_id, words in zip(rng.sample(range(99), 81), texts)
    ]
    rows += [(100, rows[0][1]), *edge_case_rows()]
    assert_matches_reference(
        remove_repeated_passages(corpus(rows), block_bytes=40_000), rows, 50
    )


@pytest.mark.parametrize("size", [2, 7])
def test_matches_reference_on_ngram_graph_with_branches_and_cycles(corpus, size):
    rng = Random(size)
    rows = [
        (i // 2, " ".join(rng.choices("abc", k=rng.randrange(40)))) for i in range(120)
    ]
    rows += [(-1, "z " * 20), (-2, "z " * 9), (-3, "x y " * 30), (-4, "y x " * 5)]
    assert_matches_reference(remove_repeated_passages(corpus(rows), size), rows, size)


def test_removes_non_branching_path_as_one_span_and_preserves_whitespace(corpus):
    passage = " ".join(f"w{i}" for i in range(400))
    docs = corpus(
        [(1, f"First {passage}"), (2, f"  Kept\tas is:\n{passage}\nAnd  this. ")]
    )
    span = {"start": 3, "stop": 403, "source_id": 1, "source_start": 1}
    assert values(remove_repeated_passages(docs))[1] == (
        2,
        "  Kept\tas is:\nAnd  this. ",
        405,
        400,
        [span],
    )


def test_hash_collisions_do_not_cause_false_positives(corpus):
    rng = Random(4)
    gram_hashes = substring_dedup.gram_hashes
    rows = [(doc_id, " ".join(rng.choices("abcd", k=40))) for doc_id in range(40)]
    with patch.object(
        substring_dedup,
        "gram_hashes",
        lambda hashes, size: gram_hashes(hashes, size) % 16,
    ):
        result_rows = remove_repeated_passages(corpus(rows), 6).toArrow().to_pylist()
    assert any(row["removed"] for row in result_rows)
    assert_spans_match_sources(result_rows, rows)
