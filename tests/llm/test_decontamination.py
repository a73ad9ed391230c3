"""Test benchmark contamination detection against a brute-force n-gram lookup."""

import re
from collections import defaultdict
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
)
from tests.support import values
from vetlake.llm import decontamination
from vetlake.llm.decontamination import drop_contaminated, find_contamination


def split_alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, split_alphanumeric_words(text)) for item_id, text in items
    ):
        for ngram in word_ngrams(words, min(len(words), 10)) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, words in (
        (doc_id, split_alphanumeric_words(text)) for doc_id, text in rows
    ):
        hit_positions, item_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            item_ids - {None}
        )


@pytest.mark.parametrize("cell_bits", [20, 1], ids=["roomy sieve", "overfull sieve"])
def test_contamination_matches_brute_force_for_varied_lengths_and_edge_cases(
    corpus, cell_bits
):
    rng = Random(1)
    passages = [generate_words(rng, n) for n in (2, 3, 9, 10, 11, 30, 60)] + [
        ["ha"] * 12,
        list("abababababab"),
    ]
    items = [(i, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        (10, items[5][1]),
        (10, "WORD"),
        (None, "it's"),
        (11, None),
        (12, "?!"),
        items[0],
    ]
    items.append((13, edge_case_rows()[-1][1]))
    rows = edge_case_rows()
    for doc_id in range(150):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([9, 10, 99])
        ]
        context = [generate_words(rng, rng.choice([0, 1, 20])) for _ in range(2)]
        variant = rng.choice([excerpt, excerpt, excerpt[::-1], excerpt * 2])
        rows.append(
            (
                doc_id,
                rng.choice([" ", "_", ",\n"])
                .join([*context[0], *variant, *context[1]])
                .title(),
            )
        )

    with patch.object(decontamination, "_CELL_BITS", cell_bits):
        result = find_contamination(corpus(rows), corpus(items, "item_id")).collect()
    actual = [
        (*row[:3], [pos for span in row.passages for pos in range(*span)], row.item_ids)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_contamination(rows, items))


def test_lower_containment_threshold_allows_partial_matches(corpus):
    docs = corpus(
        [
            (1, "so a b c d X f g h i j"),
            (2, "X b c d e f g h i X"),
            (3, "a b X d e f g X i j"),
        ]
    )
    result = find_contamination(
        docs, corpus([(7, "a b c d e f g h i j")], "item_id"), containment=0.6
    )
    assert values(result, "doc_id", "n_hit") == [(1, 10), (2, 10), (3, 0)]


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(corpus):
    docs = corpus(
        [
            (1, "What is two plus two?"),
            (1, "What is two plus three?"),
            (None, None),
            (None, None),
        ]
    )
    clean_df = drop_contaminated(docs, corpus([(7, "two plus two")], "item_id"))
    assert values(clean_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [*[(None, None)] * 2, (1, "What is two plus three?")]
    ]
    assert drop_contaminated(docs, corpus([], "item_id")).count() == 4
