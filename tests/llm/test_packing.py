"""Test tokenisation against the reference tokenizer, and packing as a lossless round trip."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    sort_rows,
    edge_case_rows,
    generate_prose,
)
from tests.support import values
from vetlake.llm.packing import assemble_sequences, pack_pieces
from vetlake.llm.packing_plan import (
    enumerate_exact_fills,
    non_negative_least_squares,
    plan_packing,
)
from vetlake.llm.tokenising import CachingEncoder, tokenise_documents

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'\"-:1aZé😺  　\u0085—\x1c\x00",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(tokenizer_dir, file, monkeypatch):
    monkeypatch.setattr("vetlake.llm.tokenising._REMEMBERED_WORDS", 300)
    encode = load_reference_encoder(Path(tokenizer_dir, file))
    encoder = CachingEncoder(Path(tokenizer_dir, file).read_text())

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            min_size=1,
        )
    )
    def check(texts):
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == list(map(encode, texts))

    check()


def test_nnls_satisfies_kkt_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 1000, 24)).astype(
        float
    )
    patterns = list(enumerate_exact_fills(24, 3, 24))
    matrix = np.array([np.bincount(pattern, minlength=25) for pattern in patterns]).T
    repeats = non_negative_least_squares(
        np.array([(*pattern, 0, 0)[:3] for pattern in patterns]), histogram
    )
    neg_gradient = matrix.T @ (histogram - matrix @ repeats)
    assert len(set(patterns)) == round(27**2 / 12) and {
        sum(pattern) for pattern in patterns
    } == {24}
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and np.abs(neg_gradient[repeats > 0]).max() < 0.01
    )


def test_nnls_fills_windows_where_greedy_longest_first_cannot():
    histogram = np.bincount([5, 5, 5, 4, 4, 4, 4, 4, 4, 3, 3, 3], minlength=13) * 10**9
    assert {sum(pattern) for pattern, _ in plan_packing(histogram)} == {12}


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=30),
    st.integers(1, 4),
)
def test_packing_plan_preserves_length_histogram(counts, depth):
    packed_counts = Counter()
    for pattern, repeats in plan_packing(np.array([0, *counts]), depth):
        assert sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            packed_counts[length] += repeats
    assert [packed_counts[length + 1] for length in range(len(counts))] == counts


def test_packs_every_token_exactly_once_with_high_utilisation(corpus, tokenizer_dir):
    rng = Random(1)
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    window = 500
    rows = edge_case_rows() + [
        (doc_id, generate_prose(rng, rng.randrange(1, 250), "south"))
        for doc_id in range(400)
    ]
    packed = pack_pieces(
        tokenise_documents(corpus(rows), path, end_id=1, window=window),
        window,
        length_classes=128,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, window, padding_id=70_000).collect()
    }

    chunks, token_counts = [], Counter()
    for chunk in packed.orderBy("sequence_id", "offset").collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.offset == token_counts[chunk.sequence_id]
            and chunk.offset in sequence.offsets
        )
        token_counts[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequence.ids, "<u4")[chunk.offset :][
            : chunk.length
        ].tolist()
        chunks.append((chunk.doc_id, chunk.doc_tokens, chunk.start, ids))

    encode = load_reference_encoder(path)
    documents = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    starts = (
        (doc_id, ids, start)
        for doc_id, ids in documents
        for start in range(0, len(ids), window)
    )
    assert sort_rows(chunks) == sort_rows(
        (doc_id, len(ids), start, ids[start : start + window])
        for doc_id, ids, start in starts
    )
    assert sorted(sequences) == list(
        range(len(sequences))
    ) and token_counts.total() >= 0.99 * window * len(sequences)
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
        assert padding == [70_000] * (
            0 if sequence.n_tokens.bit_count() == 1 else window - sequence.n_tokens
        )
        assert sequence.n_tokens <= window


def test_packs_many_short_chunks_per_sequence_and_preserves_columns(corpus):
    chunks = corpus([(None, None)] * 1000).withColumns(
        {"length": F.lit(8), "offset": F.lit("old"), "rank": F.lit(0)}
    )
    packed = pack_pieces(chunks)
    assert values(packed.groupBy("sequence_id").agg(F.max("offset"))) == [
        (0, 2040),
        (1, 2040),
        (2, 2040),
        (3, 1848),
    ]
    assert set(packed.columns) == {
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "rank",
        "offset",
        "sequence_id",
    }


def test_raises_when_chunk_exceeds_window(spark):
    with pytest.raises(Exception, match="from 1 to 2048 tokens"):
        pack_pieces(spark.range(2049, 2050).withColumnRenamed("id", "length"))
