"""Tokenise documents and split the token ids into chunks that fit a training context window."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from vetlake.llm.corpus import (
    ddl_to_arrow_schema,
    select_id_and_text,
    release_memory,
    iter_text_slices,
)
from vetlake.llm.words import (
    counts_to_offsets,
    concat_ranges,
    positions_within_groups,
    sum_by_group,
)

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLICE_BYTES = 2 << 20
_REMEMBERED_WORDS = 200_000
_WORDS_PER_RUN = 128
_TEXTS_PER_CALL = 64

# Byte classes used to find offsets where a byte-level tokenizer always starts a new token. Non-ASCII whitespace
# starts with one of the UTF-8 lead bytes C2, E1, E2 and E3.
_MAYBE_WHITE, _SPACE, _OTHER, _LETTER, _PUNCTUATION = range(5)
_BYTE_CLASSES = {
    **dict.fromkeys([*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3], _MAYBE_WHITE),
    **dict.fromkeys(b" ", _SPACE),
    **dict.fromkeys([*range(0x41, 0x5B), *range(0x61, 0x7B)], _LETTER),
    **dict.fromkeys(b'!"#$%&()*,-./:;?', _PUNCTUATION),
}


def tokenise_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenise ``docs`` into one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. ``tokenizer_path`` is a ``tokenizers`` JSON file, which only needs to
    exist on the driver. Each document is encoded as its token ids followed by ``end_id``. Special tokens are not added,
    and special-token strings in the input are encoded as ordinary text. A document is split into full windows plus a
    remainder, so one that fits in a window is never split.

    A null text is treated as empty and produces a chunk containing only ``end_id``. Every row produces its own chunks,
    even if its ``doc_id`` is null or duplicated. Empty input returns an empty result.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch_slice in chain.from_iterable(
            iter_text_slices(batch, _SLICE_BYTES) for batch in batches
        ):
            encoder = encoder or CachingEncoder(tokenizer_broadcast.value)
            ids, token_counts = encoder.encode(batch_slice["text"].fill_null(""))
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            doc_tokens = token_counts + 1
            n_chunks = -(-doc_tokens // window)
            doc_indices = np.repeat(np.arange(len(batch_slice)), n_chunks)
            starts = positions_within_groups(n_chunks) * window
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            chunks = _array_from_offsets(
                ids.astype("<u4", copy=False),
                4 * counts_to_offsets(lengths),
                pa.binary(),
            )
            yield pa.record_batch(
                [
                    batch_slice["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    doc_tokens[doc_indices],
                    chunks,
                ],
                schema=schema,
            )

    return select_id_and_text(docs).mapInArrow(tokenise_partition, _PIECES_SCHEMA)


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of frequent words when the tokenizer is a plain byte-level BPE.

    Such a tokenizer always has a token boundary before a space that precedes a word, and between a word and trailing
    punctuation. The segments between these boundaries can be encoded independently, and most of them are cache hits.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = _token_bytes(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._counts = np.empty(0, np.int64)
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts``, returning a flat array of token ids and the token count of each text."""
        if self._token_bytes is None:
            return self._ask(texts)
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget_rare_words()
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = _find_token_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = pa.concat_arrays(
            [self._words, _array_from_offsets(data, word_offsets, pa.string())]
        ).dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy()[len(self._words) :]
        release_memory()
        self._learn(dict_encoded.dictionary)
        self._uses += np.bincount(word_indices, minlength=len(self._words))
        token_counts = self._counts[word_indices]
        ids = self._ids[
            concat_ranges(counts_to_offsets(self._counts)[word_indices], token_counts)
        ]
        return ids, sum_by_group(
            token_counts, np.diff(np.searchsorted(word_offsets, text_offsets))
        )

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words, and halve usage counts so that stale entries eventually age out."""
        top_indices = np.argsort(-self._uses, kind="stable")[
            : _REMEMBERED_WORDS * 3 // 4
        ]
        self._ids = self._ids[
            concat_ranges(
                counts_to_offsets(self._counts)[top_indices], self._counts[top_indices]
            )
        ]
        self._words, self._counts, self._uses = (
            self._words.take(top_indices),
            self._counts[top_indices],
            (self._uses[top_indices] + 1) // 2,
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache the new entries in ``words``, which must start with the already cached words.

        New words are encoded in concatenated runs, which is much cheaper than encoding them individually.
        """
        data, offsets = _get_bytes_and_offsets(words[len(self._words) :])
        is_run_start = ~_find_token_boundaries(data)[offsets]
        is_run_start[::_WORDS_PER_RUN] = True
        ids, _ = self._ask(
            _array_from_offsets(data, offsets[is_run_start], pa.string())
        )
        token_counts = np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )
        self._words, self._ids, self._counts = (
            words,
            np.append(self._ids, ids),
            np.append(self._counts, token_counts),
        )
        self._uses = np.append(self._uses, np.zeros_like(token_counts))

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids_per_text = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encoded_batches)
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids_per_text]), np.array(
            list(map(len, ids_per_text)), np.int64
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length indexed by id, or ``None`` if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer is not None)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(byte in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _find_token_boundaries(data: bytes) -> np.ndarray:
    """Return a mask over all byte offsets, including both ends, that is true at guaranteed token boundaries."""
    translation_table = bytes(_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256))
    byte_classes = np.frombuffer(
        (b"\n" + data + b"\n\n").translate(translation_table), np.uint8
    )
    prev_class = byte_classes[:-2]
    curr_class = byte_classes[1:-1]
    next_class = byte_classes[2:]
    return ((curr_class == _SPACE) & (next_class > _SPACE)) | (
        (curr_class == _PUNCTUATION) & (prev_class == _LETTER)
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    return bytes(pa.concat_arrays([texts]).buffers()[2] or b"")[: offsets[-1]], offsets


def _array_from_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
