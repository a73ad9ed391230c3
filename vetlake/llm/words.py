"""Vectorised tokenization and word hashing for batches of texts within a task, without a Python object per word."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token patterns. Each is a character class that matches every non-ASCII character and excludes newlines, so it behaves
# the same on UTF-8 bytes here as on characters in Spark.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ALPHABETIC_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LINE_PATTERN = r"[^\n]+"

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch. A null text has no words.

    ``data`` holds the texts in UTF-8, each followed by a newline. Text ``t`` starts at byte ``text_starts[t]`` and
    contains the words ``bounds[t]:bounds[t + 1]``. Word ``w`` is ``data[starts[w]:stops[w]]``.
    """

    def __init__(self, texts: pa.Array, pattern: str):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.text_starts = counts_to_offsets(pc.binary_length(lines).to_numpy())
        self.data = lines.buffers()[2].to_pybytes()[: self.text_starts[-1]] + b"\n" * 8
        word_byte_table = bytes(
            bool(re.fullmatch(pattern, chr(byte))) for byte in range(256)
        )
        in_word = np.frombuffer(b"\0" + self.data.translate(word_byte_table), bool)
        self.starts, self.stops = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self.stops - self.starts
        hashes = splitmix64_mix(
            self.peek(self.starts, lengths) + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * (positions_within_groups(n_extra_chunks) + 1)
        extra_chunks = self.peek(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += sum_by_group(
            splitmix64_mix(extra_chunks - offsets.view(np.uint64) * _GOLDEN_GAMMA),
            n_extra_chunks,
        )
        return hashes

    def peek(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``size`` words within a text, and the window count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def passages(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.Array:
        """Return the substring from each first word to the corresponding last word, inclusive."""
        spans = zip(self.starts[first_words].tolist(), self.stops[last_words].tolist())
        return pa.array([self.data[start:stop] for start, stop in spans], pa.string())


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram ``hashes[i:i + size]`` by recursively combining the hashes of its two halves."""
    if size == 1:
        return hashes
    half_hashes = gram_hashes(hashes, (size + 1) // 2)
    shift = size // 2
    return splitmix64_mix(half_hashes[:-shift] * _GOLDEN_GAMMA + half_hashes[shift:])


def sliding_window_min(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each window ``values[i:i + size]``."""
    if size == 1:
        return values
    half_mins = sliding_window_min(values, (size + 1) // 2)
    shift = size // 2
    return np.minimum(half_mins[:-shift], half_mins[shift:])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group."""
    return concat_ranges(0, counts)


def sum_by_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each group of consecutive values or rows. Empty groups sum to 0."""
    nonempty_sums = np.add.reduceat(values, counts_to_offsets(counts)[:-1][counts > 0])
    totals = np.zeros((len(counts), *values.shape[1:]), nonempty_sums.dtype)
    totals[counts > 0] = nonempty_sums
    return totals


def run_start_mask(values: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Return a mask of the values that start a group or differ from the previous value."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    if counts is not None:
        is_run_start[counts_to_offsets(counts)[:-1][counts > 0]] = True
    return is_run_start


def sort_within_groups(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a copy of the values with each group sorted in ascending order."""
    values = values.copy()
    for start, stop in pairwise(counts_to_offsets(counts).tolist()):
        values[start:stop].sort()
    return values


def distinct_within_groups(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each group and the distinct count per group."""
    values = sort_within_groups(values, counts)
    is_run_start = run_start_mask(values, counts)
    return values[is_run_start], sum_by_group(is_run_start, counts)


def lists(
    values: np.ndarray | dict[str, np.ndarray | pa.Array], counts: np.ndarray
) -> pa.Array:
    """Build an Arrow list array with one list per group. A dict of arrays produces lists of structs."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
