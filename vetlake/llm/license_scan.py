"""License notice detection using conditional compression.

Sentences containing a license keyword form candidate blocks. Each block is compressed with each template as a raw
Zstandard dictionary: the more bytes a template saves, the more of the block it matches. Compression cannot detect that
a single changed word alters the meaning, so the top-ranked templates are then verified with a word-level diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.llm.corpus import ddl_to_arrow_schema, select_id_and_text
from vetlake.llm.license_templates import LicenseTemplate, default_templates

LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain"
    r"|creative\s+commons|cc[ -]by|cc0|gpl|apache"
)

# Words that are optional in notices, negations, and non-numeric qualifiers that identify a different license.
_STOP_WORDS = frozenset({"a", "an", "the", "of", "terms", "v", "version"})
_NEGATIONS = frozenset(
    {"not", "no", "non", "never", "nor", "without", "except", "isn", "aren"}
)
_QUALIFIERS = frozenset(
    {
        "nc",
        "nd",
        "sa",
        "noncommercial",
        "noderivatives",
        "sharealike",
        "lesser",
        "affero",
    }
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+?(?=[vV]\d)|[^\W\d_]+")
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s(?!\d)|\n\s*\n")
_CONTEXT_CHARS = 400
_COMPRESSION_LEVEL = 16
_BLOCK_CACHE_SIZE = 2048
# Skip templates that save less than this fraction of the bytes saved by the first matching template.
_RUNNER_UP_RATIO = 0.7

_RESULT_SCHEMA = """
    doc_id bigint, n_blocks bigint,
    findings array<struct<
        license: string, confirmed: boolean, start: bigint, stop: bigint, saved_bytes: bigint,
        missing: array<string>, added: array<string>
    >>
"""


class Finding(NamedTuple):
    license: str
    confirmed: bool
    start: int
    stop: int
    saved_bytes: int
    missing: list[str]
    added: list[str]

    def merit(self) -> tuple[int, bool]:
        """Return the ranking key: matching words minus differing words, with ties broken by ``confirmed``."""
        return (
            self.stop - self.start - 2 * len(self.added) - len(self.missing),
            self.confirmed,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    tolerance: float = 0.15,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, confirmed ``licenses``, the candidate block count and all ``findings`` for each input row.

    A finding has character offsets (``start``, ``stop``), the bytes its template saved, and the words ``missing`` from
    or ``added`` to the template, ignoring case, punctuation and stop words. Each list is limited to ``tolerance`` times
    the template's word count. A finding is ``confirmed`` unless the differences change a version or a condition, or the
    notice is negated. The first and last sentence of a custom template must match ``cues``, a lowercase regex.

    Null and empty texts have no findings, and long texts are scanned in full. Ties go to the earlier template. Results
    depend only on the text, so ``doc_id`` may be null or duplicated. Empty input returns an empty result.
    """
    templates, schema = (
        default_templates() if templates is None else list(templates)
    ), ddl_to_arrow_schema(_RESULT_SCHEMA)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _LicenseMatcher(templates, tolerance)
        keyword_pattern = re.compile(cues)
        for batch in batches:
            lowercase_texts = pc.ascii_lower(batch["text"])
            n_blocks = [0] * len(batch)
            findings = [[]] * len(batch)
            for row_idx in pc.indices_nonzero(
                pc.match_substring_regex(lowercase_texts, cues)
            ).to_pylist():
                text = lowercase_texts[row_idx].as_py()
                blocks = _find_candidate_blocks(text, keyword_pattern)
                n_blocks[row_idx] = len(blocks)
                findings[row_idx] = [
                    finding
                    for block in blocks
                    for finding in matcher.scan(text, *block)
                ]
            yield pa.record_batch([batch["doc_id"], n_blocks, findings], schema=schema)

    licenses = F.expr(
        "sort_array(array_distinct(filter(findings, finding -> finding.confirmed).license)) AS licenses"
    )
    return (
        select_id_and_text(docs)
        .mapInArrow(scan_batches, _RESULT_SCHEMA)
        .select("doc_id", licenses, "n_blocks", "findings")
    )


def _find_candidate_blocks(text: str, keyword_pattern: re.Pattern) -> list[list[int]]:
    """Return the start and stop offsets of sentences containing a keyword, merging nearby sentences into one block."""
    blocks = []
    for match in keyword_pattern.finditer(text):
        start, stop = (
            max(match.start() - _CONTEXT_CHARS, 0),
            match.end() + _CONTEXT_CHARS,
        )
        start = max(
            (
                boundary.end()
                for boundary in _SENTENCE_END_PATTERN.finditer(
                    text, start, match.start()
                )
            ),
            default=start,
        )
        stop = (
            boundary.start()
            if (boundary := _SENTENCE_END_PATTERN.search(text, match.end(), stop))
            else stop
        )
        if blocks and start - blocks[-1][1] < _CONTEXT_CHARS:
            blocks[-1][1] = stop
        else:
            blocks.append([start, stop])
    return blocks


def _extract_normalised_words(
    text: str, start: int, stop: int
) -> list[tuple[str, tuple[int, int]]]:
    """Tokenise lowercase text into ``(word, span)`` pairs, dropping stop words and normalising spelling."""
    matches = (
        match
        for match in _WORD_PATTERN.finditer(text, start, stop)
        if match[0] not in _STOP_WORDS
    )
    return [
        (match[0].replace("licenc", "licens").removesuffix(".0"), match.span())
        for match in matches
    ]


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words with padding, so that even three short words are long enough for Zstandard to look for matches."""
    return f"    {'    '.join(words)}        ".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data=raw_dict)


class _LicenseMatcher:
    """Per-task matcher with one compressor per template. Caches recent results, since most notices recur verbatim."""

    def __init__(self, templates: Sequence[LicenseTemplate], tolerance: float):
        self._tolerance = tolerance
        self._licenses = [template.license for template in templates]
        self._wordings = [
            [word for word, _ in _extract_normalised_words(text.lower(), 0, len(text))]
            for _, text in templates
        ]
        self._compressors = [
            _build_compressor(_encode_words(template_words))
            for template_words in self._wordings
        ]
        self._unaided = _build_compressor(_encode_words([]))
        self._stride = 2 * max([1, *map(len, self._wordings)])
        self._findings_in = lru_cache(_BLOCK_CACHE_SIZE)(self._findings_in)

    def scan(self, text: str, start: int, stop: int) -> list[Finding]:
        """Return the findings in one block. Long blocks are scanned in windows that overlap by more than any notice."""
        tokens = _extract_normalised_words(text, start, stop)
        words = tuple(word for word, _ in tokens)
        candidates = []
        for window_start in range(0, max(len(words) - self._stride, 1), self._stride):
            candidates += _shift_findings(
                self._findings_in(
                    words[window_start : window_start + 2 * self._stride]
                ),
                window_start,
            )
        covered_positions, findings = set(), []
        for finding in sorted(candidates, key=Finding.merit, reverse=True):
            if covered_positions.isdisjoint(span := range(finding.start, finding.stop)):
                covered_positions.update(span)
                is_negated = not _NEGATIONS.isdisjoint(
                    words[max(finding.start - 2, 0) : finding.start]
                )
                start = tokens[finding.start][1][0]
                stop = tokens[finding.stop - 1][1][1]
                findings.append(
                    finding._replace(
                        confirmed=finding.confirmed and not is_negated,
                        start=start,
                        stop=stop,
                    )
                )
        return sorted(findings, key=lambda finding: finding.start)

    def _findings_in(self, words: tuple[str, ...]) -> list[Finding]:
        """Find the best match in ``words``, then recurse on the words before and after it. Offsets are word indices."""
        if not words or not (best_match := self._winner(words)):
            return []
        before = self._findings_in(words[: best_match.start])
        after = self._findings_in(words[best_match.stop :])
        return [*before, best_match, *_shift_findings(after, best_match.stop)]

    def _winner(self, words: tuple[str, ...]) -> Finding | None:
        block = _encode_words(words)
        baseline_size = len(self._unaided.compress(block))
        savings = [
            baseline_size - len(compressor.compress(block))
            for compressor in self._compressors
        ]
        findings, min_saving = [], 1
        for template_idx in sorted(range(len(savings)), key=lambda i: -savings[i]):
            if savings[template_idx] >= min_saving and (
                finding := self._compare(template_idx, words, savings[template_idx])
            ):
                findings.append(finding)
                min_saving = findings[0].saved_bytes * _RUNNER_UP_RATIO
        return max(findings, key=Finding.merit, default=None)

    def _compare(
        self, template_idx: int, words: tuple[str, ...], saved_bytes: int
    ) -> Finding | None:
        template_words = self._wordings[template_idx]
        word_set = set(words)
        max_differences = self._tolerance * len(template_words)
        if sum(word not in word_set for word in template_words) > max_differences:
            return None
        matches = _find_densest_run(
            SequenceMatcher(
                None, template_words, words, autojunk=False
            ).get_matching_blocks()[:-1]
        )
        if not matches:
            return None
        start = matches[0].b
        stop = matches[-1].b + matches[-1].size
        alignment = {
            match.a + i: match.b + i for match in matches for i in range(match.size)
        }
        missing = [
            word for pos, word in enumerate(template_words) if pos not in alignment
        ]
        added = [
            words[pos]
            for pos in sorted(set(range(start, stop)).difference(alignment.values()))
        ]
        if max(len(missing), len(added)) > max_differences:
            return None
        changes_meaning = any(word[0].isdigit() for word in missing) or (
            _NEGATIONS | _QUALIFIERS
        ) & {*missing, *added}
        return Finding(
            self._licenses[template_idx],
            not changes_meaning,
            start,
            stop,
            saved_bytes,
            missing,
            added,
        )


def _shift_findings(findings: list[Finding], offset: int) -> list[Finding]:
    return [
        finding._replace(start=finding.start + offset, stop=finding.stop + offset)
        for finding in findings
    ]


def _find_densest_run(matches: list[Match]) -> list[Match]:
    """Return the run that maximises matched words minus gap words, excluding isolated matches far from the notice."""
    best_run, best_score, run, score = [], 0, [], 0
    for match in matches:
        score -= match.b - (run[-1].b + run[-1].size) if run else 0
        run, score = (
            ([*run, match], score + match.size) if score > 0 else ([match], match.size)
        )
        if score > best_score:
            best_run, best_score = run, score
    return best_run
