"""Small test corpora. All texts, languages and addresses are synthetic."""

from __future__ import annotations

import re
from random import Random

SYLLABLES = {
    "north": ["sk", "or", "vin", "ald", "rik", "en", "gru", "st"],
    "south": ["la", "mi", "ño", "ta", "pé", "cu", "zo", "a"],
    "east": ["жи", "ко", "ва", "ну", "ст", "ор", "ли", "я"],
}

# Input column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "digest",
    "row",
    "score",
    "n_words",
    "shingle",
    "length",
    "start",
    "count",
    "line",
    "_key_hash",
]


def generate_words(rng: Random, n: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 3, 4])))
        for _ in range(n)
    ]


def generate_prose(rng: Random, n_words: int, language: str = "north") -> str:
    """Generate paragraphs of random sentences that are unlikely to repeat across calls."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 8, 2], k=n_words)
    text = "".join(
        word + sep
        for word, sep in zip(generate_words(rng, n_words, language), separators)
    ).rstrip(" ,.\n")
    return re.sub(r"(?:^|\.\s)\w", lambda match: match[0].upper(), text) + "."


def generate_low_quality_text(rng: Random) -> str:
    """Generate one of several kinds of low-quality text unsuitable for training."""
    words = generate_words(rng, rng.randrange(60, 200))
    return rng.choice(
        [
            " ".join(word + rng.choice("#$%*") * 3 for word in words),
            " | ".join(word for word in words if len(word) > 4),
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(word for word in words[:6] for _ in range(20)),
        ]
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and very long texts, null and duplicate ids, duplicate rows and unusual characters."""
    rng = Random(0)
    shared_text = generate_prose(rng, 70)
    long_text = generate_prose(rng, 30_000)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (-4, "12 + 3 = 15 …"),
        (-5, "Word"),
        (-6, "word\n"),
        (-7, "a\x00b 😺 É é x y \u0085 İ ß it's <|endoftext|>"),
        (-8, "x" * 300_000),
        (-9, long_text),
        (2**62, f"{long_text} And one more."),
        (None, None),
        (None, shared_text),
        (None, shared_text),
        *[(-10, shared_text)] * 3,
        (-10, generate_prose(rng, 70)),
        (-11, f"Before it: {shared_text}"),
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def sort_rows(rows) -> list:
    """Sort rows with nulls first, matching the order of ``tests.support.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
