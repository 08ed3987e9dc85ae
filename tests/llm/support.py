"""Synthetic text generation and reference implementations for tests."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

LABELS_SCHEMA = "doc_id long, toxic int"

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def random_text(rng: Random, num_words: int, max_syllables: int = 3) -> str:
    """Generate ``num_words`` random words of up to ``max_syllables`` syllables each."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^ \t-\r]+", lowercased)
