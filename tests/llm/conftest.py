"""Small made-up documents for the tests of the training-data operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score double, kept boolean, digest string, Text_ string"
SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "st", "ed", "ow", "ck"],
    "de": ["sch", "ung", "ei", "ü", "tz", "ver", "ich", "auf"],
}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(words: int, lang: str = "en", seed: int = 0) -> str:
    """Invented words that look like ``lang``."""
    draw = random.Random(f"{lang}{seed}{words}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words)) + "."


#: Made-up rows: nulls, empty and blank texts, repeats, ties, odd characters and one long text.
ODD_TEXTS = [
    None,
    "",
    "  \n\t ",
    "one",
    "a b",
    prose(60),
    prose(60),
    prose(60, "de"),
    "<|endoftext|> ends, <|ENDOFTEXT|> too!",
    "naïve ÉTÉ 漢字 😀 ▁ a\x1fb\x00c\x85d",
    "x" * 3_000,
    prose(4_000, seed=3),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Every odd text, the last document twice, beside columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else "en", None, None, None, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
