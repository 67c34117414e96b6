"""Quality rules from how a public vocabulary takes to a text.

A vocabulary learned from ordinary writing spends few tokens on ordinary
writing.  Three measures of the encoded text show what is not: characters
per token (fertility), the share of tokens that spell out single bytes
(byte fallback), and the entropy of the tokens used.  Each script has its own
bands, because vocabularies cover scripts unevenly.  Short or repetitive
texts are turned away before that by two base rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundflow.llm.texts import whole_text

#: Words per window of the repetition rule.
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: What separates words.
SEPARATORS = " \t\n\v\f\r"

#: First and last code point of each script's letters, as told apart by the bands.
SCRIPTS = {
    "latin": (0x41, 0x24F),
    "greek": (0x370, 0x3FF),
    "cyrillic": (0x400, 0x52F),
    "hebrew": (0x590, 0x5FF),
    "arabic": (0x600, 0x6FF),
    "devanagari": (0x900, 0x97F),
    "thai": (0xE00, 0xE7F),
    "kana": (0x3040, 0x30FF),
    "han": (0x4E00, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}


@dataclass(frozen=True)
class Band:
    """What accepted texts keep to."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    #: Entropy in bits, as a share of the most that a text of so many tokens can have.
    min_entropy_share: float


#: Bands by language label, then by script for texts whose language is unknown or not listed.
#: Ordinary prose (the first articles of the Universal Declaration of Human Rights) has 4.1 characters per token in
#: English, 2.9 in German, 2.7 in French and 2.8 in Spanish.  The lower bounds are less than half of that, so texts full
#: of names, jargon or coined words stay; what is spelt out almost character by character, such as symbol runs, does not.
BANDS = {
    "en": Band(1.4, 8.0, 0.10, 0.45),
    "de": Band(1.2, 9.0, 0.10, 0.45),
    "fr": Band(1.2, 8.0, 0.10, 0.45),
    "es": Band(1.2, 8.0, 0.10, 0.45),
    "latin": Band(1.2, 9.0, 0.15, 0.45),
    "greek": Band(0.7, 6.0, 0.30, 0.40),
    "cyrillic": Band(1.2, 7.0, 0.15, 0.45),
    "other": Band(0.25, 6.0, 0.95, 0.30),
}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy_share double, script string"
)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[SentencePieceProcessor, np.ndarray]:
    """The vocabulary at ``path`` and which of its ids stand for single bytes."""
    pieces = SentencePieceProcessor(model_file=path)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + (codes[k : k + n] ^ (codes[k : k + n] >> np.uint64(31)))
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(rolled, twice)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:n] += starts
    edges[window : window + n] -= starts
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(SEPARATORS)]
    return len(lines) - len(set(lines))


def script_of(text: str) -> str:
    """The script most letters of ``text`` belong to; ``none`` without letters of a known script."""
    if text.isascii():
        return "latin" if any(c.isalpha() for c in text) else "none"
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    counts = {name: int(np.count_nonzero((codes >= low) & (codes <= high))) for name, (low, high) in SCRIPTS.items()}
    best = max(counts, key=counts.__getitem__)
    return best if counts[best] else "none"


def measured(text: Column, vocabulary: str) -> Column:
    """All measures of a text column that holds no null, as a struct."""

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        pieces, is_byte = load_pieces(vocabulary)
        return pd.DataFrame(
            [_measures(text, pieces, is_byte) for text in texts],
            columns=[c.split()[0] for c in MEASURES.split(", ")],
        )

    return measure(text)


def _measures(text: str, pieces: SentencePieceProcessor, is_byte: np.ndarray) -> tuple:
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, SEPARATORS))
    ids = np.array(pieces.encode(text), dtype=np.uint16 if len(is_byte) <= 1 << 16 else np.int32)
    n = len(ids)
    ordered = np.sort(ids)
    edges = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    shares = np.diff(edges, prepend=0, append=n) / max(n, 1)
    most = np.log2(min(n, len(is_byte))) if n > 1 else 1.0
    return (
        len(words),
        word_chars,
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
        n,
        word_chars / max(n, 1),
        np.count_nonzero(is_byte[ids]) / max(n, 1),
        float(-(shares * np.log2(shares)).sum() / most) if n else 0.0,
        script_of(text),
    )


def within_band(measures: Column, lang: Column, bands: Mapping[str, Band] = BANDS) -> Column:
    """Whether a text keeps to the band of its language, or else of its script."""
    script, other = measures["script"], bands["other"]
    known = F.when(lang.isin(*bands), lang).when(script.isin(*bands), script).otherwise(F.lit("other"))

    def holds(band: Band) -> Column:
        return (
            measures["chars_per_token"].between(band.min_chars_per_token, band.max_chars_per_token)
            & (measures["byte_share"] <= band.max_byte_share)
            & (measures["entropy_share"] >= band.min_entropy_share)
        )

    verdict = F.when(known == "other", holds(other))
    for name, band in bands.items():
        verdict = verdict.when(known == name, holds(band))
    return verdict


def fertility_verdicts(
    docs: DataFrame,
    vocabulary: str,
    bands: Mapping[str, Band] = BANDS,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """``docs`` as struct ``doc`` beside struct ``found``: the measures, base_failed and kept.

    A null text counts as empty, and an empty text fails the base rules (no
    words).  Rows are judged one by one, repeated rows alike; an empty table
    gives no rows.  Columns of ``docs`` stay inside ``doc``, so their names
    never clash with those of the measures.  A null or unlisted ``lang``
    leaves the choice of the band to the script.
    """
    judged = docs.select(F.struct("*").alias("doc"), measured(whole_text(docs), vocabulary).alias("found"))
    found = F.col("found")
    failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"])
    kept = ~failed & within_band(found, F.col("doc.lang"), bands)
    return judged.withColumn("found", found.withField("base_failed", failed).withField("kept", kept))


def well_formed(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents that pass all rules, with the columns of ``docs``."""
    return fertility_verdicts(docs, vocabulary).where("found.kept").select("doc.*")
