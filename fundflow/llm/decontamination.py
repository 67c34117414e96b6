"""Benchmark passages found in training documents, and removed from them.

Every batch of documents is indexed as one shard (``phrase_index``).  All
passages of a fixed number of words from the benchmark items are then searched
in the shard together, and the words they cover merge into spans to remove.
"""

from __future__ import annotations

import re
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.phrase_index import FmIndex
from fundflow.llm.texts import whole_text
from fundflow.session import stored

#: Benchmark text that is searched for at once; a larger benchmark takes several passes.
BLOCK_BYTES = 4 * 1024 * 1024

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Symbols of words outside the benchmark and of document ends, and the first one of a benchmark word.
OTHER, FIRST_WORD = 1, 2

FOUND = "n_words long, n_hit long, items array<string>, starts array<long>, lengths array<long>"


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class Phrases:
    """All passages of ``window`` words from benchmark items; a shorter item is one passage."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.names = sorted({name for name, _ in items if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for name, text in items:
            ids = [self.words.setdefault(w, FIRST_WORD + len(self.words)) for w in words_of(text or "")]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                owners.setdefault(tuple(ids[i : i + size]), set()).update([number[name]] if name is not None else [])
        by_size: dict[int, list[tuple[int, ...]]] = {}
        for phrase in owners:
            by_size.setdefault(len(phrase), []).append(phrase)
        #: For each length: the phrases, how many items hold each, and these items one after another.
        self.groups = []
        for phrases in by_size.values():
            held = [owners[p] for p in phrases]
            counts = np.array([len(h) for h in held])
            self.groups.append((np.array(phrases), counts, np.fromiter(chain.from_iterable(held), np.int64, counts.sum())))

    def found_in(self, texts: pd.Series, earlier: pd.DataFrame | None) -> pd.DataFrame:
        """The passages in each text, with those that ``earlier`` passes found."""
        words = [words_of(t) for t in texts]
        n_words = np.array([len(w) for w in words], dtype=np.int64)
        for w in words:
            w.append(b"")
        begins = np.concatenate([[0], np.cumsum(n_words + 1)])
        ids = np.fromiter(map(self.words.get, chain.from_iterable(words), repeat(OTHER)), np.int64, begins[-1])
        del words
        # Of neighbouring words outside the benchmark, one is enough to part those around them.
        place = np.flatnonzero((ids != OTHER) | (np.concatenate([[OTHER], ids[:-1]]) != OTHER))
        changes = np.zeros(begins[-1] + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        index = FmIndex(ids[place], FIRST_WORD + len(self.words)) if len(place) else None
        for phrases, counts, holders in self.groups if index else []:
            which, at = index.search(phrases)
            start = place[at]
            np.add.at(changes, start, 1)
            np.add.at(changes, start + phrases.shape[1], -1)
            hits = np.unique(np.stack([np.searchsorted(begins, start, "right") - 1, which], axis=1), axis=0)
            many = counts[hits[:, 1]]
            first = (np.cumsum(counts) - counts)[hits[:, 1]]
            held = np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)
            pairs.append(np.stack([np.repeat(hits[:, 0], many), holders[held]], axis=1))
        items: dict[int, set[str]] = {}
        for doc, item in np.unique(np.concatenate(pairs), axis=0).tolist():
            items.setdefault(doc, set()).add(self.names[item])
        if earlier is not None:
            for doc, row in enumerate(earlier.itertuples(index=False)):
                items.setdefault(doc, set()).update(row.items)
                np.add.at(changes, begins[doc] + row.starts, 1)
                np.add.at(changes, begins[doc] + row.starts + row.lengths, -1)
        covered = np.cumsum(changes) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], covered]).astype(np.int8)))
        starts, lengths = edges[::2], np.diff(edges)[::2]
        doc_of = np.searchsorted(starts, begins)
        hit = np.concatenate([[0], np.cumsum(lengths)])[doc_of]
        shifted = starts - np.repeat(begins[:-1], np.diff(doc_of))
        spans = list(zip(doc_of[:-1].tolist(), doc_of[1:].tolist(), strict=True))
        return pd.DataFrame(
            {
                "n_words": n_words,
                "n_hit": np.diff(hit),
                "items": [sorted(items.get(i, ())) for i in range(len(texts))],
                "starts": [shifted[a:b] for a, b in spans],
                "lengths": [lengths[a:b] for a, b in spans],
            }
        )


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``docs`` as column ``doc``, with the benchmark words in its text as column ``found``.

    ``found`` holds n_words, n_hit (words inside any passage of ``window``
    benchmark words, or inside a whole shorter item), items (ids of the items
    with such passages, sorted as text), and the starts and lengths of the
    spans that these words form.  A null text has no words.  Benchmark rows
    that repeat an item_id are one item; words of one without an id count as
    hit, but it is not listed.  Without benchmark items nothing is hit, and an
    empty table of documents gives no rows.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").alias("passage"))
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    blocks = size // block_bytes + 1
    result = docs.select(F.struct(*docs.columns).alias("doc"), whole_text(docs).alias("text"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "passage"), F.lit(blocks)) == block)
        phrases = Phrases([tuple(r) for r in part.collect()], window)
        result = result.select("doc", "text", _searched(phrases, first=block == 0).alias("found"))
        if block + 1 < blocks:
            result = stored(result, "searched-passages")
    return result.select("doc", "found")


def _searched(phrases: Phrases, first: bool) -> Column:
    if first:

        @F.pandas_udf(FOUND)
        def search(texts: pd.Series) -> pd.DataFrame:
            return phrases.found_in(texts, None)

        return search("text")

    @F.pandas_udf(FOUND)
    def search_on(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
        return phrases.found_in(texts, found)

    return search_on("text", "found")


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with all benchmark passages cut from the texts; texts without any stay as they are."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([cut_words(*row) for row in zip(texts, starts, lengths, strict=True)], dtype=object)

    found = benchmark_passages(docs, benchmark, window)
    text = F.when(F.col("found.n_hit") > 0, cut("doc.text", "found.starts", "found.lengths")).otherwise(F.col("doc.text"))
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def cut_words(text: str | None, starts: np.ndarray, lengths: np.ndarray) -> str | None:
    """``text`` without the given spans of words, nor what stands between the words of a span."""
    if not len(starts):
        return text
    places = [m.span() for m in WORD.finditer(text)]
    kept, end = [], 0
    for start, length in zip(starts, lengths, strict=True):
        kept.append(text[end : places[start][0]])
        end = places[start + length - 1][1]
    return "".join([*kept, text[end:]])
