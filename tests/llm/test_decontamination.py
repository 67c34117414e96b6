"""Benchmark passages against a plain search, and the phrase index on its own."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fundflow.llm import decontamination
from fundflow.llm.phrase_index import FmIndex
from tests.llm.conftest import ODD_TEXTS, prose


def test_index_finds_every_occurrence():
    draw = random.Random(1)
    for kinds in (2, 3, 9, 40):
        symbols = np.array([draw.randrange(1, kinds) for _ in range(400)] * 3)
        index = FmIndex(symbols, kinds)
        for length in (1, 2, 5):
            starts = [draw.randrange(len(symbols) - length) for _ in range(20)]
            phrases = np.unique(np.array([symbols[s : s + length] for s in starts]), axis=0)
            found = sorted(zip(*(x.tolist() for x in index.search(phrases)), strict=True))
            windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
            assert found == [(p, i) for p, phrase in enumerate(phrases) for i in np.flatnonzero((windows == phrase).all(axis=1))]


#: Made-up test items: a long one, one shorter than a passage, one known word, repeats and rows without text or id.
ITEMS = [
    (1, "Which of these, if any, is the largest known moon of the planet Saturn?"),
    (2, "Largest known MOON"),
    (10, "zebra"),
    (10, "zebra"),
    (11, None),
    (None, "nobody asked this"),
]


@pytest.fixture()
def benchmark(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in ITEMS], "item_id long, text string, doc string")


def passages_by_hand(text: str | None, window: int = 10) -> tuple[int, int, list[str]]:
    words, hit, items = [w.decode() for w in decontamination.words_of(text or "")], set(), set()
    for name, item in ITEMS:
        asked = [w.decode() for w in decontamination.words_of(item or "")]
        size = min(window, len(asked))
        for start in range(len(asked) - size + 1 if asked else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == asked[start : start + size]:
                    hit.update(range(at, at + size))
                    items.update([str(name)] if name else [])
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_passages_by_definition(spark, benchmark, block_bytes):
    moon = "so: of these if any is the largest known\nmoon of the planet Mars -- largest known moon, ZEBRA!"
    texts = [*ODD_TEXTS, moon, moon * 3, "of these if any is the largest known", prose(50) + moon + prose(9), "nobody asked this twice"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    rows = decontamination.benchmark_passages(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = row.found
        assert (found.n_words, found.n_hit, found["items"]) == passages_by_hand(texts[row.doc.doc_id])
        assert sum(found.lengths) == found.n_hit


def test_passages_are_cut(spark, benchmark, no_documents):
    rows = [(1, "A zebra, and  the largest known moon."), (2, None), (3, "Nothing  here.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {r.doc_id: r.text for r in decontamination.without_passages(docs, benchmark).collect()}
    assert cut == {1: "A , and  the .", 2: None, 3: "Nothing  here."}
    assert decontamination.without_passages(no_documents, benchmark).count() == 0
    assert {r.found.n_hit for r in decontamination.benchmark_passages(docs, benchmark.limit(0)).collect()} == {0}
