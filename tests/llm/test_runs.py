"""Periodic runs against a comparison of all words at every distance."""

from __future__ import annotations

import random

import pandas as pd

from fundflow.llm.periodic_runs import found_runs, periodic_runs, run_digests
from tests.llm.conftest import ODD_TEXTS


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    periods = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                periods.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in periods.items())


def test_runs_by_definition():
    draw = random.Random(3)
    texts = [" ".join(["x"] * 500), " ".join(["a b c"] * 3), " ".join(["a b c"] * 4)]
    for _ in range(600):
        words = []
        for _ in range(draw.randint(0, 6)):
            words += draw.choices("abcde"[: draw.randint(1, 5)], k=draw.randint(1, 7)) * draw.randint(1, 9)
        texts.append(" ".join(words))
    found = found_runs(pd.Series(texts))
    for text, row in zip(texts, found.itertuples(index=False), strict=True):
        words = text.split()
        runs = runs_by_hand(words)
        assert list(zip(row.starts, row.lengths, row.periods, strict=True)) == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_run_tables(spark, odd_documents, no_documents):
    repeating = spark.createDataFrame([(50, "go on " * 5 + "x x x x x x x")], "doc_id long, text string")
    best = run_digests(periodic_runs(repeating)).first()
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (2, 10, 7, 1, 7000)
    assert periodic_runs(repeating).first().collapsed == "go on x"
    rows = periodic_runs(odd_documents).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert {(r.n_words, r.collapsed) for r in rows if r.doc.doc_id < 3} == {(0, "")}
    assert all(r.best is None for r in run_digests(periodic_runs(odd_documents)).selectExpr("start AS best").collect())
    assert run_digests(periodic_runs(no_documents)).count() == 0
