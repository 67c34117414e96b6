"""Stretches of text that repeat the same words over and over, found on the text's grammar.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new
symbol until no pair is left twice.  A run lies within the words that some
symbol stands for, across the border between its two halves.  So runs are
searched once per symbol, around that border, and then carried to all places
of the symbol in the text.  A run that a symbol's end cuts off there is part
of a longer one found at a greater symbol, into which it is merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.texts import whole_text

#: Fewest words of a run, and fewest times that its period fits into it.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Candidate periods compared at once.
COMPARED = 1 << 20
#: Modulus and base of the checksums that candidates are compared by.
PRIME, BASE = (1 << 31) - 1, 1_000_003

FOUND = "n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"


@dataclass
class Borders:
    """Ranges of words and the border within each, with all places where the same words stand."""

    begin: list[int] = field(default_factory=list)
    border: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    places: list[list[int]] = field(default_factory=list)

    def add(self, begin: int, border: int, end: int, places: list[int]) -> None:
        if end - begin >= LEAST_WORDS:
            self.begin.append(begin)
            self.border.append(border)
            self.end.append(end)
            self.places.append(places)


def grammar_borders(words: np.ndarray, stretches: np.ndarray) -> Borders:
    """The borders within all symbols that Re-Pair makes of ``words``, and between those that are left.

    ``stretches`` holds where each part begins that is not joined to the words before, and the end.
    """
    symbols, n = words.tolist(), len(words)
    first_new = max(symbols) + 1
    sizes: list[int] = []
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    for start in stretches[:-1].tolist():
        before[start] = -1
    for end in stretches[1:].tolist():
        after[end - 1] = -1
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, j in enumerate(after):
        if j >= 0:
            places[symbols[i], symbols[j]].append(i)
    counts = defaultdict(int, {pair: len(at) for pair, at in places.items()})
    # Of equally frequent pairs the one seen first is next, which keeps the grammar shallow.
    serial = count()
    queue = [(-c, next(serial), pair) for pair, c in counts.items() if c > 1]
    heapify(queue)
    found = Borders()

    def size(symbol: int) -> int:
        return 1 if symbol < first_new else sizes[symbol - first_new]

    while queue:
        negative, _, pair = heappop(queue)
        if counts[pair] != -negative:
            if counts[pair] > 1:
                heappush(queue, (-counts[pair], next(serial), pair))
            continue
        left, right = pair
        new, made, grown = first_new + len(sizes), [], {}
        for i in places.pop(pair):
            j = after[i]
            if j < 0 or symbols[i] != left or symbols[j] != right:
                continue
            h, k = before[i], after[j]
            if h >= 0:
                counts[symbols[h], left] -= 1
                joined = symbols[h], new
                counts[joined] += 1
                places[joined].append(h)
                grown[joined] = None
            if k >= 0:
                counts[right, symbols[k]] -= 1
                joined = new, symbols[k]
                counts[joined] += 1
                places[joined].append(i)
                grown[joined] = None
                before[k] = i
            symbols[i], symbols[j], after[i] = new, -1, k
            made.append(i)
        counts[pair] = 0
        for joined in grown:
            if counts[joined] > 1:
                heappush(queue, (-counts[joined], next(serial), joined))
        sizes.append(size(left) + size(right))
        found.add(made[0], made[0] + size(left), made[0] + sizes[-1], made)

    for start, end in zip(stretches[:-1].tolist(), stretches[1:].tolist(), strict=True):
        edges = []
        while start >= 0:
            edges.append(start)
            start = after[start]
        edges.append(end)
        halves = [(0, len(edges) - 1)]
        while halves:
            low, high = halves.pop()
            if high - low > 1:
                middle = (low + high) // 2
                found.add(edges[low], edges[middle], edges[high], [edges[low]])
                halves += [(low, middle), (middle, high)]
    return found


def _agreeing(words: np.ndarray, a: int, b: int, most: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, up to ``most``."""
    done, step = 0, 64
    while done < most:
        step = min(step, most - done)
        differ = words[a + done : a + done + step] != words[b + done : b + done + step]
        if differ.any():
            return done + int(differ.argmax())
        done += step
        step *= 2
    return most


def _runs_after(words: np.ndarray, begin: np.ndarray, border: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(range, start, end, period) of runs with at least two periods after the border of each range."""
    n = len(words)
    powers = np.ones(n + 1, dtype=np.int64)
    done = 1
    while done <= n:
        powers[done : 2 * done] = powers[: n + 1 - done][:done] * (int(powers[done - 1]) * BASE % PRIME) % PRIME
        done *= 2
    sums = np.concatenate([[0], np.cumsum((words + 1) * powers[:n] % PRIME) % PRIME])
    backward = words[::-1]
    longest = np.minimum((end - border) // 2, (end - begin) // LEAST_PERIODS)
    block = np.cumsum(longest) // COMPARED
    for which in np.split(np.arange(len(begin)), np.flatnonzero(np.diff(block)) + 1):
        many = longest[which]
        of = np.repeat(which, many)
        period = np.arange(1, len(of) + 1) - np.repeat(np.cumsum(many) - many, many)
        a = border[of]
        once, twice = sums[a + period] - sums[a], sums[a + 2 * period] - sums[a + period]
        equal = once % PRIME * powers[period] % PRIME == twice % PRIME
        of, period = of[equal], period[equal]
        edges = np.flatnonzero(np.diff(of, prepend=-1, append=-1))
        for i, j in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            r = int(of[i])
            low, middle, high = int(begin[r]), int(border[r]), int(end[r])
            while i < j:
                q = int(period[i])
                further = _agreeing(words, middle, middle + q, high - middle - q)
                if further < q:
                    i += 1
                    continue
                stop = middle + q + further
                start = middle - _agreeing(backward, n - middle, n - middle - q, middle - low)
                if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    yield r, start, stop, q
                # Within this run, all further periods are multiples of this one.
                i += int(np.searchsorted(period[i:j], (stop - middle) // 2, "right"))


def runs_of(words: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in ``words``, by start and period; see ``grammar_borders``."""
    found, n = grammar_borders(words, stretches), len(words)
    begin, border, end = (np.array(x, dtype=np.int64) for x in (found.begin, found.border, found.end))
    local = list(_runs_after(words, begin, border, end))
    mirrored = _runs_after(words[::-1], n - end, n - border, n - begin)
    local += [(r, n - stop, n - start, q) for r, start, stop, q in mirrored]
    # Of the places of a symbol, the first is where its runs were found.
    moved = [np.zeros((0, 3), dtype=np.int64)]
    for r, start, stop, q in dict.fromkeys(local):
        shift = np.array(found.places[r]) - found.begin[r]
        moved.append(np.stack([start + shift, stop + shift, np.full(len(shift), q)], axis=1))
    start, stop, q = np.concatenate(moved).T
    by = np.lexsort((-stop, start, q))
    start, stop, q = start[by], stop[by], q[by]
    # Of runs with one period, those within another are parts of it.
    reach = stop + q * (n + 1)
    whole = reach > np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]])
    start, stop, q = start[whole], stop[whole], q[whole]
    by = np.lexsort((q, start))
    return np.stack([start, stop - start, q], axis=1)[by]


def found_runs(texts: pd.Series) -> pd.DataFrame:
    """The runs of every text, and the text with each run's first period alone."""
    words = [t.encode("utf-8", "replace").split() for t in texts]
    n_words = np.array([len(w) for w in words], dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(n_words)])
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, begins[-1])
    # In a run, every pair of neighbouring words occurs once less than its period fits in, or more.
    doc = np.repeat(np.arange(len(words)), n_words)
    joined = doc[1:] == doc[:-1]
    _, kind, often = np.unique((doc[:-1] * len(numbers) + ids[:-1]) * len(numbers) + ids[1:], return_inverse=True, return_counts=True)
    joined &= often[kind] >= LEAST_PERIODS - 1
    edges = np.flatnonzero(np.diff(joined.astype(np.int8), prepend=0, append=0))
    first, last = edges[::2], edges[1::2] + 1
    long = last - first >= LEAST_WORDS
    first, last = first[long], last[long]
    runs = [np.zeros((0, 3), dtype=np.int64)] * len(words)
    collapsed = []
    bounds = np.searchsorted(first, begins)
    for d, (i, j) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if i < j:
            place = np.concatenate([np.arange(a, b) for a, b in zip(first[i:j], last[i:j], strict=True)]) - begins[d]
            stretches = np.concatenate([[0], np.cumsum(last[i:j] - first[i:j])])
            runs[d] = runs_of(ids[begins[d] + place], stretches)
            runs[d][:, 0] = place[runs[d][:, 0]]
        collapsed.append(b" ".join(_first_periods(words[d], runs[d])).decode())
    return pd.DataFrame(
        {
            "n_words": n_words,
            "starts": [r[:, 0] for r in runs],
            "lengths": [r[:, 1] for r in runs],
            "periods": [r[:, 2] for r in runs],
            "collapsed": collapsed,
        }
    )


def _first_periods(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    if not len(runs):
        return words
    changes = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(changes, runs[:, 0] + runs[:, 2], 1)
    np.add.at(changes, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(changes[:-1]) == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as column ``doc``, its runs as column ``runs`` and the text without repeats.

    Words are separated by ASCII white space.  A run is a stretch of at least
    6 words in which words one period apart are equal, that neither neighbour
    continues, and that holds its smallest period four times or more.  ``runs``
    lists start (word number from 0), length and period, by start and period.
    ``collapsed`` joins the words by single spaces, leaving out those that a
    run repeats.  A null or empty text has no words and no runs; repeated rows
    are searched one by one; an empty table gives no rows.
    """

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return found_runs(texts)

    found = docs.select(F.struct(*docs.columns).alias("doc"), search(whole_text(docs)).alias("found"))
    zipped = F.arrays_zip("found.starts", "found.lengths", "found.periods")
    runs = zipped.cast("array<struct<start:bigint, length:bigint, period:bigint>>")
    return found.select("doc", "found.n_words", runs.alias("runs"), "found.collapsed")


def most_repeated(runs: Column) -> Column:
    """The run that holds its period most often; of equal ones the first, null without runs."""
    none = F.lit(None).cast("struct<start:bigint, length:bigint, period:bigint>")

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, none, better)


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` by doc_id: how many runs, the one repeated most, and checksums of all runs and the text."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    counted = found.withColumn("best", most_repeated(F.col("runs")))
    return counted.select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
