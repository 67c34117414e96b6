"""Language identification by cross-parsing.

For each language a suffix automaton is built over a sample of labelled text.
An unknown text is cut from left to right into phrases, each the longest
match found in that sample.  Text in the sample's language needs few, long
phrases; the language that needs fewest wins.  Phrases count by the
bits it takes to point into the sample, so samples of unlike length compare.
"""

from __future__ import annotations

import unicodedata
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.texts import passage, whole_text
from fundflow.llm.word_encoder import groups

#: Characters of labelled text that each language's automaton holds, and the most taken from one document.
SAMPLE_CHARS = 40_000
DOCUMENT_CHARS = 1_000
#: Languages learned, those with most distinct labelled texts first.
MAX_LANGUAGES = 500
#: A text is parsed in pieces of this length, each beginning a phrase, so that long texts parse side by side.
PIECE = 1_024
#: Characters parsed side by side.
LOCKSTEP_CHARS = 2_000_000

OTHER, GAP = 0, 1


def plain(text: str) -> str:
    """Lower-cased letters and marks of ``text``, with one blank for anything between words."""
    letters = "".join(c if c.isalpha() or unicodedata.category(c)[0] == "M" else " " for c in text.lower())
    return " ".join(letters.split())


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions by symbol from each state of the automaton of all substrings of ``codes``; state 0 is the root."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in following[at]:
            following[at][code] = new
            at = link[at]
        if at >= 0:
            target = following[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                clone = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = clone
                while at >= 0 and following[at].get(code) == target:
                    following[at][code] = clone
                    at = link[at]
        last = new
    return following


def interleaved(following: list[dict[int, int]], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transitions in rows that overlap where others have gaps: base per state, and owner and target per place.

    A state's transition by a symbol lies at its base plus the symbol, if the
    state owns that place.  So only transitions that exist take room.
    """
    cells: dict[int, tuple[int, int]] = {}
    base, place, fewest = np.zeros(len(following), dtype=np.int64), 0, 2
    # States with many transitions come first; those with one fill the gaps from the beginning.
    for state in sorted(range(len(following)), key=lambda s: -len(following[s])):
        steps = following[state]
        if len(steps) < fewest:
            place, fewest = 0, 0
        low = min(steps, default=0)
        place = max(place, low) if len(steps) > 1 else place
        while place in cells or place < low or any(place - low + c in cells for c in steps):
            place += 1
        base[state] = place - low
        cells.update((place - low + c, (state, to)) for c, to in steps.items())
    size = max(max(cells, default=0), int(base.max())) + symbols + 1
    owner, target = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int64)
    if cells:
        owner[list(cells)], target[list(cells)] = np.array(list(cells.values())).T
    return base, owner, target


@dataclass
class CrossParser:
    """Automata of several languages side by side, and the symbols they read.

    States and places are numbered over all languages; ``first`` holds the
    state after a phrase's first symbol, for each language and symbol.
    """

    languages: list[str]
    letters: str
    pointer_bits: np.ndarray
    first: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, str]) -> CrossParser:
        """Build the automata from plain text per language."""
        letters = "".join(sorted(set("".join(samples.values())) - {" "}))
        symbol = {c: i + 2 for i, c in enumerate(letters)} | {" ": GAP}
        first, tables, states, places = [], [], 0, 0
        for text in samples.values():
            following = suffix_automaton([symbol[c] for c in text])
            # A symbol that the sample lacks is a phrase of its own: from the added last state, nothing goes on.
            row = np.full(len(letters) + 2, len(following), dtype=np.int64)
            row[list(following[0])] = list(following[0].values())
            base, owner, target = interleaved([*following, {}], len(letters) + 2)
            first.append(row + states)
            tables.append((base + places, np.where(owner < 0, -1, owner + states), target + states))
            states, places = states + len(base), places + len(owner)
        base, owner, target = (np.concatenate([np.zeros(0, int), *(t[i] for t in tables)]).astype(np.int32) for i in range(3))
        bits = np.array([np.log2(max(len(t), 2)) for t in samples.values()])
        return cls(list(samples), letters, bits, np.array(first, dtype=np.int32).reshape(len(first), len(letters) + 2), base, owner, target)

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all texts, lower-cased, one after another, where each text ends, and its number of letters."""
        lowered = [t.lower() for t in texts]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), dtype="<u4")
        table, is_letter = self._tables()
        out = table[codes]
        ends = np.cumsum([len(t) for t in lowered])
        letters = np.diff(np.concatenate([[0], np.cumsum(is_letter[codes])])[np.concatenate([[0], ends])])
        gap = out == GAP
        repeated = np.zeros(len(out), dtype=bool)
        repeated[1:] = gap[1:] & gap[:-1]
        kept = np.concatenate([[0], np.cumsum(~repeated)])
        return out[~repeated], kept[ends], letters

    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of every character, and whether it is a letter and not only a mark."""
        if not hasattr(self, "_by_code"):
            table, is_letter = np.full(0x110000, GAP, dtype=np.int32), np.zeros(0x110000, dtype=bool)
            for code in range(0x32400):
                kind = unicodedata.category(chr(code))[0]
                if kind in "LM":
                    table[code], is_letter[code] = OTHER, kind == "L"
            table[[ord(c) for c in self.letters]] = np.arange(len(self.letters)) + 2
            self._by_code = table, is_letter
        return self._by_code

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases needed per text and language, and each text's number of letters."""
        symbols, ends, letters = self.symbols(texts)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        pieces = -(-(ends - starts) // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        first = np.repeat(starts - PIECE * np.concatenate([[0], np.cumsum(pieces)[:-1]]), pieces)
        begin = first + PIECE * np.arange(len(owner))
        size = np.minimum(PIECE, ends[owner] - begin)
        order = np.argsort(-size, kind="stable")
        begin, size, owner = begin[order], size[order], owner[order]
        state = self.first[:, symbols[begin]] if len(begin) else self.first[:, :0]
        count = np.zeros(state.shape, dtype=np.int32)
        for i in range(1, int(size[0]) if len(size) else 0):
            active = int(np.searchsorted(-size, -i, side="left"))
            here = symbols[begin[:active] + i]
            before = state[:, :active]
            place = self.base.take(before) + here
            ends_here = self.owner.take(place) != before
            count[:, :active] += ends_here
            state[:, :active] = np.where(ends_here, self.first[:, here], self.target.take(place))
        out = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        for k in range(len(self.languages)):
            out[:, k] = np.bincount(owner, weights=count[k] + 1, minlength=len(texts))
        return out, letters


def labelled_samples(docs: DataFrame, sample_chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Plain text per language, from a bounded sample of the labelled rows of ``docs``.

    Every language gives about ``sample_chars`` characters, from documents
    chosen by a hash of their text; the driver never holds more.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    wanted = 4 * sample_chars / DOCUMENT_CHARS
    # Copies of a text are drawn or left out together, so only distinct texts count.
    distinct = labelled.select("lang", F.xxhash64("text").alias("digest")).distinct()
    sizes = distinct.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES)
    # A row per language, so it goes to the texts: languages are far too uneven to deal texts out by them.
    share = F.broadcast(sizes.select("lang", (F.lit(wanted) / F.col("n")).alias("share")))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.join(share, "lang").where(draw < F.col("share"))
    found: dict[str, list[str]] = {}
    for row in chosen.select("lang", passage(F.col("text"), DOCUMENT_CHARS).alias("text")).distinct().collect():
        found.setdefault(row.lang, []).append(row.text)
    samples = {}
    for lang in sorted(found):
        text = " ".join(plain(t) for t in sorted(found[lang], key=_shuffled))[:sample_chars]
        if text.strip():
            samples[lang] = text
    return samples


def _shuffled(text: str) -> tuple[int, str]:
    """Sort key for an order that has nothing to do with the wording."""
    return zlib.crc32(text.encode()), text


def _judge(parser: CrossParser, texts: list[str]) -> list[tuple[str, float]]:
    phrases, letters = parser.phrases(texts)
    # A phrase costs as many bits as it takes to point into the sample it is found in.
    costs = phrases * parser.pointer_bits
    out = []
    for cost, n in zip(costs, letters, strict=True):
        if not n or not len(cost):
            out.append(("und", 0.0))
            continue
        best = int(np.argmin(cost))
        rest = np.delete(cost, best)
        out.append((parser.languages[best], float(1 - cost[best] / rest.min()) if len(rest) else 1.0))
    return out


def predicted_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """doc_id, lang_pred and score for each document, from its whole text alone.

    ``score`` is how much cheaper the winner's parse is than the runner-up's
    (0 to 1).  A null text and one without letters give ``und`` and 0; so does
    every text when nothing was learned.  Ties go to the first language by
    name.  Repeated rows are judged alike, an empty table gives no rows, and
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [row for group in groups(texts, LOCKSTEP_CHARS) for row in _judge(shared.value, group)]
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.select("doc_id", predict(whole_text(docs)).alias("found")).select("doc_id", "found.*")


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """Learn from the labelled rows and predict the language of every document."""
    return predicted_languages(docs, CrossParser.learn(labelled_samples(labelled, sample_chars)))
