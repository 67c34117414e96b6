"""Licence detection by template markup.

A template is the whole wording of a licence, or of the notice that puts a work
under it, in plain words with three kinds of markup: ``[words]`` may be left
out, ``{n}`` stands for up to ``n`` words of any kind, such as a holder's name,
and ``<words>`` at the beginning keeps the template from texts that hold these
words.  Each template is compiled into a small
automaton over words, which accepts a stretch of text only if all mandatory
words are there, exactly and in order.  Beside the templates, plain phrases
can be counted wherever their words stand in a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.texts import whole_text

#: Phrases that name a licence by themselves, and the label each stands for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_BSD_OPENING = "redistribution and use in source and binary forms"
_BSD_CONDITIONS = (
    f"{_BSD_OPENING} with or without modification are permitted provided that the following conditions are met [1] "
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution"
)
_BSD_NAMES = (
    "neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission"
)
_BSD_DISCLAIMER = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} "
    "be liable for any direct indirect incidental special exemplary or consequential damages including but not limited "
    "to procurement of substitute goods or services loss of use data or profits or business interruption however "
    "caused and on any theory of liability whether in contract strict liability or tort including negligence or "
    "otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)
_AS_IS = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {12} be "
    "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from "
    "out of or in connection with the software or the use or other dealings in the software"
)

#: Wording of notices and licences.  Words are lower case, without punctuation.
TEMPLATES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions the above "
        "copyright notice and this permission notice [including the next paragraph] shall be included in all copies "
        f"or substantial portions of the software {_AS_IS}"
    ],
    "isc": [
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies the software "
        "is provided as is and {12} disclaims all warranties with regard to this software including all implied "
        "warranties of merchantability and fitness in no event shall {12} be liable for any special direct indirect or "
        "consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an "
        "action of contract negligence or other tortious action arising out of or in connection with the use or "
        "performance of this software"
    ],
    "bsd-2": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    # The clause on names also tells the licence when quoted by itself; beside the other conditions, all wording counts.
    "bsd-3": [f"{_BSD_CONDITIONS} [3] {_BSD_NAMES} {_BSD_DISCLAIMER}", f"<{_BSD_OPENING}> {_BSD_NAMES}"],
    "apache-2": ["licensed under the apache license version 2 [0]"],
    "mpl-2": ["subject to the terms of the mozilla public license [v] [version] 2 0"],
    "gpl-2": [
        "under the [terms of the] gnu general public license [as published by the free software foundation] "
        "[either] version 2"
    ],
    "gpl-3": [
        "under the [terms of the] gnu general public license [as published by the free software foundation] "
        "[either] version 3"
    ],
    "lgpl-3": [
        "under the [terms of the] gnu lesser general public license [as published by the free software foundation] "
        "[either] version 3"
    ],
    "agpl-3": [
        "under the [terms of the] gnu affero general public license [as published by the free software foundation] "
        "[either] version 3"
    ],
    "cc-by": ["under [a] [the] creative commons attribution [4] [0] international [public] license"],
    "cc-by-sa": ["under [a] [the] creative commons attribution sharealike [4] [0] international [public] license"],
    "cc-by-nc": ["under [a] [the] creative commons attribution noncommercial [4] [0] international [public] license"],
    "unlicense": [
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish "
        "use compile sell or distribute this software either in source code form or as a compiled binary for any "
        "purpose commercial or non commercial and by any means in jurisdictions that recognize copyright laws the "
        "author or authors of this software dedicate any and all copyright interest in the software to the public "
        "domain we make this dedication for the benefit of the public at large and to the detriment of our heirs and "
        "successors we intend this dedication to be an overt act of relinquishment in perpetuity of all present and "
        f"future rights to this software under copyright law {_AS_IS}"
    ],
}

#: Keeps digits, lower-cased letters and all bytes beyond ASCII; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Words of ``text``: runs of ASCII letters (lower-cased), digits and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class TokenAutomaton:
    """A compiled template: state k has read k items, kept as bit k of a number."""

    opening: bytes
    opening_words: int
    by_word: dict[bytes, int] = field(default_factory=dict)
    any_word: int = 0
    skips: dict[int, int] = field(default_factory=dict)
    final: int = 0
    unless: bytes | None = None

    @classmethod
    def compile(cls, template: str) -> TokenAutomaton:
        """Items up to the first markup are the opening, found by plain search; the rest become states."""
        unless, template = re.fullmatch(r"(?:<([^>]*)>)?\s*(.*)", template, re.DOTALL).groups()
        items = re.findall(r"\[[^\]]*\]|\{\d+\}|[^\s\[\]{}]+", template)
        fixed = next((i for i, x in enumerate(items) if x[0] in "[{"), len(items))
        if not fixed:
            raise ValueError("a template must begin with mandatory words")
        made = cls(b" ".join(x.encode() for x in items[:fixed]), fixed, unless=unless and b" %b " % unless.encode())
        state = 0
        for item in items[fixed:]:
            if item[0] == "{":
                for _ in range(int(item[1:-1])):
                    made.any_word |= 1 << state
                    made.skips[state] = state + 1
                    state += 1
                continue
            begun = state
            for word in item.strip("[]").encode().split():
                made.by_word[word] = made.by_word.get(word, 0) | 1 << state
                state += 1
            if item[0] == "[":
                made.skips[begun] = state
        made.final = 1 << state
        return made

    def _closed(self, states: int) -> int:
        for begun, end in self.skips.items():
            if states >> begun & 1:
                states |= 1 << end
        return states

    def accepts(self, words: list[bytes], at: int) -> int | None:
        """End of the shortest accepted stretch whose opening ends before word ``at``; None if there is none."""
        states = self._closed(1)
        while not states & self.final:
            if at == len(words):
                return None
            states = self._closed((states & (self.by_word.get(words[at], 0) | self.any_word)) << 1)
            if not states:
                return None
            at += 1
        return at


def _places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word positions at which ``phrase`` stands in blank-separated words (with blanks at both ends)."""
    wanted, at, word, counted = b" " + phrase + b" ", -1, 0, 0
    while (at := joined.find(wanted, at + 1)) >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        yield word


@lru_cache(maxsize=8)
def compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, TokenAutomaton]]:
    """Label and automaton of each template."""
    return [(label, TokenAutomaton.compile(text)) for label, text in templates]


FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, start: long, end: long>>"
)


def scan(text: str, phrases: Mapping[str, str], automata: list[tuple[str, TokenAutomaton]]) -> tuple:
    """What one text holds, in the order of ``FOUND``."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    places: list[int] = []
    named: set[str] = set()
    for phrase, label in phrases.items():
        if found := list(_places(joined, phrase.encode())):
            places += found
            named.add(label)
    spans = [
        (label, start, end)
        for label, automaton in automata
        if not (automaton.unless and automaton.unless in joined)
        for start in _places(joined, automaton.opening)
        if (end := automaton.accepts(words, start + automaton.opening_words)) is not None
    ]
    labels = named | {label for label, _, _ in spans}
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(named)),
        ",".join(sorted(labels)),
        1.0 if spans else 0.5 if named else 0.0,
        spans,
    )


def license_findings(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, list[str]] = TEMPLATES
) -> DataFrame:
    """Licences named in each document's whole text: doc_id and the columns of ``FOUND``.

    n_base, first_word and last_word are the number and the smallest and
    greatest position of phrases; ``spans`` are the stretches of words that
    templates accept.  ``score`` is 1 if a template accepts, 0.5 if there are
    phrases only, else 0.  Labels are distinct, sorted and joined by commas,
    and empty when there are none.  A null text counts as empty (0 words).
    Repeated rows are scanned alike, an empty table gives no rows, and other
    columns are not read.
    """
    named = tuple((label, text) for label, texts in templates.items() for text in texts)
    plain = dict(phrases)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        automata = compiled(named)
        rows = [scan(text, plain, automata) for text in texts]
        names = [c.split()[0] for c in FOUND.split(", ")[:8]]
        found = pd.DataFrame(rows, columns=names)
        found["spans"] = [[{"label": a, "start": b, "end": c} for a, b, c in spans] for spans in found["spans"]]
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    text: Column = whole_text(docs)
    return docs.select("doc_id", find(text).alias("found")).select("doc_id", "found.*")
