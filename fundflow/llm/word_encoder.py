"""Token ids of whole texts, with each distinct word encoded once per Python worker.

Some vocabularies drop white space before they look at a text, so no token
ever spans it and a text's ids are the ids of its words put together.  Large
corpora repeat their words, so the ids of each word are remembered.  For any
other vocabulary the texts go to the library as they are.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered per worker: those it meets first, among them all frequent ones.
CACHED_WORDS = 500_000
#: Characters encoded together, which bounds the memory of one call.
GROUP_CHARS = 3_000_000
#: Stands between words that are encoded in one call; one token, found in no word without it.
MARK = "\x00"


def groups(texts: Sequence[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in groups of about ``chars`` characters; a longer text is a group of its own."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer stored at ``path``, without truncation or padding."""
    # Spark runs a task on every core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_into_words(tokenizer: Tokenizer) -> bool:
    """True when no token spans white space or the place between a letter and a stop mark.

    That holds when the pre-tokenizer keeps only matches of a pattern without
    look-around, and letters, stop marks and digits match apart.
    """
    steps = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    first = steps.get("pretokenizers", [steps])[0]
    pattern = first.get("pattern", {}).get("Regex", "") if first.get("type") == "Split" else ""
    keeps_matches = first.get("behavior") == "Removed" and first.get("invert") is True
    pieces = [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str("ab c\nd.e, f!")]
    return keeps_matches and "(?" not in pattern and pieces == ["ab", "c", "d", ".", "e", ",", "f", "!"]


def ignores_case(tokenizer: Tokenizer) -> bool:
    """True when the tokenizer lower-cases its input."""
    normalizer = json.loads(tokenizer.to_str())["normalizer"] or {}
    return "Lowercase" in [n.get("type") for n in normalizer.get("normalizers", [normalizer])]


class ChunkMemory:
    """Ids of chunks of text, each distinct chunk encoded once per worker as far as memory allows."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {"": b""}

    def encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of each distinct chunk, as little-endian unsigned 32-bit numbers."""
        raise NotImplementedError

    def joined(self, lists: pa.LargeListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as lists of chunks, one after another, and where each text's ids end."""
        words = lists.flatten().dictionary_encode()
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        found = list(map(self.known.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        fresh = self.encode_chunks([distinct[i] for i in missing])
        for i in missing:
            found[i] = fresh[distinct[i]]
        if len(self.known) < CACHED_WORDS:
            self.known.update(fresh)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        per_word = sizes[which]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        place = np.repeat(starts[which] - ends[:-1], per_word) + np.arange(ends[-1])
        return np.frombuffer(b"".join(found), dtype="<u4")[place], ends[lists.offsets.to_numpy()[1:]]


class WordEncoder(ChunkMemory):
    """Encodes texts to unsigned 32-bit ids, without added special tokens."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.by_word = splits_into_words(self.tokenizer)
        self.ignores_case = ignores_case(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        mark = self.tokenizer.encode(f"a {MARK} a", add_special_tokens=False).ids if self.by_word else []
        self.mark = mark[1] if len(mark) == 3 else None
        # Lower-case ASCII letters reach the model as they are, so words of them can skip the steps before it.
        letters = "abcdefghijklmnopqrstuvwxyz"
        whole = self.tokenizer.encode(letters, add_special_tokens=False).ids
        self.skips_ahead = self.by_word and whole == [t.id for t in self.tokenizer.model.tokenize(letters)]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids end."""
        if not len(texts):
            return np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)
        column = pa.array(texts, pa.large_string())
        whole = np.full(len(texts), not self.by_word)
        for token in self.special:
            # Special tokens are matched in the text as it is written, so their texts are left untouched.
            whole |= pc.match_substring(column, token, ignore_case=True).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._by_word(column)
        parts: list[np.ndarray] = [np.zeros(0, dtype="<u4")] * len(texts)
        for i, ids in zip(np.flatnonzero(whole), self._library([texts[i] for i in np.flatnonzero(whole)]), strict=True):
            parts[i] = ids
        if not whole.all():
            ids, ends = self._by_word(column.filter(pa.array(~whole)))
            for i, own in zip(np.flatnonzero(~whole), np.split(ids, ends[:-1]), strict=True):
                parts[i] = own
        return np.concatenate(parts), np.cumsum([len(x) for x in parts])

    def _by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # The line feed and the blank are white space to every tokenizer; other white space stays in its word.
        column = pc.replace_substring(column, "\n", " ")
        column = pc.ascii_lower(column) if self.ignores_case else column
        column = pc.replace_substring_regex(column, "([A-Za-z])([.,!])", r"\1 \2")
        return self.joined(pc.split_pattern(column, " "))

    def encode_chunks(self, new: list[str]) -> dict[str, bytes]:
        """The ids of each of the ``new`` words."""
        out: dict[str, bytes] = {}
        if self.skips_ahead:
            tokenize = self.tokenizer.model.tokenize
            plain = [w for w in new if w.isascii() and w.isalpha() and w.islower()]
            out = {w: array("I", [t.id for t in tokenize(w)]).tobytes() for w in plain}
            new = [w for w in new if w not in out]
        single = [w for w in new if MARK in w or self.mark is None]
        for word, ids in zip(single, self._library(single), strict=True):
            out[word] = ids.tobytes()
        joined = [w for w in new if MARK not in w] if self.mark is not None else []
        groups = [joined[i : i + 256] for i in range(0, len(joined), 256)]
        between = f" {MARK} "
        for group, ids in zip(groups, self._library([between.join(g) for g in groups]), strict=True):
            data, start = ids.tobytes(), 0
            for word, end in zip(group, [*(np.flatnonzero(ids == self.mark) * 4).tolist(), len(data)], strict=True):
                out[word] = data[start:end]
                start = end + 4
        return out

    def _library(self, texts: list[str]) -> Iterable[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return (np.array(e.ids, dtype="<u4") for e in found)


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer at ``path``."""
    return WordEncoder(path)
