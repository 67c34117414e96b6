"""Token counts of documents of any length.

A huge document is encoded in overlapping chunks with offsets.  Two
neighbouring chunks are spliced where both start a pre-token at the same
character, well inside the overlap.  From such a place on, both encodings
depend only on the same text to the right, so the spliced ids equal those of
the whole text.  When an overlap holds no such place (one endless word, say)
it is widened until there is one or until the earlier chunk is encoded anew
as part of the longer one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundflow.llm.word_encoder import groups, load_tokenizer, word_encoder

#: Texts longer than this are encoded in chunks of this many characters.
CHUNK_CHARS = 32_768
#: Characters that two neighbouring chunks share at first.
OVERLAP_CHARS = 256
#: Characters next to a chunk's edge that may be seen differently from within the whole text,
#: besides the longest special token.
EDGE_CHARS = 4


@dataclass
class Chunk:
    """One encoded stretch of a text: ids, where each starts, and which begin a pre-token."""

    start: int
    end: int
    ids: np.ndarray
    starts: np.ndarray
    opens: np.ndarray


def _encode_chunk(tokenizer: Tokenizer, text: str, start: int, end: int) -> Chunk:
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    offsets = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
    words = np.array([-1 if w is None else w for w in found.word_ids], dtype=np.int64)
    opens = np.ones(len(words), dtype=bool)
    opens[1:] = (words[1:] != words[:-1]) | (offsets[1:, 0] > offsets[:-1, 1])
    return Chunk(start, end, np.array(found.ids, dtype="<u4"), offsets[:, 0] + start, opens)


def _common_boundary(left: Chunk, right: Chunk, edge: int) -> tuple[int, int] | None:
    """Token positions in both chunks of one pre-token start near the overlap's middle."""
    low, high = right.start + edge, left.end - edge
    at_left = np.flatnonzero(left.opens & (left.starts >= low) & (left.starts <= high))
    at_right = np.flatnonzero(right.opens & (right.starts >= low) & (right.starts <= high))
    shared, i, j = np.intersect1d(left.starts[at_left], right.starts[at_right], return_indices=True)
    # The pre-token after the boundary must end before the edge too, or the cut-off chunk may see it shortened.
    nexts = np.append(left.starts[left.opens], left.end)
    whole = nexts[np.searchsorted(nexts, shared, side="right")] <= high if len(shared) else np.zeros(0, bool)
    shared, i, j = shared[whole], i[whole], j[whole]
    if not len(shared):
        return None
    best = int(np.argmin(np.abs(shared - (low + high) // 2)))
    return int(at_left[i[best]]), int(at_right[j[best]])


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> np.ndarray:
    """The ids of ``text``, equal to those of one call over the whole text."""
    edge = EDGE_CHARS + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    done: list[np.ndarray] = []
    left, first = _encode_chunk(tokenizer, text, 0, min(chunk_chars, len(text))), 0
    while left.end < len(text):
        # Where a word is longer than a chunk, overlaps begin before it and chunks grow, so that few encodings cross it.
        known = left.starts[left.opens & (left.starts <= left.end - edge)]
        width = max(overlap_chars, left.end - (int(known[-2]) if len(known) > 1 else left.start) + edge)
        end = min(left.end + max(chunk_chars, 3 * width), len(text))
        while True:
            right = _encode_chunk(tokenizer, text, max(left.start, left.end - width), end)
            if right.start == left.start:
                # The same left edge: what was kept from the earlier chunk begins at the same token.
                left = right
                break
            if found := _common_boundary(left, right, edge):
                if found[0] >= first:
                    done.append(left.ids[first : found[0]])
                    left, first = right, found[1]
                    break
            width *= 2
    return np.concatenate([*done, left.ids[first:]])


def n_tokens(text: Column, tokenizer_file: str, chunk_chars: int, overlap_chars: int) -> Column:
    """Token count of a text column that holds no null."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tokenizer, encoder = load_tokenizer(tokenizer_file), word_encoder(tokenizer_file)
        long = texts.str.len() > chunk_chars
        out = np.zeros(len(texts), dtype=np.int64)
        counts = [np.diff(encoder.encode(group)[1], prepend=0) for group in groups(texts[~long])]
        out[~long] = np.concatenate([out[:0], *counts])
        out[long] = [len(encode_in_chunks(tokenizer, t, chunk_chars, overlap_chars)) for t in texts[long]]
        return pd.Series(out)

    return count(text)


def token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Size of each document's whole text: doc_id, n_bytes, n_tokens, over_limit.

    Tokens are counted as the tokenizer's library gives them, without added
    special tokens; strings of special tokens inside a text are one token, as
    the library reads them.  A null text counts as empty (0 bytes, 0 tokens).
    Repeated rows are counted one by one; an empty table gives no rows; other
    columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        n_tokens(text, tokenizer_file, chunk_chars, overlap_chars).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
