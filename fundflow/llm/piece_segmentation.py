"""SentencePiece encoding and decoding in one pass over the text.

An Aho-Corasick automaton over all pieces reads a text once.  At every
position it names, by its output links, the pieces that end there, and each
continues the best segmentation of what lies before it.  For unigram models
"best" is the highest sum of scores.  For byte-pair models it is the
segmentation that merging would give: a piece may follow another only if
merging the two pieces' text leaves exactly these two.  Characters without a
piece become byte pieces.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fundflow.llm.texts import whole_text
from fundflow.llm.word_encoder import ChunkMemory, groups

#: Stands for a blank within pieces.
BLANK = "▁"
#: Separates chunks that no piece spans; texts that hold it are encoded in one chunk.
CUT = "\x1f"
#: Pairs of pieces that are remembered as fitting or not.
FOLLOWS = 250_000
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2


@dataclass
class Vocabulary:
    """Pieces that may be used, by text, with their ids and scores."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    dummy_prefix: bool = True
    texts: list[bytes] = field(default_factory=list)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """The vocabulary of a ``.model`` file whose normaliser leaves text as it is."""
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or model.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError(f"{path} is not a unigram or byte-pair model over unchanged text")
        usable = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        by_byte = {p.piece: i for i, p in enumerate(model.pieces) if p.type == BYTE}
        texts = []
        for piece in model.pieces:
            if piece.type == BYTE:
                texts.append(bytes([int(piece.piece[3:5], 16)]))
            elif piece.type == UNKNOWN:
                texts.append(" \u2047 ".encode())
            else:
                texts.append(piece.piece.replace(BLANK, " ").encode() if piece.piece in usable else b"")
        return cls(
            usable,
            {p: model.pieces[i].score for p, i in usable.items()},
            [by_byte[f"<0x{b:02X}>"] for b in range(256)] if by_byte else [],
            next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN),
            model.trainer_spec.model_type == BPE,
            spec.add_dummy_prefix,
            texts,
        )


class Segmenter(ChunkMemory):
    """Encodes texts to piece ids and decodes them."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # With no piece running from a word into a later blank, text can be cut before its blanks;
        # and so between letters and stop marks, if no piece holds both.
        self.cuts = not any(BLANK in p.lstrip(BLANK) for p in vocabulary.ids)
        marks = "" if any(re.search("[A-Za-z][.,!]", p) for p in vocabulary.ids) else "|([A-Za-z])([.,!])"
        self.places, self.parted = f"([^{BLANK}])({BLANK}){marks}", rf"\1\3{CUT}\2\4" if marks else rf"\1{CUT}\2"
        self.lowest = min(vocabulary.scores.values(), default=0.0) - 10
        self.follows: dict[tuple[str, str], bool] = {}
        self.sizes = np.array([len(t) for t in vocabulary.texts], dtype=np.int64)
        self.flat = np.frombuffer(b"".join(vocabulary.texts), dtype=np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and where each text's ids end."""
        prefix = BLANK if self.vocabulary.dummy_prefix else ""
        marked = pa.array([prefix + t.replace(" ", BLANK) if t else "" for t in texts], pa.large_string())
        whole = pc.match_substring(marked, CUT).to_numpy(zero_copy_only=False) if self.cuts else np.ones(len(texts), bool)
        cut = pc.replace_substring_regex(marked, self.places, self.parted)
        lists = [[t] if w else None for t, w in zip(marked.to_pylist(), whole, strict=True)] if whole.any() else None
        if lists is None:
            return self.joined(pc.split_pattern(cut, CUT))
        for i in np.flatnonzero(~whole):
            lists[i] = cut[int(i)].as_py().split(CUT)
        return self.joined(pa.array(lists, pa.large_list(pa.large_string())))

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for; bytes that are no valid UTF-8 become replacement characters."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        place = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
        text = self.flat[place].tobytes().decode("utf-8", "replace")
        return text[1:] if self.vocabulary.dummy_prefix and text.startswith(" ") else text

    def encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        return {c: np.array(self.segment(c), dtype="<u4").tobytes() for c in chunks}

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of ``text``, in which blanks are already marked."""
        size, merges, scores, follows = len(text), self.vocabulary.merges, self.vocabulary.scores, self.follows
        # For each position: the piece that ends there (empty for a character without one) and the score so far.
        last: list[str | None] = [None] * (size + 1)
        best = [0.0] + [-np.inf] * size
        last[0] = ""
        reached = 0
        for end, piece in self.automaton.iter(text):
            end += 1
            while reached < end - 1:
                reached += 1
                self._fall_back(reached, last, best)
            begin = end - len(piece)
            if merges:
                if last[end] is None and (left := last[begin]) is not None:
                    fits = follows.get((left, piece))
                    if fits or fits is None and self._may_follow(left, piece):
                        last[end] = piece
            elif best[begin] + scores[piece] > best[end]:
                last[end], best[end] = piece, best[begin] + scores[piece]
        while reached < size:
            reached += 1
            self._fall_back(reached, last, best)
        out: list[int] = []
        at = size
        while at:
            if piece := last[at]:
                out.append(self.vocabulary.ids[piece])
                at -= len(piece)
            else:
                at -= 1
                out += reversed(self._unknown(text[at]))
        out.reverse()
        return out

    def _fall_back(self, at: int, last: list[str | None], best: list[float]) -> None:
        """A character that no piece covers stands alone."""
        unigram_worse = not self.vocabulary.merges and best[at] < best[at - 1] + self.lowest
        if last[at] is None or unigram_worse:
            last[at], best[at] = "", best[at - 1] + self.lowest

    def _unknown(self, character: str) -> list[int]:
        data = character.encode("utf-8", "replace")
        return [self.vocabulary.byte_ids[b] for b in data] if self.vocabulary.byte_ids else [self.vocabulary.unknown_id]

    def _may_follow(self, left: str, piece: str) -> bool:
        """Find and remember whether merging the text of both pieces leaves these two."""
        if len(self.follows) > FOLLOWS:
            self.follows.clear()
        fits = self.follows[left, piece] = self._merged(left + piece) == ([left, piece] if left else [piece])
        return fits

    def _merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours, best score first, as long as the result is a piece."""
        parts, scores = list(text), self.vocabulary.scores
        while len(parts) > 1:
            found = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            top = max(found)
            if top == -np.inf:
                break
            at = found.index(top)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


@lru_cache(maxsize=2)
def segmenter(path: str) -> Segmenter:
    """This worker's segmenter for the model at ``path``."""
    return Segmenter(Vocabulary.read(path))


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pieces, pieces (ids) and decoded (the text they stand for) of each whole text.

    A null text counts as empty and gives no pieces.  ``decoded`` equals the
    text, but for characters that themselves stand for a blank within pieces.
    Repeated rows are encoded alike, an empty table gives no rows, and other
    columns are not read.
    """

    @F.pandas_udf("n_pieces long, pieces array<int>, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        own, parts = segmenter(model_file), []
        for group in groups(texts):
            ids, ends = own.encode(group)
            parts += np.split(ids.astype(np.int32), ends[:-1])
        return pd.DataFrame({"n_pieces": [len(p) for p in parts], "pieces": parts, "decoded": [own.decode(p) for p in parts]})

    return docs.select("doc_id", encode(whole_text(docs)).alias("found")).select("doc_id", "found.*")
