"""Packing of documents into training sequences, each filled with lexically similar texts.

Tokenised documents are first sorted over the whole table so that those with
rare terms in common lie together, then indexed in shards of bounded size.  A
sequence starts with a seed document; a BM25 search of the shard's inverted
index returns its nearest unused neighbours, which fill the sequence one after
another.  A document that does not fit is cut, and its rest seeds the next
sequence, so sequences are full.  Term statistics come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.texts import whole_text
from fundflow.llm.word_encoder import groups, word_encoder
from fundflow.session import stored

#: Tokens indexed together; a single longer document makes a shard of its own.
SHARD_TOKENS = 4_000_000
#: A term that more than this share of a shard's documents hold has a weight stored for each of them.
COMMON = 0.1
#: Neighbours taken from one search.
NEIGHBOURS = 16
K1, B = 1.2, 0.75
#: Terms drawn from each document to sort it by, and the bits that each takes in the sort key.
MARKS, MARK_BITS = 3, 21

PIECES = "doc_id string, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit numbers) of each document, closed by ``end_id``."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        out, close = [], end_id.to_bytes(4, "little")
        for group in groups(texts):
            ids, ends = word_encoder(tokenizer_file).encode(group)
            data, stops = ids.tobytes(), (4 * ends).tolist()
            out += [data[a:b] + close for a, b in zip([0, *stops], stops, strict=False)]
        return pd.Series(out)

    return docs.select("doc_id", encode(whole_text(docs)).alias("ids"))


@dataclass
class TermStatistics:
    """Weight of each term by its rarity over all documents, the mean document length, and all tokens."""

    rarity: np.ndarray
    mean_tokens: float
    tokens: int


def term_statistics(tokens: DataFrame) -> TermStatistics:
    """Count in how many documents each token occurs; the driver receives one row per vocabulary entry."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for data in batch["ids"]:
                found = np.frombuffer(data, dtype="<u4")
                if len(seen) <= found.max():
                    seen = np.concatenate([seen, np.zeros(found.max() + 1 - len(seen), dtype=np.int64)])
                here = np.zeros(len(seen), dtype=bool)
                here[found] = True
                seen[np.flatnonzero(here)] += 1
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"term": used, "docs": seen[used]})

    size = tokens.agg(F.count("*").alias("n"), F.avg(F.octet_length("ids") / 4).alias("mean")).first()
    rows = tokens.select("ids").mapInPandas(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    found = rows.toPandas()
    rarity = np.zeros(int(found["term"].max()) + 1 if len(found) else 1, dtype=np.float32)
    rarity[found["term"]] = np.log(1 + (size.n - found["docs"] + 0.5) / (found["docs"] + 0.5))
    # A term of a single document leads to no other.
    rarity[found["term"][found["docs"] < 2]] = 0
    return TermStatistics(rarity, size.mean or 1.0, round(size.n * (size.mean or 0)))


def mark_ranks(rarity: np.ndarray) -> np.ndarray:
    """For each mark, all terms in a random order of their own in which rare terms tend to come first."""
    draws = np.stack([np.random.default_rng(k).exponential(size=len(rarity)) for k in range(MARKS)])
    late = np.divide(draws, rarity.astype(float) ** 2, out=np.full(draws.shape, np.inf), where=rarity > 0)
    return np.argsort(np.argsort(late, axis=1, kind="stable"), axis=1).astype(np.int32)


def mark_places(terms: int) -> np.ndarray:
    """For each mark, a place in the sort order for every rank.

    Long documents hold more terms and so reach lower ranks; places drawn at
    random deal them out evenly.
    """
    return np.stack([np.random.default_rng(MARKS + k).permutation(terms) for k in range(MARKS)]).astype(np.int32)


def by_similarity(tokens: DataFrame, statistics: TermStatistics, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """``tokens`` sorted over all partitions, about a shard in each, with similar documents side by side.

    A document's marks are those of its terms that come first in each of a few
    random orders, so two documents share a mark as often as their rare terms
    overlap (weighted min-hash).  Documents with the same first mark are sorted
    by the next ones and then by doc_id, which splits any group over tasks.
    """
    found = mark_ranks(statistics.rarity), mark_places(len(statistics.rarity))
    shared = tokens.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("long")
    def marks(ids: pd.Series) -> pd.Series:
        starts = np.cumsum([0, *(len(data) // 4 for data in ids)])[:-1]
        terms, key = np.frombuffer(b"".join(ids), dtype="<u4"), np.zeros(len(ids), dtype=np.int64)
        for ranks, places in zip(*shared.value, strict=True) if len(ids) else []:
            key = key << MARK_BITS | places[np.minimum.reduceat(ranks[terms], starts)]
        return pd.Series(key)

    # The row number tells apart rows that repeat a doc_id or have none.
    keyed = tokens.select("*", marks("ids").alias("marks"), F.monotonically_increasing_id().alias("row"))
    order = ["marks", "doc_id", "row"]
    dealt = keyed.repartitionByRange(1 + statistics.tokens // shard_tokens, *order)
    return dealt.sortWithinPartitions(*order).select(*tokens.columns)


class Shard:
    """An inverted BM25 index of some documents, which forgets those that are used."""

    def __init__(self, documents: list[tuple[int, np.ndarray]], statistics: TermStatistics):
        self.documents = documents
        self.unused = np.ones(len(documents), dtype=bool)
        self.next = 0
        terms, weights = [], []
        for _, ids in documents:
            ordered = np.sort(ids.astype(np.uint16) if len(statistics.rarity) <= 1 << 16 else ids)
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            times = np.diff(first, append=len(ordered)).astype(np.float32)
            norm = K1 * (1 - B + B * len(ids) / statistics.mean_tokens)
            terms.append(ordered[first])
            weights.append(statistics.rarity[ordered[first]] * times * (K1 + 1) / (times + norm))
        self.terms, self.weights = terms, weights
        sizes = [len(t) for t in terms]
        flat = np.concatenate(terms)
        holders = np.bincount(flat, minlength=len(statistics.rarity))
        common = np.flatnonzero(holders > COMMON * len(documents))
        self.common = dict(zip(common.tolist(), np.zeros((len(common), len(documents)), dtype=np.float32), strict=True))
        order = np.argsort(flat, kind="stable")
        self.holders = np.repeat(np.arange(len(documents), dtype=np.int32), sizes)[order]
        self.holder_weights = np.concatenate(weights)[order]
        self.starts = np.concatenate([[0], np.cumsum(holders)])
        for term, row in self.common.items():
            span = slice(self.starts[term], self.starts[term + 1])
            row[self.holders[span]] = self.holder_weights[span]

    def query(self, i: int) -> np.ndarray:
        """The terms of document ``i`` that others may share."""
        return self.terms[i][self.weights[i] > 0].astype(np.int64)

    def neighbours(self, query: np.ndarray) -> np.ndarray:
        """Unused documents by falling score, a few at a time; without any match, the next in order."""
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in query.tolist() if t not in self.common]
        holders = np.concatenate([self.holders[:0], *(self.holders[s] for s in spans)])
        weights = np.concatenate([self.holder_weights[:0], *(self.holder_weights[s] for s in spans)])
        scores = np.bincount(holders, weights=weights, minlength=len(self.documents)).astype(np.float32)
        for term in query.tolist():
            if term in self.common:
                scores += self.common[term]
        scores *= self.unused
        top = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        top = top[scores[top] > 0]
        return top[np.lexsort((top, -scores[top]))] if len(top) else np.array([self.first_unused()])

    def first_unused(self) -> int:
        """The first unused document in order, or -1."""
        while self.next < len(self.documents) and not self.unused[self.next]:
            self.next += 1
        return self.next if self.next < len(self.documents) else -1


class Packer:
    """Fills sequences of ``width`` tokens, one shard after another."""

    def __init__(self, width: int, first_sequence: int):
        self.width, self.sequence, self.filled = width, first_sequence, 0
        self.query = np.zeros(0, dtype=np.int64)
        self.open: list[tuple] = []
        self.done: list[tuple] = []

    def pack(self, shard: Shard) -> list[tuple]:
        """Place all documents of ``shard``; returns the pieces of the sequences filled by that."""
        while (seed := shard.first_unused()) >= 0:
            for i in shard.neighbours(self.query) if self.filled and len(self.query) else [seed]:
                begun = self.sequence if self.filled else None
                self._place(*shard.documents[i])
                shard.unused[i] = False
                if self.sequence != begun:
                    # What is left of this document, if anything, is the seed of the sequence now open.
                    self.query = shard.query(i)
                    break
        done, self.done = self.done, []
        return done

    def close(self) -> list[tuple]:
        """The last tokens, in sequences whose lengths are powers of two and need no padding."""
        left, pieces, self.open, self.filled = self.filled, self.open, [], 0
        pieces.reverse()
        while left:
            self.width = 1 << (left.bit_length() - 1)
            left -= self.width
            while self.filled < self.width:
                doc_id, start, ids, total, _, _ = pieces.pop()
                room = self.width - self.filled
                if len(ids) > room:
                    pieces.append((doc_id, start + room, ids[room:], total, 0, 0))
                self.open.append((doc_id, start, ids[:room], total, self.sequence, self.filled))
                self.filled += min(room, len(ids))
            self._finish()
        return self.done

    def _place(self, doc_id: int, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.width - self.filled]
            self.open.append((doc_id, start, part, len(ids), self.sequence, self.filled))
            start += len(part)
            self.filled += len(part)
            if self.filled == self.width:
                self._finish()

    def _finish(self) -> None:
        self.done += self.open
        self.open, self.filled = [], 0
        self.sequence += 1


def packed(tokens: DataFrame, statistics: TermStatistics, width: int, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of all documents in ``tokens`` and their places in sequences of ``width`` tokens."""
    shared = tokens.sparkSession.sparkContext.broadcast(statistics)

    def rows(pieces: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(
            [(d, start, ids.tobytes(), total, s, offset) for d, start, ids, total, s, offset in pieces],
            columns=[c.split()[0] for c in PIECES.split(", ")],
        )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(width, TaskContext.get().partitionId() << 36)
        waiting: list[tuple[int, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"], batch["ids"], strict=True):
                waiting.append((doc_id, np.frombuffer(data, dtype="<u4")))
                size += len(data) // 4
                if size >= shard_tokens:
                    yield rows(packer.pack(Shard(waiting, shared.value)))
                    waiting, size = [], 0
        if waiting:
            yield rows(packer.pack(Shard(waiting, shared.value)))
        yield rows(packer.close())

    # Ids travel as text: pandas would round large numbers that stand beside nulls.
    texts = tokens.select(F.col("doc_id").cast("string"), "ids")
    return texts.mapInPandas(pack, PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, width: int = 4096, end_id: int = 2, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Pack all documents: doc_id, start, ids, doc_tokens, sequence_id, offset, one row per piece.

    Every token of every document, closed by ``end_id``, lies in exactly one
    piece.  ``ids`` holds the piece's tokens as little-endian unsigned 32-bit
    numbers, ``start`` how many of its document's come before, ``offset`` its
    place in the sequence.  Sequences are ``width`` long but for each task's
    last ones, whose lengths are powers of two.  A null text counts as empty
    and gives ``end_id`` alone; a null doc_id stays null.  Repeated rows are packed one by one; an empty
    table gives no rows; other columns are not read.
    """
    tokens = stored(tokenised(docs, tokenizer_file, end_id), "tokenised")
    statistics = term_statistics(tokens)
    return packed(by_similarity(tokens, statistics, shard_tokens), statistics, width, shard_tokens)
