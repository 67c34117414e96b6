"""Hard negatives for contrastive training, by exact scores of every anchor against all vectors.

Vectors are whole numbers.  For every eight dimensions of an anchor, the sums
of all 256 subsets of its components are tabulated.  A candidate's components
are cut into planes of equal bits; eight bits of a plane are a byte that looks
up its subset sum, and the planes' sums are shifted and added to the whole
inner product (the Method of Four Russians).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.session import new_work_folder

#: Anchors that are scored in one pass over all vectors.
ANCHOR_BLOCK = 4_096
#: Anchors and candidates whose scores are held together while they are computed.
ANCHOR_SLICE, ROW_SLICE = 256, 1_024

#: Stands for a candidate that an anchor may not take; less than all keys.
BARRED = np.iinfo(np.int64).min

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, every anchor's sum over the byte's bits."""
    groups = anchors.shape[1] // 8
    sums = np.zeros((groups, 256, len(anchors)), dtype=anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + anchors[:, bit::8].T[:, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The rows' bits as (plane, group of eight dimensions, row) bytes; the last plane holds the signs."""
    bits = int(np.abs(rows).max(initial=0)).bit_length() + 1
    planes = [np.packbits((rows >> b) & 1 == 1, axis=1, bitorder="little").T for b in range(bits)]
    return np.ascontiguousarray(planes)


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of every row with every anchor, as (row, anchor)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    buffer = np.empty((min(ROW_SLICE, len(total)), sums.shape[2]), dtype=sums.dtype)
    for start in range(0, len(total), ROW_SLICE):
        part = total[start : start + ROW_SLICE]
        add = np.subtract  # a set sign bit counts negative
        for plane in planes[::-1, :, start : start + ROW_SLICE]:
            part <<= 1
            for table, byte in zip(sums, plane, strict=True):
                add(part, np.take(table, byte, axis=0, out=buffer[: len(part)], mode="clip"), out=part)
            add = np.add
    return total


@dataclass
class Vectors:
    """Rows with their ids and labels; components are whole numbers, padded to a multiple of eight."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray

    @staticmethod
    def of(table: pa.Table, scale: int, dims: int | None = None) -> Vectors:
        """The columns vec_id, label and embedding, with components times ``scale`` rounded down, in order of id."""
        ids, labels, column = table["vec_id"].to_numpy(), table["label"].to_numpy(), table["embedding"].combine_chunks()
        lengths = np.diff(column.offsets.to_numpy())
        values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        dims = dims or -(-int(lengths.max(initial=1)) // 8) * 8
        row = np.repeat(np.arange(len(ids)), lengths)
        place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        if np.abs(values).max(initial=0) >= 2**31:
            raise ValueError("a vector's components are too large for exact scores")
        rows = np.zeros((len(ids), dims), dtype=np.int64)
        rows[row[place < dims], place[place < dims]] = values[place < dims]
        by = np.argsort(ids, kind="stable")
        return Vectors(ids[by], labels[by], rows[by])

    def part(self, chosen: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[chosen], self.labels[chosen], self.rows[chosen])


@dataclass
class Ranking:
    """The scores of candidates for each of some anchors, in ascending order; of equal ones the first candidate is last.

    A key holds a score and a candidate's place, so that one sort orders both.
    """

    keys: np.ndarray
    size: int

    @staticmethod
    def of(anchors: Vectors, candidates: Vectors, planes: np.ndarray, barred: np.ndarray) -> Ranking:
        """Rank ``candidates``, whose bit planes are given, except those that are ``barred`` for an anchor."""
        size = max(len(candidates.ids), 1)
        most = float(np.abs(anchors.rows).max(initial=0)) * float(np.abs(candidates.rows).max(initial=0)) * anchors.rows.shape[1]
        if most * size >= 2**62:
            raise ValueError("the vectors' components are too large for exact scores")
        found = scores(subset_sums(anchors.rows.astype(np.int32 if most < 2**30 else np.int64)), planes)
        keys = found.T.astype(np.int64) * size - np.arange(found.shape[0])
        keys[barred] = BARRED
        keys.sort(axis=1)
        return Ranking(keys, size)

    def best(self, anchor: int, count: int, at_most: int | None = None) -> np.ndarray:
        """Keys of the ``count`` best candidates of an anchor, best first, with scores up to ``at_most``."""
        keys = self.keys[anchor]
        end = len(keys) if at_most is None else np.searchsorted(keys, at_most * self.size, "right")
        return keys[max(end - count, 0) : end][::-1]

    def read(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score and the candidate's place in each key."""
        found = -(-keys // self.size)
        return found, found * self.size - keys


def _slices(anchors: Vectors) -> Iterator[slice]:
    return (slice(i, i + ANCHOR_SLICE) for i in range(0, len(anchors.ids), ANCHOR_SLICE))


def best_positives(anchors: Vectors, candidates: Vectors, count: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor's place, vec_id, score) of the best candidates with the label of each anchor."""
    for label in np.unique(anchors.labels):
        same = candidates.part(candidates.labels == label)
        places, planes = np.flatnonzero(anchors.labels == label), bit_planes(same.rows)
        for part in _slices(anchors.part(places)):
            chosen = anchors.part(places[part])
            ranking = Ranking.of(chosen, same, planes, chosen.ids[:, None] == same.ids)
            keys = [k[k != BARRED] for k in (ranking.best(a, count) for a in range(len(chosen.ids)))]
            found, place = ranking.read(np.concatenate(keys))
            yield np.repeat(places[part], [len(k) for k in keys]), same.ids[place], found


def best_negatives(
    anchors: Vectors, candidates: Vectors, positives: list[np.ndarray], count: int, percent: tuple[int, int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor's place, positive's place, vec_id, score) of the best candidates of other labels for each positive.

    ``positives`` has the scores of each anchor's positives; a negative's lies
    within ``percent`` of the positive's.
    """
    planes = bit_planes(candidates.rows)
    for part in _slices(anchors):
        chosen = anchors.part(part)
        ranking = Ranking.of(chosen, candidates, planes, chosen.labels[:, None] == candidates.labels)
        wanted = [(part.start + a, p, int(s)) for a in range(len(chosen.ids)) for p, s in enumerate(positives[part.start + a])]
        if not wanted:
            continue
        keys = [ranking.best(a - part.start, count, percent[1] * s // 100) for a, _, s in wanted]
        anchor, positive, score = np.repeat(np.array(wanted), [len(k) for k in keys], axis=0).T
        merged = np.concatenate(keys)
        found, place = ranking.read(merged)
        good = (merged != BARRED) & (100 * found >= percent[0] * score)
        yield anchor[good], positive[good], candidates.ids[place[good]], found[good]


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` best rows of each key with their rank; Spark cuts each task's rows before it shuffles them."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """The best-scored vectors of other labels for each ``anchor`` and each of its positives.

    ``vectors`` has vec_id, embedding and label; components count as
    floor(``scale`` * component), and a score is their inner product.  An
    anchor's positives are the ``positives`` best vectors with its label and
    another vec_id; a positive's negatives are the ``negatives`` best vectors
    of other labels that score from ``percent[0]`` to ``percent[1]`` % of it.
    Ties go to the smaller vec_id.  Rows with a null vec_id, label or vector,
    or with a null or non-finite component, take no part.  Shorter vectors are
    filled up with zeros.  Rows that repeat a vec_id are candidates and anchors
    of their own.  An empty table, or one without anchors, gives no rows.

    Anchors are scored in blocks of about ``anchor_block``, each against all
    vectors, twice: for the positives, which limit what is a negative, and
    for the negatives.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding", anchor.alias("anchor")).where(known & finite)
    chosen = rows.where("anchor")
    blocks = chosen.count() // anchor_block + 1
    folder = new_work_folder(vectors.sparkSession, "mined-negatives")
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        anchors = Vectors.of(part.select("vec_id", "label", "embedding").toArrow(), scale)
        mined = _mined(rows.drop("anchor"), anchors, positives, negatives, percent, scale)
        mined.write.mode("append").parquet(folder)
    return vectors.sparkSession.read.schema(MINED).parquet(folder)


def _mined(
    rows: DataFrame, anchors: Vectors, positives: int, negatives: int, percent: tuple[int, int], scale: int
) -> DataFrame:
    dims = anchors.rows.shape[1]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in best_positives(anchors, Vectors.of(pa.Table.from_batches([batch]), scale, dims), positives):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["anchor", "vec_id", "score"])

    best = _first(rows.mapInArrow(near, "anchor long, vec_id long, score long"), ["anchor"], positives)
    best = best.orderBy("anchor", "rank").toArrow()
    ends = np.searchsorted(best["anchor"].to_numpy(), np.arange(1, len(anchors.ids)))
    ids, limits = (np.split(best[c].to_numpy(), ends) for c in ("vec_id", "score"))

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in best_negatives(anchors, Vectors.of(pa.Table.from_batches([batch]), scale, dims), limits, negatives, percent):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["anchor", "positive", "vec_id", "score"])

    found = rows.mapInArrow(far, "anchor long, positive long, vec_id long, score long")
    found = _first(found, ["anchor", "positive"], negatives)

    @F.pandas_udf("anchor_id long, positive_id long, positive_score long")
    def named(anchor: pd.Series, positive: pd.Series) -> pd.DataFrame:
        pairs = list(zip(anchor, positive, strict=True))
        return pd.DataFrame(
            {
                "anchor_id": anchors.ids[anchor],
                "positive_id": np.array([ids[a][p] for a, p in pairs], dtype=np.int64),
                "positive_score": np.array([limits[a][p] for a, p in pairs], dtype=np.int64),
            }
        )

    found = found.withColumn("pair", named("anchor", "positive"))
    return found.select(
        "pair.anchor_id", "pair.positive_id", "rank", F.col("vec_id").alias("negative_id"), "pair.positive_score",
        F.col("score").alias("negative_score"),
    )
