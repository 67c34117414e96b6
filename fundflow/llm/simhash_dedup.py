"""Near-duplicate detection by SimHash fingerprints and the pigeonring principle.

A fingerprint of 64 bits is cut into 2t+1 segments on a ring, for a maximum
distance t.  If two fingerprints differ in at most t bits, there is a segment
from which every chain of k consecutive segments holds at most k*t/(2t+1)
differing bits: none in the first two segments, one more at a time after
that.  So candidates must agree on two neighbouring segments, and their
further chains are checked before the whole distance is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.components import component_roots
from fundflow.llm.texts import whole_text
from fundflow.session import stored

BITS = 64
#: Fingerprints that agree on two segments are compared directly in groups up to this size.
#: Larger groups are linked by the fingerprints one bit away from each, which takes linear work.
DIRECT_GROUP = 2_048


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned number; 0 without words.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    shorter than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    ones, n = np.zeros(BITS, dtype=np.int64), len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=n)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprints of a text column without nulls, as signed 64-bit numbers."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def segment_starts(distance: int) -> list[int]:
    """First bit of each of the 2*distance+1 segments, and the end of the last."""
    segments = 2 * distance + 1
    return [round(i * BITS / segments) for i in range(segments + 1)]


def _turned(prints: Column, bits: int) -> Column:
    """``prints`` rotated so that bit ``bits`` comes first."""
    if not bits:
        return prints
    return F.shiftrightunsigned(prints, bits).bitwiseOR(F.shiftleft(prints, BITS - bits))


def _ring_keys(prints: Column, distance: int) -> Column:
    """For each segment, its number and the bits of it and the next one."""
    at = segment_starts(distance)
    widths = np.diff(at)
    keys = []
    for i in range(len(widths)):
        both = int(widths[i] + widths[(i + 1) % len(widths)])
        bits = _turned(prints, at[i]).bitwiseAND(F.lit((1 << both) - 1))
        keys.append(bits * len(widths) + i)
    return F.array(*keys)


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions is linked to, over any number of steps."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label


def _chained(differ: np.ndarray, first: np.ndarray, distance: int) -> np.ndarray:
    """Positions of the differences whose chains from segment ``first`` on all stay within their budgets."""
    at = np.array(segment_starts(distance), dtype=np.uint64)
    widths, segments = np.diff(at), len(at) - 1
    left, total = np.arange(len(differ)), np.zeros(len(differ), dtype=np.int64)
    # The first two segments are equal already.  The last chain is the whole ring: the full Hamming distance.
    for step in range(2, segments):
        which = (first[left] + step) % segments
        bits = (differ[left] >> at[which]) & ((np.uint64(1) << widths[which]) - np.uint64(1))
        total += np.bitwise_count(bits)
        within = total * segments <= (step + 1) * distance
        left, total = left[within], total[within]
    return left


def _linked(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, distance: int) -> pd.DataFrame:
    """Links that join all fingerprints of each key that are connected within ``distance``; ``keys`` is sorted."""
    none = np.zeros(0, dtype=np.int64)
    ones, others, left, lag = [none], [none], np.arange(len(keys)), 1
    while len(left := left[left + lag < len(keys)]) and len(left := left[keys[left] == keys[left + lag]]):
        near = left[_chained(prints[left] ^ prints[left + lag], keys[left] % (2 * distance + 1), distance)]
        ones.append(near)
        others.append(near + lag)
        lag += 1
    label = _forest(len(keys), np.concatenate(ones), np.concatenate(others))
    moved = np.flatnonzero(label != np.arange(len(keys)))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[label[moved]]})


def _direct_links(groups: DataFrame, distance: int) -> DataFrame:
    """Links within groups of equal ``key``, each small enough for one task."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            # The last group may go on in the next batch.
            whole = (rest["key"] != rest["key"].iloc[-1]).to_numpy()
            yield _sorted_links(rest[whole])
            rest = rest[~whole]
        if rest is not None:
            yield _sorted_links(rest)

    def _sorted_links(rows: pd.DataFrame) -> pd.DataFrame:
        keys, prints, nodes = (rows[c].to_numpy() for c in ("key", "print", "node"))
        return _linked(keys, prints.view(np.uint64), nodes, distance)

    dealt = groups.repartition("key").sortWithinPartitions("key", "print")
    return dealt.mapInPandas(link, "a long, b long")


def near_links(nodes: DataFrame, distance: int, direct_group: int = DIRECT_GROUP) -> DataFrame:
    """Links between distinct fingerprints that join all that are connected within ``distance`` bits.

    ``nodes`` has one row (print, node) per distinct fingerprint.
    """
    keyed = nodes.select("print", "node", F.explode(_ring_keys(F.col("print"), distance)).alias("key"))
    sizes = stored(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "ring-keys")
    shared = keyed.join(sizes, "key")
    return _direct_links(shared.where(F.col("size") <= direct_group), distance).union(
        _links_by_neighbour(shared.where(F.col("size") > direct_group).select("print", "node").distinct(), distance)
    )


def _links_by_neighbour(nodes: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that have a fingerprint in common that is at most one bit away from each.

    Two fingerprints have one exactly if they differ in at most two bits, and
    at most 65 fingerprints share one.
    """
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(BITS)))
    around = nodes.select("print", "node", F.explode(flips).alias("flip"))
    around = around.select("print", "node", F.col("print").bitwiseXOR(F.col("flip")).alias("between"))
    # Within one bit, the fingerprint between is itself one of the two.
    centre = F.struct("node", "print") if distance > 1 else F.when(F.col("print") == F.col("between"), F.struct("node", "print"))
    lowest = F.min(centre).over(Window.partitionBy("between"))
    pairs = around.withColumn("low", lowest).where("low.node != node")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("low.print"))) <= distance
    return pairs.where(near).select(F.col("node").alias("a"), F.col("low.node").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, direct_group: int = DIRECT_GROUP
) -> DataFrame:
    """For every row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``distance`` bits (0 to 2)
    are linked, and component_id is the smallest doc_id reachable over links.
    A null text counts as empty; all texts without words have fingerprint 0
    and so are linked.  A fingerprint that only rows without doc_id have links
    no others, and its component_id is null.  Rows that repeat a doc_id are fingerprinted one by
    one, an empty table gives no rows, and other columns are not read.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    hexed = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return _grouped(docs, shingle_words, distance, direct_group).select("doc_id", hexed, "component_id")


def _grouped(docs: DataFrame, shingle_words: int, distance: int, direct_group: int = DIRECT_GROUP) -> DataFrame:
    """doc_id, print, component_id and a hash of the text for every row of ``docs``."""
    text = whole_text(docs)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(text, shingle_words).alias("print"))
    prints = stored(rows, "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    if distance:
        roots = component_roots(near_links(nodes.where("node IS NOT NULL"), distance, direct_group))
        nodes = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
        nodes = stored(nodes, "fingerprint-components")
    else:
        nodes = nodes.withColumnRenamed("node", "component_id")
    return prints.join(nodes, "print")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each group, with the columns of ``docs``.

    Rows without doc_id all stay.  Rows that share a doc_id are told apart by their texts.
    """
    groups = _grouped(docs, shingle_words, distance)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id"), "text_hash").distinct()
    dropped = stored(dropped, "near-duplicates")
    same = (docs["doc_id"] == dropped["copy_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")
