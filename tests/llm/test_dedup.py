"""Exact and near-duplicate groups against plain comparisons of all rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from fundflow.llm import exact_dedup, simhash_dedup
from fundflow.llm.components import component_roots
from tests.llm.conftest import ODD_TEXTS, prose


def test_copy_groups(odd_documents, no_documents):
    rows = exact_dedup.copy_groups(odd_documents, salts=3).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    texts = [t or "" for t in ODD_TEXTS]
    for row in rows:
        text = texts[row.doc_id]
        same = [i for i, t in enumerate([*texts, texts[-1]]) if t == text]
        assert row.keep_id == min(max(same), len(texts) - 1)
        assert row.group_size == len(same)
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.copy_groups(no_documents).count() == 0


def test_distinct_documents_keeps_whole_rows(odd_documents, no_documents):
    kept = exact_dedup.distinct_documents(odd_documents, salts=3)
    assert kept.schema.names == odd_documents.schema.names
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11]
    assert exact_dedup.distinct_documents(no_documents).count() == 0


def test_rows_without_doc_id_keep_their_text(spark):
    rows = [(None, "alone", "x"), (None, "twice", "y"), (None, "twice", "y"), (None, "known", "z")]
    rows.append((1 << 60, "known", "w"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = exact_dedup.distinct_documents(docs, salts=3)
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[1], rows[4]}
    groups = exact_dedup.copy_groups(docs, salts=3).collect()
    assert sorted((r.group_size, r.doc_id, r.kept) for r in groups if r.doc_id) == [(2, 1 << 60, True)]
    assert sorted((r.group_size, r.kept) for r in groups if not r.doc_id) == [(1, True), (2, False), (2, True), (2, True)]


def fingerprint_by_hand(text: str, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_by_definition():
    for text in ODD_TEXTS[1:-1]:
        for width in (1, 3):
            assert simhash_dedup.fingerprint(text, width) == fingerprint_by_hand(text, width)


def groups_by_hand(prints: list[int], distance: int) -> list[int]:
    near = np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)) <= distance
    label = np.arange(len(prints))
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return label.tolist()
        label = lower


@pytest.mark.parametrize(("distance", "direct_group"), [(1, 1_000), (1, 3), (2, 1_000), (2, 3)])
def test_links_join_all_within_distance(spark, distance, direct_group):
    draw = random.Random(distance)
    prints = [0, (1 << 64) - 1]
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(12):
            prints.append(at)
            for _ in range(draw.choice([1, 2, 2, 3])):
                at ^= 1 << draw.randrange(64)
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "print long, node long")
    roots = component_roots(simhash_dedup.near_links(nodes, distance, direct_group)).collect()
    found = list(range(len(prints)))
    for row in roots:
        found[row.node] = row.root
    assert found == groups_by_hand(prints, distance)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    random.Random(1).shuffle(links)
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_near_duplicate_documents(spark, odd_documents, no_documents):
    found = {r.doc_id: r for r in simhash_dedup.near_duplicate_groups(odd_documents).collect()}
    assert [found[i].component_id for i in (0, 1, 2, 5, 6)] == [0, 0, 0, 5, 5]
    assert found[1].fingerprint == "0" * 16
    kept = simhash_dedup.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {0, 5} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id IN (1, 2, 6)").count() == 0
    assert simhash_dedup.near_duplicate_groups(no_documents).count() == 0
    long = prose(3_000, seed=5)
    pair = spark.createDataFrame([(4, long), (9, long.replace("ing", "ong", 1))], "doc_id long, text string")
    assert {r.component_id for r in simhash_dedup.near_duplicate_groups(pair).collect()} == {4}


def test_large_ids_beside_rows_without(spark):
    first, text = 1 << 62, prose(40, seed=8)
    links = [(first + i, first + i + 1) for i in range(12)]
    roots = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in roots} == {(first + i, first) for i in range(1, 13)}
    rows = [(first + 3, text), (first + 1, text), (None, text), (None, prose(40, seed=9)), (first + 3, prose(40, seed=10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = simhash_dedup.near_duplicate_groups(docs).collect()
    assert sorted(r.component_id or 0 for r in groups) == [0, first + 1, first + 1, first + 1, first + 3]
    kept = sorted((r.doc_id or 0, r.text) for r in simhash_dedup.without_near_duplicates(docs).collect())
    assert kept == sorted([(0, text), (0, rows[3][1]), (first + 1, text), rows[4]])
