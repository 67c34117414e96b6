"""Token counts, piece segmentation and packing against the tokenizers' own libraries."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fundflow.llm import piece_segmentation, retrieval_packing, token_counts
from fundflow.llm.word_encoder import load_tokenizer
from tests.llm.conftest import ODD_TEXTS, prose, tokenizer

WORDS, BYTES, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def library_ids(name: str, text: str | None) -> list[int]:
    return load_tokenizer(tokenizer(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_counts_equal_the_library(odd_documents, name):
    found = token_counts.token_counts(odd_documents, tokenizer(name), max_tokens=50, chunk_chars=700, overlap_chars=40)
    rows = found.collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(library_ids(name, text)), text[:40]
        assert row.over_limit == (row.n_tokens > 50)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_chunks_splice_to_the_ids_of_the_whole_text(name):
    endless = "ab" * 2_000 + " c, d  \n\n <|endoftext|>" * 60
    for text in [endless, prose(2_000), " \n" * 900 + "é" * 900]:
        for chunk, overlap in [(200, 30), (900, 50)]:
            ids = token_counts.encode_in_chunks(load_tokenizer(tokenizer(name)), text, chunk, overlap)
            assert ids.tolist() == library_ids(name, text)


def test_pieces_equal_the_library_and_decode(odd_documents):
    library = SentencePieceProcessor(model_file=tokenizer(PIECES))
    for row in piece_segmentation.encoded(odd_documents, tokenizer(PIECES)).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.pieces == library.encode(text)
        assert row.n_pieces == len(row.pieces)
        assert row.decoded == text.replace("▁", " ")


def test_unigram_segmentation_has_the_best_score():
    scores = {"a": -3.0, "b": -3.0, "ab": -5.0, "ba": -2.5, "aba": -5.2, "bb": -7.0}
    vocabulary = piece_segmentation.Vocabulary(
        {p: i + 1 for i, p in enumerate(scores)}, scores, [], 0, merges=False, dummy_prefix=False, texts=[b""] * 7
    )
    own, names = piece_segmentation.Segmenter(vocabulary), list(scores)

    def best(text: str) -> float:
        return max((scores[p] + best(text[len(p) :]) for p in scores if text.startswith(p)), default=-99.0 if text else 0.0)

    for text in ["a", "abab", "babba", "aabbaabab", "abababab"]:
        assert sum(scores[names[i - 1]] for i in own.segment(text)) == pytest.approx(best(text))
    assert own.segment("axb") == [1, 0, 2]


def test_packing_places_every_token_once(odd_documents):
    pieces = retrieval_packing.pack_documents(odd_documents, tokenizer(WORDS), width=64, shard_tokens=500).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        sequences[p.sequence_id].append((p.offset, len(ids)))
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0
    for doc_id, text in enumerate(ODD_TEXTS):
        copies = 2 if doc_id == len(ODD_TEXTS) - 1 else 1
        whole = [*library_ids(WORDS, text), 2]
        assert {total for _, _, total in documents[doc_id]} == {len(whole)}
        assert sum(len(ids) for _, ids, _ in documents[doc_id]) == copies * len(whole)
        for start, ids, _ in documents[doc_id]:
            assert ids == whole[start : start + len(ids)]


def test_packing_prefers_similar_documents(spark):
    texts = [prose(30, lang, seed) for seed in range(20) for lang in ("en", "de")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = retrieval_packing.pack_documents(docs, tokenizer(WORDS), width=512).collect()
    together = defaultdict(set)
    for p in pieces:
        together[p.sequence_id].add(p.doc_id % 2)
    assert sum(len(langs) == 1 for langs in together.values()) >= len(together) - 1


def test_packing_finds_similar_documents_in_all_partitions(spark):
    # Made-up subjects with words of their own, dealt out so that no partition holds two documents of one subject.
    subjects = [prose(40, seed=100 + i)[:-1].split() for i in range(24)]
    draw = random.Random(5)
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(16) for words in subjects]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 16), "doc_id long, text string")
    pieces = retrieval_packing.pack_documents(docs, tokenizer(WORDS), width=512, shard_tokens=8_000).collect()
    assert {p.doc_id for p in pieces} == set(range(len(texts)))
    together = defaultdict(list)
    for p in pieces:
        together[p.sequence_id].append(p.doc_id % len(subjects))
    alike = sum(max(map(found.count, found)) for found in together.values())
    assert alike > 0.6 * len(pieces)


def test_empty_tables_give_no_rows(no_documents):
    assert token_counts.token_counts(no_documents, tokenizer(WORDS)).count() == 0
    assert piece_segmentation.encoded(no_documents, tokenizer(PIECES)).count() == 0
    assert retrieval_packing.pack_documents(no_documents, tokenizer(WORDS)).count() == 0


def test_packing_keeps_large_ids_beside_rows_without(spark):
    rows = [((1 << 60) + 1, "one two"), (None, "three"), ((1 << 60) + 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = retrieval_packing.pack_documents(docs, tokenizer(WORDS), width=64)
    assert {r.doc_id for r in pieces.collect()} == {r[0] for r in rows}


def test_neighbours_are_ranked_by_all_terms():
    draw = np.random.default_rng(4)
    ids = [np.append(draw.zipf(1.3, size=draw.integers(5, 300)) % 500, 2).astype("<u4") for _ in range(80)]
    held = np.bincount(np.concatenate([np.unique(x) for x in ids]), minlength=500)
    rarity = np.where(held > 1, np.log(1 + (80 - held + 0.5) / (held + 0.5)), 0).astype(np.float32)
    mean = float(np.mean([len(x) for x in ids]))
    shard = retrieval_packing.Shard(list(enumerate(ids)), retrieval_packing.TermStatistics(rarity, mean, 0))
    for seed in (0, 17, 50):
        shard.unused[seed] = False
        scores = []
        for x in ids:
            times = np.array([np.sum(x == t) for t in np.unique(ids[seed])])
            norm = 1.2 * (0.25 + 0.75 * len(x) / mean)
            scores.append(float(np.sum(rarity[np.unique(ids[seed])] * times * 2.2 / (times + norm))))
        best = sorted(np.flatnonzero(shard.unused), key=lambda i: -scores[i])[: retrieval_packing.NEIGHBOURS]
        found = shard.neighbours(shard.query(seed))
        assert np.allclose([scores[i] for i in found], [scores[i] for i in best], rtol=1e-4)


def test_one_word_longer_than_many_chunks():
    encoder = token_counts.load_tokenizer(tokenizer(WORDS))
    text = "some words before " + "ab" * 9_000 + " and after, " + "c" * 500 + " end"
    found = token_counts.encode_in_chunks(encoder, text, chunk_chars=300, overlap_chars=40)
    assert found.tolist() == encoder.encode(text, add_special_tokens=False).ids
