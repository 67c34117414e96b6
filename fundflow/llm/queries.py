"""The operators applied to whole tables stored as ``<folder>/<name>.parquet``.

Tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm import (
    decontamination,
    exact_dedup,
    fertility_rules,
    language_id,
    license_templates,
    piece_segmentation,
    quality_classifier,
    retrieval_packing,
    simhash_dedup,
    token_counts,
    warc_archive,
)
from fundflow.sources.tables import table_path

#: Fold of documents that models never learn from, out of FOLDS.
HELD_OUT, FOLDS = 2, 4


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out() -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2,048 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fertility measures of every document and whether the rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = fertility_rules.fertility_verdicts(docs, tokenizer_path("piece_bpe_32k.model"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    more = ["n_tokens", "chars_per_token", "byte_share", "entropy_share", "script"]
    return judged.select("doc.doc_id", *(f"found.{c}" for c in [*first, *more]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the rows that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out())
    model = quality_classifier.train(*quality_classifier.labelled_sample(docs, labels))
    found = quality_classifier.scored(docs, model).select("doc.doc_id", "score")
    verdict = (F.col("score") >= 0.7).cast("int")
    return found.select("doc_id", held_out().alias("held_out"), "score", verdict.alias("predicted"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of identical texts of every document, and the one that stays."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, distance=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    target = warc_archive.archive_folder(spark)
    files = warc_archive.write_archives(_table(spark, folder, "pages"), target)
    return warc_archive.read_archives(files, target).drop("payload")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    docs = _table(spark, folder, "documents")
    return piece_digests(retrieval_packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", length, checksum, "doc_tokens", "sequence_id", "offset")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = piece_segmentation.encoded(docs, tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", "n_pieces", "pieces", "decoded")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return license_templates.license_findings(_table(spark, folder, "documents"))


def document_benchmark_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items these are."""
    found = decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
