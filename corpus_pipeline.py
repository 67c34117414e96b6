"""Turns a folder of crawled documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept.  All but the last
return whole documents; the last returns the pieces of every document and
their places in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundflow.llm import exact_dedup, fertility_rules, quality_classifier, retrieval_packing, simhash_dedup
from fundflow.llm.queries import tokenizer_path
from fundflow.session import stored
from fundflow.sources.tables import table_path


def well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive texts and those a public vocabulary takes badly to."""
    return fertility_rules.well_formed(docs, tokenizer_path("piece_bpe_32k.model"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts scored below 0.7 by a classifier trained on the labelled documents still there."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = quality_classifier.train(*quality_classifier.labelled_sample(docs, labels))
    return quality_classifier.good_documents(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.without_near_duplicates(docs, shingle_words=3, distance=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 4,096 tokens."""
    return retrieval_packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", well_formed),
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("simhash near-dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; each stage's result is stored before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
