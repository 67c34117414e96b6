"""Exact deduplication of whole texts that a huge group of copies cannot stall.

Copies are merged in three steps: within each input split, within each
(digest, salt) group, and over all salts.  Every step groups by the text
itself, so full contents are compared and a digest only decides where rows
meet.  The salt is the input split, so one text reaches a reducer at most once
per split in the second step and once per salt in the third, however many
copies it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.session import stored


#: Groups that the copies of one text are spread over.
SALTS = 64


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _merged(docs: DataFrame, keep: Column, salts: int) -> DataFrame:
    """One row per distinct text: digest, text, n (its rows), and the greatest ``keep``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        _digest(text).alias("digest"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
        text.alias("text"),
        keep.alias("keep"),
    )
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("keep").alias("keep"), F.count("*").alias("n"))
    return salted.groupBy("digest", "text").agg(F.max("keep").alias("keep"), F.sum("n").alias("n"))


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Rows whose texts are identical form a group (null counts as the empty
    text) and the row with the greatest doc_id stays.  Rows that repeat both
    doc_id and text are counted one by one and share their verdict.  An empty
    table gives no rows; other columns are not read.  A null doc_id is less than
    any other: its row stays only if its whole group has none.  Two different
    texts with one SHA-256 digest would stop the job instead of being merged.
    """
    texts = _merged(docs, F.col("doc_id"), salts).groupBy("digest")
    one = F.when(F.count("*") > 1, F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
    found = texts.agg(F.coalesce(one, F.max("keep")).alias("keep_id"), F.max("n").alias("group_size"))
    # A stored table, so that adaptive execution can split the rows of a huge group in the join.
    groups = stored(found, "copy-groups")
    members = docs.select("doc_id", _digest(F.coalesce("text", F.lit(""))).alias("digest"))
    return members.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One whole row per distinct text, that with the greatest doc_id, with the columns of ``docs``.

    Of rows that repeat doc_id and text, one stays.  A null doc_id is less than
    any other.  A null text equals the empty one; the row that stays keeps its
    own value.
    """
    others = [docs[c] for c in docs.columns if c != "text"]
    row = F.struct(F.struct(*others).alias("row"), F.col("text").isNull().alias("no_text"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        _digest(text).alias("digest"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
        text.alias("text"),
        # A struct is never null, so rows without doc_id compete too, behind all others.
        F.struct("doc_id").alias("rank"),
        row.alias("kept"),
    )
    for keys in (["digest", "salt", "text"], ["digest", "text"]):
        rows = rows.groupBy(*keys).agg(F.max_by("kept", "rank").alias("kept"), F.max("rank").alias("rank"))
    whole = F.when(~F.col("kept.no_text"), F.col("text")).alias("text")
    return rows.select(*(whole if c == "text" else F.col("kept.row")[c].alias(c) for c in docs.columns))
