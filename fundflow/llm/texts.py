"""How whole texts reach Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of rows that a Python worker receives at once.
BATCH_BYTES = 16 * 1024 * 1024


def whole_text(docs: DataFrame) -> Column:
    """The text column with nulls as empty texts.

    Texts differ in length by orders of magnitude, so the session is told to
    hand them to Python in batches of bounded bytes, not of a number of rows.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return F.coalesce("text", F.lit(""))


def passage(text: Column, chars: int) -> Column:
    """``chars`` characters of a text column from a place that a hash of the text picks; a shorter text as it is."""
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - chars, F.lit(0)) + 1) + 1
    return F.substring(text, start.cast("int"), F.lit(chars))
