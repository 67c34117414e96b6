"""Fundraiser titles and stories without links, addresses and the organizer's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters with the marks that combine with them.
WORD = r"[\p{L}\p{M}]+"
LINK_SIGN = r"://|(?i:www\.)|@"
#: A whole run without white space that holds a link or an address, or a word, or what lies between.
PART = rf"(?U)(?<!\S)(?=\S*?(?:{LINK_SIGN}))\S++|{WORD}+|\s++|[^\s\p{{L}}\p{{M}}]++"


def without_identities(text: Column, name: Column) -> Column:
    """``text`` with '[link]' for links and addresses and '[name]' for each word of two or more letters of ``name``."""
    words = F.filter(F.regexp_extract_all(name, F.lit(WORD), 0), lambda w: F.char_length(w) > 1)
    hidden = F.coalesce(F.transform(words, F.lower), F.array().cast("array<string>"))

    def shown(part: Column) -> Column:
        linked = part.rlike(LINK_SIGN)
        return F.when(linked, F.lit("[link]")).when(F.array_contains(hidden, F.lower(part)), F.lit("[name]")).otherwise(part)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PART), 0), shown), "")


def shareable_fundraiser_text(text: DataFrame) -> DataFrame:
    """fund_id, title and description of each row of the fundraiser text table, fit for sharing."""
    return text.select("fund_id", *(without_identities(F.col(c), F.col("organizer_name")).alias(c) for c in ("title", "description")))
