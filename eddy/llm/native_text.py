"""Word splitting and checked broadcasts for operators made of DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters that separate words besides letters and digits.
_PUNCTUATION = "\t\n\x0b\x0c\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def plain_words(text: Column, digits: bool = True) -> Column:
    """Lower-cased words without ASCII punctuation; without ``digits``, every digit counts as 0."""
    source, target = _PUNCTUATION, " " * len(_PUNCTUATION)
    if not digits:
        source, target = source + "123456789", target + "0" * 9
    return F.array_remove(F.split(F.translate(F.lower(text), source, target), " "), "")


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000, values: str | None = None) -> DataFrame:
    """Mark a table of short rows for broadcast if it has at most ``rows``; else leave the join to Spark.

    ``values`` names an array column whose entries count as rows too.  ``df`` is counted, so it
    should be cheap to read: a checkpoint or a file.
    """
    if values is None:
        return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
    size = df.agg(F.sum(F.size(values) + 1)).first()[0] or 0
    return F.broadcast(df) if size <= rows else df
