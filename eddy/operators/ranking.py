"""Ranking: top N per group, global top k, first N by arrival, ranked totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.scan import row_numbers


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n (ties need a
    tie-breaker in ``order``; numbering is ``row_number``, never shared).

    Spark plans this as a window group limit: each task keeps only its own top ``n`` per group
    before the shuffle, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rnk") -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``, numbered 1..k.

    ``orderBy().limit()`` runs as a take-ordered: every task keeps its own best ``k`` and only
    those meet in the final step.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def first_n(df: DataFrame, arrival: Sequence[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows to arrive, by an explicit arrival order, with their position."""
    return top_k(df, arrival, n, pos_col)


def ranked_totals(df: DataFrame, key: str, value: Column, total_col: str = "total",
                  rank_col: str = "rnk") -> DataFrame:
    """Sum ``value`` per ``key`` and number the keys by total, largest first, ties by key.

    The numbering runs over the whole aggregated table in parallel (see ``row_numbers``).
    """
    totals = df.groupBy(key).agg(F.sum(value).alias(total_col))
    return row_numbers(totals, [F.col(total_col).desc(), F.col(key).asc()], rank_col)
