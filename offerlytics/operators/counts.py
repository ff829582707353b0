"""Counting operators: value counts, shares within groups and counts of counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.functions.columns import percent_share


def value_counts(df: DataFrame, col: str, count_col: str = "rows") -> DataFrame:
    """Rows per non-null value of ``col`` (partial aggregation before the shuffle)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def category_share(counts: DataFrame, by: Sequence[str] = (), count_col: str = "rows",
                   share_col: str = "share") -> DataFrame:
    """Add ``share_col``: 100 x a row's count over the total of its ``by`` group, half-even at 0.1.

    ``counts`` is an aggregated table (one row per category and group), so the
    window over each group only sees that group's categories.
    """
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return counts.withColumn(share_col, percent_share(F.col(count_col), total))


def count_of_counts(df: DataFrame, key: str, count_col: str, accounts_col: str = "accounts") -> DataFrame:
    """How many keys have exactly k rows, for each k that occurs."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return per_key.groupBy(count_col).agg(F.count(F.lit(1)).alias(accounts_col))
