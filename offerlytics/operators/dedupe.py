"""Keep one record per key: the earliest or the latest by an ordering column.

Written as ``row_number() = 1`` over a window partitioned by the key.  The
optimizer turns that filter into a window group limit, which already drops
later copies inside each input partition before the shuffle; unused columns
are pruned through the window down to the Parquet scan; and the shuffle is
hash-partitioned by the key, so a key's copies meet in one task whatever the
skew of other columns.  (A grouped ``min_by`` per column would also prune, but
string values force a sort-based aggregate that measured slower.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BLOCK_SLICES = 8  # tasks that share the keys of one block


def one_per_key(df: DataFrame, key: str, order_col: str, earliest: bool = True,
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the record with the smallest (or largest) ``order_col``.

    Records that tie on ``(key, order_col)`` must be copies of each other, so
    the choice among them does not matter.  Column order follows ``columns``
    (by default the input's).
    """
    cols = list(columns) if columns is not None else df.columns
    order = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    first = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.select(*cols, first.alias("_rn")).where(F.col("_rn") == 1).drop("_rn")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that more than one row has; only the keys are shuffled."""
    keys = df.select(key).repartition(key)
    return keys.withColumn("_rn", F.row_number().over(Window.partitionBy(key).orderBy(key))).where("_rn = 2").select(key)


def one_per_key_by_block(df: DataFrame, key: str, order_col: str, block: str, earliest: bool = True) -> DataFrame:
    """:func:`one_per_key` for a table that is then written in blocks, with one shuffle for both.

    ``block`` is a function of ``key``.  The rows of a block come to :data:`BLOCK_SLICES` tasks at
    most, so that writing them needs no further shuffle and leaves few files.  Copies of a key are
    not reduced before the shuffle, which saves sorting all rows where most keys have one row.
    """
    order = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(BLOCK_SLICES))).repartition(block, "_slice")
    first = F.row_number().over(Window.partitionBy(block, "_slice", key).orderBy(order))
    return dealt.withColumn("_rn", first).where(F.col("_rn") == 1).select(*df.columns)
