"""Sums of point values inside time intervals, per key, without pairing points and intervals.

Joining every point of a key with every interval of the key grows with their
product, which explodes for a very busy key.  Instead the points are turned
into cumulative sums and each interval reads two of them:

    sum over [start, end] = C(end) - C(start-),  C(t) = sum of values at times <= t.

C is a running sum over time.  To keep any one window task small, the
running sum is taken in two levels: within ``(key, block)`` partitions,
``block = floor(time / block_width)``, plus the total of the key's earlier
blocks.  Interval ends are placed into the same ordering as marker rows, so
they pick up C exactly where they fall, ties included.  Only these markers and
the last row of each block, which holds its total, go on to the second level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interval_sums(points: DataFrame, intervals: DataFrame, keys: Sequence[str], time: str,
                  values: Sequence[str], start: str = "start", end: str = "end",
                  interval_id: str = "interval_id", block_width: float = 24.0) -> DataFrame:
    """For each interval, the sums of point ``values`` with ``start <= time <= end`` (same keys).

    ``points`` has ``keys``, ``time`` and ``values``; ``intervals`` has ``keys``,
    ``interval_id``, ``start`` and ``end``.  Returns ``keys``, ``interval_id`` and
    one column per value (0 when no point falls inside).  Intervals of the same
    keys and id give one row with the sums over all of them.
    """
    keys, values = list(keys), list(values)
    id_type = intervals.schema[interval_id].dataType

    def blk(c: str):
        return F.floor(F.col(c) / F.lit(block_width)).cast("long")

    pts = points.select(*keys, F.col(time).alias("_t"), blk(time).alias("_blk"), F.lit(1).alias("_kind"),
                        F.lit(None).cast(id_type).alias("_iid"), *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in values])
    # kind 0 sorts before points at the same time (start is inclusive: read C(start-)),
    # kind 2 sorts after them (end is inclusive: read C(end)).
    zeros = [F.lit(0.0).alias(v) for v in values]
    starts = intervals.select(*keys, F.col(start).alias("_t"), blk(start).alias("_blk"),
                              F.lit(0).alias("_kind"), F.col(interval_id).alias("_iid"), *zeros)
    ends = intervals.select(*keys, F.col(end).alias("_t"), blk(end).alias("_blk"),
                            F.lit(2).alias("_kind"), F.col(interval_id).alias("_iid"), *zeros)
    rows = pts.unionByName(starts).unionByName(ends)

    in_block = Window.partitionBy(*keys, "_blk").orderBy("_t", "_kind")
    within = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select(*keys, "_blk", "_kind", "_iid", F.lead("_kind").over(in_block).isNull().alias("_last"),
                          *[F.sum(v).over(within).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_blk").rangeBetween(Window.unboundedPreceding, -1)
    marks = running.where((F.col("_kind") != 1) | F.col("_last"))
    cum = marks.select(*keys, "_iid", "_kind", *[
        (F.col(v) + F.coalesce(F.sum(F.when(F.col("_last"), F.col(v))).over(earlier), F.lit(0.0))).alias(v)
        for v in values]).where(F.col("_kind") != 1)
    # every interval has its own start and end rows, so this lists every interval
    per = cum.groupBy(*keys, "_iid").agg(
        *[(F.sum(F.when(F.col("_kind") == 2, F.col(v)))
           - F.sum(F.when(F.col("_kind") == 0, F.col(v)))).alias(v) for v in values])
    return per.select(*keys, F.col("_iid").alias(interval_id), *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in values])
