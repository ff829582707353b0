"""Choosing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.llm.tables import stored


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def rows_per_class(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``most`` documents of each class, chosen by a hash of the id.

    The classes are counted first, and only rows whose hash is low enough to leave about
    four times ``most`` of them are ranked, so a frequent class costs no more than a rare one.
    """
    labelled = labelled.select("doc_id", label)
    counts = labelled.groupBy(label).agg(F.count("*").alias("rows"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    order = Window.partitionBy(label).orderBy("draw", "doc_id")
    ranked = (labelled.withColumn("draw", draw).join(counts, label)
              .where(F.col("draw") * F.col("rows") <= 4 * most + 100).withColumn("place", F.row_number().over(order)))
    return stored(ranked.where(F.col("place") <= most).select("doc_id", label), "labelled")
