"""Telling most rows with a chosen key from the others without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 25  # bits, 4 MB


def with_mark(rows: DataFrame, chosen: DataFrame, key: str, name: str, marks: int = MARKS) -> DataFrame:
    """``rows`` with a boolean column ``name``, true wherever ``key`` is in the table ``chosen``.

    A bitmap of the chosen keys' hashes goes to all tasks.  It has ``marks`` bits at most,
    however many keys there are; the more there are, the more other rows are marked too.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(marks)) + 1
    part, place = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    bits = (chosen.select(part.alias("marks_part"), place.alias("place")).repartition("marks_part")
            .groupBy("marks_part").agg(F.bitmap_construct_agg("place").alias("marks")))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("marks_part", part).join(F.broadcast(bits), "marks_part", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False)).alias(name))
