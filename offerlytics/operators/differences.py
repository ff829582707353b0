"""Tests of whether groups differ by more than chance: chi-square, one-way F and Kruskal-Wallis.

Each returns one row with ``n``, ``df1``, ``df2``, ``statistic`` and ``p_value``.  Rows are
reduced to counts or moments per group first; the tail probabilities are part of the plan.
The last two columns are null where a test is undefined: fewer than two groups (or
levels), no rows left over, or nothing that varies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.functions.columns import chi_square_p_value, f_p_value, safe_ratio
from offerlytics.operators.ranks import value_ordinals

RESULT = ["n", "df1", "df2", "statistic", "p_value"]


def _result(row: DataFrame, statistic: Column, p_value: Column) -> DataFrame:
    return row.withColumn("statistic", statistic).withColumn("p_value", p_value).select(
        *[F.col(name).cast("long") for name in RESULT[:3]], *RESULT[3:])


def chi_square(counts: DataFrame, one: str, other: str, rows: str = "rows") -> DataFrame:
    """Independence of two columns, from a table of how many ``rows`` each pair of their values has.

    No continuity correction is made.
    """
    pairs = counts.where(F.col(one).isNotNull() & F.col(other).isNotNull()).groupBy(one, other).agg(F.sum(rows).alias("seen"))
    left, right = (pairs.groupBy(name).agg(F.sum("seen").alias(f"_{name}")) for name in (one, other))
    total = pairs.agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("n"), F.count_distinct(one).alias("a"), F.count_distinct(other).alias("b"))
    expected = F.col(f"_{one}").cast("double") * F.col(f"_{other}") / F.col("n")
    # pairs that never occur add their expected rows, which are all that is left of n
    parts = (pairs.join(left, one).join(right, other).crossJoin(F.broadcast(total.select("n")))
             .select(((F.col("seen") - expected) * (F.col("seen") - expected) / expected).alias("part"), expected.alias("expected"))
             .agg(F.sum("part").alias("part"), F.sum("expected").alias("expected")))
    row = total.crossJoin(parts).select("*", (F.greatest(F.col("a") - 1, F.lit(0)) * F.greatest(F.col("b") - 1, F.lit(0))).alias("df1"), F.lit(None).alias("df2"))
    statistic = F.when(F.col("df1") >= 1, F.col("part") + F.greatest(F.col("n") - F.col("expected"), F.lit(0.0)))
    return _result(row, statistic, chi_square_p_value("statistic", "df1"))


def anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way analysis of variance: do the groups' means of ``value`` differ?  Nulls drop."""
    rows = df.select(F.col(value).cast("double").alias("x"), F.col(group).alias("g")).where("x is not null and g is not null")
    groups = rows.groupBy("g").agg(F.count("*").alias("size"), F.avg("x").alias("mean"), F.var_pop("x").alias("spread"))
    overall = groups.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n"), F.count("*").alias("k"),
                         (F.sum(F.col("size") * F.col("mean")) / F.sum("size")).alias("centre"))
    distance = F.col("mean") - F.col("centre")
    parts = groups.crossJoin(F.broadcast(overall.select("centre"))).agg(
        F.sum(F.col("size") * distance * distance).alias("between"), F.sum(F.col("size") * F.col("spread")).alias("within"))
    row = overall.crossJoin(parts).select("*", F.greatest(F.col("k") - 1, F.lit(0)).alias("df1"), (F.col("n") - F.col("k")).alias("df2"))
    defined = (F.col("df1") >= 1) & (F.col("df2") >= 1) & (F.col("within") > 0)
    statistic = F.when(defined, safe_ratio(safe_ratio("between", "df1"), safe_ratio("within", "df2")))
    return _result(row, statistic, f_p_value("statistic", "df1", "df2"))


def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    """Rank test: do the groups' values of ``value`` tend to differ?  Tied values share their mean rank."""
    rows = df.select(F.col(value).cast("double").alias("x"), F.col(group).alias("g")).where("x is not null and g is not null")
    ranks = value_ordinals(rows, "x").select(F.col("_v").alias("x"), F.col("_n").cast("double").alias("ties"),
                                             (F.col("_before") + (F.col("_n") + 1) / F.lit(2.0)).alias("rank"))
    tied = ranks.agg(F.sum(F.col("ties") * F.col("ties") * F.col("ties") - F.col("ties")).alias("tied"))
    each = rows.groupBy("x", "g").count().join(ranks, "x").groupBy("g").agg(
        F.sum("count").alias("size"), F.sum(F.col("count") * F.col("rank")).alias("ranks"))
    overall = each.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n"), F.count("*").alias("k"))
    n = F.col("n").cast("double")
    distance = F.col("ranks") / F.col("size") - (n + 1) / F.lit(2.0)
    parts = each.crossJoin(F.broadcast(overall.select("n"))).agg(F.sum(F.col("size") * distance * distance).alias("between"))
    row = overall.crossJoin(parts).crossJoin(tied).select("*", F.greatest(F.col("k") - 1, F.lit(0)).alias("df1"), F.lit(None).alias("df2"))
    varied = n * n * n - n - F.col("tied")  # 0 if all values are tied
    statistic = F.when((F.col("df1") >= 1) & (varied > 0), safe_ratio(F.lit(12.0) * F.col("between") * (n - 1), varied))
    return _result(row, statistic, chi_square_p_value("statistic", "df1"))
