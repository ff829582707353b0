"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and keep working with ANSI mode on (no raw division by zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business constants of the campaign study.
PROFIT_MARGIN = 0.12  # share of spend plus reward kept as profit
SPEND_RATIO = 1 / 170  # spend threshold as a fraction of the credit limit


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_profit(amount: str | Column = "amount", reward: str | Column = "reward",
                 margin: float = PROFIT_MARGIN) -> Column:
    """Profit of one event: ``(amount + reward) * margin - reward``; null if either is null."""
    a, r = col(amount), col(reward)
    return (a + r) * F.lit(float(margin)) - r


def spend_threshold(limit: str | Column = "credit_card_limit", ratio: float = SPEND_RATIO) -> Column:
    """The double ``ratio`` times the limit (not the limit divided by 1/ratio)."""
    return F.lit(float(ratio)) * col(limit)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, other values pass (Spark orders NaN above every number)."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def normalize_event(c: str | Column = "event") -> Column:
    """Event name trimmed of surrounding blanks and lower-cased; null stays null."""
    return F.lower(F.trim(col(c)))


def round_half_even_1(x: Column) -> Column:
    """Round to one decimal, ties to even, the way NumPy's ``round(1)`` does."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def percent_share(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half to even at one decimal; null when whole is 0."""
    ratio = F.try_divide(col(part).cast("double"), col(whole).cast("double"))
    return round_half_even_1(ratio * F.lit(100.0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when ``den`` is null or 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round6(c: str | Column) -> Column:
    """Round to six decimals, removing summation-order noise before ranks and comparisons."""
    return F.round(col(c), 6)


def student_t_p_value(r: str | Column, n: str | Column) -> Column:
    """Two-sided p-value of a correlation ``r`` over ``n`` pairs (Student's t, n - 2 df).

    Uses ``p = I(1 - r^2; (n - 2) / 2, 1 / 2)``, the regularized incomplete beta
    function from the commons-math3 library that ships with Spark, called in the
    plan through ``reflect``.  Null when ``r`` is null or ``n < 3``.
    """
    rr, nn = col(r), col(n).cast("double")
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - rr * rr))
    call = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        F.coalesce(x, F.lit(0.0)),
        F.coalesce((nn - F.lit(2.0)) / F.lit(2.0), F.lit(1.0)),
        F.lit(0.5),
    ).cast("double")
    return F.when(rr.isNotNull() & (nn >= F.lit(3.0)), call)


def _special(name: str, method: str, *arguments: Column) -> Column:
    """A special function of the commons-math3 library that ships with Spark."""
    return F.call_function("reflect", F.lit(f"org.apache.commons.math3.special.{name}"), F.lit(method), *arguments).cast("double")


def chi_square_p_value(statistic: str | Column, df: str | Column) -> Column:
    """Upper tail of the chi-square distribution; null when ``statistic`` is null or ``df`` below 1."""
    x, k = col(statistic), F.greatest(col(df).cast("double"), F.lit(1.0))
    tail = _special("Gamma", "regularizedGammaQ", k / F.lit(2.0), F.greatest(F.coalesce(x, F.lit(0.0)), F.lit(0.0)) / F.lit(2.0))
    return F.when(x.isNotNull() & (col(df) >= 1), tail)


def f_p_value(statistic: str | Column, df1: str | Column, df2: str | Column) -> Column:
    """Upper tail of the F distribution; null when ``statistic`` is null or a degree of freedom below 1."""
    x = F.greatest(F.coalesce(col(statistic), F.lit(0.0)), F.lit(0.0))
    a, b = (F.greatest(col(k).cast("double"), F.lit(1.0)) for k in (df1, df2))
    tail = _special("Beta", "regularizedBeta", b / (b + a * x), b / F.lit(2.0), a / F.lit(2.0))
    return F.when(col(statistic).isNotNull() & (col(df1) >= 1) & (col(df2) >= 1), tail)
