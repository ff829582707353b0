"""Spend against credit limit, distributions and correlations over customers.

All inputs are per-account tables (one row per account of the event view),
built by aggregating events first and joining one profile row per account.
Spend is rounded to 6 decimals before ranking or comparing, so the order in
which partial sums were added never changes a rank or a threshold decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlytics.functions.columns import round6, spend_threshold
from offerlytics.operators import stats
from offerlytics.operators.ranks import average_rank
from offerlytics.plans.accounts import ROLLUP_CTE, account_rollup, positive_limit_accounts
from offerlytics.plans.event_view import EVENT_VIEW_SQL, Campaign
from offerlytics.session import materialize

COHORT = "tenure_years"
DECILES = [round(0.1 * k, 1) for k in range(1, 10)]


def spend_limit_accounts(campaign: Campaign, low_only: bool = False) -> DataFrame:
    """Positive-limit accounts with ``spend`` (rounded) and ``limit``; optionally low spenders only."""
    acc = account_rollup(campaign).select(
        "account_id", COHORT, round6("amount").alias("spend"), F.col("credit_card_limit").alias("limit"))
    acc = acc.where(F.col("limit") > 0)
    if low_only:
        acc = acc.where(F.col("spend") < spend_threshold("limit"))
    return materialize(acc)


def spend_vs_limit(campaign: Campaign, low_only: bool = False) -> DataFrame:
    """One row: n, Pearson and Spearman correlation of spend and limit with p-values, and the line."""
    return stats.correlation_summary(spend_limit_accounts(campaign, low_only), "limit", "spend").select(
        "n", "pearson_r", "pearson_p", "spearman_r", "spearman_p", "slope", "intercept")


def spend_vs_limit_by_cohort(campaign: Campaign, low_only: bool = False) -> DataFrame:
    """Per tenure cohort: n, enough_data, both correlations and the line (null where undefined)."""
    acc = spend_limit_accounts(campaign, low_only).where(F.col(COHORT).isNotNull())
    out = stats.correlation_summary(acc, "limit", "spend", [COHORT])
    return out.select(COHORT, "n", (F.col("n") > 1).alias("enough_data"), "pearson_r", "spearman_r",
                      "slope", "intercept")


def spend_average_rank(campaign: Campaign) -> DataFrame:
    """Average ascending rank of each positive-limit account's spend (ties share the mean)."""
    acc = positive_limit_accounts(campaign).select("account_id", round6("amount").alias("amount"))
    return average_rank(materialize(acc), "amount").select("account_id", "amount", "rank")


def age_spend_pearson(campaign: Campaign) -> DataFrame:
    """One row: n, Pearson r of age and spend, and its p-value."""
    acc = account_rollup(campaign).select("age", round6("amount").alias("amount"))
    return stats.pearson(acc, "age", "amount")


def tenure_spend_spearman_by_gender(campaign: Campaign) -> DataFrame:
    """Per gender: n, Spearman rho of tenure days and spend, and its p-value."""
    acc = account_rollup(campaign).where(F.col("gender").isNotNull()).select(
        "gender", "tenure_days", round6("amount").alias("amount"))
    return stats.spearman(materialize(acc), "tenure_days", "amount", ["gender"])


def xy_points(campaign: Campaign) -> DataFrame:
    """Scatter points: customer age (x) against total spend (y), coloured by gender."""
    return stats.xy_points(account_rollup(campaign), "age", "amount", hue="gender", keys=["account_id"])


def xy_relationship(campaign: Campaign) -> DataFrame:
    """Transaction rows: amount against the account's credit limit, with one least-squares line."""
    rows = campaign.profiled_events("credit_card_limit", "event_id", "account_id", "event", "amount").where(
        F.col("event") == "transaction")
    return stats.xy_points(rows, "credit_card_limit", "amount", keys=["event_id"], with_fit=True)


def _cohort_limits(campaign: Campaign, positive: bool = True) -> DataFrame:
    acc = account_rollup(campaign).where(F.col(COHORT).isNotNull() & F.col("credit_card_limit").isNotNull())
    if positive:
        acc = acc.where(F.col("credit_card_limit") > 0)
    return materialize(acc.select("account_id", COHORT, "credit_card_limit"))


def limit_distribution(campaign: Campaign, drop_nonpositive: bool = True) -> DataFrame:
    """Box-plot statistics of one credit limit per account, per tenure cohort."""
    return stats.box_stats(_cohort_limits(campaign, drop_nonpositive), "credit_card_limit", [COHORT])


def limit_outliers_by_cohort(campaign: Campaign) -> DataFrame:
    """Accounts whose positive limit lies beyond their cohort's whiskers."""
    out = stats.outliers(_cohort_limits(campaign), "credit_card_limit", [COHORT])
    return out.select("account_id", COHORT, "credit_card_limit", "whisker_low", "whisker_high", "side")


def _cohort_spend(campaign: Campaign) -> DataFrame:
    acc = positive_limit_accounts(campaign).where(F.col(COHORT).isNotNull())
    return materialize(acc.select("account_id", COHORT, round6("amount").alias("amount")))


def spend_box_by_cohort(campaign: Campaign) -> DataFrame:
    """Box-plot statistics of spend per positive-limit account, per tenure cohort."""
    return stats.box_stats(_cohort_spend(campaign), "amount", [COHORT])


def spend_outliers_by_cohort(campaign: Campaign) -> DataFrame:
    """Positive-limit accounts whose spend lies beyond their cohort's whiskers."""
    out = stats.outliers(_cohort_spend(campaign), "amount", [COHORT])
    return out.select("account_id", COHORT, "amount", "whisker_low", "whisker_high", "side")


def limit_distribution_approx(campaign: Campaign, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of positive limits per cohort (rank error about ``1 / accuracy``)."""
    q = F.percentile_approx("credit_card_limit", [0.25, 0.5, 0.75], accuracy)
    out = _cohort_limits(campaign).groupBy(COHORT).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(COHORT, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def spend_deciles_approx(campaign: Campaign, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of spend per account within each cohort (rank error about ``1 / accuracy``)."""
    acc = account_rollup(campaign).where(F.col(COHORT).isNotNull())
    q = F.percentile_approx("amount", DECILES, accuracy)
    out = acc.groupBy(COHORT).agg(q.alias("_q"))
    probs = F.array(*[F.lit(p) for p in DECILES])
    return out.select(COHORT, F.arrays_zip(probs.alias("p"), F.col("_q").alias("value")).alias("_z")) \
        .select(COHORT, F.explode("_z").alias("_e")) \
        .select(COHORT, F.col("_e.p").alias("p"), F.col("_e.value").alias("value"))


def spend_limit_fit_band(campaign: Campaign, replicates: int = 1000, points: int = 100,
                         seed: int = 42) -> DataFrame:
    """Bootstrap 95% band of the line of spend on limit over positive-limit accounts."""
    acc = positive_limit_accounts(campaign).select("account_id", "credit_card_limit", "amount")
    return stats.fit_band(materialize(acc), "credit_card_limit", "amount", "account_id", replicates, points, 0.95, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  DuckDB has no incomplete beta function, so the
# two-sided p-value uses the finite series of Student's t distribution
# (Abramowitz and Stegun 26.7.3 and 26.7.4) with theta = asin(|r|).

def _t_p_sql(r: str, n: str) -> str:
    nu = f"(({n}) - 2)"
    even = (f"1 - abs({r}) * list_sum(list_transform(range(0, CAST({nu} // 2 AS BIGINT)), "
            f"lambda k: exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)) * pow(1 - ({r}) * ({r}), k)))")
    odd = (f"1 - 2 / pi() * (asin(abs({r})) + abs({r}) * coalesce(list_sum(list_transform("
           f"range(0, CAST(({nu} - 1) // 2 AS BIGINT)), lambda k: exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5))"
           f" * pow(sqrt(1 - ({r}) * ({r})), 2 * k + 1))), 0))")
    return (f"CASE WHEN ({r}) IS NULL OR ({n}) < 3 THEN NULL WHEN {nu} % 2 = 0 THEN greatest(0.0, {even}) "
            f"ELSE greatest(0.0, {odd}) END")


_R = "CASE WHEN n >= 2 AND {vx} > 0 AND {vy} > 0 THEN greatest(-1.0, least(1.0, {c} / sqrt({vx} * {vy}))) END"
_SLOPE = "CASE WHEN n >= 2 AND vx > 0 THEN c / vx END"


def _avg_rank_sql(col: str, by: str) -> str:
    if by:
        return (f"(rank() OVER (PARTITION BY {by} ORDER BY {col})"
                f" + (count(*) OVER (PARTITION BY {by}, {col}) - 1) / 2.0)")
    return f"(rank() OVER (ORDER BY {col}) + (count(*) OVER (PARTITION BY {col}) - 1) / 2.0)"


def _spend_limit_sql(low: bool, by: str) -> str:
    low_filter = " AND round(amount, 6) < (1.0e0 / 170.0e0) * credit_card_limit" if low else ""
    cohort_filter = " AND tenure_years IS NOT NULL" if by else ""
    group = f" GROUP BY {by}" if by else ""
    sel_by = f"{by}, " if by else ""
    return EVENT_VIEW_SQL + ROLLUP_CTE + f""", acc AS (
    SELECT account_id, tenure_years, round(amount, 6) AS spend, credit_card_limit AS lim FROM rollup
    WHERE credit_card_limit > 0{low_filter}{cohort_filter}
), rk AS (
    SELECT *, {_avg_rank_sql('spend', by)} AS rs, {_avg_rank_sql('lim', by)} AS rl FROM acc
), m AS (
    SELECT {sel_by}count(*) AS n, covar_samp(lim, spend) AS c, var_samp(lim) AS vx, var_samp(spend) AS vy,
           avg(lim) AS mx, avg(spend) AS my, covar_samp(rl, rs) AS rc, var_samp(rl) AS rvx, var_samp(rs) AS rvy
    FROM rk{group}
), s AS (
    SELECT *, {_R.format(c='c', vx='vx', vy='vy')} AS pearson_r, {_R.format(c='rc', vx='rvx', vy='rvy')} AS spearman_r,
           {_SLOPE} AS slope, my - ({_SLOPE}) * mx AS intercept FROM m
)"""


SPEND_VS_LIMIT_SQL = _spend_limit_sql(False, "") + f"""
SELECT n, pearson_r, {_t_p_sql('pearson_r', 'n')} AS pearson_p, spearman_r,
       {_t_p_sql('spearman_r', 'n')} AS spearman_p, slope, intercept FROM s"""

SPEND_VS_LIMIT_LOW_SQL = _spend_limit_sql(True, "") + f"""
SELECT n, pearson_r, {_t_p_sql('pearson_r', 'n')} AS pearson_p, spearman_r,
       {_t_p_sql('spearman_r', 'n')} AS spearman_p, slope, intercept FROM s"""

SPEND_VS_LIMIT_BY_COHORT_SQL = _spend_limit_sql(False, "tenure_years") + """
SELECT tenure_years, n, n > 1 AS enough_data, pearson_r, spearman_r, slope, intercept FROM s"""

SPEND_VS_LIMIT_BY_COHORT_LOW_SQL = _spend_limit_sql(True, "tenure_years") + """
SELECT tenure_years, n, n > 1 AS enough_data, pearson_r, spearman_r, slope, intercept FROM s"""

SPEND_AVERAGE_RANK_SQL = EVENT_VIEW_SQL + ROLLUP_CTE + f""", acc AS (
    SELECT account_id, round(amount, 6) AS amount FROM rollup WHERE credit_card_limit > 0)
SELECT account_id, amount, {_avg_rank_sql('amount', '')} AS rank FROM acc"""

AGE_SPEND_PEARSON_SQL = EVENT_VIEW_SQL + ROLLUP_CTE + f""", m AS (
    SELECT count(*) AS n, covar_samp(age, round(amount, 6)) AS c, var_samp(age) AS vx,
           var_samp(round(amount, 6)) AS vy
    FROM rollup WHERE age IS NOT NULL AND amount IS NOT NULL
), s AS (SELECT n, {_R.format(c='c', vx='vx', vy='vy')} AS r FROM m)
SELECT n, r, {_t_p_sql('r', 'n')} AS p FROM s"""

TENURE_SPEND_SPEARMAN_BY_GENDER_SQL = EVENT_VIEW_SQL + ROLLUP_CTE + f""", acc AS (
    SELECT gender, tenure_days, round(amount, 6) AS amount FROM rollup
    WHERE gender IS NOT NULL AND tenure_days IS NOT NULL AND amount IS NOT NULL
), rk AS (
    SELECT gender, {_avg_rank_sql('tenure_days', 'gender')} AS rx, {_avg_rank_sql('amount', 'gender')} AS ry
    FROM acc
), m AS (
    SELECT gender, count(*) AS n, covar_samp(rx, ry) AS c, var_samp(rx) AS vx, var_samp(ry) AS vy
    FROM rk GROUP BY gender
), s AS (SELECT gender, n, {_R.format(c='c', vx='vx', vy='vy')} AS r FROM m)
SELECT gender, n, r, {_t_p_sql('r', 'n')} AS p FROM s"""

XY_POINTS_SQL = EVENT_VIEW_SQL + ROLLUP_CTE + """
SELECT account_id, CAST(age AS DOUBLE) AS x, amount AS y, gender AS hue FROM rollup
WHERE age IS NOT NULL AND amount IS NOT NULL"""

XY_RELATIONSHIP_SQL = EVENT_VIEW_SQL + """, pts AS (
    SELECT event_id, credit_card_limit AS x, amount AS y FROM event_view
    WHERE event = 'transaction' AND credit_card_limit IS NOT NULL AND amount IS NOT NULL
), m AS (SELECT count(*) AS n, covar_samp(x, y) AS c, var_samp(x) AS vx, avg(x) AS mx, avg(y) AS my FROM pts)
SELECT event_id, x, y, (my - (CASE WHEN n >= 2 AND vx > 0 THEN c / vx END) * mx)
                      + (CASE WHEN n >= 2 AND vx > 0 THEN c / vx END) * x AS fitted
FROM pts CROSS JOIN m"""


def _box_sql(values_cte: str, value: str, outlier_rows: bool, extra_cols: str = "") -> str:
    body = EVENT_VIEW_SQL + ROLLUP_CTE + values_cte + f""", q AS (
    SELECT tenure_years, count(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
           quantile_cont({value}, 0.75) AS q3 FROM vals GROUP BY tenure_years
), w AS (
    SELECT q.tenure_years,
           least(q.q1, min(v.{value}) FILTER (WHERE v.{value} >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
           greatest(q.q3, max(v.{value}) FILTER (WHERE v.{value} <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high
    FROM q JOIN vals v USING (tenure_years) GROUP BY q.tenure_years, q.q1, q.q3
)"""
    if outlier_rows:
        return body + f"""
SELECT v.account_id, v.tenure_years, v.{value}, w.whisker_low, w.whisker_high,
       CASE WHEN v.{value} < w.whisker_low THEN 'low' ELSE 'high' END AS side
FROM vals v JOIN w USING (tenure_years)
WHERE v.{value} < w.whisker_low OR v.{value} > w.whisker_high"""
    return body + f"""
SELECT q.tenure_years, q.n, w.whisker_low, q.q1, q.median, q.q3, w.whisker_high,
       (SELECT count(*) FROM vals v WHERE v.tenure_years = q.tenure_years
          AND (v.{value} < w.whisker_low OR v.{value} > w.whisker_high)) AS outliers
FROM q JOIN w USING (tenure_years)"""


_LIMIT_VALS = """, vals AS (
    SELECT account_id, tenure_years, credit_card_limit FROM rollup
    WHERE tenure_years IS NOT NULL AND credit_card_limit IS NOT NULL{cond})"""
_SPEND_VALS = """, vals AS (
    SELECT account_id, tenure_years, round(amount, 6) AS amount FROM rollup
    WHERE tenure_years IS NOT NULL AND credit_card_limit > 0)"""

LIMIT_DISTRIBUTION_SQL = _box_sql(_LIMIT_VALS.format(cond=" AND credit_card_limit > 0"), "credit_card_limit", False)
LIMIT_DISTRIBUTION_KEEP_ZERO_SQL = _box_sql(_LIMIT_VALS.format(cond=""), "credit_card_limit", False)
LIMIT_OUTLIERS_BY_COHORT_SQL = _box_sql(_LIMIT_VALS.format(cond=" AND credit_card_limit > 0"),
                                        "credit_card_limit", True)
SPEND_BOX_BY_COHORT_SQL = _box_sql(_SPEND_VALS, "amount", False)
SPEND_OUTLIERS_BY_COHORT_SQL = _box_sql(_SPEND_VALS, "amount", True)
