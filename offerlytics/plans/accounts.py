"""Per-customer roll-ups: scorecards, totals, spend against credit limit, exposure.

Each report aggregates event rows by account first (partial aggregation
happens before the shuffle, so the busiest account costs a handful of rows
per task) and only then joins one profile row per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.functions.columns import event_profit, round6, safe_ratio, spend_threshold
from offerlytics.operators.dedupe import one_per_key
from offerlytics.plans.event_view import EVENT_VIEW_SQL, Campaign
from offerlytics.sources import schemas

ROLLUP_ATTRIBUTES = ["credit_card_limit", "tenure_years", "gender", "tenure_days", "age"]


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def account_totals(campaign: Campaign) -> DataFrame:
    """Per account of the view: sums of amount, reward and profit (0 when nothing to add)."""
    return campaign.events.groupBy("account_id").agg(
        _zero_sum("amount").alias("amount"),
        _zero_sum("reward").alias("reward"),
        _zero_sum(event_profit()).alias("profit"),
    )


def event_count_pivot(campaign: Campaign, stages=tuple(schemas.STAGES)) -> DataFrame:
    """Account by event matrix: rows of each event name per account, zero-filled.

    Written as one conditional aggregate instead of a pivot, so the stage list
    is fixed and no distinct-values job runs while the plan is built.
    """
    ev = campaign.events.where(F.col("event").isin(*stages))
    return ev.groupBy("account_id").agg(
        *[F.count(F.when(F.col("event") == s, 1)).alias(s) for s in stages]
    )


def account_scorecard(campaign: Campaign, include_profit: bool = False) -> DataFrame:
    """Per account with a non-null event: labelled stage counts, spend, reward, efficiency.

    Stage counts only count rows carrying an offer label; amount, reward and
    profit sum all the account's rows.  efficiency = amount / (amount + reward)
    when that denominator is positive.
    """
    labelled = F.col("offer_label").isNotNull()
    aggs = [F.count(F.when((F.col("event") == s) & labelled, 1)).alias(s) for s in schemas.STAGES]
    aggs += [_zero_sum("amount").alias("amount"), _zero_sum("reward").alias("reward")]
    if include_profit:
        aggs.append(_zero_sum(event_profit()).alias("profit"))
    aggs.append(F.max(F.col("event").isNotNull()).alias("_has_event"))
    card = campaign.events.groupBy("account_id").agg(*aggs).where("_has_event").drop("_has_event")
    den = F.col("amount") + F.col("reward")
    card = card.withColumn("efficiency", F.when(den > 0, safe_ratio("amount", den)))
    cols = ["account_id", *schemas.STAGES, "amount", "reward"]
    cols += ["profit"] if include_profit else []
    return card.select(*cols, "efficiency")


def exposure_metrics(scorecard: DataFrame, include_profit: bool = False,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Means of a scorecard per number of labelled offers received (and optional keys).

    Figures are rounded to 12 decimals, since the last digits depend on the order in which
    Spark adds the accounts.
    """
    def steady(figure: Column, name: str) -> Column:
        return F.round(figure, 12).alias(name)

    aggs = [
        F.count(F.lit(1)).alias("accounts"),
        steady(F.avg("amount"), "mean_amount"),
        steady(F.avg("efficiency"), "mean_efficiency"),
    ]
    if not by:
        aggs.append(steady(F.avg("reward"), "mean_reward"))
    if include_profit:
        aggs += [steady(F.avg("profit"), "mean_profit"), steady(F.sum("profit"), "total_profit")]
    keys = [*by, F.col("offer_received").alias("offers_received")]
    return scorecard.groupBy(*keys).agg(*aggs)


def exposure_report(campaign: Campaign, include_profit: bool = False) -> DataFrame:
    """Do customers who receive more offers spend and profit more?  One row per count received."""
    return exposure_metrics(account_scorecard(campaign, include_profit), include_profit)


def gender_exposure_report(campaign: Campaign) -> DataFrame:
    """The exposure report with profit, split by the account's gender (null gender drops)."""
    card = campaign.with_profile(account_scorecard(campaign, True), ["gender"])
    card = card.where(F.col("gender").isNotNull())
    out = exposure_metrics(card, include_profit=True, by=("gender",))
    return out.select("gender", "offers_received", "accounts", "mean_amount",
                      "mean_efficiency", "mean_profit", "total_profit")


def account_rollup(campaign: Campaign) -> DataFrame:
    """Per account: total spend over all events and the current profile's attributes."""
    spend = campaign.events.groupBy("account_id").agg(_zero_sum("amount").alias("amount"))
    return campaign.with_profile(spend, ROLLUP_ATTRIBUTES).select("account_id", "amount",
                                                                   *ROLLUP_ATTRIBUTES)


def dedupe_accounts(campaign: Campaign) -> DataFrame:
    """One whole view row per account: its event with the smallest ``event_id``."""
    firsts = one_per_key(campaign.events, "account_id", "event_id", earliest=True)
    return campaign.with_profile(firsts).select(*schemas.VIEW_COLUMNS)


def positive_limit_accounts(campaign: Campaign) -> DataFrame:
    """Accounts with a known positive limit, their spend and the threshold ``limit / 170``."""
    rollup = account_rollup(campaign).where(F.col("credit_card_limit") > 0)
    return rollup.select("account_id", "amount", "credit_card_limit", "tenure_years",
                         spend_threshold().alias("threshold"))


def low_spenders(campaign: Campaign) -> DataFrame:
    """Positive-limit accounts whose spend (rounded to 6 decimals) is below the threshold."""
    return positive_limit_accounts(campaign).where(round6("amount") < F.col("threshold"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the reports above.

ACCOUNT_TOTALS_SQL = EVENT_VIEW_SQL + """
SELECT account_id, coalesce(sum(amount), 0.0) AS amount, coalesce(sum(reward), 0.0) AS reward,
       coalesce(sum((amount + reward) * 0.12e0 - reward), 0.0) AS profit
FROM event_view GROUP BY account_id"""

EVENT_COUNT_PIVOT_SQL = EVENT_VIEW_SQL + """
SELECT account_id,
       count(*) FILTER (WHERE event = 'offer_received') AS offer_received,
       count(*) FILTER (WHERE event = 'offer_viewed') AS offer_viewed,
       count(*) FILTER (WHERE event = 'offer_completed') AS offer_completed,
       count(*) FILTER (WHERE event = 'transaction') AS "transaction"
FROM event_view
WHERE event IN ('offer_received', 'offer_viewed', 'offer_completed', 'transaction')
GROUP BY account_id"""

_SCORECARD_CTE = """, scorecard AS (
    SELECT account_id,
           count(*) FILTER (WHERE event = 'offer_received' AND offer_label IS NOT NULL) AS offer_received,
           count(*) FILTER (WHERE event = 'offer_viewed' AND offer_label IS NOT NULL) AS offer_viewed,
           count(*) FILTER (WHERE event = 'offer_completed' AND offer_label IS NOT NULL) AS offer_completed,
           count(*) FILTER (WHERE event = 'transaction' AND offer_label IS NOT NULL) AS "transaction",
           coalesce(sum(amount), 0.0) AS amount, coalesce(sum(reward), 0.0) AS reward,
           coalesce(sum((amount + reward) * 0.12e0 - reward), 0.0) AS profit,
           CASE WHEN coalesce(sum(amount), 0.0) + coalesce(sum(reward), 0.0) > 0
                THEN coalesce(sum(amount), 0.0) / (coalesce(sum(amount), 0.0) + coalesce(sum(reward), 0.0))
           END AS efficiency
    FROM event_view GROUP BY account_id HAVING count(event) > 0
)"""

ACCOUNT_SCORECARD_SQL = EVENT_VIEW_SQL + _SCORECARD_CTE + """
SELECT account_id, offer_received, offer_viewed, offer_completed, "transaction", amount, reward,
       efficiency FROM scorecard"""

ACCOUNT_SCORECARD_PROFIT_SQL = EVENT_VIEW_SQL + _SCORECARD_CTE + """
SELECT account_id, offer_received, offer_viewed, offer_completed, "transaction", amount, reward,
       profit, efficiency FROM scorecard"""

EXPOSURE_REPORT_SQL = EVENT_VIEW_SQL + _SCORECARD_CTE + """
SELECT offer_received AS offers_received, count(*) AS accounts, avg(amount) AS mean_amount,
       avg(efficiency) AS mean_efficiency, avg(reward) AS mean_reward
FROM scorecard GROUP BY offer_received"""

EXPOSURE_REPORT_PROFIT_SQL = EVENT_VIEW_SQL + _SCORECARD_CTE + """
SELECT offer_received AS offers_received, count(*) AS accounts, avg(amount) AS mean_amount,
       avg(efficiency) AS mean_efficiency, avg(reward) AS mean_reward,
       avg(profit) AS mean_profit, sum(profit) AS total_profit
FROM scorecard GROUP BY offer_received"""

GENDER_EXPOSURE_REPORT_SQL = EVENT_VIEW_SQL + _SCORECARD_CTE + """
SELECT p.gender, s.offer_received AS offers_received, count(*) AS accounts,
       avg(s.amount) AS mean_amount, avg(s.efficiency) AS mean_efficiency,
       avg(s.profit) AS mean_profit, sum(s.profit) AS total_profit
FROM scorecard s JOIN current_profile p USING (account_id)
WHERE p.gender IS NOT NULL
GROUP BY p.gender, s.offer_received"""

ROLLUP_CTE = """, rollup AS (
    SELECT account_id, coalesce(sum(amount), 0.0) AS amount, any_value(credit_card_limit) AS credit_card_limit,
           any_value(tenure_years) AS tenure_years, any_value(gender) AS gender,
           any_value(tenure_days) AS tenure_days, any_value(age) AS age
    FROM event_view GROUP BY account_id
)"""

ACCOUNT_ROLLUP_SQL = EVENT_VIEW_SQL + ROLLUP_CTE + "\nSELECT * FROM rollup"

DEDUPE_ACCOUNTS_SQL = EVENT_VIEW_SQL + """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_id) AS rn FROM event_view
) WHERE rn = 1"""

POSITIVE_LIMIT_ACCOUNTS_SQL = EVENT_VIEW_SQL + ROLLUP_CTE + """
SELECT account_id, amount, credit_card_limit, tenure_years, (1.0e0 / 170.0e0) * credit_card_limit AS threshold
FROM rollup WHERE credit_card_limit > 0"""

LOW_SPENDERS_SQL = EVENT_VIEW_SQL + ROLLUP_CTE + """
SELECT account_id, amount, credit_card_limit, tenure_years, (1.0e0 / 170.0e0) * credit_card_limit AS threshold
FROM rollup WHERE credit_card_limit > 0
  AND round(amount, 6) < (1.0e0 / 170.0e0) * credit_card_limit"""
