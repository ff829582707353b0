"""Profit per customer over the campaign, overall and per segment.

Denominators are all customers of the view (or of the segment), not only
those active at a time.  Times are exact values: no buckets, gap filling or
running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlytics.functions.columns import event_profit, safe_ratio
from offerlytics.plans.event_view import EVENT_VIEW_SQL, Campaign
from offerlytics.session import materialize

TIME = "time_since_test_start"


def event_profits(campaign: Campaign) -> DataFrame:
    """Profit of each event of the view: ``(amount + reward) * 0.12 - reward``."""
    return campaign.events.select("event_id", "account_id", TIME, "event",
                                  event_profit().alias("profit"))


def _sum0(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def account_time_profit(campaign: Campaign) -> DataFrame:
    """Profit per (account, exact time).

    The overall timeline derives both of its branches (sums per time, user
    count) from this one aggregate, so the plan shuffles the event rows once.
    """
    return campaign.events.groupBy("account_id", TIME).agg(_sum0(event_profit()).alias("profit"))


def _all_users(base: DataFrame) -> DataFrame:
    """One row: distinct accounts of the view."""
    return base.agg(F.count_distinct("account_id").alias("users"))


def profit_timeline(campaign: Campaign, base: DataFrame | None = None) -> DataFrame:
    """Profit at each exact time divided by all customers of the view.

    The denominator is a one-row aggregate attached with a cross join: its
    size is one row by construction.
    """
    base = materialize(account_time_profit(campaign)) if base is None else base
    sums = base.groupBy(TIME).agg(_sum0("profit").alias("profit"))
    out = sums.crossJoin(F.broadcast(_all_users(base)))
    return out.select(TIME, "profit", "users", safe_ratio("profit", "users").alias("profit_per_user"))


def segment_totals(campaign: Campaign, segment: str, known: bool = True) -> DataFrame:
    """Profit per exact time and segment value, and customers per segment value, in one small table.

    Rows with ``by_time`` hold the ``profit`` of a time and a segment value; the others hold the
    ``users`` of a segment value.  Both come from one pass over the events with their customers'
    profiles, so the event rows are shuffled once for it at most and never stored.  Unless only
    ``known`` values are asked for, customers without a value form a segment of their own, null,
    and rows ``by_time`` tell whether an offer was ``sent`` then.
    """
    sent = [] if known else [(F.col("event") == "offer_received").alias("sent")]
    any_sent = [] if known else [F.max("sent").alias("sent")]
    rows = campaign.segmented_events(segment, "account_id", TIME, event_profit().alias("profit"), *sent)
    if known:
        rows = rows.where(F.col(segment).isNotNull())
    parts = rows.groupingSets([[TIME, segment], [segment, "account_id"]], TIME, segment, "account_id").agg(
        F.sum("profit").alias("profit"), (F.grouping("account_id") == 1).alias("by_time"), *any_sent)
    # a time or a customer may have come from several tasks until here; now each is one row
    return parts.groupBy("by_time", TIME, segment).agg(
        F.sum("profit").alias("profit"), F.count("*").alias("users"), *any_sent)


def segment_grid(campaign: Campaign, segment: str) -> DataFrame:
    """Dense (time, segment) grid with summed profit and segment size, 0 where a segment has no row.

    Rows exist for every time having a row of non-null segment and every
    segment value of the view.  Both sides are aggregated, distinct lists
    (times and segment values), so their cross product is the grid itself.
    """
    totals = materialize(segment_totals(campaign, segment))
    sums = totals.where("by_time").select(TIME, segment, "profit")
    sizes = totals.where("not by_time").select(segment, "users")
    grid = sums.select(TIME).distinct().crossJoin(sizes)
    return (grid.join(sums, [TIME, segment], "left")
            .select(TIME, segment, F.coalesce(F.col("profit"), F.lit(0.0)).alias("profit"), "users"))


def segment_time_grid(campaign: Campaign) -> DataFrame:
    """Profit per time and gender, zero-filled."""
    return segment_grid(campaign, "gender").select(TIME, "gender", "profit")


def segment_profit_timeline(campaign: Campaign, segment: str = "tenure_years") -> DataFrame:
    """Profit per customer at each time for each segment, over the segment's own customers."""
    return segment_grid(campaign, segment).select(TIME, segment, safe_ratio("profit", "users").alias("profit_per_user"))


def profit_timeline_report(campaign: Campaign) -> DataFrame:
    """Overall and per-gender profit per customer at each time, flagging offer send times.

    Everything comes from the stored totals per time and gender and the customers per gender.
    """
    totals = materialize(segment_totals(campaign, "gender", known=False))
    sums = totals.where("by_time").select(TIME, "gender", "profit", "sent")
    users = totals.where("not by_time").select("gender", "users")
    overall = sums.groupBy(TIME).agg(F.sum("profit").alias("profit"), F.max("sent").alias("sent")).crossJoin(
        F.broadcast(users.agg(F.sum("users").alias("users")))).select(
        TIME, F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("gender"),
        safe_ratio("profit", "users").alias("profit_per_user"),
        F.coalesce(F.col("sent"), F.lit(False)).alias("is_campaign_time"))
    per_gender = sums.where(F.col("gender").isNotNull())
    sizes = users.where(F.col("gender").isNotNull())
    # dense grid: times that have a row of known gender, by every gender of the view
    grid = per_gender.select(TIME).distinct().crossJoin(sizes)
    segment = (grid.join(per_gender.select(TIME, "gender", "profit"), [TIME, "gender"], "left")
               .join(overall.select(TIME, "is_campaign_time"), TIME)
               .select(TIME, F.lit("segment").alias("scope"), "gender",
                       safe_ratio(F.coalesce(F.col("profit"), F.lit(0.0)), F.col("users")).alias("profit_per_user"),
                       "is_campaign_time"))
    return overall.unionByName(segment)


def cohort_profit_summary(campaign: Campaign) -> DataFrame:
    """Per tenure cohort: customers, total spend, reward, profit and profit per customer."""
    per_account = campaign.events.groupBy("account_id").agg(
        _sum0("amount").alias("amount"), _sum0("reward").alias("reward"),
        _sum0(event_profit()).alias("profit"))
    joined = campaign.with_profile(per_account, ["tenure_years"]).where(
        F.col("tenure_years").isNotNull())
    out = joined.groupBy("tenure_years").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("amount").alias("amount"),
        F.sum("reward").alias("reward"), F.sum("profit").alias("profit"))
    return out.withColumn("profit_per_user", safe_ratio("profit", "accounts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

EVENT_PROFIT_SQL = EVENT_VIEW_SQL + """
SELECT event_id, account_id, time_since_test_start, event, (amount + reward) * 0.12e0 - reward AS profit
FROM event_view"""

PROFIT_TIMELINE_SQL = EVENT_VIEW_SQL + """, u AS (SELECT count(DISTINCT account_id) AS users FROM event_view)
SELECT time_since_test_start, p.profit, u.users, p.profit / u.users AS profit_per_user
FROM (SELECT time_since_test_start, coalesce(sum((amount + reward) * 0.12e0 - reward), 0.0) AS profit
      FROM event_view GROUP BY time_since_test_start) p CROSS JOIN u"""

_GRID_SQL = """, sums AS (
    SELECT time_since_test_start, {seg}, sum((amount + reward) * 0.12e0 - reward) AS profit
    FROM event_view WHERE {seg} IS NOT NULL GROUP BY time_since_test_start, {seg}
), sizes AS (
    SELECT {seg}, count(DISTINCT account_id) AS users FROM event_view WHERE {seg} IS NOT NULL GROUP BY {seg}
), grid AS (
    SELECT t.time_since_test_start, s.{seg}, coalesce(x.profit, 0.0) AS profit, s.users
    FROM (SELECT DISTINCT time_since_test_start FROM sums) t CROSS JOIN sizes s
    LEFT JOIN sums x ON x.time_since_test_start = t.time_since_test_start AND x.{seg} = s.{seg}
)"""

SEGMENT_TIME_GRID_SQL = EVENT_VIEW_SQL + _GRID_SQL.format(seg="gender") + """
SELECT time_since_test_start, gender, profit FROM grid"""

SEGMENT_PROFIT_TIMELINE_SQL = EVENT_VIEW_SQL + _GRID_SQL.format(seg="tenure_years") + """
SELECT time_since_test_start, tenure_years, profit / users AS profit_per_user FROM grid"""

PROFIT_TIMELINE_REPORT_SQL = EVENT_VIEW_SQL + _GRID_SQL.format(seg="gender") + """, overall AS (
    SELECT time_since_test_start, coalesce(sum((amount + reward) * 0.12e0 - reward), 0.0)
           / (SELECT count(DISTINCT account_id) FROM event_view) AS profit_per_user
    FROM event_view GROUP BY time_since_test_start
), sent AS (SELECT DISTINCT time_since_test_start FROM event_view WHERE event = 'offer_received'
), rep AS (
    SELECT time_since_test_start, 'overall' AS scope, CAST(NULL AS VARCHAR) AS gender, profit_per_user
    FROM overall
    UNION ALL
    SELECT time_since_test_start, 'segment', gender, profit / users FROM grid)
SELECT r.*, s.time_since_test_start IS NOT NULL AS is_campaign_time
FROM rep r LEFT JOIN sent s USING (time_since_test_start)"""

COHORT_PROFIT_SUMMARY_SQL = EVENT_VIEW_SQL + """
SELECT tenure_years, count(DISTINCT account_id) AS accounts, sum(amount) AS amount, sum(reward) AS reward,
       sum((amount + reward) * 0.12e0 - reward) AS profit,
       sum((amount + reward) * 0.12e0 - reward) / count(DISTINCT account_id) AS profit_per_user
FROM event_view WHERE tenure_years IS NOT NULL GROUP BY tenure_years"""

# The streaming timeline ends equal to the batch one.
PROFIT_TIMELINE_STREAM_SQL = PROFIT_TIMELINE_SQL
