"""Per-offer reports: funnel, types, channels, completions, rewards and arrival lateness.

Event rows are aggregated per offer (or per account and offer) before they
meet the catalog, so every join against the catalog sees a table of the
catalog's size, and Spark's size check decides whether it is broadcast.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.functions.columns import safe_ratio
from offerlytics.operators.intervals import interval_sums
from offerlytics.plans.event_view import EVENT_VIEW_SQL, Campaign
from offerlytics.session import materialize
from offerlytics.sources import schemas

TIME = "time_since_test_start"
# Campaign start: time_since_test_start counts hours from this instant.
CAMPAIGN_START = datetime(2026, 5, 4, tzinfo=timezone.utc)


def _stage_counts(events: DataFrame, keys) -> DataFrame:
    return events.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(
        *[F.count(F.when(F.col("event") == s, 1)).alias(s.replace("offer_", ""))
          for s in schemas.OFFER_STAGES])


def offer_funnel(campaign: Campaign) -> DataFrame:
    """Per catalog offer: receipts, views, completions, distinct receivers and rates.

    One chain of aggregates: stage counts per (offer, account), then per offer,
    where an account with a receipt counts once as a receiver.
    """
    per_account = _stage_counts(campaign.events.where(F.col("offer_id").isNotNull()),
                                ["offer_id", "account_id"])
    counts = per_account.groupBy("offer_id").agg(
        *[F.sum(c).alias(c) for c in ("received", "viewed", "completed")],
        F.count(F.when(F.col("received") > 0, 1)).alias("receivers"))
    out = campaign.catalog.select("offer_id", "offer_label", "offer_type").join(counts, "offer_id", "left")
    zero = F.lit(0).cast("long")
    out = out.select("offer_id", "offer_label", "offer_type",
                     *[F.coalesce(F.col(c), zero).alias(c)
                       for c in ("received", "viewed", "completed", "receivers")])
    nonzero = F.col("received") > 0
    return out.withColumn("view_rate", F.when(nonzero, safe_ratio("viewed", "received"))).withColumn(
        "completion_rate", F.when(nonzero, safe_ratio("completed", "received")))


def offer_type_summary(campaign: Campaign) -> DataFrame:
    """Per offer type known to the catalog: receipts, completions, completion rate, reward paid."""
    typed = campaign.events.where(F.col("offer_type").isNotNull())
    out = typed.groupBy("offer_type").agg(
        F.count(F.when(F.col("event") == "offer_received", 1)).alias("received"),
        F.count(F.when(F.col("event") == "offer_completed", 1)).alias("completed"),
        F.coalesce(F.sum(F.when(F.col("event") == "offer_completed", F.col("reward"))),
                   F.lit(0.0)).alias("reward_total"))
    rate = F.when(F.col("received") > 0, safe_ratio("completed", "received"))
    return out.select("offer_type", "received", "completed", rate.alias("completion_rate"),
                      "reward_total")


def channel_reach(campaign: Campaign) -> DataFrame:
    """Per channel: catalog offers listing it and the receipts, views, completions they drew."""
    channels = campaign.catalog.select(
        "offer_id", F.explode(F.array_distinct("channels")).alias("channel"))
    counts = _stage_counts(campaign.events.where(F.col("offer_id").isNotNull()), "offer_id")
    joined = channels.join(counts, "offer_id", "left")
    zero = F.lit(0).cast("long")
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("offers"),
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("received", "viewed", "completed")])


def channel_reach_by_gender(campaign: Campaign) -> DataFrame:
    """Per channel and gender: receipts, views and completions of the offers listing the channel.

    Stage counts are taken per (offer, account) first, joined to one profile
    row per account, summed per (offer, gender) and only then spread over the
    catalog's channels, so the channel join sees an offers-by-genders table.
    Rows of unknown gender are left out; a channel listed twice counts once.
    """
    per_account = _stage_counts(campaign.events.where(F.col("offer_id").isNotNull()),
                                ["offer_id", "account_id"])
    with_gender = campaign.with_profile(per_account, ["gender"]).where(F.col("gender").isNotNull())
    stages = ("received", "viewed", "completed")
    per_offer = with_gender.groupBy("offer_id", "gender").agg(*[F.sum(c).alias(c) for c in stages])
    channels = campaign.catalog.select("offer_id", F.explode(F.array_distinct("channels")).alias("channel"))
    joined = channels.join(per_offer, "offer_id")
    return joined.groupBy("channel", "gender").agg(*[F.sum(c).alias(c) for c in stages])


def offer_repeat_effect(campaign: Campaign) -> DataFrame:
    """Completion rate of a receipt by how many times the customer had received that offer.

    A receipt of a catalog offer at time ``r`` is the k-th when the account
    received the offer at k - 1 earlier distinct times.  It counts as completed
    when the account completed that offer at or after ``r``, before its next
    receipt of the offer and within ``r + 24 * duration`` hours.  One row per
    offer type and k.  The windows run over one (account, offer) pair's distinct
    receipt and completion times.
    """
    ev = campaign.events.where(F.col("offer_type").isNotNull())
    rec = ev.where(F.col("event") == "offer_received").select(
        "account_id", "offer_id", F.col(TIME).alias("_t"), F.lit(0).alias("_kind")).distinct()
    done = ev.where(F.col("event") == "offer_completed").select(
        "account_id", "offer_id", F.col(TIME).alias("_t"), F.lit(1).alias("_kind")).distinct()
    order = Window.partitionBy("account_id", "offer_id").orderBy("_t", "_kind")
    ahead = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = rec.unionByName(done).select(
        "*",
        F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(upto).alias("repeat"),
        F.min(F.when(F.col("_kind") == 1, F.col("_t"))).over(ahead).alias("_done"),
        F.min(F.when(F.col("_kind") == 0, F.col("_t"))).over(after).alias("_next"))
    receipts = marked.where(F.col("_kind") == 0).join(
        campaign.catalog.select("offer_id", "offer_type", "duration"), "offer_id")
    completed = (F.col("_done").isNotNull()
                 & (F.col("_next").isNull() | (F.col("_done") < F.col("_next")))
                 & (F.col("_done") <= F.col("_t") + F.lit(24.0) * F.col("duration")))
    out = receipts.groupBy("offer_type", F.col("repeat").cast("long").alias("repeat")).agg(
        F.count(F.lit(1)).alias("receipts"), F.count(F.when(completed, 1)).alias("completed"))
    return out.withColumn("completion_rate", safe_ratio("completed", "receipts"))


def completion_without_view(campaign: Campaign) -> DataFrame:
    """Per offer label: completions with no earlier-or-simultaneous view of that offer by the account.

    Views are reduced to the first view time per (account, offer) and
    completions to counts per (account, offer, time) before the join.
    """
    labelled = campaign.events.where(F.col("offer_label").isNotNull())
    first_view = (labelled.where(F.col("event") == "offer_viewed")
                  .groupBy("account_id", "offer_id").agg(F.min(TIME).alias("_first_view")))
    # completions counted per (account, offer, time) first: a busy pair brings one
    # row per distinct time to the join, not one per completion
    done = (labelled.where(F.col("event") == "offer_completed")
            .groupBy("account_id", "offer_id", "offer_label", TIME).agg(F.count(F.lit(1)).alias("_n")))
    joined = done.join(first_view, ["account_id", "offer_id"], "left")
    unviewed = F.col("_first_view").isNull() | (F.col("_first_view") > F.col(TIME))
    zero = F.lit(0).cast("long")
    out = joined.groupBy("offer_label").agg(
        F.sum("_n").alias("completions"),
        F.coalesce(F.sum(F.when(unviewed, F.col("_n"))), zero).alias("unviewed"))
    return out.withColumn("unviewed_share", safe_ratio("unviewed", "completions"))


def reward_cost_by_offer(campaign: Campaign) -> DataFrame:
    """Per catalog offer with completions: completions, reward paid, catalog reward, mismatches."""
    done = campaign.events.where(F.col("event") == "offer_completed")
    catalog = campaign.catalog.select("offer_id", "offer_label", "discount_value")
    joined = done.select("offer_id", "reward").join(catalog, "offer_id")
    mismatch = F.col("reward") != F.col("discount_value").cast("double")
    return joined.groupBy("offer_id", "offer_label", "discount_value").agg(
        F.count(F.lit(1)).alias("completions"), F.sum("reward").alias("reward_total"),
        F.count(F.when(mismatch, 1)).alias("mismatched"),
    ).select("offer_id", "offer_label", "completions", "reward_total", "discount_value", "mismatched")


def late_arrivals(campaign: Campaign, start: datetime = CAMPAIGN_START) -> DataFrame:
    """Per event and lateness class (on_time < 1 h <= late < 24 h <= very_late): events, max lag."""
    start_us = int(start.timestamp() * 1_000_000)
    happened_us = F.lit(start_us) + F.col(TIME) * F.lit(3_600_000_000.0)
    lag_h = (F.unix_micros("ingested_at") - happened_us) / F.lit(3_600_000_000.0)
    lateness = (F.when(lag_h < 1, F.lit("on_time")).when(lag_h < 24, F.lit("late"))
                .otherwise(F.lit("very_late")))
    rows = campaign.events.where(F.col("event").isNotNull()).select(
        "event", lateness.alias("lateness"), lag_h.alias("lag"))
    return rows.groupBy("event", "lateness").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.max("lag").alias("max_lag_hours"))


def account_offer_history(campaign: Campaign) -> DataFrame:
    """Per account and offer id: receipts, views, completions, first receipt time, reward."""
    rows = campaign.events.where(F.col("offer_id").isNotNull() & F.col("event").isin(*schemas.OFFER_STAGES))
    received = F.col("event") == "offer_received"
    completed = F.col("event") == "offer_completed"
    return rows.groupBy("account_id", "offer_id").agg(
        F.count(F.when(received, 1)).alias("received"),
        F.count(F.when(F.col("event") == "offer_viewed", 1)).alias("viewed"),
        F.count(F.when(completed, 1)).alias("completed"),
        F.min(F.when(received, F.col(TIME))).alias("first_received"),
        F.coalesce(F.sum(F.when(completed, F.col("reward"))), F.lit(0.0)).alias("reward"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

OFFER_FUNNEL_SQL = EVENT_VIEW_SQL + """, c AS (
    SELECT offer_id,
           count(*) FILTER (WHERE event = 'offer_received') AS received,
           count(*) FILTER (WHERE event = 'offer_viewed') AS viewed,
           count(*) FILTER (WHERE event = 'offer_completed') AS completed,
           count(DISTINCT account_id) FILTER (WHERE event = 'offer_received') AS receivers
    FROM event_view WHERE offer_id IS NOT NULL GROUP BY offer_id)
SELECT k.offer_id, k.offer_label, k.offer_type, coalesce(c.received, 0) AS received,
       coalesce(c.viewed, 0) AS viewed, coalesce(c.completed, 0) AS completed,
       coalesce(c.receivers, 0) AS receivers,
       CASE WHEN coalesce(c.received, 0) > 0 THEN c.viewed / c.received END AS view_rate,
       CASE WHEN coalesce(c.received, 0) > 0 THEN c.completed / c.received END AS completion_rate
FROM offer_catalog k LEFT JOIN c USING (offer_id)"""

OFFER_TYPE_SUMMARY_SQL = EVENT_VIEW_SQL + """, c AS (
    SELECT offer_type, count(*) FILTER (WHERE event = 'offer_received') AS received,
           count(*) FILTER (WHERE event = 'offer_completed') AS completed,
           coalesce(sum(reward) FILTER (WHERE event = 'offer_completed'), 0.0) AS reward_total
    FROM event_view WHERE offer_type IS NOT NULL GROUP BY offer_type)
SELECT offer_type, received, completed,
       CASE WHEN received > 0 THEN completed / received END AS completion_rate, reward_total FROM c"""

CHANNEL_REACH_SQL = EVENT_VIEW_SQL + """, ch AS (
    SELECT DISTINCT offer_id, unnest(channels) AS channel FROM offer_catalog
), c AS (
    SELECT offer_id, count(*) FILTER (WHERE event = 'offer_received') AS received,
           count(*) FILTER (WHERE event = 'offer_viewed') AS viewed,
           count(*) FILTER (WHERE event = 'offer_completed') AS completed
    FROM event_view WHERE offer_id IS NOT NULL GROUP BY offer_id)
SELECT channel, count(*) AS offers, CAST(coalesce(sum(received), 0) AS BIGINT) AS received,
       CAST(coalesce(sum(viewed), 0) AS BIGINT) AS viewed,
       CAST(coalesce(sum(completed), 0) AS BIGINT) AS completed
FROM ch LEFT JOIN c USING (offer_id) GROUP BY channel"""

COMPLETION_WITHOUT_VIEW_SQL = EVENT_VIEW_SQL + """, d AS (
    SELECT account_id, offer_id, offer_label, time_since_test_start FROM event_view
    WHERE offer_label IS NOT NULL AND event = 'offer_completed')
SELECT offer_label, count(*) AS completions,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM event_view v WHERE v.event = 'offer_viewed' AND v.offer_label IS NOT NULL
             AND v.account_id = d.account_id AND v.offer_id = d.offer_id
             AND v.time_since_test_start <= d.time_since_test_start)) AS unviewed,
       unviewed / completions AS unviewed_share
FROM d GROUP BY offer_label"""

REWARD_COST_BY_OFFER_SQL = EVENT_VIEW_SQL + """
SELECT k.offer_id, k.offer_label, count(*) AS completions, sum(v.reward) AS reward_total, k.discount_value,
       count(*) FILTER (WHERE v.reward <> CAST(k.discount_value AS DOUBLE)) AS mismatched
FROM event_view v JOIN offer_catalog k USING (offer_id)
WHERE v.event = 'offer_completed' GROUP BY k.offer_id, k.offer_label, k.discount_value"""

LATE_ARRIVALS_SQL = EVENT_VIEW_SQL + """, l AS (
    SELECT event, (epoch_us(ingested_at) - epoch_us(TIMESTAMPTZ '2026-05-04 00:00:00+00')
                   - time_since_test_start * 3600000000.0) / 3600000000.0 AS lag
    FROM event_view WHERE event IS NOT NULL)
SELECT event, CASE WHEN lag < 1 THEN 'on_time' WHEN lag < 24 THEN 'late' ELSE 'very_late' END AS lateness,
       count(*) AS "rows", max(lag) AS max_lag_hours
FROM l GROUP BY ALL"""

ACCOUNT_OFFER_HISTORY_SQL = EVENT_VIEW_SQL + """
SELECT account_id, offer_id, count(*) FILTER (WHERE event = 'offer_received') AS received,
       count(*) FILTER (WHERE event = 'offer_viewed') AS viewed,
       count(*) FILTER (WHERE event = 'offer_completed') AS completed,
       min(time_since_test_start) FILTER (WHERE event = 'offer_received') AS first_received,
       coalesce(sum(reward) FILTER (WHERE event = 'offer_completed'), 0.0) AS reward
FROM event_view WHERE offer_id IS NOT NULL AND event IN ('offer_received', 'offer_viewed', 'offer_completed')
GROUP BY account_id, offer_id"""


def viewed_offer_windows(campaign: Campaign, offer_events: DataFrame | None = None) -> DataFrame:
    """Per (account, offer): time windows in which a received and viewed offer was valid.

    A receipt at ``r`` opens a window at the first view of that offer at or
    after ``r``, and the offer stays valid until ``r + 24 * duration`` hours.
    Overlapping windows of one account and offer are merged, so a transaction
    counts at most once per offer.  Windows run over the offer events of one
    (account, offer) pair, never over an account's transactions.
    """
    ev = offer_events if offer_events is not None else campaign.events
    ev = ev.where(F.col("offer_id").isNotNull())
    rec = ev.where(F.col("event") == "offer_received").select(
        "account_id", "offer_id", F.col(TIME).alias("_t"), F.lit(0).alias("_kind")).distinct()
    views = ev.where(F.col("event") == "offer_viewed").select(
        "account_id", "offer_id", F.col(TIME).alias("_t"), F.lit(1).alias("_kind")).distinct()
    ahead = Window.partitionBy("account_id", "offer_id").orderBy("_t", "_kind").rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    first_view = F.min(F.when(F.col("_kind") == 1, F.col("_t"))).over(ahead)
    opened = rec.unionByName(views).select("*", first_view.alias("_v")).where(F.col("_kind") == 0)
    durations = campaign.catalog.select("offer_id", "duration")
    win = opened.join(durations, "offer_id").select(
        "account_id", "offer_id", F.col("_v").alias("start"),
        (F.col("_t") + F.lit(24.0) * F.col("duration")).alias("end"))
    win = win.where(F.col("start").isNotNull() & (F.col("start") <= F.col("end")))
    # merge overlapping windows: a window starts a new group when it begins after
    # every earlier window of the pair has ended
    order = Window.partitionBy("account_id", "offer_id").orderBy("start", "end")
    prev_end = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    win = win.withColumn("_new", F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0))
    win = win.withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return win.groupBy("account_id", "offer_id", "_grp").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("receipts"))


def offer_influenced_spend(campaign: Campaign) -> DataFrame:
    """Per catalog offer: spend and transactions made while a received, viewed offer was valid.

    Transactions are summed per window with cumulative sums
    (:func:`interval_sums`), so an account's transactions are never paired
    with its windows one by one.
    """
    # receipts, views and transactions are each read several times below
    used = materialize(campaign.events.where(
        F.col("event").isin("offer_received", "offer_viewed", "transaction")).select(
        "account_id", "offer_id", "event", TIME, "amount"))
    windows = materialize(viewed_offer_windows(campaign, used).where(F.col("account_id").isNotNull()).drop("_grp"))
    tx = used.where(F.col("event") == "transaction").select(
        "account_id", TIME, F.col("amount").alias("spend"), F.lit(1.0).alias("transactions"))
    # one row per account and offer, over all windows of the two
    per_account = interval_sums(tx, windows, ["account_id"], TIME, ["spend", "transactions"], interval_id="offer_id")
    receipts = windows.groupBy("offer_id").agg(F.sum("receipts").alias("viewed_receipts"))
    per_offer = per_account.groupBy("offer_id").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("spend").alias("spend"),
        F.count(F.when(F.col("transactions") > 0, 1)).alias("accounts"))
    out = campaign.catalog.select("offer_id", "offer_label").join(receipts, "offer_id", "left").join(
        per_offer, "offer_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("offer_id", "offer_label",
                      F.coalesce("viewed_receipts", zero).alias("viewed_receipts"),
                      F.coalesce("transactions", zero).alias("transactions"),
                      F.coalesce("spend", F.lit(0.0)).alias("spend"),
                      F.coalesce("accounts", zero).alias("accounts"))

CHANNEL_REACH_BY_GENDER_SQL = EVENT_VIEW_SQL + """, ch AS (
    SELECT DISTINCT offer_id, unnest(channels) AS channel FROM offer_catalog
), c AS (
    SELECT offer_id, gender, count(*) FILTER (WHERE event = 'offer_received') AS received,
           count(*) FILTER (WHERE event = 'offer_viewed') AS viewed,
           count(*) FILTER (WHERE event = 'offer_completed') AS completed
    FROM event_view WHERE offer_id IS NOT NULL AND gender IS NOT NULL GROUP BY offer_id, gender)
SELECT channel, gender, CAST(sum(received) AS BIGINT) AS received, CAST(sum(viewed) AS BIGINT) AS viewed,
       CAST(sum(completed) AS BIGINT) AS completed
FROM ch JOIN c USING (offer_id) GROUP BY channel, gender"""

OFFER_REPEAT_EFFECT_SQL = EVENT_VIEW_SQL + """, rec AS (
    SELECT DISTINCT account_id, offer_id, offer_type, time_since_test_start AS r FROM event_view
    WHERE offer_type IS NOT NULL AND event = 'offer_received'
), ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY account_id, offer_id ORDER BY r) AS k,
           lead(r) OVER (PARTITION BY account_id, offer_id ORDER BY r) AS nxt, c.duration
    FROM rec r JOIN offer_catalog c USING (offer_id)
), done AS (
    SELECT DISTINCT account_id, offer_id, time_since_test_start AS d FROM event_view
    WHERE offer_type IS NOT NULL AND event = 'offer_completed')
SELECT offer_type, CAST(k AS BIGINT) AS repeat, count(*) AS receipts,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM done x WHERE x.account_id = ranked.account_id AND x.offer_id = ranked.offer_id
             AND x.d >= ranked.r AND (ranked.nxt IS NULL OR x.d < ranked.nxt)
             AND x.d <= ranked.r + 24 * ranked.duration)) AS completed,
       completed / receipts AS completion_rate
FROM ranked GROUP BY offer_type, k"""
