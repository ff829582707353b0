"""What became of every offer sent: ignored, viewed, or completed with or without a view.

An offer that a customer receives is open from then on for its catalog duration, but no
longer than until the customer's next receipt of it.  Going through the events of a
customer and offer in time order therefore gives each view and completion to the
latest receipt so far, and to no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.functions.columns import event_profit
from offerlytics.plans.event_view import EVENT_VIEW_SQL, Campaign

TIME = "time_since_test_start"


def receipt_outcomes(campaign: Campaign) -> DataFrame:
    """Per account, offer and time of receipt: first view and completion while open, outcome, and profit.

    ``amount`` is what the account spent at the moment of completion, ``reward`` what that
    completion paid; they and ``profit`` are 0 without a completion.  Offers that are not in
    the catalog are left out, and several receipts at one time count as one.

    Events are first summed up per account, offer and time, so the windows below hold a row
    for each distinct time, however busy an account is.
    """
    event = F.col("event")
    completed = event == "offer_completed"
    moments = campaign.events.where(event.isin("offer_received", "offer_viewed", "offer_completed", "transaction")).groupBy(
        "account_id", TIME, F.when(event != "transaction", F.col("offer_id")).alias("offer_id")).agg(
        F.max(event == "offer_received").alias("_received"), F.max(event == "offer_viewed").alias("_viewed"),
        F.max(completed).alias("_completed"), F.sum(F.when(completed, F.col("reward"))).alias("_reward"),
        F.sum(F.when(event == "transaction", F.col("amount"))).alias("_spent"))
    same_time = Window.partitionBy("account_id", TIME)
    moments = (moments.withColumn("_spent", F.coalesce(F.sum("_spent").over(same_time), F.lit(0.0)))
               .join(campaign.catalog.select("offer_id", "duration"), "offer_id"))
    so_far = Window.partitionBy("account_id", "offer_id").orderBy(TIME)
    latest = F.last(F.when(F.col("_received"), F.col(TIME)), ignorenulls=True).over(so_far)
    of_receipt = (moments.withColumn("received_at", latest)
                  .where(F.col(TIME) <= F.col("received_at") + F.lit(24.0) * F.col("duration")))
    done = F.min(F.when(F.col("_completed"), F.struct(TIME, "_spent", "_reward")))
    found = of_receipt.groupBy("account_id", "offer_id", "received_at").agg(
        F.min(F.when(F.col("_viewed"), F.col(TIME))).alias("viewed_at"), done.alias("_done"))
    completed_at = F.col(f"_done.{TIME}")
    outcome = (F.when(F.col("viewed_at") <= completed_at, "completed_viewed")
               .when(completed_at.isNotNull(), "completed_unaware")
               .when(F.col("viewed_at").isNotNull(), "viewed").otherwise("ignored"))
    found = found.select("account_id", "offer_id", "received_at", "viewed_at", completed_at.alias("completed_at"),
                         outcome.alias("outcome"), F.coalesce("_done._spent", F.lit(0.0)).alias("amount"),
                         F.coalesce("_done._reward", F.lit(0.0)).alias("reward"))
    return found.withColumn("profit", event_profit())


# Reference SQL (DuckDB).
RECEIPT_OUTCOMES_SQL = EVENT_VIEW_SQL + """, receipt AS (
    SELECT account_id, offer_id, r, r + 24 * duration AS until,
           coalesce(lead(r) OVER (PARTITION BY account_id, offer_id ORDER BY r), 'infinity'::DOUBLE) AS next
    FROM (SELECT DISTINCT account_id, offer_id, time_since_test_start AS r FROM event_view WHERE event = 'offer_received')
    JOIN offer_catalog USING (offer_id)
), of_receipt AS (
    SELECT r.account_id, r.offer_id, r.r, v.event, v.time_since_test_start AS t, v.reward
    FROM receipt r LEFT JOIN event_view v ON v.account_id = r.account_id AND v.offer_id = r.offer_id
     AND v.time_since_test_start >= r AND v.time_since_test_start <= until AND v.time_since_test_start < next
), times AS (
    SELECT account_id, offer_id, r, min(t) FILTER (WHERE event = 'offer_viewed') AS viewed_at,
           min(t) FILTER (WHERE event = 'offer_completed') AS completed_at
    FROM of_receipt GROUP BY ALL
), money AS (
    SELECT t.*, CASE WHEN completed_at IS NULL THEN 0.0 ELSE coalesce((
               SELECT sum(amount) FROM event_view v WHERE v.account_id = t.account_id AND v.event = 'transaction'
                AND v.time_since_test_start = t.completed_at), 0.0) END AS amount,
           coalesce((SELECT sum(o.reward) FROM of_receipt o WHERE o.account_id = t.account_id AND o.offer_id = t.offer_id
                AND o.r = t.r AND o.event = 'offer_completed' AND o.t = t.completed_at), 0.0) AS reward
    FROM times t)
SELECT account_id, offer_id, r AS received_at, viewed_at, completed_at,
       CASE WHEN viewed_at <= completed_at THEN 'completed_viewed' WHEN completed_at IS NOT NULL THEN 'completed_unaware'
            WHEN viewed_at IS NOT NULL THEN 'viewed' ELSE 'ignored' END AS outcome,
       amount, reward, (amount + reward) * 0.12e0 - reward AS profit
FROM money"""
