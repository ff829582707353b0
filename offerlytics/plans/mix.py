"""Counts, shares and orderings: who receives, views and completes what.

Shares count event rows, not people.  Where a share needs a customer
attribute (gender, cohort), event rows are first counted per account and key
(partial aggregation before the shuffle), then the per-account counts are
joined to one profile row per account and summed again, so no join ever sees
the raw rows of a very busy account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.functions.columns import percent_share
from offerlytics.operators.counts import category_share, count_of_counts, value_counts
from offerlytics.operators.ranks import dense_positions
from offerlytics.plans.accounts import positive_limit_accounts
from offerlytics.plans.event_view import EVENT_VIEW_SQL, Campaign
from offerlytics.session import materialize
from offerlytics.sources import schemas


def rows_by_attribute(campaign: Campaign, keys: Sequence[str], attribute: str,
                      events: DataFrame | None = None) -> DataFrame:
    """Event rows counted per ``keys`` and profile ``attribute`` (nulls of the attribute kept)."""
    ev = campaign.events if events is None else events
    if campaign.carries(attribute):
        return ev.groupBy(*keys, attribute).agg(F.count(F.lit(1)).alias("rows"))
    per_account = ev.groupBy("account_id", *keys).agg(F.count(F.lit(1)).alias("rows"))
    joined = campaign.with_profile(per_account, [attribute])
    return joined.groupBy(*keys, attribute).agg(F.sum("rows").alias("rows"))


def event_type_counts(campaign: Campaign) -> DataFrame:
    """Events per normalised event name; null names are not counted."""
    return value_counts(campaign.events, "event")


def gender_share_by_event(campaign: Campaign) -> DataFrame:
    """Each gender's percentage of the rows of each event (rows with null event or gender drop)."""
    named = campaign.events.where(F.col("event").isNotNull())
    counts = rows_by_attribute(campaign, ["event"], "gender", named)
    counts = counts.where(F.col("gender").isNotNull())
    return category_share(counts, ["event"]).select("event", "gender", "rows", "share")


def offer_frequency(campaign: Campaign) -> DataFrame:
    """Accounts by number of offer_received rows (no zero bucket)."""
    received = campaign.events.where(F.col("event") == "offer_received")
    return count_of_counts(received, "account_id", "offers_received")


def view_frequency(campaign: Campaign) -> DataFrame:
    """Accounts by number of offer_viewed rows (no zero bucket)."""
    viewed = campaign.events.where(F.col("event") == "offer_viewed")
    return count_of_counts(viewed, "account_id", "offers_viewed")


def received_events(campaign: Campaign) -> DataFrame:
    """All offer_received rows of the event view, every column."""
    return campaign.view().where(F.col("event") == "offer_received")


def first_catalog_label(catalog: DataFrame) -> DataFrame:
    """One row, one column ``label``: the smallest offer label of the catalog."""
    return catalog.agg(F.min("offer_label").alias("label"))


def filter_events(campaign: Campaign, stage: str = "offer_completed",
                  label: str | None = None) -> DataFrame:
    """View rows of one stage and one offer label (by default the catalog's first label).

    The default label is taken by a join with the one-row minimum of the
    catalog, so no value travels through the driver.
    """
    rows = campaign.events.where(F.col("event") == stage)
    if label is not None:
        rows = rows.where(F.col("offer_label") == F.lit(label))
    else:
        first = first_catalog_label(campaign.catalog)
        rows = rows.join(F.broadcast(first), rows["offer_label"] == first["label"]).drop("label")
    return rows.select("event_id", "account_id", "offer_label", "time_since_test_start")


def distinct_users(campaign: Campaign) -> DataFrame:
    """Exact distinct accounts overall (0 for an empty log) and per non-null gender."""
    accounts = campaign.events.select("account_id").distinct()
    sizes = materialize(campaign.with_profile(accounts, ["gender"]).groupBy("gender")
                        .agg(F.count(F.lit(1)).alias("users")))
    overall = sizes.agg(F.coalesce(F.sum("users"), F.lit(0)).alias("users"))
    return overall.select(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("gender"), "users").unionByName(
        sizes.where(F.col("gender").isNotNull()).select(F.lit("segment").alias("scope"), "gender", "users"))


def offer_labels(catalog: DataFrame) -> DataFrame:
    """Distinct catalog labels ascending by code point, numbered from 1.

    The window runs over the catalog's distinct labels, a table of the
    catalog's size, never over event rows.
    """
    labels = catalog.select("offer_label").where(F.col("offer_label").isNotNull()).distinct()
    return labels.select("offer_label",
                         F.row_number().over(Window.orderBy("offer_label")).cast("int").alias("position"))


def cohort_order(campaign: Campaign) -> DataFrame:
    """Cohorts of positive-limit accounts by tenure_years descending, with account counts."""
    cohorts = (positive_limit_accounts(campaign).where(F.col("tenure_years").isNotNull())
               .groupBy("tenure_years").agg(F.count(F.lit(1)).alias("accounts")))
    # the small cohort table feeds several branches of the position plan
    return dense_positions(materialize(cohorts), "tenure_years", descending=True).select(
        "tenure_years", "accounts", "position")


def campaign_times(campaign: Campaign) -> DataFrame:
    """Distinct times of offer_received rows, ascending, numbered from 1."""
    times = (campaign.events.where(F.col("event") == "offer_received")
             .select("time_since_test_start").distinct())
    return dense_positions(materialize(times), "time_since_test_start").select("time_since_test_start", "position")


def offer_gender_rank(campaign: Campaign) -> DataFrame:
    """Genders ranked within each offer label by their share of its received rows."""
    received = campaign.events.where((F.col("event") == "offer_received") & F.col("offer_label").isNotNull())
    counts = rows_by_attribute(campaign, ["offer_label"], "gender", received)
    counts = counts.where(F.col("gender").isNotNull())
    ranked = category_share(counts, ["offer_label"], share_col="received_share")
    order = Window.partitionBy("offer_label").orderBy(F.desc("received_share"), F.asc("gender"))
    return ranked.select("offer_label", "gender", "received_share",
                         F.row_number().over(order).cast("int").alias("position"))


def stage_share_matrix(counts: DataFrame, segment: str, stages: Sequence[str],
                       keys: Sequence[str] = ()) -> DataFrame:
    """Pivot per-stage row counts into per-stage percentage columns, zeros where absent.

    ``counts`` has columns ``keys``, ``event``, ``segment`` and ``rows``; shares are
    taken within each (keys, event).  Stages are a fixed list, so no job runs
    to discover pivot values.
    """
    keys = list(keys)
    share = percent_share(F.col("rows"), F.sum("rows").over(Window.partitionBy(*keys, "event")))
    shares = counts.where(F.col("event").isin(*stages)).withColumn("share", share)
    return shares.groupBy(*keys, segment).agg(
        *[F.coalesce(F.max(F.when(F.col("event") == s, F.col("share"))), F.lit(0.0)).alias(s)
          for s in stages])


def cohort_stage_mix(campaign: Campaign) -> DataFrame:
    """Each tenure cohort's percentage of the rows of each of the four stages."""
    counts = rows_by_attribute(campaign, ["event"], "tenure_years")
    counts = counts.where(F.col("tenure_years").isNotNull())
    return stage_share_matrix(counts, "tenure_years", schemas.STAGES).select(
        "tenure_years", *schemas.STAGES)


def offer_segment_mix(campaign: Campaign) -> DataFrame:
    """Per catalog offer and gender: shares of received, viewed, completed and of all transactions.

    The transaction distribution ignores the offer, so it is computed once and
    laid over every catalog label: a grid of catalog labels by transacting
    genders, both small aggregated tables.
    """
    counts = rows_by_attribute(campaign, ["event", "offer_label"], "gender")
    # one row per (event, label, gender): small, and read by both distributions below
    counts = materialize(counts.where(F.col("gender").isNotNull()))
    offer_rows = counts.where(F.col("offer_label").isNotNull())
    per_offer = stage_share_matrix(offer_rows, "gender", schemas.OFFER_STAGES, keys=["offer_label"])
    tx = (counts.where(F.col("event") == "transaction").groupBy("gender")
          .agg(F.sum("rows").alias("rows")))
    tx = tx.select("gender", percent_share(F.col("rows"), F.sum("rows").over(Window.partitionBy()))
                   .alias("transaction"))
    labels = campaign.catalog.select("offer_label").where(F.col("offer_label").isNotNull()).distinct()
    tx_grid = labels.crossJoin(tx)
    catalog_offers = per_offer.join(labels, "offer_label", "left_semi")
    mix = catalog_offers.join(tx_grid, ["offer_label", "gender"], "full")
    mix = mix.select("offer_label", "gender",
                     *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in schemas.STAGES])
    order = Window.partitionBy("offer_label").orderBy(F.desc("offer_received"), F.asc("gender"))
    return mix.withColumn("position", F.row_number().over(order).cast("int"))


def distinct_receivers_approx(campaign: Campaign, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct receivers per offer label (HyperLogLog++, relative error ``rsd``)."""
    received = campaign.events.where((F.col("event") == "offer_received") & F.col("offer_label").isNotNull())
    return received.groupBy("offer_label").agg(
        F.approx_count_distinct("account_id", rsd).alias("receivers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

EVENT_TYPE_COUNTS_SQL = EVENT_VIEW_SQL + """
SELECT event, count(*) AS "rows" FROM event_view WHERE event IS NOT NULL GROUP BY event"""

GENDER_SHARE_BY_EVENT_SQL = EVENT_VIEW_SQL + """, c AS (
    SELECT event, gender, count(*) AS n FROM event_view
    WHERE event IS NOT NULL AND gender IS NOT NULL GROUP BY event, gender)
SELECT event, gender, n AS "rows",
       round_even(n / sum(n) OVER (PARTITION BY event) * 100 * 10, 0) / 10 AS share FROM c"""

OFFER_FREQUENCY_SQL = EVENT_VIEW_SQL + """
SELECT k AS offers_received, count(*) AS accounts FROM (
    SELECT account_id, count(*) AS k FROM event_view WHERE event = 'offer_received' GROUP BY account_id)
GROUP BY k"""

VIEW_FREQUENCY_SQL = EVENT_VIEW_SQL + """
SELECT k AS offers_viewed, count(*) AS accounts FROM (
    SELECT account_id, count(*) AS k FROM event_view WHERE event = 'offer_viewed' GROUP BY account_id)
GROUP BY k"""

RECEIVED_EVENTS_SQL = EVENT_VIEW_SQL + """
SELECT * FROM event_view WHERE event = 'offer_received'"""

FILTER_EVENTS_SQL = EVENT_VIEW_SQL + """
SELECT event_id, account_id, offer_label, time_since_test_start FROM event_view
WHERE event = 'offer_completed' AND offer_label = (SELECT min(offer_label) FROM offer_catalog)"""

DISTINCT_USERS_SQL = EVENT_VIEW_SQL + """
SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS gender, count(DISTINCT account_id) AS users FROM event_view
UNION ALL
SELECT 'segment', gender, count(DISTINCT account_id) FROM event_view WHERE gender IS NOT NULL GROUP BY gender"""

OFFER_LABELS_SQL = """
SELECT offer_label, CAST(row_number() OVER (ORDER BY offer_label COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT offer_label FROM offer_catalog WHERE offer_label IS NOT NULL)"""

COHORT_ORDER_SQL = EVENT_VIEW_SQL + """, acc AS (
    SELECT account_id, any_value(credit_card_limit) AS lim, any_value(tenure_years) AS tenure_years
    FROM event_view GROUP BY account_id)
SELECT tenure_years, count(*) AS accounts,
       CAST(row_number() OVER (ORDER BY tenure_years DESC) AS INTEGER) AS position
FROM acc WHERE lim > 0 AND tenure_years IS NOT NULL GROUP BY tenure_years"""

CAMPAIGN_TIMES_SQL = EVENT_VIEW_SQL + """
SELECT time_since_test_start, CAST(row_number() OVER (ORDER BY time_since_test_start) AS INTEGER) AS position
FROM (SELECT DISTINCT time_since_test_start FROM event_view WHERE event = 'offer_received')"""

OFFER_GENDER_RANK_SQL = EVENT_VIEW_SQL + """, c AS (
    SELECT offer_label, gender, count(*) AS n FROM event_view
    WHERE event = 'offer_received' AND offer_label IS NOT NULL AND gender IS NOT NULL
    GROUP BY offer_label, gender), s AS (
    SELECT offer_label, gender,
           round_even(n / sum(n) OVER (PARTITION BY offer_label) * 100 * 10, 0) / 10 AS received_share FROM c)
SELECT offer_label, gender, received_share,
       CAST(row_number() OVER (PARTITION BY offer_label ORDER BY received_share DESC, gender) AS INTEGER)
           AS position
FROM s"""

COHORT_STAGE_MIX_SQL = EVENT_VIEW_SQL + """, c AS (
    SELECT tenure_years, event, count(*) AS n FROM event_view
    WHERE tenure_years IS NOT NULL
      AND event IN ('offer_received', 'offer_viewed', 'offer_completed', 'transaction')
    GROUP BY tenure_years, event), s AS (
    SELECT tenure_years, event,
           round_even(n / sum(n) OVER (PARTITION BY event) * 100 * 10, 0) / 10 AS share FROM c)
SELECT tenure_years,
       coalesce(max(share) FILTER (WHERE event = 'offer_received'), 0.0) AS offer_received,
       coalesce(max(share) FILTER (WHERE event = 'offer_viewed'), 0.0) AS offer_viewed,
       coalesce(max(share) FILTER (WHERE event = 'offer_completed'), 0.0) AS offer_completed,
       coalesce(max(share) FILTER (WHERE event = 'transaction'), 0.0) AS "transaction"
FROM s GROUP BY tenure_years"""

OFFER_SEGMENT_MIX_SQL = EVENT_VIEW_SQL + """, labels AS (
    SELECT DISTINCT offer_label FROM offer_catalog WHERE offer_label IS NOT NULL
), oc AS (
    SELECT offer_label, event, gender, count(*) AS n FROM event_view
    WHERE gender IS NOT NULL AND offer_label IS NOT NULL
      AND event IN ('offer_received', 'offer_viewed', 'offer_completed')
    GROUP BY offer_label, event, gender
), os AS (
    SELECT offer_label, event, gender,
           round_even(n / sum(n) OVER (PARTITION BY offer_label, event) * 100 * 10, 0) / 10 AS share FROM oc
), op AS (
    SELECT offer_label, gender,
           coalesce(max(share) FILTER (WHERE event = 'offer_received'), 0.0) AS offer_received,
           coalesce(max(share) FILTER (WHERE event = 'offer_viewed'), 0.0) AS offer_viewed,
           coalesce(max(share) FILTER (WHERE event = 'offer_completed'), 0.0) AS offer_completed
    FROM os WHERE offer_label IN (SELECT offer_label FROM labels) GROUP BY offer_label, gender
), tc AS (
    SELECT gender, count(*) AS n FROM event_view
    WHERE gender IS NOT NULL AND event = 'transaction' GROUP BY gender
), ts AS (
    SELECT gender, round_even(n / sum(n) OVER () * 100 * 10, 0) / 10 AS "transaction" FROM tc
), grid AS (SELECT l.offer_label, t.gender, t."transaction" FROM labels l CROSS JOIN ts t
), mix AS (
    SELECT coalesce(op.offer_label, grid.offer_label) AS offer_label,
           coalesce(op.gender, grid.gender) AS gender,
           coalesce(op.offer_received, 0.0) AS offer_received,
           coalesce(op.offer_viewed, 0.0) AS offer_viewed,
           coalesce(op.offer_completed, 0.0) AS offer_completed,
           coalesce(grid."transaction", 0.0) AS "transaction"
    FROM op FULL OUTER JOIN grid ON op.offer_label = grid.offer_label AND op.gender = grid.gender)
SELECT *, CAST(row_number() OVER (PARTITION BY offer_label ORDER BY offer_received DESC, gender)
               AS INTEGER) AS position
FROM mix"""

STAGE_COUNTS_STREAM_SQL = EVENT_VIEW_SQL + """
SELECT offer_label, event, count(*) AS "rows" FROM event_view
WHERE offer_label IS NOT NULL AND event IN ('offer_received', 'offer_viewed', 'offer_completed')
GROUP BY offer_label, event"""
