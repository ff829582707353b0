"""Runnable reports: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder (any Hadoop URI) holding the tables
``offer_events.parquet``, ``customer_profiles.parquet`` and
``offer_catalog.parquet``.  The functions only build lazy plans, except where
a report's purpose is to write a table (the writers, the streaming jobs and
the merge), which then returns the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlytics.plans import (accounts, audiences, event_view, mix, next_offer, offers, propensity, publication, quality,
                               receipts, segments, spend, stored, timeline, uplift)
from offerlytics.plans.event_view import load_campaign
from offerlytics.sources import schemas
from offerlytics.streaming import events as streams
from offerlytics.sources.tables import read_catalog, read_events, read_profiles, table_path
from offerlytics.sources.tables import write_table as write


# --- per-customer roll-ups -------------------------------------------------

def exposure_report_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number of labelled offers received: customers, mean spend, efficiency, reward, profit."""
    return accounts.exposure_report(load_campaign(spark, data_dir, profiles=False), include_profit=True)


def exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number of labelled offers received: customers, mean spend, efficiency and reward."""
    return accounts.exposure_report(load_campaign(spark, data_dir, profiles=False))


def account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: labelled stage counts, total spend, total reward and efficiency."""
    return accounts.account_scorecard(load_campaign(spark, data_dir, profiles=False))


def account_scorecard_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-customer scorecard with total profit."""
    return accounts.account_scorecard(load_campaign(spark, data_dir, profiles=False), include_profit=True)


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total spend, reward and profit."""
    return accounts.account_totals(load_campaign(spark, data_dir, profiles=False, catalog=False))


def event_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: events of each of the four types."""
    return accounts.event_count_pivot(load_campaign(spark, data_dir, profiles=False, catalog=False))


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total spend and current-profile attributes."""
    return accounts.account_rollup(load_campaign(spark, data_dir, catalog=False))


def dedupe_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the whole view row of its earliest event."""
    return accounts.dedupe_accounts(load_campaign(spark, data_dir))


def positive_limit_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a positive limit, their spend and spend threshold."""
    return accounts.positive_limit_accounts(load_campaign(spark, data_dir, catalog=False))


def low_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers spending less than one 170th of their credit limit."""
    return accounts.low_spenders(load_campaign(spark, data_dir, catalog=False))


def gender_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure report with profit, per gender."""
    return accounts.gender_exposure_report(load_campaign(spark, data_dir))


# --- counts, shares and orderings -------------------------------------------

def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type."""
    return mix.event_type_counts(load_campaign(spark, data_dir, profiles=False, catalog=False))


def gender_share_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gender's percentage of each event type's rows."""
    return mix.gender_share_by_event(load_campaign(spark, data_dir, catalog=False))


def view_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by number of offers viewed."""
    return mix.view_frequency(load_campaign(spark, data_dir, profiles=False, catalog=False))


def offer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by number of offers received."""
    return mix.offer_frequency(load_campaign(spark, data_dir, profiles=False, catalog=False))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers overall and per gender."""
    return mix.distinct_users(load_campaign(spark, data_dir, catalog=False))


def offer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog labels in ascending order."""
    return mix.offer_labels(read_catalog(spark, table_path(data_dir, "offer_catalog")))


def cohort_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure cohorts of positive-limit customers, by cohort descending."""
    return mix.cohort_order(load_campaign(spark, data_dir, catalog=False))


def campaign_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct times at which offers were received."""
    return mix.campaign_times(load_campaign(spark, data_dir, profiles=False, catalog=False))


def offer_gender_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genders ranked within each offer by share of its receipts."""
    return mix.offer_gender_rank(load_campaign(spark, data_dir))


def cohort_stage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's percentage of the rows of each stage."""
    return mix.cohort_stage_mix(load_campaign(spark, data_dir, catalog=False))


def offer_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog offer and gender: stage shares and transaction share."""
    return mix.offer_segment_mix(load_campaign(spark, data_dir))


def received_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer-received rows of the event view."""
    return mix.received_events(load_campaign(spark, data_dir))


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions of the catalog's first offer label."""
    return mix.filter_events(load_campaign(spark, data_dir, profiles=False), "offer_completed")


def distinct_receivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct receivers per offer."""
    return mix.distinct_receivers_approx(load_campaign(spark, data_dir, profiles=False))


# --- profit over time -----------------------------------------------------------

def event_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of each event."""
    return timeline.event_profits(load_campaign(spark, data_dir, profiles=False, catalog=False))


def profit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per customer at each campaign time."""
    return timeline.profit_timeline(load_campaign(spark, data_dir, profiles=False, catalog=False))


def segment_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per time and gender, zero-filled."""
    return timeline.segment_time_grid(load_campaign(spark, data_dir, catalog=False, few_copies=True))


def segment_profit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per customer per time and tenure cohort."""
    return timeline.segment_profit_timeline(load_campaign(spark, data_dir, catalog=False, few_copies=True))


def profit_timeline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per customer per time, overall and per gender, with offer send times."""
    return timeline.profit_timeline_report(load_campaign(spark, data_dir, catalog=False, few_copies=True))


def cohort_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenure cohort: customers, spend, reward, profit and profit per customer."""
    return timeline.cohort_profit_summary(load_campaign(spark, data_dir, catalog=False))


# --- per-offer reports ------------------------------------------------------------

def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog offer: receipts, views, completions, receivers and rates."""
    return offers.offer_funnel(load_campaign(spark, data_dir, profiles=False))


def offer_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer type: receipts, completions, completion rate and reward paid."""
    return offers.offer_type_summary(load_campaign(spark, data_dir, profiles=False))


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: offers using it and the events they drew."""
    return offers.channel_reach(load_campaign(spark, data_dir, profiles=False))


def channel_reach_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and gender: receipts, views and completions of the offers using the channel."""
    return offers.channel_reach_by_gender(load_campaign(spark, data_dir))


def offer_repeat_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate of a receipt by how many times the offer had been received before."""
    return offers.offer_repeat_effect(load_campaign(spark, data_dir, profiles=False))


def completion_without_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: completions without an earlier view."""
    return offers.completion_without_view(load_campaign(spark, data_dir, profiles=False))


def reward_cost_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: completions, reward paid and reward mismatches with the catalog."""
    return offers.reward_cost_by_offer(load_campaign(spark, data_dir, profiles=False))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type and lateness class, with the largest lag."""
    return offers.late_arrivals(load_campaign(spark, data_dir, profiles=False, catalog=False))


def account_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and offer: receipts, views, completions, first receipt and reward."""
    return offers.account_offer_history(load_campaign(spark, data_dir, profiles=False, catalog=False))


def receipt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer sent to a customer: what came of it and the profit of the completing purchase."""
    return receipts.receipt_outcomes(load_campaign(spark, data_dir, profiles=False))


# --- spend against credit limit, distributions, correlations -----------------------

def _spend_campaign(spark: SparkSession, data_dir: str):
    return load_campaign(spark, data_dir, catalog=False)


def spend_vs_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations and line of spend on credit limit over positive-limit customers."""
    return spend.spend_vs_limit(_spend_campaign(spark, data_dir))


def spend_vs_limit_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """spend_vs_limit restricted to low spenders."""
    return spend.spend_vs_limit(_spend_campaign(spark, data_dir), low_only=True)


def spend_vs_limit_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend against credit limit per tenure cohort."""
    return spend.spend_vs_limit_by_cohort(_spend_campaign(spark, data_dir))


def spend_vs_limit_by_cohort_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend against credit limit per tenure cohort, low spenders only."""
    return spend.spend_vs_limit_by_cohort(_spend_campaign(spark, data_dir), low_only=True)


def spend_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rank of each positive-limit customer's spend."""
    return spend.spend_average_rank(_spend_campaign(spark, data_dir))


def age_spend_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of age and spend with its p-value."""
    return spend.age_spend_pearson(_spend_campaign(spark, data_dir))


def tenure_spend_spearman_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender: Spearman correlation of tenure days and spend with its p-value."""
    return spend.tenure_spend_spearman_by_gender(_spend_campaign(spark, data_dir))


def xy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points of age against spend, coloured by gender."""
    return spend.xy_points(_spend_campaign(spark, data_dir))


def xy_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction amounts against credit limit with one fitted line."""
    return spend.xy_relationship(_spend_campaign(spark, data_dir))


def limit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of positive credit limits per tenure cohort."""
    return spend.limit_distribution(_spend_campaign(spark, data_dir))


def limit_distribution_keep_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of all known credit limits per tenure cohort."""
    return spend.limit_distribution(_spend_campaign(spark, data_dir), drop_nonpositive=False)


def limit_outliers_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose credit limit lies beyond their cohort's whiskers."""
    return spend.limit_outliers_by_cohort(_spend_campaign(spark, data_dir))


def spend_box_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of spend per tenure cohort."""
    return spend.spend_box_by_cohort(_spend_campaign(spark, data_dir))


def spend_outliers_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose spend lies beyond their cohort's whiskers."""
    return spend.spend_outliers_by_cohort(_spend_campaign(spark, data_dir))


def limit_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate credit-limit quartiles per tenure cohort."""
    return spend.limit_distribution_approx(_spend_campaign(spark, data_dir))


def spend_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate spend deciles per tenure cohort."""
    return spend.spend_deciles_approx(_spend_campaign(spark, data_dir))


def spend_limit_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence band of the line of spend on credit limit."""
    return spend.spend_limit_fit_band(_spend_campaign(spark, data_dir))


# --- loading, validation and stored tables --------------------------------------------

def read_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log with its declared schema."""
    return read_events(spark, table_path(data_dir, "offer_events"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw event log."""
    return quality.table_shape(read_event_table(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-null count of each raw event column."""
    return quality.column_profile(read_event_table(spark, data_dir))


def read_offer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer catalog with a validity flag per offer."""
    return quality.catalog_with_validity(read_catalog(spark, table_path(data_dir, "offer_catalog")))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw event records breaking each rule; stores quarantined and onward records."""
    raw = read_event_table(spark, data_dir)
    catalog = read_catalog(spark, table_path(data_dir, "offer_catalog"))
    home = stored.table_home(spark, "validate_events", data_dir)
    return quality.validate_events(raw, catalog, f"{home}/records")


def validate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of profile rows breaking each rule; the report is stored beside the profile table."""
    raw = read_profiles(spark, table_path(data_dir, "customer_profiles"))
    report = quality.validate_profiles(raw)
    home = stored.table_home(spark, "profiles", data_dir)
    report.write.mode("overwrite").parquet(f"{home}/validation_report")
    return spark.read.parquet(f"{home}/validation_report")


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the profile rows into the stored current-profile table and return it."""
    raw = read_profiles(spark, table_path(data_dir, "customer_profiles"))
    return stored.upsert_current_profiles(raw, f"{stored.table_home(spark, 'profiles', data_dir)}/current")


def build_event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned event view, store it as Parquet (replacing it) and return it."""
    home = stored.table_home(spark, "event_view", data_dir)
    return event_view.build_event_view(load_campaign(spark, data_dir), f"{home}/view")


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event view with the generic table writer and read it back."""
    home = stored.table_home(spark, "write_table", data_dir)
    path = write(load_campaign(spark, data_dir).view(), home, "tables", "event_view")
    return spark.read.schema(schemas.VIEW_SCHEMA).parquet(path)


def publish_campaign_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the campaign's main reports from one event view and publish them together; rows per report."""
    home = stored.table_home(spark, "publication", data_dir)
    return publication.publish_reports(load_campaign(spark, data_dir), home)


# --- streaming ------------------------------------------------------------------------------

def _event_source(spark: SparkSession, data_dir: str) -> str | tuple[str, str]:
    """The event log as a stream source: its folder, or the data folder filtered to its file.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one Parquet file is streamed from the data folder with a
    file-name filter, since a file stream reads folders.
    """
    path = table_path(data_dir, "offer_events")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored_as = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place)
    return (data_dir.rstrip("/"), "offer_events.parquet") if stored_as.isFile() else path


def ingest_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed event records into a raw Parquet table, exactly once."""
    home = stored.table_home(spark, "ingest_events_stream", data_dir)
    return streams.ingest(spark, _event_source(spark, data_dir), f"{home}/table", f"{home}/checkpoint")


def dedupe_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event records, emitting each event once (its earliest record)."""
    home = stored.table_home(spark, "dedupe_events_stream", data_dir)
    return streams.dedupe(spark, _event_source(spark, data_dir), home)


def profit_timeline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the overall profit-per-customer timeline up to date as events stream in."""
    home = stored.table_home(spark, "profit_timeline_stream", data_dir)
    return streams.profit_timeline(spark, _event_source(spark, data_dir), home)


def stage_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running receipts, views and completions per offer label as events stream in."""
    home = stored.table_home(spark, "stage_counts_stream", data_dir)
    catalog = read_catalog(spark, table_path(data_dir, "offer_catalog"))
    return streams.stage_counts(spark, _event_source(spark, data_dir), catalog, home)


# --- models and estimates ----------------------------------------------------------------------

def completion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fitted probability that a customer completes each offer received."""
    return propensity.completion_propensity(load_campaign(spark, data_dir))


def uplift_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-stratum estimate of extra profit per additional offer received."""
    return uplift.uplift_by_exposure(load_campaign(spark, data_dir))


def offer_influenced_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: spend made while a received and viewed offer was valid."""
    return offers.offer_influenced_spend(load_campaign(spark, data_dir, profiles=False))


def next_best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the offer that promises the most profit, and that profit."""
    return next_offer.next_best_offer(load_campaign(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four groups of customers alike in spending and response to offers."""
    return segments.customer_segments(load_campaign(spark, data_dir, profiles=False, catalog=False))


def audience_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether genders and tenure cohorts differ by more than chance."""
    return audiences.audience_difference_tests(load_campaign(spark, data_dir))
