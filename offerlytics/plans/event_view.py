"""The cleaned event view and the current customer profiles.

The event view has one row per distinct ``event_id``: the earliest-arriving
record of the event, its name trimmed and lower-cased, missing amount and
reward set to 0, the offer's label and type from the catalog, and the
attributes of the account's current profile.

For scale the view is kept in two parts, :attr:`Campaign.events` (the event
columns) and :attr:`Campaign.profiles` (one row per account), that reports
combine as late as possible.  Reports that group by account aggregate events
first and join the profile afterwards, one row per account on each side, so
a very busy account never lands in a single join task.  Only reports that
return event rows join profiles row by row (:meth:`Campaign.view`); the profiles
are stored first, so that both sides of that join arrive by a plain shuffle and
Spark splits the partition of a very busy account over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlytics.functions.columns import nan_to_null, normalize_event
from offerlytics.operators.dedupe import one_per_key, repeated_keys
from offerlytics.operators.marks import with_mark
from offerlytics.session import materialize
from offerlytics.sources import schemas
from offerlytics.sources.tables import read_catalog, read_events, read_profiles, table_path

EVENT_COLUMNS = [c for c in schemas.VIEW_COLUMNS if c not in schemas.PROFILE_ATTRIBUTES]
PROFILE_COLUMNS = ["account_id", *schemas.PROFILE_ATTRIBUTES, "updated_at"]
COPY_MARKS = 1 << 27  # bits, 16 MB


def first_arrivals(raw_events: DataFrame) -> DataFrame:
    """One record per ``event_id``: the one with the smallest ``ingested_at``, unchanged.

    Most events have one record, so the log is not sorted before the shuffle, where a task's
    memory would grow with the size of the files it reads.
    """
    return one_per_key(raw_events.repartition("event_id"), "event_id", "ingested_at", earliest=True,
                       columns=[f.name for f in schemas.EVENTS.fields])


def first_arrivals_of_few_copies(raw_events: DataFrame) -> DataFrame:
    """:func:`first_arrivals` for a log in which few events have several records.

    The log is read again for it, but only event ids are shuffled, and then the whole records
    of repeated events and of some that share a mark with them.
    """
    repeated = materialize(repeated_keys(raw_events, "event_id"))
    records = with_mark(raw_events, repeated, "event_id", "_repeated", COPY_MARKS)
    single = records.where("not _repeated").select(*[f.name for f in schemas.EVENTS.fields])
    return single.unionByName(first_arrivals(records.where("_repeated")))


def short_id(account_id: str) -> Column:
    """An account id as bytes, two hexadecimal digits in one; other ids keep their characters."""
    packed = F.unhex(account_id)
    return (F.when(F.lower(F.hex(packed)) == F.col(account_id), F.concat(F.unhex(F.lit("01")), packed))
            .otherwise(F.concat(F.unhex(F.lit("00")), F.encode(account_id, "UTF-8"))))


def clean_events(raw_events: DataFrame, catalog: DataFrame | None = None, few_copies: bool = False) -> DataFrame:
    """Event columns of the view: first arrivals, normalised, labelled from the catalog."""
    first = first_arrivals_of_few_copies if few_copies else first_arrivals
    return describe_events(first(raw_events), catalog)


def describe_events(records: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Event columns of the view for each of the ``records``, repeated ones included."""
    cleaned = (
        records.withColumn("event", normalize_event("event"))
        .withColumn("amount", F.coalesce(F.col("amount"), F.lit(0.0)))
        .withColumn("reward", F.coalesce(F.col("reward"), F.lit(0.0)))
    )
    if catalog is None:
        cleaned = cleaned.withColumn("offer_label", F.lit(None).cast("string")).withColumn(
            "offer_type", F.lit(None).cast("string"))
    else:
        offers = catalog.select("offer_id", "offer_label", "offer_type")
        cleaned = cleaned.join(offers, "offer_id", "left")
    return cleaned.select(*EVENT_COLUMNS)


def current_profiles(raw_profiles: DataFrame) -> DataFrame:
    """One profile per account: its latest ``updated_at`` version; a NaN limit becomes null."""
    latest = one_per_key(raw_profiles, "account_id", "updated_at", earliest=False,
                         columns=PROFILE_COLUMNS)
    return latest.withColumn("credit_card_limit", nan_to_null("credit_card_limit"))


def attach_profiles(df: DataFrame, profiles: DataFrame | None,
                    attributes: Sequence[str] = tuple(schemas.PROFILE_ATTRIBUTES)) -> DataFrame:
    """Left-join profile ``attributes`` to rows keyed by ``account_id`` (null without a profile)."""
    attributes = list(attributes)
    if profiles is None:
        return df.select("*", *[F.lit(None).cast(schemas.PROFILES[a].dataType).alias(a)
                                for a in attributes])
    # rows of a stored view may carry the same attributes already
    return df.drop(*attributes).join(profiles.select("account_id", *attributes), "account_id", "left")


@dataclass(frozen=True)
class Campaign:
    """Cleaned inputs of the campaign reports.

    ``events`` holds the event columns of the view (one row per event),
    ``profiles`` the current profile per account (may be None when a report
    needs no customer attributes) and ``catalog`` the offer catalog.
    Events read from a stored view carry the profile attributes as well, and
    reports that need them beside event rows take them from there.
    """

    events: DataFrame
    profiles: DataFrame | None
    catalog: DataFrame | None

    def view(self) -> DataFrame:
        """The full event view, in its declared column order."""
        if self.carries("gender"):
            return self.events.select(*schemas.VIEW_COLUMNS)
        return self.with_event_profile(self.events).select(*schemas.VIEW_COLUMNS)

    def with_event_profile(self, rows: DataFrame,
                           attributes: Sequence[str] = tuple(schemas.PROFILE_ATTRIBUTES)) -> DataFrame:
        """Profile attributes on event rows; Spark splits the rows of a very busy account."""
        profiles = materialize(self.profiles) if self.profiles is not None else None
        return attach_profiles(rows, profiles, attributes)

    def carries(self, attribute: str) -> bool:
        """Whether the event rows have the profile ``attribute`` already."""
        return attribute in self.events.columns

    def profiled_events(self, attribute: str, *columns: str | Column) -> DataFrame:
        """``columns`` of the event rows, ``account_id`` among them, and one profile ``attribute``."""
        if self.carries(attribute):
            return self.events.select(*columns, attribute)
        return self.with_event_profile(self.events.select(*columns), [attribute])

    def segmented_events(self, attribute: str, *columns: str | Column) -> DataFrame:
        """:meth:`profiled_events` for counts and sums: ``account_id`` is a :func:`short_id`, which shuffles less."""
        if self.carries(attribute) or self.profiles is None:
            return self.profiled_events(attribute, *columns)
        rows, profiles = (df.withColumn("account_id", short_id("account_id")) for df in (
            self.events.select(*columns), self.profiles.select("account_id", attribute)))
        return attach_profiles(rows, materialize(profiles), [attribute])

    @classmethod
    def from_view(cls, view: DataFrame, catalog: DataFrame | None = None) -> "Campaign":
        """Reports over a stored event view (see :func:`build_event_view`), without re-cleaning.

        The view's rows already carry the current profile; the per-account
        profile is recovered with one aggregate per account, made once for all reports.
        """
        profiles = view.groupBy("account_id").agg(
            *[F.first(a, ignorenulls=True).alias(a) for a in schemas.PROFILE_ATTRIBUTES])
        return cls(view, materialize(profiles), catalog)

    def with_profile(self, df: DataFrame,
                     attributes: Sequence[str] = tuple(schemas.PROFILE_ATTRIBUTES)) -> DataFrame:
        return attach_profiles(df, self.profiles, attributes)


def campaign_from_tables(raw_events: DataFrame, raw_profiles: DataFrame | None,
                         catalog: DataFrame | None, few_copies: bool = False) -> Campaign:
    """Build the cleaned campaign inputs from the three raw tables."""
    profiles = current_profiles(raw_profiles) if raw_profiles is not None else None
    return Campaign(clean_events(raw_events, catalog, few_copies), profiles, catalog)


def load_campaign(spark: SparkSession, data_dir: str, profiles: bool = True,
                  catalog: bool = True, few_copies: bool = False) -> Campaign:
    """Read the campaign tables stored under ``data_dir`` and clean them lazily.

    With ``few_copies`` the repeated events are looked up first (:func:`first_arrivals_of_few_copies`).
    """
    events = read_events(spark, table_path(data_dir, "offer_events"))
    raw_profiles = read_profiles(spark, table_path(data_dir, "customer_profiles")) if profiles else None
    offers = read_catalog(spark, table_path(data_dir, "offer_catalog")) if catalog else None
    return campaign_from_tables(events, raw_profiles, offers, few_copies)


def build_event_view(campaign: Campaign, path: str) -> DataFrame:
    """Write the event view as a Parquet table at ``path`` (replacing it) and read it back."""
    view = campaign.view()
    view.write.mode("overwrite").parquet(path)
    return view.sparkSession.read.schema(view.schema).parquet(path)


# Reference SQL (DuckDB dialect) of the event view, over views named after the
# three tables.  Reports' reference SQL continue this WITH clause.
EVENT_VIEW_SQL = """
WITH first_arrival AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
        FROM offer_events) WHERE rn = 1
), current_profile AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
        FROM customer_profiles) WHERE rn = 1
), event_view AS (
    SELECT f.event_id, f.account_id, lower(trim(f.event)) AS event, f.offer_id,
           c.offer_label, c.offer_type, f.time_since_test_start,
           coalesce(f.amount, 0.0) AS amount, coalesce(f.reward, 0.0) AS reward, f.ingested_at,
           p.gender, p.age,
           CASE WHEN isnan(p.credit_card_limit) THEN NULL ELSE p.credit_card_limit END
               AS credit_card_limit,
           p.tenure_years, p.tenure_days
    FROM first_arrival f
    LEFT JOIN offer_catalog c ON f.offer_id = c.offer_id
    LEFT JOIN current_profile p ON f.account_id = p.account_id
)"""

BUILD_EVENT_VIEW_SQL = EVENT_VIEW_SQL + "\nSELECT * FROM event_view"

CURRENT_PROFILES_SQL = EVENT_VIEW_SQL + """
SELECT account_id, gender, age,
       CASE WHEN isnan(credit_card_limit) THEN NULL ELSE credit_card_limit END AS credit_card_limit,
       tenure_years, tenure_days, updated_at
FROM current_profile"""
