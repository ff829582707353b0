"""Declared schemas of the three campaign tables and of the event view."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw event log: one row per delivered record, repeats and late copies included.
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("account_id", T.StringType(), False),
        T.StructField("event", T.StringType(), True),
        T.StructField("offer_id", T.StringType(), True),
        T.StructField("time_since_test_start", T.DoubleType(), False),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("reward", T.DoubleType(), True),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

# Customer profiles: one row per profile version.
PROFILES = T.StructType(
    [
        T.StructField("account_id", T.StringType(), False),
        T.StructField("gender", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("credit_card_limit", T.DoubleType(), True),
        T.StructField("tenure_years", T.IntegerType(), True),
        T.StructField("tenure_days", T.IntegerType(), True),
        T.StructField("updated_at", T.TimestampType(), False),
    ]
)

# Offer catalog: one row per offer.
CATALOG = T.StructType(
    [
        T.StructField("offer_id", T.StringType(), False),
        T.StructField("offer_type", T.StringType(), True),
        T.StructField("min_value", T.LongType(), True),
        T.StructField("discount_value", T.LongType(), True),
        T.StructField("duration", T.DoubleType(), True),
        T.StructField("channels", T.ArrayType(T.StringType(), True), True),
        T.StructField("offer_label", T.StringType(), True),
    ]
)

# Attributes of the current profile that the event view carries.
PROFILE_ATTRIBUTES = ["gender", "age", "credit_card_limit", "tenure_years", "tenure_days"]

# Column order of the cleaned event view.
VIEW_COLUMNS = [
    "event_id",
    "account_id",
    "event",
    "offer_id",
    "offer_label",
    "offer_type",
    "time_since_test_start",
    "amount",
    "reward",
    "ingested_at",
    *PROFILE_ATTRIBUTES,
]

# The four event names of the campaign, in funnel order.
STAGES = ["offer_received", "offer_viewed", "offer_completed", "transaction"]
OFFER_STAGES = STAGES[:3]


def _view_schema() -> T.StructType:
    types = {f.name: f.dataType for f in [*EVENTS.fields, *PROFILES.fields, *CATALOG.fields]}
    return T.StructType([T.StructField(c, types[c], True) for c in VIEW_COLUMNS])


# Schema of the cleaned event view.
VIEW_SCHEMA = _view_schema()
