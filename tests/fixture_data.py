"""A small hand-made campaign whose results are worked out by hand in the tests.

All rows are made up for the tests.  Accounts A to G cover a full funnel, a
spend exactly on its threshold, tied limits, a zero limit, an account without
offers alone in its cohort, and an account without gender.
"""

from datetime import datetime, timedelta

from offerlytics.plans.event_view import campaign_from_tables
from offerlytics.sources import schemas

T0 = datetime(2026, 5, 4)
IDS = {"X": "a" * 32, "Y": "b" * 32, "Z": "c" * 32}

PROFILES = [
    # account_id, gender, age, credit_card_limit, tenure_years, tenure_days, updated_at
    ("A", "M", 30, 34000.0, 1, 400, T0 - timedelta(days=10)),
    ("B", "F", 45, 68000.0, 1, 500, T0 - timedelta(days=10)),
    ("C", "F", 52, 68000.0, 1, 600, T0 - timedelta(days=10)),
    ("D", "NI", None, 0.0, 0, 100, T0 - timedelta(days=10)),
    ("E", "O", 27, 17000.0, 2, 800, T0 - timedelta(days=10)),
    ("G", None, 38, 51000.0, 1, 700, T0 - timedelta(days=10)),
]

EVENTS = [
    # event_id, account_id, event, label, time (hours), amount, reward
    (1, "A", "offer_received", "X", 0.0, 0.0, 0.0),
    (2, "A", "offer_viewed", "X", 0.5, 0.0, 0.0),
    (3, "A", "transaction", None, 1.0, 250.0, 0.0),
    (4, "A", "offer_completed", "X", 1.0, 0.0, 10.0),
    (5, "A", "offer_received", "Y", 7.0, 0.0, 0.0),
    (6, "B", "offer_received", "X", 0.0, 0.0, 0.0),
    (7, "B", "offer_viewed", "X", 1.0, 0.0, 0.0),
    (8, "B", "transaction", None, 1.0, 100.0, 0.0),
    (9, "B", "transaction", None, 7.0, 300.0, 0.0),
    (10, "C", "offer_received", "Y", 7.0, 0.0, 0.0),
    (11, "C", "transaction", None, 7.0, 50.0, 0.0),
    (12, "C", "offer_completed", "Y", 7.0, 0.0, 2.0),
    (13, "D", "offer_received", "X", 0.0, 0.0, 0.0),
    (14, "D", "transaction", None, 1.0, 20.0, 0.0),
    (15, "E", "transaction", None, 0.5, 50.0, 0.0),
    (16, "G", "offer_received", "Y", 7.0, 0.0, 0.0),
]


def raw_events(spark, rows=EVENTS, copies=()):
    """Raw records; ``copies`` lists event ids delivered again one day later."""
    out = []
    for eid, acc, ev, label, t, amount, reward in rows:
        landed = T0 + timedelta(hours=t, minutes=5)
        out.append((eid, acc, ev, IDS.get(label), t, amount, reward, landed))
        if eid in copies:
            out.append((eid, acc, ev, IDS.get(label), t, amount, reward, landed + timedelta(days=1)))
    return spark.createDataFrame(out, schemas.EVENTS)


def raw_profiles(spark, rows=PROFILES):
    return spark.createDataFrame(rows, schemas.PROFILES)


def catalog(spark):
    rows = [(IDS[k], t, 5, 2, 7.0, ["email", "web"], k) for k, t in
            (("X", "bogo"), ("Y", "discount"), ("Z", "informational"))]
    return spark.createDataFrame(rows, schemas.CATALOG)


def campaign(spark, copies=()):
    return campaign_from_tables(raw_events(spark, copies=copies), raw_profiles(spark), catalog(spark))
