"""A small made-up campaign with dirty rows, and a pandas version of the event view.

Every row is invented for the tests.  The log has upper-case and padded event
names, null events, null amounts and rewards, exact repeats, late copies with
the same event id, offers missing from the catalog, accounts without a
profile, profile versions, NaN and zero limits.
"""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from offerlytics.sources import schemas

T0 = datetime(2026, 5, 4)
OFFERS = [("o%031d" % i, t, mv, dv, dur, ch, f"{t}_{i}") for i, (t, mv, dv, dur, ch) in enumerate([
    ("bogo", 5, 5, 7.0, ["email", "web"]), ("discount", 10, 2, 10.0, ["email", "mobile", "social"]),
    ("informational", 0, 0, 3.0, ["email"]), ("discount", 20, 5, 5.0, ["web", "web", "sms"]),
    ("bogo", 7, 7, 4.0, ["email", "mobile"])])]
UNKNOWN_OFFER = "f" * 32


def build(seed=11, accounts=120, sends=(0, 96, 168, 336)):
    rng = np.random.default_rng(seed)
    accs = [f"acc{i:04d}" for i in range(accounts)]
    events, eid = [], 0

    def add(acc, ev, offer, t, amount, reward):
        nonlocal eid
        eid += 1
        landed = T0 + timedelta(hours=float(t), minutes=int(rng.integers(1, 90)))
        events.append([eid, acc, ev, offer, float(t), amount, reward, landed])

    for a, acc in enumerate(accs):
        skill = rng.uniform(0, 1) + (0.3 if a % 3 == 0 else 0.0)
        for s in sends:
            if rng.uniform() < 0.6:
                k = int(rng.integers(0, len(OFFERS) + 1))
                offer = OFFERS[k][0] if k < len(OFFERS) else UNKNOWN_OFFER
                add(acc, "offer_received", offer, s, 0.0, 0.0)
                if rng.uniform() < 0.7:
                    add(acc, "offer_viewed", offer, s + int(rng.integers(0, 30)), 0.0, 0.0)
                if k < len(OFFERS) and OFFERS[k][1] != "informational" and rng.uniform() < skill * 0.6:
                    t = s + int(rng.integers(0, 60))
                    add(acc, "offer_completed", offer, t, 0.0, float(OFFERS[k][3]))
                    add(acc, "transaction", None, t, float(np.round(rng.gamma(2, 10), 2)), 0.0)
        for _ in range(int(rng.integers(0, 8 if a else 60))):  # account 0 is very busy
            add(acc, "transaction", None, int(rng.integers(0, 720)), float(np.round(rng.gamma(2, 8), 2)), 0.0)
    # dirty spellings, nulls, repeats and late copies
    for row in events[::17]:
        row[2] = row[2].upper() if row[2] else row[2]
    for row in events[5::23]:
        row[2] = row[2] + " " if row[2] else row[2]
    for row in events[7::97]:
        row[2] = None
    for row in events[3::61]:
        if row[2] and row[2].strip().lower() == "transaction":
            row[5] = None
    copies = [list(r) for r in events[::29]]
    late = [r[:7] + [r[7] + timedelta(days=2)] for r in events[1::41]]
    rows = events + copies + late
    profiles = []
    for a, acc in enumerate(accs):
        if a % 19 == 7:
            continue  # no profile
        gender = [None, "M", "F", "O", "NI"][a % 5] if a % 37 else None
        age = None if gender == "NI" else 18 + a % 60
        limit = float("nan") if a % 31 == 0 else (0.0 if gender == "NI" else 1000.0 * (10 + a % 90))
        tenure = None if a % 43 == 0 else a % 6
        days = None if tenure is None else tenure * 365 + a % 300
        when = T0 - timedelta(days=30 + a % 5)
        profiles.append((acc, gender, age, limit, tenure, days, when))
        if a % 11 == 0:  # a later version with another limit
            profiles.append((acc, gender or "F", age, limit + 5000.0 if limit == limit else 7000.0,
                             tenure, days, when + timedelta(days=3)))
        if a % 13 == 0:
            profiles.append(profiles[-1])  # exact repeat
    return rows, profiles


def tables(spark, seed=11):
    rows, profiles = build(seed)
    ev = spark.createDataFrame([tuple(r) for r in rows], schemas.EVENTS)
    prof = spark.createDataFrame(profiles, schemas.PROFILES)
    cat = spark.createDataFrame(OFFERS, schemas.CATALOG)
    return ev, prof, cat


def pandas_view(seed=11):
    """The event view of the made-up campaign computed with pandas, and its catalog."""
    rows, profiles = build(seed)
    frames = [pd.DataFrame(data, columns=schema.fieldNames()) for data, schema in
              ((rows, schemas.EVENTS), (profiles, schemas.PROFILES), (OFFERS, schemas.CATALOG))]
    return view_of(*frames), frames[2]


def view_of(ev, prof, cat):
    """The event view computed directly with pandas, for brute-force checks."""
    ev = ev.sort_values(["event_id", "ingested_at"]).drop_duplicates("event_id", keep="first")
    ev["event"] = ev.event.map(lambda e: e.strip().lower() if isinstance(e, str) else None)
    ev["amount"] = ev.amount.fillna(0.0)
    ev["reward"] = ev.reward.fillna(0.0)
    ev = ev.merge(cat[["offer_id", "offer_label", "offer_type", "duration"]], on="offer_id", how="left")
    prof = prof.sort_values("updated_at").drop_duplicates("account_id", keep="last")
    prof["credit_card_limit"] = prof.credit_card_limit.where(prof.credit_card_limit.notna())
    return ev.merge(prof.drop(columns="updated_at"), on="account_id", how="left")
