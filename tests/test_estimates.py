"""Queries without reference SQL: checked against brute force, error bounds or held-out quality."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerlytics import jobs
from offerlytics.plans import offers, spend, uplift
from offerlytics.plans.event_view import load_campaign


@pytest.fixture(scope="module")
def small(spark, data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(spark, data_root):
    return os.path.join(data_root, "sf0.01")


def _accounts(spark, sf_dir):
    """Per-account spend, limit and cohort computed with pandas from the event view."""
    camp = load_campaign(spark, sf_dir, catalog=False)
    view = camp.view().select("account_id", "amount", "credit_card_limit", "tenure_years").toPandas()
    return view.groupby("account_id").agg(amount=("amount", "sum"), limit=("credit_card_limit", "first"),
                                          cohort=("tenure_years", "first")).reset_index()


def _rank_bounds(values, p, slack=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    lo = v[max(0, int(np.floor((p - slack) * n)) - 1)]
    hi = v[min(n - 1, int(np.ceil((p + slack) * n)))]
    return lo, hi


def test_approximate_limit_quartiles_within_rank_error(spark, medium):
    acc = _accounts(spark, medium)
    acc = acc[(acc.limit > 0) & acc.cohort.notna()]
    got = {r["tenure_years"]: r for r in jobs.limit_distribution_approx(spark, medium).collect()}
    for cohort, g in acc.groupby("cohort"):
        r = got[int(cohort)]
        assert r["n"] == len(g) and r["q1"] <= r["median"] <= r["q3"]
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo, hi = _rank_bounds(g.limit, p)
            assert lo <= r[name] <= hi


def test_approximate_spend_deciles_within_rank_error(spark, medium):
    acc = _accounts(spark, medium)
    acc = acc[acc.cohort.notna()]
    got = jobs.spend_deciles_approx(spark, medium).toPandas()
    for cohort, g in acc.groupby("cohort"):
        rows = got[got.tenure_years == int(cohort)].sort_values("p")
        assert list(np.round(rows.p, 1)) == [round(0.1 * k, 1) for k in range(1, 10)]
        assert rows.value.is_monotonic_increasing
        for p, value in zip(rows.p, rows.value):
            lo, hi = _rank_bounds(g.amount, p)
            assert lo - 1e-6 <= value <= hi + 1e-6


def test_approximate_receivers_within_five_percent(spark, medium):
    camp = load_campaign(spark, medium, profiles=False)
    exact = {r["offer_label"]: r["n"] for r in camp.events.where(
        (F.col("event") == "offer_received") & F.col("offer_label").isNotNull()).groupBy("offer_label").agg(
        F.count_distinct("account_id").alias("n")).collect()}
    got = {r["offer_label"]: r["receivers"] for r in jobs.distinct_receivers_approx(spark, medium).collect()}
    assert set(got) == set(exact)
    for label, n in exact.items():
        assert abs(got[label] - n) <= max(2, 0.05 * n)


def test_fit_band_contains_the_exact_line(spark, small):
    band = sorted(jobs.spend_limit_fit_band(spark, small).collect(), key=lambda r: r["point"])
    acc = _accounts(spark, small)
    acc = acc[acc.limit > 0]
    slope, icpt = np.polyfit(acc.limit, acc.amount, 1)
    assert [r["point"] for r in band] == list(range(100))
    assert band[0]["x"] == acc.limit.min() and band[-1]["x"] == acc.limit.max()
    for r in band:
        assert abs(r["fitted"] - (icpt + slope * r["x"])) < 1e-6 * max(1.0, abs(r["fitted"]))
        assert r["lower"] <= r["fitted"] + 1e-9 and r["fitted"] <= r["upper"] + 1e-9


def test_uplift_matches_brute_force_fixed_effects(spark, small):
    camp = load_campaign(spark, small)
    acc = uplift.exposure_strata(camp).toPandas()
    acc["dk"] = acc.k - acc.groupby("stratum").k.transform("mean")
    acc["dy"] = acc.profit - acc.groupby("stratum").profit.transform("mean")
    beta = (acc.dk * acc.dy).sum() / (acc.dk ** 2).sum()
    resid = acc.dy - beta * acc.dk
    se = np.sqrt((acc.dk ** 2 * resid ** 2).sum()) / (acc.dk ** 2).sum()
    row = [r for r in uplift.uplift_by_exposure(camp).collect() if r["segment"] == "overall"][0]
    assert row["accounts"] == len(acc)
    assert np.isclose(row["uplift_per_offer"], beta) and np.isclose(row["std_error"], se)


def test_influenced_spend_matches_brute_force(spark, small):
    camp = load_campaign(spark, small, profiles=False)
    ev = camp.events.toPandas()
    dur = dict(zip(*zip(*[(r["offer_id"], r["duration"]) for r in camp.catalog.collect()])))
    tx = ev[ev.event == "transaction"]
    want = {}
    for (acc, offer), g in ev[ev.offer_id.isin(list(dur))].groupby(["account_id", "offer_id"]):
        views = sorted(set(g[g.event == "offer_viewed"].time_since_test_start))
        inside = np.zeros(len(tx[tx.account_id == acc]), bool)
        times = tx[tx.account_id == acc].time_since_test_start.values
        for r in sorted(set(g[g.event == "offer_received"].time_since_test_start)):
            later = [v for v in views if v >= r]
            if later and later[0] <= r + 24 * dur[offer]:
                inside |= (times >= later[0]) & (times <= r + 24 * dur[offer])
        spent = tx[tx.account_id == acc].amount.values[inside].sum()
        w = want.setdefault(offer, [0, 0.0, 0])
        w[0] += int(inside.sum()); w[1] += spent; w[2] += int(inside.any())
    got = {r["offer_id"]: r for r in offers.offer_influenced_spend(camp).collect()}
    for offer, (n, spent, accounts) in want.items():
        assert got[offer]["transactions"] == n and got[offer]["accounts"] == accounts
        assert np.isclose(got[offer]["spend"], spent)


def test_completion_propensity_quality(spark, medium):
    scored = jobs.completion_propensity(spark, medium).toPandas()
    camp = load_campaign(spark, medium)
    pairs = camp.events.where(F.col("offer_type").isNotNull() & (F.col("event") == "offer_received")).select(
        "account_id", "offer_id").distinct().count()
    assert len(scored) == pairs and scored.score.between(0, 1).all()
    ranks = scored.score.rank().values
    pos = scored.label.values == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.72
    decile = np.minimum((scored.score.rank(method="first") - 1) * 10 // len(scored), 9)
    calib = scored.groupby(decile).agg(s=("score", "mean"), y=("label", "mean"))
    assert (calib.s - calib.y).abs().max() <= 0.05


def test_spend_rank_law(spark, small):
    got = spend.spend_average_rank(load_campaign(spark, small, catalog=False)).toPandas()
    n = len(got)
    assert np.isclose(got["rank"].sum(), n * (n + 1) / 2)
    assert (got["rank"] == pd.Series(got.amount).rank().values).all()
