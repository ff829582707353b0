"""Queries without reference SQL, on a small made-up campaign with dirty rows (see built_campaign)."""

import numpy as np
import pytest

from offerlytics.plans import mix, offers, spend, uplift
from offerlytics.plans.event_view import campaign_from_tables
from tests import built_campaign


@pytest.fixture(scope="module")
def camp(spark):
    return campaign_from_tables(*built_campaign.tables(spark))


@pytest.fixture(scope="module")
def pview():
    return built_campaign.pandas_view()[0]


def test_view_matches_pandas(camp, pview):
    got = camp.view().toPandas().sort_values("event_id").reset_index(drop=True)
    want = pview.sort_values("event_id").reset_index(drop=True)
    assert list(got.event_id) == list(want.event_id)
    assert (got.event.fillna("-") == want.event.fillna("-")).all()
    assert np.allclose(got.amount, want.amount)
    assert (got.gender.fillna("-") == want.gender.fillna("-")).all()
    assert np.allclose(got.credit_card_limit.fillna(-1), want.credit_card_limit.fillna(-1))


def test_influenced_spend_brute_force(camp, pview):
    dur = {o[0]: o[4] for o in built_campaign.OFFERS}
    tx = pview[pview.event == "transaction"]
    want = {}
    for (acc, offer), g in pview[pview.offer_id.isin(list(dur))].groupby(["account_id", "offer_id"]):
        times = tx[tx.account_id == acc].time_since_test_start.values
        amounts = tx[tx.account_id == acc].amount.values
        views = sorted(set(g[g.event == "offer_viewed"].time_since_test_start))
        inside = np.zeros(len(times), bool)
        for r in sorted(set(g[g.event == "offer_received"].time_since_test_start)):
            later = [v for v in views if v >= r]
            if later and later[0] <= r + 24 * dur[offer]:
                inside |= (times >= later[0]) & (times <= r + 24 * dur[offer])
        w = want.setdefault(offer, [0, 0.0, 0])
        w[0] += int(inside.sum())
        w[1] += float(amounts[inside].sum())
        w[2] += int(inside.any())
    got = {r["offer_id"]: r for r in offers.offer_influenced_spend(camp).collect()}
    assert set(got) == set(dur)
    for offer in dur:
        n, spent, accounts = want.get(offer, [0, 0.0, 0])
        assert got[offer]["transactions"] == n and got[offer]["accounts"] == accounts
        assert np.isclose(got[offer]["spend"], spent)


def test_uplift_brute_force(camp):
    acc = uplift.exposure_strata(camp).toPandas()
    for segment, part in [("overall", acc)] + [(f"gender={g}", acc[acc.gender == g])
                                                for g in sorted(set(acc.gender) - {"?"})]:
        part = part.copy()
        part["dk"] = part.k - part.groupby("stratum").k.transform("mean")
        part["dy"] = part.profit - part.groupby("stratum").profit.transform("mean")
        sxx = (part.dk ** 2).sum()
        row = [r for r in uplift.uplift_by_exposure(camp).collect() if r["segment"] == segment][0]
        assert row["accounts"] == len(part)
        if sxx > 0:
            beta = (part.dk * part.dy).sum() / sxx
            se = np.sqrt((part.dk ** 2 * (part.dy - beta * part.dk) ** 2).sum()) / sxx
            assert np.isclose(row["uplift_per_offer"], beta) and np.isclose(row["std_error"], se)


def test_approximate_receivers(camp, pview):
    exact = pview[(pview.event == "offer_received") & pview.offer_label.notna()].groupby(
        "offer_label").account_id.nunique()
    got = {r["offer_label"]: r["receivers"] for r in mix.distinct_receivers_approx(camp).collect()}
    assert set(got) == set(exact.index)
    for label, n in exact.items():
        assert abs(got[label] - n) <= max(2, 0.05 * n)


def _within_rank_error(values, p, value, slack=0.01):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    lo = v[max(0, int(np.floor((p - slack) * n)) - 1)]
    hi = v[min(n - 1, int(np.ceil((p + slack) * n)))]
    return lo - 1e-9 <= value <= hi + 1e-9


def test_approximate_quantiles(camp, pview):
    acc = pview.groupby("account_id").agg(amount=("amount", "sum"), limit=("credit_card_limit", "first"),
                                          cohort=("tenure_years", "first"))
    lim = {r["tenure_years"]: r for r in spend.limit_distribution_approx(camp).collect()}
    dec = spend.spend_deciles_approx(camp).toPandas()
    for cohort, g in acc[acc.cohort.notna()].groupby("cohort"):
        pos = g[g.limit > 0]
        if len(pos):
            r = lim[int(cohort)]
            assert r["n"] == len(pos) and r["q1"] <= r["median"] <= r["q3"]
            for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
                assert _within_rank_error(pos.limit, p, r[name])
        rows = dec[dec.tenure_years == int(cohort)].sort_values("p")
        assert rows.value.is_monotonic_increasing
        for p, value in zip(rows.p, rows.value):
            assert _within_rank_error(g.amount, p, value)


def test_fit_band_on_dirty_rows(camp, pview):
    acc = pview.groupby("account_id").agg(amount=("amount", "sum"), limit=("credit_card_limit", "first"))
    acc = acc[acc.limit > 0]
    band = sorted(spend.spend_limit_fit_band(camp, replicates=300, points=20).collect(), key=lambda r: r["point"])
    slope, icpt = np.polyfit(acc.limit, acc.amount, 1)
    assert band[0]["x"] == acc.limit.min() and band[-1]["x"] == acc.limit.max()
    for r in band:
        assert np.isclose(r["fitted"], icpt + slope * r["x"])
        assert r["lower"] <= r["fitted"] <= r["upper"]


def test_propensity_learns_a_planted_signal(spark):
    """Held-out quality on made-up pairs whose completion depends on age and offer."""
    from offerlytics.plans.event_view import Campaign
    from offerlytics.plans.propensity import completion_propensity
    from offerlytics.sources import schemas

    rng = np.random.default_rng(3)
    prof, evs, eid = [], [], 0
    for a in range(1500):
        age = int(rng.integers(18, 80))
        prof.append((f"a{a}", ["M", "F", "O"][a % 3], age, 50000.0, a % 5, 400, built_campaign.T0))
        for k, offer in enumerate(built_campaign.OFFERS):
            if rng.uniform() < 0.5:
                eid += 1
                evs.append((eid, f"a{a}", "offer_received", offer[0], 0.0, 0.0, 0.0))
                p = 1 / (1 + np.exp(-((age - 50) / 8 + (k - 2))))
                if offer[1] != "informational" and rng.uniform() < p:
                    eid += 1
                    evs.append((eid, f"a{a}", "offer_completed", offer[0], 5.0, 0.0, float(offer[3])))
    events = spark.createDataFrame(evs, "event_id long, account_id string, event string, offer_id string, "
                                        "time_since_test_start double, amount double, reward double")
    catalog = spark.createDataFrame(built_campaign.OFFERS, schemas.CATALOG)
    events = events.join(catalog.select("offer_id", "offer_label", "offer_type"), "offer_id", "left")
    camp = Campaign(events, spark.createDataFrame(prof, schemas.PROFILES), catalog)
    scored = completion_propensity(camp).toPandas()
    ranks = scored.score.rank().values
    pos = scored.label.values == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc > 0.85
    decile = np.minimum((scored.score.rank(method="first") - 1) * 10 // len(scored), 9)
    calib = scored.groupby(decile).agg(s=("score", "mean"), y=("label", "mean"))
    assert (calib.s - calib.y).abs().max() <= 0.08


def test_offer_repeat_effect_brute_force(camp, pview):
    dur = {o[0]: (o[1], o[4]) for o in built_campaign.OFFERS}
    want = {}
    for (acc, offer), g in pview[pview.offer_id.isin(list(dur))].groupby(["account_id", "offer_id"]):
        recs = sorted(set(g[g.event == "offer_received"].time_since_test_start))
        dones = sorted(set(g[g.event == "offer_completed"].time_since_test_start))
        otype, days = dur[offer]
        for k, r in enumerate(recs, start=1):
            nxt = recs[k] if k < len(recs) else None
            ok = any(d >= r and (nxt is None or d < nxt) and d <= r + 24 * days for d in dones)
            w = want.setdefault((otype, k), [0, 0])
            w[0] += 1
            w[1] += int(ok)
    got = {(r["offer_type"], r["repeat"]): (r["receipts"], r["completed"])
           for r in offers.offer_repeat_effect(camp).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}
