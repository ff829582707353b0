"""Outcomes of offers, the next offer, segments, difference tests and publication, on made-up rows."""

import numpy as np
import pandas as pd
import pytest

from offerlytics.operators.differences import anova, chi_square, kruskal_wallis
from offerlytics.operators.kmeans import kmeans_centres, nearest_centre
from offerlytics.plans import audiences, next_offer, receipts, segments
from offerlytics.plans.event_view import campaign_from_tables
from offerlytics.session import materialize
from offerlytics.sources import schemas
from tests import built_campaign, fixture_data
from tests.helpers import rows


@pytest.fixture(scope="module")
def camp(spark):
    return campaign_from_tables(*built_campaign.tables(spark))


@pytest.fixture(scope="module")
def nobody(spark):
    """A campaign without a single row."""
    return campaign_from_tables(*[spark.createDataFrame([], s) for s in (schemas.EVENTS, schemas.PROFILES, schemas.CATALOG)])


# --- outcomes of receipts ---------------------------------------------------------

def test_outcomes_by_walking_through_each_customers_events(camp):
    view = built_campaign.pandas_view()[0]
    days = {o[0]: o[4] for o in built_campaign.OFFERS}
    want = {}
    for account, own in view.groupby("account_id"):
        for offer in days:
            seen = own[own.offer_id == offer]
            sent = sorted(set(seen[seen.event == "offer_received"].time_since_test_start))
            for at in sent:
                end = min([t for t in sent if t > at] + [np.inf])
                here = seen[(seen.time_since_test_start >= at) & (seen.time_since_test_start < end)
                            & (seen.time_since_test_start <= at + 24 * days[offer])]
                viewed, done = (here[here.event == e].time_since_test_start.min() for e in ("offer_viewed", "offer_completed"))
                then = own[own.time_since_test_start == done]
                spent = then[then.event == "transaction"].amount.sum()
                paid = here[(here.event == "offer_completed") & (here.time_since_test_start == done)].reward.sum()
                outcome = ("completed_viewed" if viewed <= done else "completed_unaware" if done == done
                           else "viewed" if viewed == viewed else "ignored")
                want[account, offer, at] = (outcome, round(spent, 6), round((spent + paid) * 0.12 - paid, 6))
    got = {(r["account_id"], r["offer_id"], r["received_at"]): (r["outcome"], round(r["amount"], 6), round(r["profit"], 6))
           for r in receipts.receipt_outcomes(camp).collect()}
    assert got == want
    assert {v[0] for v in want.values()} == {"completed_viewed", "completed_unaware", "viewed", "ignored"}


def test_a_completion_at_the_next_receipt_belongs_to_that_receipt(spark):
    offer = "a" * 32  # made-up rows; the offer is sent at 0 and 24 hours and stays open for 7 days
    log = [(1, "offer_received", 0.0), (2, "offer_viewed", 3.0), (3, "offer_received", 24.0), (4, "offer_completed", 24.0),
           (5, "offer_viewed", 24.0 * 8), (6, "offer_viewed", 24.0 * 8 + 1)]
    events = spark.createDataFrame([(n, "A", event, offer, at, 0.0, 2.0 if event == "offer_completed" else 0.0, fixture_data.T0)
                                    for n, event, at in log], schemas.EVENTS)
    catalog = spark.createDataFrame([(offer, "bogo", 5, 2, 7.0, ["web"], "x")], schemas.CATALOG)
    campaign = campaign_from_tables(events, spark.createDataFrame([], schemas.PROFILES), catalog)
    found = receipts.receipt_outcomes(campaign).orderBy("received_at").select("viewed_at", "completed_at", "outcome").collect()
    assert [tuple(r) for r in found] == [(3.0, None, "viewed"), (192.0, 24.0, "completed_unaware")]


# --- next offer ---------------------------------------------------------------------------

def _two_audiences(spark, accounts=600):
    """Made-up customers: women complete offer a only, men offer b only; everybody gets both."""
    a, b = "a" * 32, "b" * 32
    events, profiles = [], []
    for n in range(accounts):
        account, gender = f"acc{n}", "FM"[n % 2]
        profiles.append((account, gender, 40, 50000.0, 2, 800, fixture_data.T0))
        for at, offer in ((0.0, a), (200.0, b)):
            events.append((account, "offer_received", offer, at, 0.0, 0.0))
            if (offer == a) == (gender == "F"):
                events += [(account, "offer_completed", offer, at + 1, 0.0, 0.0), (account, "transaction", None, at + 1, 100.0, 0.0)]
    log = spark.createDataFrame([(n, *row, fixture_data.T0) for n, row in enumerate(events)], schemas.EVENTS)
    offers = [(o, "discount", 5, 2, 7.0, ["web"], o[0]) for o in (a, b)] + [("c" * 32, "discount", 5, 2, 7.0, ["web"], "never sent")]
    return campaign_from_tables(log, spark.createDataFrame(profiles, schemas.PROFILES), spark.createDataFrame(offers, schemas.CATALOG))


def test_next_offer_suits_the_audience(spark):
    for row in next_offer.next_best_offer(_two_audiences(spark)).collect():
        assert row["offer_id"][0] == ("a" if int(row["account_id"][3:]) % 2 == 0 else "b")
        assert 8.0 < row["expected_profit"] < 12.5  # 12 % of 100, drawn a little to the mean of 6


def test_next_offer_covers_every_profile(camp, nobody):
    got = next_offer.next_best_offer(camp).toPandas()
    assert sorted(got.account_id) == sorted({p[0] for p in built_campaign.build()[1]})
    assert got.offer_id.isin([o[0] for o in built_campaign.OFFERS]).all() and got.expected_profit.notna().all()
    assert next_offer.next_best_offer(nobody).count() == 0


def test_next_offer_is_null_if_nothing_was_sent(spark):
    profiles = fixture_data.raw_profiles(spark)
    campaign = campaign_from_tables(spark.createDataFrame([], schemas.EVENTS), profiles, fixture_data.catalog(spark))
    assert {(r["offer_id"], r["expected_profit"]) for r in next_offer.next_best_offer(campaign).collect()} == {(None, None)}


# --- segments --------------------------------------------------------------------------------

def _cost(x, own):
    return sum(((x[own == k] - x[own == k].mean(0)) ** 2).sum() for k in np.unique(own))


def test_segments_are_near_the_best_of_many_starts(camp):
    got = segments.customer_segments(camp).toPandas()
    x = np.column_stack([np.log1p(got.amount), np.log1p(got.transactions), got.received, got.viewed, got.completed]).astype(float)
    x = (x - x.mean(0)) / x.std(0)
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(20):
        centres = x[rng.choice(len(x), 4, replace=False)]
        for _ in range(100):
            own = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[own == k].mean(0) if (own == k).any() else centres[k] for k in range(4)])
        best = min(best, _cost(x, own))
    assert _cost(x, got.segment.to_numpy()) <= 1.02 * best
    spend = [x[got.segment == k, 0].mean() for k in range(4)]
    assert spend == sorted(spend, reverse=True)


def test_fewer_distinct_customers_than_segments(spark, nobody):
    df = spark.createDataFrame([(1.0, 0.0)] * 50 + [(3.0, 0.0)] * 2, "a double, b double")
    centres = kmeans_centres(df, ["a", "b"], 4)
    assert sorted(centres[:, 0]) == [1.0, 3.0]
    assert df.select("a", nearest_centre(["a", "b"], centres).alias("at")).distinct().count() == 2
    assert segments.customer_segments(nobody).count() == 0


# --- difference tests ---------------------------------------------------------------------------

def _one(df):
    return tuple(df.collect()[0])


def _close(found, n, df1, df2, statistic, p_value):
    return found[:3] == (n, df1, df2) and found[3:] == pytest.approx((statistic, p_value), rel=1e-9)


def test_differences_against_published_examples(spark):
    """Worked examples with the results that statistics packages give."""
    counts = spark.createDataFrame([("a", k, n) for k, n in enumerate((10, 10, 20))] + [("b", k, 20) for k in range(3)],
                                   "g string, k int, rows long")
    assert _close(_one(chi_square(counts, "g", "k")), 100, 2, None, 2.7777777777777777, 0.24935220877729622)
    # shell sizes of mussels from five places
    places = [[0.0571, 0.0813, 0.0831, 0.0976, 0.0817, 0.0859, 0.0735, 0.0659, 0.0923, 0.0836],
              [0.0873, 0.0662, 0.0672, 0.0819, 0.0749, 0.0649, 0.0835, 0.0725],
              [0.0974, 0.1352, 0.0817, 0.1016, 0.0968, 0.1064, 0.105],
              [0.1033, 0.0915, 0.0781, 0.0685, 0.0677, 0.0697, 0.0764, 0.0689],
              [0.0703, 0.1026, 0.0956, 0.0973, 0.1039, 0.1045]]

    def table(groups):
        return spark.createDataFrame([(float(x), g) for g, xs in enumerate(groups) for x in xs] + [(None, 0), (1.0, None)], "x double, g int")

    assert _close(_one(anova(table(places), "x", "g")), 39, 4, 34, 7.121019471642447, 0.0002812242314534544)
    distinct, tied = ([[1, 3, 5, 7, 9], [2, 4, 6, 8, 10]], [[1, 1, 1], [2, 2, 2], [2, 2]])
    assert _close(_one(kruskal_wallis(table(distinct), "x", "g")), 10, 1, None, 0.2727272727272734, 0.6015081344405895)
    assert _close(_one(kruskal_wallis(table(tied), "x", "g")), 8, 2, None, 7.0, 0.0301973834223185)


def test_pairs_that_never_occur_count(spark):
    counts = spark.createDataFrame([("a", 0, 10), ("b", 1, 30)], "g string, k int, rows long")
    assert _one(chi_square(counts, "g", "k"))[3] == pytest.approx(40.0)


@pytest.mark.parametrize("values", [[], [(1.0, 0), (2.0, 0)], [(1.0, 0), (1.0, 1), (1.0, 1)]])
def test_undefined_differences_are_null(spark, values):
    df = spark.createDataFrame(values, "x double, g int")
    assert _one(anova(df, "x", "g"))[3:] == _one(kruskal_wallis(df, "x", "g"))[3:] == (None, None)


def test_seven_questions_also_without_data(camp, nobody):
    got = audiences.audience_difference_tests(camp).toPandas()
    assert len(got) == 7 and got.p_value.between(0, 1).all()
    empty = audiences.audience_difference_tests(nobody).collect()
    assert len(empty) == 7 and all((r["n"], r["df1"], r["statistic"], r["p_value"]) == (0, 0, None, None) for r in empty)


# --- confidence band ------------------------------------------------------------------------------


# --- publication ------------------------------------------------------------------------------------


def test_audience_tests_read_the_events_once(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(audiences, "materialize", lambda df: kept.append(df) or materialize(df))
    got = audiences.audience_difference_tests(_two_audiences(spark, 40)).collect()
    assert len(got) == 7 and len(kept) == 1
    assert kept[0].where("per_account").count() == 40
