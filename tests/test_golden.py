"""Hand-worked results on the small fixture campaign (see fixture_data)."""

import pytest

from offerlytics.plans import accounts, mix, spend, timeline
from tests import fixture_data
from tests.helpers import by_key, close


@pytest.fixture(scope="module")
def camp(spark):
    # event 3 and 12 are delivered twice; the view must count them once
    return fixture_data.campaign(spark, copies=(3, 12))


def test_scorecard(camp):
    got = by_key(accounts.account_scorecard(camp, include_profit=True), "account_id")
    expected = {  # received, viewed, completed, transaction, amount, reward, profit, efficiency
        "A": (2, 1, 1, 0, 250.0, 10.0, 21.2, 0.961538),
        "B": (1, 1, 0, 0, 400.0, 0.0, 48.0, 1.0),
        "C": (1, 0, 1, 0, 50.0, 2.0, 4.24, 0.961538),
        "D": (1, 0, 0, 0, 20.0, 0.0, 2.4, 1.0),
        "E": (0, 0, 0, 0, 50.0, 0.0, 6.0, 1.0),
        "G": (1, 0, 0, 0, 0.0, 0.0, 0.0, None),
    }
    assert set(got) == set(expected)
    for acc, (rec, vw, comp, tx, amount, reward, profit, eff) in expected.items():
        row = got[acc]
        assert (row["offer_received"], row["offer_viewed"], row["offer_completed"], row["transaction"]) == (
            rec, vw, comp, tx)
        assert close(row["amount"], amount) and close(row["reward"], reward) and close(row["profit"], profit)
        assert close(row["efficiency"], eff, 1e-5)


def test_exposure_report(camp):
    got = by_key(accounts.exposure_report(camp, include_profit=True), "offers_received")
    assert set(got) == {0, 1, 2}
    want = {0: (1, 50, 1, 0, 6, 6), 1: (4, 117.5, 0.987179, 0.5, 13.66, 54.64),
            2: (1, 250, 0.961538, 10, 21.2, 21.2)}
    for k, (n, amount, eff, reward, mean_profit, total) in want.items():
        row = got[k]
        assert row["accounts"] == n
        assert close(row["mean_amount"], amount) and close(row["mean_efficiency"], eff, 1e-5)
        assert close(row["mean_reward"], reward) and close(row["mean_profit"], mean_profit)
        assert close(row["total_profit"], total)


def test_offer_frequency_has_no_zero_bucket(camp):
    got = {r["offers_received"]: r["accounts"] for r in mix.offer_frequency(camp).collect()}
    assert got == {1: 4, 2: 1}


def test_low_spenders_exclude_the_threshold(camp):
    got = sorted(r["account_id"] for r in accounts.low_spenders(camp).collect())
    assert got == ["C", "E", "G"]


def test_spend_vs_limit(camp):
    row = spend.spend_vs_limit(camp).collect()[0]
    assert row["n"] == 5
    assert close(row["pearson_r"], 0.282707, 1e-5) and close(row["spearman_r"], 0.236842, 1e-5)
    assert close(row["pearson_p"], 0.644900, 1e-5) and close(row["spearman_p"], 0.701287, 1e-5)
    assert close(row["slope"], 0.002162630, 1e-5) and close(row["intercept"], 47.058824, 1e-5)


def test_spend_vs_limit_by_cohort(camp):
    got = by_key(spend.spend_vs_limit_by_cohort(camp), "tenure_years")
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert one["n"] == 4 and one["enough_data"]
    assert close(one["pearson_r"], 0.047088, 1e-4) and close(one["spearman_r"], 0.210819, 1e-4)
    assert close(one["slope"], 0.000534759, 1e-4) and close(one["intercept"], 145.454545, 1e-5)
    assert two["n"] == 1 and not two["enough_data"]
    assert two["pearson_r"] is None and two["spearman_r"] is None and two["slope"] is None


def test_limit_distribution(camp):
    got = by_key(spend.limit_distribution(camp), "tenure_years")
    assert set(got) == {1, 2}
    r = got[1]
    assert (r["n"], r["whisker_low"], r["q1"], r["median"], r["q3"], r["whisker_high"], r["outliers"]) == (
        4, 34000, 46750, 59500, 68000, 68000, 0)
    r = got[2]
    assert (r["n"], r["q1"], r["median"], r["q3"], r["outliers"]) == (1, 17000, 17000, 17000, 0)
    keep = by_key(spend.limit_distribution(camp, drop_nonpositive=False), "tenure_years")
    assert keep[0]["n"] == 1 and keep[0]["median"] == 0


def test_offer_segment_mix(camp):
    got = {(r["offer_label"], r["gender"]): r for r in mix.offer_segment_mix(camp).collect()}
    cells = {  # received / viewed / completed / transaction
        ("X", "F"): (33.3, 50, 0, 50), ("X", "M"): (33.3, 50, 100, 16.7),
        ("X", "NI"): (33.3, 0, 0, 16.7), ("X", "O"): (0, 0, 0, 16.7),
        ("Y", "F"): (50, 0, 100, 50), ("Y", "M"): (50, 0, 0, 16.7),
        ("Y", "NI"): (0, 0, 0, 16.7), ("Y", "O"): (0, 0, 0, 16.7),
        ("Z", "F"): (0, 0, 0, 50), ("Z", "M"): (0, 0, 0, 16.7),
        ("Z", "NI"): (0, 0, 0, 16.7), ("Z", "O"): (0, 0, 0, 16.7),
    }
    assert set(got) == set(cells)
    for key, vals in cells.items():
        r = got[key]
        assert (r["offer_received"], r["offer_viewed"], r["offer_completed"], r["transaction"]) == vals
    assert [g for (lab, g), r in sorted(got.items(), key=lambda kv: (kv[0][0], kv[1]["position"]))
            if lab == "X"] == ["F", "M", "NI", "O"]


def test_profit_timeline_report(camp):
    rows = timeline.profit_timeline_report(camp).collect()
    got = {(r["time_since_test_start"], r["gender"]): (r["profit_per_user"], r["is_campaign_time"]) for r in rows}
    overall = {0.0: (0, True), 0.5: (1, False), 1.0: (5.933333, False), 7.0: (6.706667, True)}
    for t, (v, flag) in overall.items():
        assert close(got[(t, None)][0], v, 1e-5) and got[(t, None)][1] == flag
    seg = {(1.0, "F"): 6, (1.0, "M"): 21.2, (1.0, "NI"): 2.4, (7.0, "F"): 20.12, (0.5, "O"): 6, (0.0, "M"): 0}
    for key, v in seg.items():
        assert close(got[key][0], v, 1e-5)
    assert len(rows) == 4 + 4 * 4


def test_distinct_users(camp):
    got = {(r["scope"], r["gender"]): r["users"] for r in mix.distinct_users(camp).collect()}
    assert got == {("overall", None): 6, ("segment", "F"): 2, ("segment", "M"): 1, ("segment", "NI"): 1,
                   ("segment", "O"): 1}


def test_view_keeps_one_row_per_event(camp):
    view = camp.view()
    assert view.count() == 16
    assert view.select("event_id").distinct().count() == 16


def test_view_join_splits_a_busy_account(spark):
    """With broadcasts off, Spark's skew handling spreads the busy account's rows."""
    from offerlytics.plans.event_view import campaign_from_tables

    columns = [f.name for f in fixture_data.raw_events(spark).schema]
    one = fixture_data.raw_events(spark).where("event = 'transaction'").limit(1)
    busy = spark.range(100, 60_100).withColumnRenamed("id", "event_id").crossJoin(one.drop("event_id"))
    raw = fixture_data.raw_events(spark).unionByName(busy.select(columns))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        view = campaign_from_tables(raw, fixture_data.raw_profiles(spark), fixture_data.catalog(spark)).view()
        assert len(view.collect()) == raw.select("event_id").distinct().count()
        assert "skew=true" in view._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
