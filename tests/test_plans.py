"""Physical-plan shape: pruning, push-down and no Python evaluation in the hot path."""

import os

import pandas as pd

from pyspark.sql import functions as F

from offerlytics import jobs
from offerlytics.operators.dedupe import one_per_key_by_block
from offerlytics.operators.intervals import interval_sums
from offerlytics.plans import timeline
from offerlytics.plans.event_view import Campaign, first_arrivals, first_arrivals_of_few_copies, load_campaign, short_id
from offerlytics.sources.tables import table_path
from tests import built_campaign, fixture_data
from tests.helpers import frame_rows, same_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_and_stays_in_the_jvm(spark, data_root):
    plan = _plan(jobs.exposure_report_profit(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "offer_events" in line][0]
    assert "time_since_test_start" not in scan  # column pruned at the scan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_filters_reach_the_scan(spark, data_root):
    df = jobs.filter_events(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "PushedFilters" in plan
    assert "IsNotNull(offer_id)" in plan or "IsNotNull(offer_label)" in plan


def test_one_per_key_limits_rows_before_the_shuffle(spark):
    """A key holding a third of the rows still sends at most one row per input partition."""
    from offerlytics.operators.dedupe import one_per_key

    # made-up rows: key 0 is a very hot key
    df = spark.range(0, 30000).selectExpr("CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS k", "id AS t")
    out = one_per_key(df, "k", "t")
    plan = _plan(out)
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle
    assert out.where("k = 0").collect()[0]["t"] == 0


def test_view_of_stored_tables_equals_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    frames = [pd.read_parquet(table_path(folder, name)) for name in ("offer_events", "customer_profiles", "offer_catalog")]
    want = built_campaign.view_of(*frames)
    names = ["event_id", "account_id", "event", "time_since_test_start", "amount", "reward", "offer_label", "gender", "age",
             "credit_card_limit", "tenure_years"]
    got = load_campaign(spark, folder).view().toPandas()
    assert same_rows(frame_rows(got[names]), frame_rows(want[names])) is None


def test_segment_timelines_store_totals_only(spark, monkeypatch):
    """Many customers at few times: what is stored grows with times and segments, not with customers."""
    kept = []
    monkeypatch.setattr(timeline, "materialize", lambda df: kept.append(df) or df)
    # made-up customers, each with a purchase of 100 at one of two times
    ids = spark.range(400).select(F.col("id").cast("string").alias("account_id"), (F.col("id") % 2).cast("double").alias("time_since_test_start"),
                                  F.lit(100.0).alias("amount"), F.lit(0.0).alias("reward"))
    people = ids.select("account_id", F.when(F.col("account_id") < "5", "F").otherwise("M").alias("gender"))
    got = timeline.segment_grid(Campaign(ids, people, None), "gender").collect()
    women = sum(str(n) < "5" for n in range(400))
    assert {r["gender"]: r["users"] for r in got} == {"F": women, "M": 400 - women}
    assert len(got) == 4 and abs(sum(r["profit"] for r in got) - 400 * 12) < 1e-6
    assert [df.count() for df in kept] == [2 * 2 + 2]


def test_rows_for_blocks_are_shuffled_once(spark, scratch):
    rows = spark.range(3000).selectExpr("id % 1000 AS k", "id AS t", "id % 1000 DIV 100 AS part")
    first = one_per_key_by_block(rows, "k", "t", "part")
    assert _plan(first).count("Exchange") == 1
    first.write.partitionBy("part").parquet(f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").agg(F.count("*"), F.sum("t")).first()[:] == (1000, sum(range(1000)))
    assert max(len([f for f in files if f.endswith(".parquet")]) for _, _, files in os.walk(f"{scratch}/table")) <= 8


def test_interval_sums_shuffle_the_points_once(spark):
    points = spark.createDataFrame([("k", 1.0, 5.0), ("k", 30.0, 7.0), ("k", 60.0, 1.0)], "key string, t double, v double")
    spans = spark.createDataFrame([("k", "a", 0.0, 1.0), ("k", "a", 20.0, 40.0), ("k", "b", 50.0, 55.0)],
                                  "key string, interval_id string, start double, end double")
    got = interval_sums(points, spans, ["key"], "t", ["v"])
    assert _plan(got).count("Exchange hashpartitioning") == 2  # the points and markers, then markers and totals of blocks
    assert {(r["key"], r["interval_id"]): r["v"] for r in got.collect()} == {("k", "a"): 12.0, ("k", "b"): 0.0}


def test_event_log_is_not_sorted_before_its_shuffle(spark):
    first = first_arrivals(fixture_data.raw_events(spark, copies=(3, 9)))
    assert "Sort" not in _plan(first).split("Exchange hashpartitioning")[1]
    assert first.agg(F.count("*"), F.max("ingested_at")).first()[:] == (
        len(fixture_data.EVENTS), fixture_data.raw_events(spark).agg(F.max("ingested_at")).first()[0])


def test_only_repeated_events_are_shuffled_whole(spark):
    log = fixture_data.raw_events(spark, copies=(3, 9))
    first = first_arrivals_of_few_copies(log)
    assert _plan(first).count("Exchange hashpartitioning(event_id") == 1 and "Union" in _plan(first)
    assert sorted(map(str, first.collect())) == sorted(map(str, first_arrivals(log).collect()))
    assert first.count() == len(fixture_data.EVENTS)


def test_segment_timelines_join_short_account_ids(spark, data_root):
    """Both sides of the join of events and profiles are shuffled by bytes, half as long as hexadecimal ids."""
    rows = load_campaign(spark, f"{data_root}/sf0.001", catalog=False, few_copies=True).segmented_events("gender", "account_id")
    assert dict(rows.dtypes) == {"account_id": "binary", "gender": "string"}
    ids = ["ab", "AB", "a", "0a", "zz", "", "00", "\x00", "é", None]
    short = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id string").select(short_id("id")).collect()]
    assert len(set(short)) == len(ids) and short[-1] is None
    digits = "1e1e173f5105de0299210e858a6a7681"
    assert len(spark.range(1).select(F.lit(digits).alias("id")).select(short_id("id")).first()[0]) == 17
