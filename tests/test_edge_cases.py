"""Empty logs, replaced tables, stopped merges and backlogs in any file order."""

import glob
from datetime import timedelta

import pytest
from offerlytics.plans import mix
from offerlytics.plans.event_view import campaign_from_tables
from offerlytics.sources import schemas
from offerlytics.sources.tables import SchemaMismatch, read_events
from offerlytics.streaming import events as streams
from tests import fixture_data


def test_earliest_copy_wins_whatever_file_it_lands_in(spark, scratch):
    event = fixture_data.raw_events(spark).first()
    late = {**event.asDict(), "ingested_at": event["ingested_at"] + timedelta(days=3)}
    for row in (late, event.asDict()):  # the late copy stands in the older file
        (spark.createDataFrame([tuple(row[f.name] for f in schemas.EVENTS)], schemas.EVENTS)
         .coalesce(1).write.mode("append").parquet(f"{scratch}/landing"))
    found = streams.dedupe(spark, f"{scratch}/landing", f"{scratch}/home").collect()
    assert [(r["event_id"], r["ingested_at"]) for r in found] == [(event["event_id"], event["ingested_at"])]


def test_streams_over_an_empty_log_return_no_rows(spark, scratch):
    spark.createDataFrame([], schemas.EVENTS).coalesce(1).write.parquet(f"{scratch}/log")
    catalog = fixture_data.catalog(spark)
    assert streams.dedupe(spark, f"{scratch}/log", f"{scratch}/a").count() == 0
    assert streams.profit_timeline(spark, f"{scratch}/log", f"{scratch}/b").count() == 0
    assert streams.stage_counts(spark, f"{scratch}/log", catalog, f"{scratch}/c").count() == 0


def test_timeline_is_stored_after_every_micro_batch(spark, scratch):
    raw = fixture_data.raw_events(spark)
    for part, condition in enumerate(("event_id <= 8", "event_id > 8")):
        raw.where(condition).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        found = streams.profit_timeline(spark, f"{scratch}/landing", f"{scratch}/home")
        accounts = raw.where("event_id <= 8" if part == 0 else "true").select("account_id").distinct().count()
        assert {r["users"] for r in found.collect()} == {accounts}
        assert len(glob.glob(f"{scratch}/home/timeline/batch_id=*")) == part + 1


def test_a_replaced_table_is_checked_again(spark, scratch):
    events = fixture_data.raw_events(spark)
    events.write.parquet(f"{scratch}/log")
    read_events(spark, f"{scratch}/log").count()
    events.drop("reward").write.mode("overwrite").parquet(f"{scratch}/log")
    with pytest.raises(SchemaMismatch, match="reward"):
        read_events(spark, f"{scratch}/log")


def test_one_overall_row_for_an_empty_log(spark):
    camp = campaign_from_tables(spark.createDataFrame([], schemas.EVENTS), fixture_data.raw_profiles(spark), None)
    assert [r[:] for r in mix.distinct_users(camp).collect()] == [("overall", None, 0)]
