"""Readers, writers, upserts and streaming restarts."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from offerlytics.plans import timeline
from offerlytics.sources import schemas
from offerlytics.sources.tables import (SchemaMismatch, import_catalog, read_catalog, read_events, table_path, terms_label,
                                        write_table)
from offerlytics.streaming import events as streams
from tests import fixture_data
from tests.helpers import rows, same_rows


def test_missing_or_mistyped_column_is_named(spark, scratch):
    raw = fixture_data.raw_events(spark)
    raw.drop("reward").write.parquet(f"{scratch}/no_reward")
    with pytest.raises(SchemaMismatch, match="reward"):
        read_events(spark, f"{scratch}/no_reward")
    raw.withColumn("amount", F.col("amount").cast("string")).write.parquet(f"{scratch}/text_amount")
    with pytest.raises(SchemaMismatch, match="amount"):
        read_events(spark, f"{scratch}/text_amount")


def test_catalog_json_one_line_and_pretty_printed_load_the_same(spark, scratch):
    items = [{"id": "x", "offer_id": "a" * 32, "offer_type": "bogo", "min_value": 5, "discount_value": 5,
              "duration": 7, "channels": ["email", "web"], "offer_label": "bogo_5_5_7d"},
             {"offer_id": "b" * 32, "offer_type": "informational", "min_value": 0, "discount_value": 0,
              "duration": 3.0, "channels": ["email"], "offer_label": "informational_0_0_3d"}]
    with open(f"{scratch}/one.json", "w") as fh:
        fh.write(json.dumps(items))
    with open(f"{scratch}/pretty.json", "w") as fh:
        fh.write(json.dumps(items, indent=2))
    one = rows(read_catalog(spark, f"{scratch}/one.json"))
    pretty = rows(read_catalog(spark, f"{scratch}/pretty.json"))
    assert one == pretty and len(one) == 2
    assert read_catalog(spark, f"{scratch}/one.json").columns == schemas.CATALOG.fieldNames()


def test_write_table_replaces_earlier_content(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    second = spark.createDataFrame([(3, "c")], "id long, v string")
    path = write_table(first, f"file://{scratch}", "deep/er", "t")
    write_table(second, f"file://{scratch}", "deep/er", "t")
    back = spark.read.parquet(path)
    assert back.columns == ["id", "v"] and rows(back) == [(3, "c")]


def _land(spark, folder, rows_, name):
    spark.createDataFrame(rows_, schemas.EVENTS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_streams_survive_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    raw = fixture_data.raw_events(spark, copies=(3, 12)).collect()
    first, second = [r for r in raw if r["event_id"] <= 9], [r for r in raw if r["event_id"] > 6]
    source = (landing, "*.parquet")
    os.makedirs(landing)
    _land(spark, f"{scratch}/tmp1", first, "x")
    for f in os.listdir(f"{scratch}/tmp1/x"):
        if f.endswith(".parquet"):
            os.rename(f"{scratch}/tmp1/x/{f}", f"{landing}/part1.parquet")
    ingest_home, dedupe_home = f"{scratch}/ingest", f"{scratch}/dedupe"
    streams.ingest(spark, source, f"{ingest_home}/t", f"{ingest_home}/c")
    streams.dedupe(spark, source, dedupe_home)
    # a second file lands; both jobs restart from their checkpoints, twice
    _land(spark, f"{scratch}/tmp2", second, "x")
    for f in os.listdir(f"{scratch}/tmp2/x"):
        if f.endswith(".parquet"):
            os.rename(f"{scratch}/tmp2/x/{f}", f"{landing}/part2.parquet")
    for _ in range(2):
        ingested = streams.ingest(spark, source, f"{ingest_home}/t", f"{ingest_home}/c")
        deduped = streams.dedupe(spark, source, dedupe_home)
    assert ingested.count() == len(first) + len(second)
    got = {r["event_id"]: r["ingested_at"] for r in deduped.collect()}
    earliest = {}
    for r in first + second:
        earliest[r["event_id"]] = min(earliest.get(r["event_id"], r["ingested_at"]), r["ingested_at"])
    assert got == earliest


def test_reports_over_a_stored_view_equal_reports_from_raw(spark, scratch):
    from offerlytics.plans import accounts, event_view, mix, spend
    from offerlytics.plans.event_view import Campaign

    raw_campaign = fixture_data.campaign(spark, copies=(3, 12))
    view = event_view.build_event_view(raw_campaign, f"{scratch}/view")
    stored_campaign = Campaign.from_view(view, fixture_data.catalog(spark))
    for report in (lambda c: accounts.exposure_report(c, include_profit=True), mix.offer_segment_mix,
                   spend.limit_distribution, mix.distinct_users):
        assert rows(report(stored_campaign)) == rows(report(raw_campaign))


def test_reports_over_a_stored_view_join_no_event_rows_to_profiles(spark, scratch, monkeypatch):
    from offerlytics.plans import accounts, event_view, mix, spend
    from offerlytics.plans.event_view import Campaign

    raw = fixture_data.campaign(spark)
    kept = Campaign.from_view(event_view.build_event_view(raw, f"{scratch}/view"), fixture_data.catalog(spark))
    reports = (spend.xy_relationship, timeline.profit_timeline_report, mix.offer_segment_mix, accounts.dedupe_accounts)
    want = [rows(report(raw)) for report in reports]

    def joined(*_):
        raise AssertionError("the stored rows have their profiles already")

    monkeypatch.setattr(Campaign, "with_event_profile", joined)
    for report, expected in zip(reports, want):
        assert same_rows(rows(report(kept)), expected) is None


def test_timeline_stream_counts_nobody_twice(spark, scratch):
    """Files land one by one, with repeats and known accounts; the job restarts after each, and once more for nothing."""
    raw = fixture_data.raw_events(spark, copies=(3, 12)).collect()
    landing = f"{scratch}/landing"
    for number, part in enumerate(([r for r in raw if r["event_id"] <= 6], [r for r in raw if r["event_id"] > 4], [])):
        if part:
            spark.createDataFrame(part, schemas.EVENTS).coalesce(1).write.mode("append").parquet(landing)
        got = streams.profit_timeline(spark, landing, f"{scratch}/timeline")
        seen = raw if number else part
        assert {r["users"] for r in got.collect()} == {len({r["account_id"] for r in seen})}
    want = timeline.profit_timeline(fixture_data.campaign(spark))
    assert same_rows(rows(got.select(want.columns)), rows(want)) is None


def test_timeline_stream_keeps_one_row_per_account(spark, scratch):
    """What the job remembers grows with the accounts, not with their events."""
    raw = fixture_data.raw_events(spark, copies=(3, 12))
    raw.coalesce(1).write.parquet(f"{scratch}/landing")
    streams.profit_timeline(spark, f"{scratch}/landing", f"{scratch}/timeline")
    kept = spark.read.parquet(f"{scratch}/timeline/account_ids")
    assert kept.count() == raw.select("account_id").distinct().count() < raw.count()
    assert not os.path.exists(f"{scratch}/timeline/checkpoint/state")


FIELDS = {"id": "offer_id"}
OFFERS = [{"id": "b" * 32, "offer_type": "bogo", "min_value": 12, "discount_value": 8, "duration": 5.5, "channels": ["web", "email"]},
          {"channels": ["email"], "duration": 3.0, "discount_value": 0, "min_value": 0, "offer_type": "informational", "id": "a" * 32}]


def test_catalog_import_maps_fields_and_labels(spark, scratch):
    found = []
    for name, text in (("line", json.dumps(OFFERS)), ("pretty", json.dumps(OFFERS[::-1], indent=1))):
        with open(f"{scratch}/{name}.json", "w") as fh:
            fh.write(text)
        found.append(rows(import_catalog(spark, f"{scratch}/{name}.json", f"{scratch}/{name}", FIELDS, terms_label())))
    assert found[0] == found[1] == [("a" * 32, "informational", 0, 0, 3.0, ["email"], "informational_0_0_3d"),
                                    ("b" * 32, "bogo", 12, 8, 5.5, ["web", "email"], "bogo_8_12_5d")]
    assert rows(read_catalog(spark, table_path(f"{scratch}/line", "offer_catalog"))) == found[0]  # where the jobs look


def test_catalog_import_names_a_missing_field_and_keeps_a_stored_catalog(spark, scratch):
    with open(f"{scratch}/offers.json", "w") as fh:
        fh.write(json.dumps(OFFERS))
    with pytest.raises(SchemaMismatch, match="'key' for column 'offer_id'"):
        import_catalog(spark, f"{scratch}/offers.json", scratch, {"key": "offer_id"}, terms_label())
    with pytest.raises(SchemaMismatch, match="offer_label"):
        import_catalog(spark, f"{scratch}/offers.json", scratch, FIELDS)
    import_catalog(spark, f"{scratch}/offers.json", scratch, FIELDS, terms_label())
    with pytest.raises(AnalysisException):
        import_catalog(spark, f"{scratch}/offers.json", scratch, FIELDS, F.lit("x"))
