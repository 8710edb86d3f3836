"""Whole jobs and streaming: restart, replay and rerun leave results unchanged;
retention and report periods on made-up edge rows."""

import datetime as dt
import json
import uuid

import pytest

from conftest import data_dir
from playpulse.plans import jobs, reports, retention, silver
from playpulse.session import scratch_root
from playpulse.sources.bronze import read_all_bronze
from playpulse.sources.dated_tables import DatedTables

UTC = dt.timezone.utc


def run_dir(spark, name):
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def new_tables(spark, by="occurred_date"):
    name = f"jobs_{uuid.uuid4().hex}"
    return DatedTables(spark, name, run_dir(spark, name), by)


def labels(tables):
    return {r.event_id: r.play_source for r in tables.read("silver_engagements").collect()}


def event(eid, occurred, topic="engagement", **payload):
    # Made-up engagement message for the tests.
    body = {"event_id": eid, "event_type": topic, "occurred_at": occurred, "user_id": "u_1",
            "session_id": "s_1", "action": "play", "funnel_stage": "conversion", "playhead_sec": 0}
    body.update(payload)
    return json.dumps(body)


def test_backfill_is_idempotent(spark):
    tables = new_tables(spark)
    bronze = read_all_bronze(spark, data_dir("odd"))
    first = sorted(jobs.backfill_silver(tables, bronze).collect())
    assert first == sorted(jobs.backfill_silver(tables, bronze).collect())
    stored = jobs.read_silver(tables)
    assert stored["silver_tiles"].count() == silver.silver_events(bronze, "behav.tile_impression").count()


def test_retention_edges(spark):
    as_of = dt.date(2024, 4, 1)
    policy = spark.createDataFrame(
        [("ENGAGEMENT_EVENT", 10, None, True), ("SEARCH_EVENT", 10, None, False)],
        "table_name string, retention_days bigint, last_cleanup_ts timestamp, enabled boolean")
    days = [dt.date(2024, 3, 22), dt.date(2024, 3, 21), None, dt.date(2024, 3, 31)]
    t = spark.createDataFrame([(d,) for d in days], "occurred_date date")
    report = {r.table_name: r for r in retention.apply_retention(
        spark, policy, {"silver_engagements": t, "silver_searches": t}, as_of).collect()}
    assert report["ENGAGEMENT_EVENT"].cutoff_date == dt.date(2024, 3, 22)
    assert (report["ENGAGEMENT_EVENT"].rows_deleted, report["ENGAGEMENT_EVENT"].rows_kept) == (1, 3)
    assert (report["SEARCH_EVENT"].rows_deleted, report["SEARCH_EVENT"].rows_kept) == (0, 4)
    kept = retention.purge(t, as_of, 10).collect()
    assert sorted((r.occurred_date for r in kept), key=lambda d: d or dt.date.min) == [None, dt.date(2024, 3, 22), dt.date(2024, 3, 31)]
    stamped = retention.stamp_policy(policy, dt.datetime(2024, 4, 1, 2, tzinfo=UTC)).collect()
    assert {r.table_name: r.last_cleanup_ts is not None for r in stamped} == {"ENGAGEMENT_EVENT": True, "SEARCH_EVENT": False}


def test_report_periods(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 3, 15))], "min_date date, max_date date")
    p = {r.preset: r for r in reports.report_periods(spark, bounds).collect()}
    assert (p["last_7_days"].start_date, p["last_7_days"].end_date) == (dt.date(2024, 3, 8), dt.date(2024, 3, 15))
    assert (p["last_7_days"].prior_start, p["last_7_days"].prior_end) == (dt.date(2024, 2, 29), dt.date(2024, 3, 7))
    assert (p["last_month"].start_date, p["last_month"].end_date) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert p["this_month"].start_date == dt.date(2024, 3, 1) and p["last_30_days"].period_days == 30
    empty = spark.createDataFrame([], "occurred_date date")
    b = reports.date_bounds(empty, dt.date(2024, 4, 1)).first()
    assert (b.min_date, b.max_date) == (dt.date(2024, 3, 2), dt.date(2024, 4, 1))


def test_preset_and_filter_period(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 3, 15))], "min_date date, max_date date")
    p = reports.preset_period(bounds, "last_7_days")
    days = spark.createDataFrame(
        [(dt.datetime(2024, 3, d, 12, tzinfo=UTC), c) for d in range(1, 16) for c in ("NZ", None)],
        "t timestamp, country string")
    assert reports.filter_period(days, "t", p).count() == 16
    assert reports.filter_period(days, "t", p, countries=["unknown"]).count() == 8
    assert reports.filter_period(days, "t", p, prior=True).count() == 14


def test_quarantine_replaces_its_days(spark):
    tables, bronze = new_tables(spark, "landed_on"), read_all_bronze(spark, data_dir("odd"))
    first = jobs.quarantine(tables, bronze).count()
    assert first == jobs.quarantine(tables, bronze).count() > 0


def test_gold_and_dashboard(spark):
    from playpulse import queries as Q

    folder = data_dir("odd")
    counts = {r.table_name: r.row_count for r in Q.publish_gold(spark, folder).collect()}
    assert len(counts) == 11 and counts["dim_user"] == Q.dim_user(spark, folder).count()
    for name in ("wide_session", "slot_quality"):
        assert spark.table(name).count() == getattr(Q, name)(spark, folder).count()
    frames = {r.frame: r.row_count for r in Q.dashboard_refresh(spark, folder).collect()}
    assert frames["slot_scorecard"] == Q.slot_scorecard(spark, folder).count()
