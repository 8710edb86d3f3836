"""Daily operations, the gold refresh, the landing audit, concurrent streams and similar
titles, each against a plain version or expected rows. All events are made up for the tests."""

import datetime as dt
import json
import os
import random
import uuid
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playpulse import queries as Q
from playpulse.plans import audience, audit, refresh
from playpulse.sources import dated_tables
from playpulse.sources.bronze import BRONZE_SCHEMA
from playpulse.sources.dated_tables import DatedTables, staged
from playpulse.sources.topics import COMMERCE, ENGAGEMENT, SEARCH, TOPICS

UTC = dt.timezone.utc


def at(day, hour=12, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def message(topic, offset, landed, event, occurred, **payload):
    doc = {"event_id": event, "occurred_at": occurred.isoformat(), "user_id": "u1", **payload}
    return json.dumps(doc), landed, topic, 0, offset


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


ROWS = [
    message(ENGAGEMENT, 0, at(1), "play", at(1, 11), content_id="c1", action="play"),
    message(ENGAGEMENT, 1, at(1), "other", at(1, 11), content_id="c2", action="play"),
    message(COMMERCE, 0, at(1), "old", at(1, 1)),
    # The search that led to the play lands two days later, but within six hours of its own time.
    message(SEARCH, 0, at(3), "search", at(3, 10), clicked_content_id="c1"),
    message(ENGAGEMENT, 2, at(3), "late play", at(3, 10, 1), content_id="c1", action="play"),
    message(ENGAGEMENT, 3, at(3), "other", at(3, 11), content_id="c3", action="pause"),
    message(ENGAGEMENT, 4, at(4), "too late", at(3, 1), content_id="c3", action="pause"),
    message(SEARCH, 1, at(4, 13), "next search", at(4, 10), clicked_content_id="c3"),
    message(ENGAGEMENT, 5, at(4, 13), "other", at(4, 10, 1), content_id="c3", action="play"),
]
EXPECTED = {("ENGAGEMENT_EVENT", "play"): "unknown", ("ENGAGEMENT_EVENT", "late play"): "search",
            ("ENGAGEMENT_EVENT", "other"): "search", ("SEARCH_EVENT", "search"): None, ("SEARCH_EVENT", "next search"): None}


def policy(spark):
    return spark.createDataFrame([(t.policy, 1 if t.topic == COMMERCE else 90, None, t.topic != SEARCH) for t in TOPICS],
                                 "table_name string, retention_days bigint, last_cleanup_ts timestamp, enabled boolean")


def files(tables, name, day):
    return {r[0] for r in tables.read(name).where(F.col("occurred_date") == day).select(F.input_file_name()).collect()}


@pytest.mark.parametrize("present, gap", [([0, 1, 2, 3, 4, 5], None), ([1, 2], 0), ([0, 1, 3], 2), ([0, 1, 2, 9], 3),
                                          ([0, 1, 2, 3, 4, 5, 6, 8], 7), ([7], 0)])
def test_first_gaps(spark, present, gap):
    rows = spark.createDataFrame([("t", 0, o) for o in present], "src_topic string, src_partition int, src_offset long")
    found = audit.first_gaps(rows, size=3).collect()
    missing = max(present) + 1 - len(present)
    assert gap == (found[0].first_missing_offset if missing else None)


def test_landing_audit(spark):
    rows = [*ROWS, ROWS[6], ("not json", at(4), ENGAGEMENT, 0, 8), ("not json", at(4), ENGAGEMENT, 1, 0)]
    out = {(r.src_topic, r.src_partition): tuple(r)[2:] for r in audit.landing_audit(bronze(spark, rows)).collect()}
    assert out[ENGAGEMENT, 0] == (8, 7, 2, 6, 1, 4, 3, 1)
    assert out[ENGAGEMENT, 1] == (1, 1, 0, None, 1, 0, 0, 0)


def test_concurrent_streams(spark):
    draw = random.Random(3)
    start = lambda: at(1, 0) + dt.timedelta(minutes=draw.randint(0, 600), seconds=draw.choice([0, 0, 7]))
    rows = [(a, a + dt.timedelta(minutes=draw.choice([0, 1, 5, 60, 200, 1440, 1441]))) for a in (start() for _ in range(60))]
    runs = [(a, b) for a, b in rows if dt.timedelta(0) < b - a <= dt.timedelta(days=1)]
    expected, hour = {}, at(1, 0)
    while hour < at(3, 0):
        end = hour + dt.timedelta(hours=1)
        inside = [(max(a, hour), min(b, end)) for a, b in runs if a < end and b > hour]
        if inside:
            count = lambda t: sum(a <= t < b for a, b in runs)
            peak = max(count(a) for a, _ in inside)
            expected[hour.replace(tzinfo=None)] = (
                peak, min(a for a, _ in inside if count(a) == peak).replace(tzinfo=None),
                sum(hour <= a < end for a, _ in runs), round(sum((b - a).total_seconds() for a, b in inside) / 60, 6))
        hour = end
    out = audience.concurrent_streams(spark.createDataFrame([*rows, (None, at(1))], "start_ts timestamp, end_ts timestamp"))
    out = out.select("*", F.date_format("hour", "yyyy-MM-dd HH:mm:ss").alias("h"), F.date_format("peak_at", "yyyy-MM-dd HH:mm:ss").alias("p"))
    assert {dt.datetime.fromisoformat(r.h): (r.peak_streams, dt.datetime.fromisoformat(r.p), r.started,
                                             round(r.stream_minutes, 6)) for r in out.collect()} == expected


def test_similar_titles(spark, monkeypatch):
    monkeypatch.setattr(audience, "TITLES_PER_PART", 4)
    draw = random.Random(5)
    plays = {("all", f"c{k:02}") for k in range(30)} | {(f"u{draw.randrange(12)}", f"c{draw.randrange(30):02}") for _ in range(90)}
    rows = [(u, c, "play", None) for u, c in plays] * 2 + [("all", "c99", "pause", "engagement"), (None, "c01", "play", None)]
    users = defaultdict(set)
    for u, c in plays:
        users[c].add(u)
    best = defaultdict(list)
    for a, b in combinations(sorted(users), 2):
        if (shared := len(users[a] & users[b])) >= 2:
            similarity = shared / len(users[a] | users[b])
            best[a].append((-similarity, b, shared))
            best[b].append((-similarity, a, shared))
    expected = {(a, k): (b, n, -s) for a, found in best.items() for k, (s, b, n) in enumerate(sorted(found)[:10], 1)}
    out = audience.similar_titles(spark.createDataFrame(rows, "user_id string, content_id string, action string, funnel_stage string"))
    assert {(r.content_id, r["rank"]): (r.similar_content_id, r.shared_users, r.similarity) for r in out.collect()} == expected


def test_queries_over_a_folder(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    audited = Q.landing_audit(spark, root)
    assert audited.agg(F.sum("landed_rows")).first()[0] == Q.read_all_bronze(spark, root).count()
    assert audited.where("events != refined_events + late_events").isEmpty()


def test_first_rows_of_a_table_are_written_once(spark, tmp_path, monkeypatch):
    """Only a table that holds something needs its new rows stored elsewhere first."""
    stored = []
    monkeypatch.setattr(dated_tables, "staged", lambda rows, *session: stored.append(rows) or staged(rows, *session))
    tables = dated_tables.DatedTables(spark, f"once_{uuid.uuid4().hex}", str(tmp_path / "once"))
    rows = spark.sql("SELECT id, DATE'2024-01-01' + CAST(id AS INT) AS occurred_date FROM range(3)")
    tables.replace("numbers", rows)
    assert not stored and tables.read("numbers").count() == 3
    tables.replace("numbers", rows.where("id = 1").withColumn("id", rows["id"] + 10))
    assert len(stored) == 1 and sorted(r.id for r in tables.read("numbers").collect()) == [0, 2, 11]
