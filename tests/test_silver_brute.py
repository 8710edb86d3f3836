"""Silver tables and attribution against the row-by-row Python rules."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from brute_force import attribute, silver as brute_silver
from playpulse import queries as Q
from playpulse.plans.silver import PAYLOADS
from playpulse.sources.topics import TOPICS

FOLDERS = ["odd", "sf0.01"]


def bronze_rows(folder, raw_table):
    t = pq.read_table(f"{data_dir(folder)}/{raw_table}.parquet").to_pylist()
    for r in t:
        r["ingested_at"] = r["ingested_at"].astimezone(dt.timezone.utc)
    return t


def as_utc(x):
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=dt.timezone.utc) if x.tzinfo is None else x.astimezone(dt.timezone.utc)
    return x


def spark_rows(df):
    return [{k: as_utc(v) for k, v in r.asDict().items()} for r in df.collect()]


def brute_tables(folder):
    out = {}
    for t in TOPICS:
        out[t.topic] = brute_silver(bronze_rows(folder, t.raw_table), PAYLOADS[t.topic])
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.mark.parametrize("topic", [t for t in TOPICS], ids=[t.silver for t in TOPICS])
def test_silver_matches_rules(spark, folder, topic):
    expected = brute_silver(bronze_rows(folder, topic.raw_table), PAYLOADS[topic.topic])
    got = spark_rows(getattr(Q, topic.silver)(spark, data_dir(folder)))
    assert len(got) == len(expected)
    by_id = {r["event_id"]: r for r in got}
    for (_, eid), exp in expected.items():
        row = by_id[eid]
        for col, val in exp.items():
            if col.startswith("_"):
                continue
            if col == "extra":
                have = json.loads(row[col]) if row[col] is not None else None
                want = val if exp["_extra_present"] else None
                assert have == want, (eid, col)
                continue
            assert row[col] == val, (eid, col, row[col], val)
        if row["occurred_at"] is not None:
            assert row["occurred_date"] == row["occurred_at"].date()
            assert row["occurred_hour"] == row["occurred_at"].hour
            assert row["occurred_time"] == row["occurred_at"].strftime("%H:%M:%S.%f")


def test_attribution_matches_rules(spark, folder):
    tables = brute_tables(folder)
    eng = list(tables["behav.engagement"].values())
    want = attribute(eng, tables["behav.search"].values(),
                     tables["behav.notification"].values(), tables["behav.tile_impression"].values())
    got = {r["event_id"]: r["play_source"]
           for r in Q.attribute_play_source(spark, data_dir(folder)).collect()}
    assert got == want
    assert set(got.values()) <= {"home_row", "search", "notification", "browse_row", "unknown"}
