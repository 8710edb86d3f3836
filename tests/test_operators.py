"""Relational operators against nested-loop versions on small made-up rows,
including NULL keys, NULL times and rows exactly on the band edges."""

import datetime as dt
import random

from pyspark.sql import functions as F

from playpulse.operators.band import band_join
from playpulse.operators.nearest import first_within
from playpulse.operators.ordering import number_in_time_order
from playpulse.operators.recent import flag_recent_evidence
from playpulse.operators.upsert import upsert

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def rows(n, seed, keys=("a", "b", None), span_s=3600 * 30, step=30):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = rnd.choice(keys)
        t = None if rnd.random() < 0.05 else T0 + dt.timedelta(seconds=step * rnd.randrange(span_s // step))
        out.append((f"{seed}-{i}", k, t))
    return out


def naive_utc(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


def test_band_join_matches_nested_loop(spark):
    left = rows(300, 1)
    right = rows(300, 2)
    lf = spark.createDataFrame(left, "lid string, lk string, lt timestamp")
    rf = spark.createDataFrame(right, "rid string, rk string, rt timestamp")
    before, after = 120, 300
    got = band_join(lf, rf, ["lk"], ["rk"], "lt", "rt", before, after, how="left", left_row_id="lid")
    key = lambda x: (x[0], x[1] or "")
    got = sorted(((r.lid, r.rid) for r in got.select("lid", "rid").collect()), key=key)
    want = []
    for lid, lk, lt in left:
        hits = [rid for rid, rk, rt in right
                if lk is not None and rk == lk and lt is not None and rt is not None
                and lt - dt.timedelta(seconds=before) <= rt <= lt + dt.timedelta(seconds=after)]
        want += [(lid, h) for h in hits] or [(lid, None)]
    assert got == sorted(want, key=key)


def test_recent_evidence_matches_nested_loop(spark):
    ev = rows(400, 3, step=15)
    probes = rows(300, 4, step=15)
    w = 60
    ef = spark.createDataFrame(ev, "xid string, k string, t timestamp")
    pf = spark.createDataFrame(probes, "event_id string, k string, t timestamp")
    got = flag_recent_evidence(pf, ["k"], "t", ef, ["k"], "t", w, "hit")
    got = {r.event_id: r.hit for r in got.collect()}
    want = {}
    for pid, k, t in probes:
        want[pid] = any(k is not None and ek == k and t is not None and et is not None
                        and t - dt.timedelta(seconds=w) <= et <= t for _, ek, et in ev)
    assert got == want


def test_first_within_matches_nested_loop(spark):
    left = rows(200, 5, step=600)
    right = rows(300, 6, step=600)
    horizon = 24 * 3600
    lf = spark.createDataFrame(left, "id string, k string, t timestamp")
    rf = spark.createDataFrame(right, "rid string, k string, t timestamp")
    got = first_within(lf, ["k"], "t", "id", rf, ["k"], "t", horizon, "first")
    got = {r.id: r.first for r in got.collect()}
    for lid, k, t in left:
        cands = [rt for _, rk, rt in right if k is not None and rk == k and t is not None
                 and rt is not None and t <= rt <= t + dt.timedelta(seconds=horizon)]
        assert got[lid] == (naive_utc(min(cands)) if cands else None), lid


def test_number_in_time_order(spark):
    data = rows(500, 7, keys=("a", "b", None), step=20)
    df = spark.createDataFrame(data, "event_id string, g string, t timestamp")
    got = {r.event_id: r.seq for r in number_in_time_order(df, ["g"], "t", "event_id", "seq").collect()}
    by_group = {}
    for eid, g, t in data:
        by_group.setdefault(g, []).append((t is None, t or T0, eid))
    for g, items in by_group.items():
        for i, (_, _, eid) in enumerate(sorted(items), start=1):
            assert got[eid] == i


def test_upsert_replaces_inserts_and_preserves(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("c", 3, "z")], "k string, v int, label string")
    batch = spark.createDataFrame([("b", 20, "new"), ("d", 40, "new")], "k string, v int, label string")
    out = {r.k: (r.v, r.label) for r in upsert(target, batch, ["k"], preserve=["label"]).collect()}
    assert out == {"a": (1, "x"), "b": (20, None), "c": (3, "z"), "d": (40, "new")}
    again = upsert(upsert(target, batch, ["k"]), batch, ["k"])
    assert sorted(again.collect()) == sorted(upsert(target, batch, ["k"]).collect())


def test_forward_band_stats_edges_and_hot_key(spark):
    from playpulse.operators.pair_stats import forward_band_stats, histogram_median

    s = dt.datetime(2024, 1, 1, 10, 0, 30, tzinfo=UTC)
    day = dt.timedelta(days=1)
    left = [("n1", "u", s), ("n2", "u", s + dt.timedelta(seconds=10)), ("n3", None, s), ("n4", "v", None)]
    right = [("u", s - dt.timedelta(seconds=1)), ("u", s), ("u", s + dt.timedelta(minutes=7)),
             ("u", s + day), ("u", s + day + dt.timedelta(seconds=1)), ("v", s)]
    right += [("u", s + dt.timedelta(hours=3, seconds=i)) for i in range(50)]  # one busy minute
    lf = spark.createDataFrame(left, "id string, k string, t timestamp")
    rf = spark.createDataFrame(right, "k string, t timestamp")
    counts, hist = forward_band_stats(lf, ["k"], "t", "id", F.lit("all"), rf, ["k"], "t", 24 * 60)
    got = {r.id: r.pairs for r in counts.collect()}
    want, diffs = {}, []
    for lid, lk, lt in left:
        hits = [rt for rk, rt in right if lk is not None and rk == lk and lt is not None and lt <= rt <= lt + day]
        want[lid] = len(hits)
        diffs += [int((rt.replace(second=0) - lt.replace(second=0)).total_seconds() // 60) for rt in hits]
    assert got == want
    h = {r.minutes: r.pairs for r in hist.collect()}
    assert h == {d: diffs.count(d) for d in set(diffs)}
    diffs.sort()
    n = len(diffs)
    med = (diffs[(n + 1) // 2 - 1] + diffs[n // 2]) / 2
    assert histogram_median(hist).first().median == med
