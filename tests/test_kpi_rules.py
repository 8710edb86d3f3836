"""KPIs against their rules, applied in plain Python to one row or pair after the other."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest

from conftest import data_dir
from playpulse import queries as Q
from playpulse.plans import kpi


def near(events, tile, minutes):
    """Events of the tile's session and user within some minutes of it, or one None."""
    if None in (tile.session_id, tile.user_id, tile.occurred_at):
        return [None]
    limit = dt.timedelta(minutes=minutes)
    return [e for e in events[tile.session_id, tile.user_id]
            if e.occurred_at is not None and abs(e.occurred_at - tile.occurred_at) <= limit] or [None]


def by_session(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.session_id, r.user_id].append(r)
    return out


def ratio(a, b):
    return float((Decimal(a) / b).quantize(Decimal("0.0001"), ROUND_HALF_UP)) if b else None


def mean(values):
    values = [v for v in values if v]
    return sum(values) / len(values) if values else None


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def layers(request, spark):
    return Q.Layers(spark, data_dir(request.param))


def slots(rows):
    """Rows (tile, browse, ...) by day and slot."""
    out = defaultdict(list)
    for row in rows:
        tile, browse = row[:2]
        surface = browse.surface if browse is not None and browse.surface is not None else "unknown"
        out[tile.occurred_at and tile.occurred_at.date(), surface, tile.row_id, tile.position].append(row)
    return out


def check(found, expected, columns):
    assert {tuple(r[:4]) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        for c, want in zip(columns, expected[tuple(r[:4])]):
            assert r[c] == want if want is None or isinstance(want, int) else r[c] == pytest.approx(want, abs=1.01e-4), (r, c)


def test_micro_intent(layers):
    browses = by_session(layers.browses.collect())
    expected = {}
    for slot, pairs in slots((t, b) for t in layers.tiles.collect() for b in near(browses, t, 2)).items():
        tiles = [t for t, _ in pairs]
        clicks, plays = sum(bool(t.clicked) for t in tiles), sum(bool(t.conversion_flag) for t in tiles)
        expected[slot] = (len(tiles), mean(t.dwell_ms for t in tiles), mean(t.preview_watch_ms for t in tiles), clicks,
                          ratio(clicks, len(tiles)), plays, ratio(plays, clicks))
    check(kpi.micro_intent(layers.tiles, layers.browses).collect(), expected,
          ["impressions", "avg_dwell_ms", "avg_preview_watch_ms", "clicks", "ctr", "conversions", "cvr_click_to_play"])


def test_friction_adjusted_cvr(layers):
    browses, sessions = by_session(layers.browses.collect()), by_session(layers.sessions.collect())
    rows = [(t, b, s) for t in layers.tiles.collect() for s in near(sessions, t, 5) for b in near(browses, t, 2)]
    inputs = {"join_time_ms": 0.5, "rebuffer_sec": 1.0, "rebuffer_count": 0.5}
    measured = [s for *_, s in rows if s is not None and s.join_time_ms is not None]
    span = {c: (min(v), max(v)) for c in inputs if (v := [s[c] for s in measured if s[c] is not None])}

    def friction(s):
        return sum(w * (((s and s[c]) or 0) - span[c][0]) / (span[c][1] - span[c][0])
                   for c, w in inputs.items() if c in span and span[c][1] > span[c][0])

    expected = {}
    for slot, some in slots(rows).items():
        clicks, plays = sum(bool(t.clicked) for t, *_ in some), sum(bool(t.conversion_flag) for t, *_ in some)
        credit = sum(1 - min(max(friction(s), 0), 1) for t, _, s in some if t.conversion_flag)
        expected[slot] = (len(some), clicks, plays, ratio(clicks, len(some)), ratio(plays, clicks),
                          credit / clicks if clicks else None, sum(friction(s) for *_, s in some) / len(some))
    check(kpi.friction_adjusted_cvr(layers.tiles, layers.sessions, layers.browses).collect(), expected,
          ["impressions", "clicks", "conversions", "ctr", "cvr", "cvr_adj_friction", "avg_friction_score"])


def rounded(value, places=4):
    return None if value is None else float(Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def same(found, expected, keys):
    """Whether the rows, by their first ``keys`` columns, hold the expected values."""
    rows = {tuple(r[:keys]): tuple(r[keys:]) for r in found}
    assert rows.keys() == expected.keys() and len(rows) == len(found)
    for key, values in rows.items():
        for got, want in zip(values, expected[key], strict=True):
            assert got == want if want is None or got is None else got == pytest.approx(want, abs=1.01e-4), (key, values)


def minutes(a, b):
    """Whole minutes from a to b, both cut to the minute."""
    return (b.replace(second=0, microsecond=0) - a.replace(second=0, microsecond=0)) // dt.timedelta(minutes=1)


def day(moment):
    return moment and moment.date()


def rates(rows):
    clicks, plays = sum(bool(t.clicked) for t in rows), sum(bool(t.conversion_flag) for t in rows)
    return len(rows), clicks, plays


def slot_pairs(layers):
    browses = by_session(layers.browses.collect())
    for tile in layers.tiles.collect():
        for browse in near(browses, tile, 2):
            surface = browse.surface if browse is not None and browse.surface is not None else "unknown"
            yield tile, (surface, tile.row_id, tile.position)


def test_discovery_funnel(layers):
    groups = defaultdict(list)
    for tile, slot in slot_pairs(layers):
        groups[tile.occurred_at and tile.occurred_at.replace(minute=0, second=0, microsecond=0), *slot].append(tile)
    expected = {}
    for key, rows in groups.items():
        shown, clicks, plays = rates(rows)
        waits = [t.conversion_latency_sec for t in rows if t.conversion_latency_sec]
        expected[key] = (shown, clicks, plays, ratio(clicks, shown), ratio(plays, clicks), median(waits) if waits else None)
    same(kpi.discovery_funnel(layers.tiles, layers.browses).collect(), expected, 4)


def test_exposure_decay(layers):
    seen = defaultdict(list)
    for t in layers.tiles.collect():
        seen[t.user_id, t.content_id].append(t)
    by_number = defaultdict(list)
    for rows in seen.values():
        rows.sort(key=lambda t: (t.occurred_at is None, t.occurred_at or dt.datetime.min, t.event_id))
        for number, tile in enumerate(rows, 1):
            by_number[number,].append(tile)
    expected = {}
    for key, rows in by_number.items():
        shown, clicks, plays = rates(rows)
        expected[key] = shown, clicks, plays, ratio(clicks, shown), ratio(plays, shown)
    same(kpi.exposure_decay(layers.tiles).collect(), expected, 1)


def test_notification_to_play(layers):
    plays = defaultdict(list)
    for e in layers.engagements.collect():
        if e.action == "play" and e.user_id is not None and e.occurred_at is not None:
            plays[e.user_id].append(e.occurred_at)
    days = defaultdict(list)
    for n in layers.notifications.collect():
        within = [p for p in plays[n.user_id] if n.occurred_at and n.occurred_at <= p <= n.occurred_at + dt.timedelta(1)]
        days[day(n.occurred_at),] += [(n, p) for p in within or [None]]
    expected = {}
    for key, pairs in days.items():
        sent, opened = len(pairs), sum(n.opened_ts is not None for n, _ in pairs)
        clicked, waits = sum(bool(n.cta_clicked) for n, _ in pairs), [minutes(n.occurred_at, p) for n, p in pairs if p]
        expected[key] = (sent, opened, clicked, len(waits), median(waits) if waits else None, ratio(opened, sent),
                         ratio(clicked, sent), ratio(len(waits), sent), ratio(len(waits), clicked))
    same(kpi.notification_to_play(layers.notifications, layers.engagements).collect(), expected, 1)


def test_friction_heatmap(layers):
    rows = layers.sessions.collect()
    measured = [s for s in rows if s.join_time_ms is not None]
    weights = {"join_time_ms": 0.5, "rebuffer_sec": 1.0, "rebuffer_count": 0.5}
    bounds = {c: (min(v), max(v)) for c in weights if (v := [s[c] for s in measured if s[c] is not None])}
    terms = {c: (low, high - low, weights[c]) for c, (low, high) in bounds.items() if high > low}

    def score(s):
        if any(s[c] is None for c in terms):
            return None
        return sum(w * (s[c] - low) / width for c, (low, width, w) in terms.items())

    groups = defaultdict(list)
    for s in rows:
        groups[day(s.occurred_at), s.device_model or "unknown", s.country or "unknown"].append(score(s))
    expected = {}
    for key, scores in groups.items():
        known = [x for x in scores if x is not None]
        expected[key] = (sum(known) / len(known) if known else None, len(scores))
    same(kpi.friction_heatmap(layers.sessions).collect(), expected, 3)


def test_time_to_value(layers):
    def firsts(*tables, kept=lambda r: True):
        out = {}
        for r in (r for t in tables for r in t.collect() if kept(r)):
            key, when = (r.user_id, day(r.occurred_at)), r.occurred_at
            out[key] = min(filter(None, (out.get(key), when)), default=None)
        return out

    touches = firsts(layers.browses, layers.searches, layers.tiles, layers.notifications)
    plays = firsts(layers.engagements, kept=lambda e: e.action == "play" or e.funnel_stage == "conversion")
    days = defaultdict(list)
    for key, first in touches.items():
        days[key[1],].append(minutes(first, plays[key]) if None not in key and key in plays else None)
    expected = {}
    for key, waits in days.items():
        known = [w for w in waits if w is not None]
        expected[key] = (len(waits), len(known), rounded(Decimal(sum(known)) / len(known), 2) if known else None,
                         ratio(len(known), len(waits)))
    same(kpi.time_to_value(layers.browses, layers.searches, layers.tiles, layers.notifications,
                           layers.engagements).collect(), expected, 1)


def test_slot_quality(layers):
    groups, daily = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for tile, slot in slot_pairs(layers):
        groups[slot].append(tile)
        daily[slot][day(tile.occurred_at)].append(tile)
    values = {}
    for slot, rows in groups.items():
        shown, clicks, plays = rates(rows)
        attention = [mean([mean(t[c] for t in some) for some in daily[slot].values()]) or 0.0 for c in ("dwell_ms", "preview_watch_ms")]
        values[slot] = ratio(clicks, shown), ratio(plays, clicks), *attention
    scores = dict.fromkeys(values, 0.0)
    for i, weight in enumerate((0.4, 0.4, 0.1, 0.1)):
        known = [v[i] for v in values.values() if v[i] is not None]
        if known and max(known) > min(known):
            for slot, v in values.items():
                unknown = v[i] is None or scores[slot] is None
                scores[slot] = None if unknown else scores[slot] + weight * (v[i] - min(known)) / (max(known) - min(known))
    found = kpi.slot_quality(layers.tiles, layers.browses).collect()
    same([r[:8] for r in found], {s: (*v, scores[s]) for s, v in values.items()}, 3)
    order = sorted(found, key=lambda r: r.quality_rank)
    best = [scores[tuple(r[:3])] for r in order]
    assert all(a is not None and a >= b - 1e-9 if b is not None else True for a, b in zip(best, best[1:]) if a is not None or b is not None)
    assert sorted({r.quality_rank for r in found}) == list(range(1, len({r.quality_rank for r in found}) + 1))


def test_renewal_cohort(layers):
    month = lambda t: t.date().replace(day=1)
    starts, renewed = {}, defaultdict(bool)
    for c in layers.commerce.collect():
        if c.user_id is None or c.occurred_at is None:
            continue
        renewed[c.user_id, month(c.occurred_at)] |= bool(c.renewal_flag)
        if c.flow_step in ("subscribe", "purchase", "trial_start"):
            starts[c.user_id] = min(starts.get(c.user_id, c.occurred_at), c.occurred_at)
    groups = defaultdict(list)
    for (user, active), renewal in renewed.items():
        if user in starts and active >= month(starts[user]):
            first = month(starts[user])
            groups[first, 12 * (active.year - first.year) + active.month - first.month].append(renewal)
    same(kpi.renewal_cohort(layers.commerce).collect(),
         {key: (len(v), sum(v), ratio(sum(v), len(v))) for key, v in groups.items()}, 2)
