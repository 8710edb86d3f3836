"""Plain-Python versions of the silver rules and attribution, row by row,
used to check the Spark jobs on small tables."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

UTC = dt.timezone.utc
ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def _no_constants(name):
    raise ValueError(name)


def parse_json(text):
    """(ok, value) for a stripped message."""
    if text is None or text == "":
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return False, None


def parse_time(x):
    if not isinstance(x, str) or not ISO.match(x):
        return None
    try:
        t = dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC)


def number(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        d = Decimal(str(x))
    elif isinstance(x, str):
        try:
            d = Decimal(x.strip())
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
    else:
        return None
    return int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x)


def trim(x):
    t = text(x)
    return t.strip() if t is not None else None


def flag(x):
    return x if isinstance(x, bool) else None


def country(x):
    t = text(x)
    if t is None or t == "":
        return None
    return t.upper()


def json_text(x, present):
    if not present or x is None:
        return None
    return x


READERS = {"text": text, "trim": trim, "number": number, "flag": flag,
           "time": lambda x: parse_time(x), "country": country}


def usable(row):
    data = row["data"]
    if data is None:
        return None
    ok, v = parse_json(data.strip())
    if not ok or not isinstance(v, dict):
        return None
    eid = v.get("event_id")
    if not isinstance(eid, str) or eid.strip() == "":
        return None
    return v


def silver(rows, payload, gate_hours=None):
    """rows: dicts with bronze columns (ingested_at aware UTC). Returns dict
    (topic, event_id) -> output dict."""
    best = {}
    for r in rows:
        v = usable(r)
        if v is None:
            continue
        occurred = parse_time(v.get("occurred_at"))
        if gate_hours is not None:
            if occurred is None or occurred < r["ingested_at"] - dt.timedelta(hours=gate_hours):
                continue
        key = (r["src_topic"], v["event_id"].strip())
        rank = (r["ingested_at"], r["src_partition"], r["src_offset"], r["data"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r, v, occurred)
    out = {}
    for key, (_, r, v, occurred) in best.items():
        o = {"event_id": key[1], "occurred_at": occurred, "received_at": r["ingested_at"]}
        for c in ["user_id", "household_id", "profile_id", "session_id", "device_id", "location_id"]:
            o[c] = trim(v.get(c))
        for name, kind in payload:
            if kind == "json":
                o[name] = v.get(name)
                o["_extra_present"] = name in v
            else:
                o[name] = READERS[kind](v.get(name))
        out[key] = o
    return out


def _recent(index, key, t, window):
    times = index.get(key)
    if not times or t is None:
        return False
    i = bisect.bisect_left(times, t - window)
    return i < len(times) and times[i] <= t


def attribute(engagements, searches, notifications, tiles):
    """event_id -> label."""
    s_idx, n_idx, t_idx = {}, {}, {}
    for s in searches:
        if s["user_id"] is not None and s["clicked_content_id"] is not None and s["occurred_at"]:
            s_idx.setdefault((s["user_id"], s["clicked_content_id"]), []).append(s["occurred_at"])
    for n in notifications:
        if n["user_id"] is not None and n["cta_clicked"] is True and n["sent_ts"]:
            n_idx.setdefault(n["user_id"], []).append(n["sent_ts"])
    for t in tiles:
        if t["user_id"] is not None and t["clicked"] is True and t["occurred_at"]:
            t_idx.setdefault(t["user_id"], []).append(t["occurred_at"])
    for idx in (s_idx, n_idx, t_idx):
        for v in idx.values():
            v.sort()
    minute, six = dt.timedelta(minutes=1), dt.timedelta(hours=6)
    labels = {}
    for e in engagements:
        extra, t, u = e["extra"], e["occurred_at"], e["user_id"]
        if isinstance(extra, dict) and extra.get("source") == "tile_click":
            lab = "home_row"
        elif u is not None and e["content_id"] is not None and _recent(s_idx, (u, e["content_id"]), t, minute):
            lab = "search"
        elif u is not None and _recent(n_idx, u, t, six):
            lab = "notification"
        elif u is not None and _recent(t_idx, u, t, minute):
            lab = "browse_row"
        else:
            lab = "unknown"
        labels[e["event_id"]] = lab
    return labels
