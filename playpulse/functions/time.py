"""Event-clock expressions. All assume a UTC session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 forms accepted for event times: a full date, optionally followed by
# 'T' or a space, hh:mm:ss, up to six fraction digits and 'Z' or +hh:mm.
ISO_EVENT_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def parse_event_time(text: Column) -> Column:
    """Instant of an ISO event-time text; offsets convert to UTC, zone-less
    text is UTC, a bare date is midnight. Junk and impossible dates give NULL."""
    return F.when(text.rlike(ISO_EVENT_TIME), F.try_to_timestamp(text))


def clock_columns(ts: Column, prefix: str) -> list[Column]:
    """``<prefix>_date``, ``_time`` (HH:mm:ss.SSSSSS) and ``_hour`` of a UTC instant."""
    return [
        F.to_date(ts).alias(f"{prefix}_date"),
        F.date_format(ts, "HH:mm:ss.SSSSSS").alias(f"{prefix}_time"),
        F.hour(ts).alias(f"{prefix}_hour"),
    ]


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated to
    the minute first), so 10:00:59 → 10:01:00 is 1. Negative when end < start."""
    s = F.unix_seconds(F.date_trunc("minute", start))
    e = F.unix_seconds(F.date_trunc("minute", end))
    return ((e - s) / 60).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)
