"""Gold star schema: five dimensions, six facts and the wide reporting views.

Keys are MD5 hex of the natural value (NULL in, NULL out); the hour key is the
MD5 of 'YYYY-MM-DD HH:00:00 +00:00'. Facts are keyed by expression, without a
lookup against the dimensions, so every silver row yields one fact row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.keys import hour_key, surrogate_key


def _key(c: str) -> F.Column:
    return surrogate_key(F.col(c))


def dim_user(sessions: DataFrame) -> DataFrame:
    """One row per session user (NULL included) with its smallest country.
    A partial aggregate: a hot user contributes one row per task."""
    return sessions.groupBy("user_id").agg(F.min("country").alias("country")).select(
        _key("user_id").alias("user_sk"), "user_id", "country"
    )


def dim_content(sessions: DataFrame, tiles: DataFrame, searches: DataFrame) -> DataFrame:
    """Distinct content ids of sessions, tiles and clicked search results."""
    ids = (
        sessions.select("content_id")
        .unionByName(tiles.select("content_id"))
        .unionByName(
            searches.where(F.col("clicked_content_id").isNotNull())
            .select(F.col("clicked_content_id").alias("content_id"))
        )
        .distinct()
    )
    return ids.select(_key("content_id").alias("content_sk"), "content_id")


def dim_device(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL device models."""
    return (
        sessions.where(F.col("device_model").isNotNull())
        .select("device_model").distinct()
        .select(_key("device_model").alias("device_sk"), "device_model")
    )


def dim_location(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL locations with their smallest country."""
    return (
        sessions.where(F.col("location_id").isNotNull())
        .groupBy("location_id").agg(F.min("country").alias("country"))
        .select(_key("location_id").alias("location_sk"), "location_id", "country")
    )


def dim_time(*event_tables: DataFrame) -> DataFrame:
    """Every UTC hour in which an event of the given tables occurred (one
    all-NULL row when some time is NULL), with calendar parts."""
    hours = reduce(
        lambda a, b: a.unionByName(b),
        [t.select(F.date_trunc("hour", F.col("occurred_at")).alias("occurred_hour"))
         for t in event_tables],
    ).distinct()
    h = F.col("occurred_hour")
    return hours.select(
        hour_key(h).alias("time_sk"),
        h.alias("occurred_hour"),
        F.to_date(h).alias("occurred_date"),
        F.year(h).alias("year"),
        F.month(h).alias("month"),
        F.dayofmonth(h).alias("day"),
        (F.weekday(h) + 1).alias("dow_iso"),
        F.date_format(h, "EEE").alias("dow_short"),
        F.hour(h).alias("hour"),
    )


def _fact(silver: DataFrame, keys: list[tuple[str, str]], measures: list[str]) -> DataFrame:
    return silver.select(
        *[_key(src).alias(sk) for sk, src in keys],
        hour_key(F.col("occurred_at")).alias("time_sk"),
        "event_id", "session_id", "occurred_at", *measures,
    )


def fact_session(sessions: DataFrame) -> DataFrame:
    return _fact(
        sessions,
        [("user_sk", "user_id"), ("content_sk", "content_id"),
         ("device_sk", "device_model"), ("location_sk", "location_id")],
        ["duration_sec", "playhead_sec", "avg_bitrate_kbps", "rebuffer_count",
         "rebuffer_sec", "join_time_ms"],
    )


def fact_engagement(engagements: DataFrame) -> DataFrame:
    return _fact(
        engagements, [("user_sk", "user_id"), ("content_sk", "content_id")],
        ["action", "funnel_stage", "playhead_sec", "play_source"],
    )


def fact_tile_impression(tiles: DataFrame) -> DataFrame:
    return _fact(
        tiles, [("user_sk", "user_id"), ("content_sk", "content_id")],
        ["row_id", "position", "dwell_ms", "preview_watch_ms", "clicked",
         "conversion_flag", "conversion_latency_sec"],
    )


def fact_search(searches: DataFrame) -> DataFrame:
    return _fact(searches, [("user_sk", "user_id")],
                 ["query", "results_returned", "clicked_content_id"])


def fact_notification(notifications: DataFrame) -> DataFrame:
    return _fact(
        notifications, [("user_sk", "user_id")],
        ["channel", "template_id", "campaign_id", "sent_ts", "opened_ts",
         "cta_clicked", "content_targeted_id"],
    )


def fact_commerce(commerce: DataFrame) -> DataFrame:
    return _fact(
        commerce, [("user_sk", "user_id")],
        ["flow_step", "amount_cents", "currency", "plan_type", "payment_method",
         "promo_code", "renewal_flag", "failure_reason"],
    )


def _lookup(fact: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left join of a dimension (unique on ``key``) that never adds rows;
    NULL keys find nothing. The dimension side is small; AQE broadcasts it
    when its measured size allows and sort-merges otherwise."""
    d = dim.where(F.col(key).isNotNull()).select(key, *cols)
    return fact.join(d, on=key, how="left")


def widen(fact: DataFrame, user: DataFrame, time: DataFrame) -> DataFrame:
    """Fact plus the user dimension's country and the hour bucket."""
    out = _lookup(fact, user, "user_sk", ["country"])
    out = _lookup(out, time.withColumnRenamed("occurred_hour", "hour_bucket"),
                  "time_sk", ["hour_bucket"])
    return out.select(*fact.columns, "country", "hour_bucket")


def wide_session(fact: DataFrame, user: DataFrame, device: DataFrame,
                 location: DataFrame, time: DataFrame) -> DataFrame:
    out = _lookup(fact, user, "user_sk", ["country"])
    out = _lookup(out, device, "device_sk", ["device_model"])
    out = _lookup(out, location, "location_sk", ["location_id"])
    out = _lookup(out, time.withColumnRenamed("occurred_hour", "hour_bucket"),
                  "time_sk", ["hour_bucket"])
    return out.select(*fact.columns, "country", "device_model", "location_id", "hour_bucket")
