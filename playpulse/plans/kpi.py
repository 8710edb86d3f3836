"""The ten KPIs, computed from the silver tables.

Ratios of counts are rounded half up to 4 places and are NULL on a zero
denominator; a NULL flag counts as false. A *slot* is (surface, row_id,
position) with a missing surface shown as 'unknown'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.ratio import count_ratio, flag
from playpulse.functions.time import minutes_between
from playpulse.operators.band import band_join
from playpulse.operators.nearest import first_within
from playpulse.operators.ordering import number_in_time_order
from playpulse.operators.pair_stats import forward_band_stats, histogram_median
from playpulse.operators.scaling import global_bounds, minmax_term
from playpulse.plans.silver import is_play

TILE_BROWSE_BAND_S = 120
TILE_SESSION_BAND_S = 300
PLAY_HORIZON_S = 24 * 3600
COHORT_START_STEPS = ("subscribe", "purchase", "trial_start")
# Friction weights: join time, rebuffer seconds, rebuffer count.
FRICTION_WEIGHTS = (("join_time_ms", 0.5), ("rebuffer_sec", 1.0), ("rebuffer_count", 0.5))
# Slot quality weights: click-through, click-to-play, dwell, preview.
SLOT_WEIGHTS = (("ctr", 0.4), ("cvr", 0.4), ("avg_dwell_ms", 0.1), ("avg_preview_ms", 0.1))


def _surface() -> Column:
    return F.coalesce(F.col("surface"), F.lit("unknown")).alias("surface")


def _nonzero(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c))


# --- tile / browse pairs ------------------------------------------------------

def slot_pairs(tiles: DataFrame, browses: DataFrame) -> DataFrame:
    """Each tile left-joined to the browse rows of the same session and user
    within +-2 minutes: one row per matched browse, or one unmatched row.
    Tile columns keep their names; browse columns are ``browse_event_id`` and
    ``surface``."""
    b = browses.select(
        F.col("event_id").alias("browse_event_id"),
        F.col("session_id").alias("_b_session"),
        F.col("user_id").alias("_b_user"),
        F.col("occurred_at").alias("_b_time"),
        "surface",
    )
    t = tiles.drop("surface") if "surface" in tiles.columns else tiles
    pairs = band_join(
        t, b, ["session_id", "user_id"], ["_b_session", "_b_user"],
        "occurred_at", "_b_time", TILE_BROWSE_BAND_S, TILE_BROWSE_BAND_S,
        how="left", left_row_id="event_id",
    )
    return pairs.drop("_b_session", "_b_user", "_b_time")


def tile_browse_pairs(tiles: DataFrame, browses: DataFrame) -> DataFrame:
    return slot_pairs(tiles, browses).select(
        F.col("event_id").alias("tile_event_id"), "browse_event_id", "surface", "row_id", "position"
    )


def _funnel_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("impressions"),
        F.sum(flag(F.col("clicked"))).cast("long").alias("clicks"),
        F.sum(flag(F.col("conversion_flag"))).cast("long").alias("conversions"),
    ]


def discovery_funnel(tiles: DataFrame, browses: DataFrame, approx: bool = False) -> DataFrame:
    """Hourly funnel per slot over tile/browse pairs, with the median
    conversion latency (exact, or approximate with ``approx``)."""
    lat = _nonzero("conversion_latency_sec")
    med = (F.percentile_approx(lat, 0.5, 10000).cast("double") if approx
           else F.median(lat).cast("double"))
    g = (
        slot_pairs(tiles, browses)
        .select(F.date_trunc("hour", "occurred_at").alias("hr"), _surface(), "row_id",
                "position", "clicked", "conversion_flag", "conversion_latency_sec")
        .groupBy("hr", "surface", "row_id", "position")
        .agg(*_funnel_counts(), med.alias("median_time_to_play_sec"))
    )
    return g.select(
        "hr", "surface", "row_id", "position", "impressions", "clicks", "conversions",
        count_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        count_ratio(F.col("conversions"), F.col("clicks")).alias("cvr_click_to_play"),
        "median_time_to_play_sec",
    )


def exposure_sequence(tiles: DataFrame) -> DataFrame:
    """Each tile numbered within (user, content) by time, NULL times last,
    ties by event id."""
    cols = ["event_id", "user_id", "content_id", "occurred_at", "occurred_date", "occurred_hour"]
    return number_in_time_order(
        tiles.select(*cols, "clicked", "conversion_flag"),
        ["user_id", "content_id"], "occurred_at", "event_id", "exposure_seq",
    )


def exposure_decay(tiles: DataFrame) -> DataFrame:
    g = exposure_sequence(tiles).groupBy("exposure_seq").agg(*_funnel_counts())
    return g.select(
        "exposure_seq", "impressions", "clicks", "conversions",
        count_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        count_ratio(F.col("conversions"), F.col("impressions")).alias("conv_rate"),
    ).orderBy("exposure_seq")


def _notification_funnel(rows: DataFrame) -> DataFrame:
    g = rows.groupBy(F.to_date("occurred_at").alias("sent_date")).agg(
        F.count(F.lit(1)).alias("notif_sent"),
        F.count("opened_ts").alias("notif_opened"),
        F.sum(flag(F.col("cta_clicked"))).cast("long").alias("notif_cta_clicked"),
        F.count("play_at").alias("plays_within_24h"),
        F.median(minutes_between(F.col("occurred_at"), F.col("play_at"))).cast("double")
        .alias("median_minutes_to_play"),
    )
    return _funnel_rates(g)


def _funnel_rates(g: DataFrame) -> DataFrame:
    return g.select(
        "sent_date", "notif_sent", "notif_opened", "notif_cta_clicked", "plays_within_24h",
        "median_minutes_to_play",
        count_ratio(F.col("notif_opened"), F.col("notif_sent")).alias("open_rate"),
        count_ratio(F.col("notif_cta_clicked"), F.col("notif_sent")).alias("cta_rate"),
        count_ratio(F.col("plays_within_24h"), F.col("notif_sent")).alias("play_rate_from_sent"),
        count_ratio(F.col("plays_within_24h"), F.col("notif_cta_clicked")).alias("play_rate_from_cta"),
    ).orderBy(F.col("sent_date").asc_nulls_last())


def notification_to_play(notifications: DataFrame, engagements: DataFrame) -> DataFrame:
    """Daily notification funnel; each notification counts once per play of
    the same user within 24 h of its send (occurred_at), or once unmatched.

    The figures are sums over (notification, play) pairs, but no pair is
    formed: each notification's pair count and the per-day histogram of
    minutes to play come from per-minute play counts (``operators.pair_stats``),
    so a user with many notifications and plays costs minutes, not pairs.
    """
    n = notifications.select("event_id", "user_id", "occurred_at", "opened_ts", "cta_clicked")
    plays = engagements.where(F.col("action") == "play").select("user_id", "occurred_at")
    day = F.to_date("occurred_at")
    counts, hist = forward_band_stats(n, ["user_id"], "occurred_at", "event_id", day,
                                      plays, ["user_id"], "occurred_at", PLAY_HORIZON_S // 60)
    rows = counts.withColumn("_w", F.greatest(F.col("pairs"), F.lit(1)))
    g = rows.groupBy(day.alias("sent_date")).agg(
        F.sum("_w").cast("long").alias("notif_sent"),
        F.sum(F.when(F.col("opened_ts").isNotNull(), F.col("_w")).otherwise(0)).cast("long").alias("notif_opened"),
        F.sum(F.when(F.col("cta_clicked"), F.col("_w")).otherwise(0)).cast("long").alias("notif_cta_clicked"),
        F.sum("pairs").cast("long").alias("plays_within_24h"),
    )
    med = histogram_median(hist).select(F.col("_group").alias("sent_date"),
                                        F.col("median").alias("median_minutes_to_play"))
    g = g.join(med, g["sent_date"].eqNullSafe(med["sent_date"]), "left").drop(med["sent_date"])
    return _funnel_rates(g)


def notification_to_play_nearest(notifications: DataFrame, engagements: DataFrame) -> DataFrame:
    """As ``notification_to_play`` but each notification yields one row,
    matched to its earliest play within 24 h (no pairs are formed)."""
    n = notifications.select("event_id", "user_id", "occurred_at", "opened_ts", "cta_clicked")
    plays = engagements.where(F.col("action") == "play").select("user_id", "occurred_at")
    matched = first_within(n, ["user_id"], "occurred_at", "event_id",
                           plays, ["user_id"], "occurred_at", PLAY_HORIZON_S, "play_at")
    return _notification_funnel(matched)


def friction_score(bounds_from: DataFrame, fill_zero: bool) -> Column:
    """0.5 J + 1.0 R + 0.5 C, each term min-max scaled with bounds taken over
    ``bounds_from`` rows that have a join time. With ``fill_zero`` NULL inputs
    count as 0 (score may go negative); otherwise a NULL input in a live term
    makes the score NULL."""
    cols = [c for c, _ in FRICTION_WEIGHTS]
    b = global_bounds(bounds_from.where(F.col("join_time_ms").isNotNull()), cols)
    total = None
    for c, w in FRICTION_WEIGHTS:
        x = F.coalesce(F.col(c), F.lit(0)) if fill_zero else F.col(c)
        term = F.lit(w) * minmax_term(x, *b[c])
        total = term if total is None else total + term
    return total


def friction_heatmap(sessions: DataFrame) -> DataFrame:
    s = sessions.select("occurred_at", "device_model", "country",
                        "join_time_ms", "rebuffer_sec", "rebuffer_count")
    scored = s.withColumn("_score", friction_score(s, fill_zero=False))
    return scored.groupBy(
        F.to_date("occurred_at").alias("day"),
        F.coalesce("device_model", F.lit("unknown")).alias("device_model"),
        F.coalesce("country", F.lit("unknown")).alias("country"),
    ).agg(F.avg("_score").alias("avg_friction_score"), F.count(F.lit(1)).alias("sessions"))


def play_source_mix(engagements: DataFrame) -> DataFrame:
    g = (
        engagements.where(is_play())
        .groupBy(F.to_date("occurred_at").alias("day"),
                 F.coalesce("play_source", F.lit("unknown")).alias("play_source"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    # One row per day and source, so this window only sees a handful of rows per day.
    day_total = F.sum("plays").over(Window.partitionBy("day"))
    return g.select(
        "day", "play_source", "plays",
        count_ratio(F.col("plays"), day_total, places=2, scale=100).alias("pct_share"),
    ).orderBy(F.col("day").asc_nulls_last(), F.col("pct_share").desc())


def micro_intent(tiles: DataFrame, browses: DataFrame) -> DataFrame:
    g = (
        slot_pairs(tiles, browses)
        .select(F.to_date("occurred_at").alias("day_date"), _surface(), "row_id", "position",
                "dwell_ms", "preview_watch_ms", "clicked", "conversion_flag")
        .groupBy("day_date", "surface", "row_id", "position")
        .agg(
            *_funnel_counts(),
            F.avg(_nonzero("dwell_ms")).alias("avg_dwell_ms"),
            F.avg(_nonzero("preview_watch_ms")).alias("avg_preview_watch_ms"),
        )
    )
    return g.select(
        "day_date", "surface", "row_id", "position", "impressions",
        "avg_dwell_ms", "avg_preview_watch_ms", "clicks",
        count_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        "conversions",
        count_ratio(F.col("conversions"), F.col("clicks")).alias("cvr_click_to_play"),
    )


def friction_slot_rows(tiles: DataFrame, sessions: DataFrame, browses: DataFrame) -> DataFrame:
    """Tiles left-joined to sessions (+-5 min) and to browses (+-2 min) of the
    same session and user: every combination, one unmatched row per side."""
    s = sessions.select(
        F.col("session_id").alias("_s_session"), F.col("user_id").alias("_s_user"),
        F.col("occurred_at").alias("_s_time"), "join_time_ms", "rebuffer_sec", "rebuffer_count",
    )
    t = tiles.select("event_id", "session_id", "user_id", "occurred_at", "row_id", "position",
                     "clicked", "conversion_flag")
    with_sessions = band_join(
        t, s, ["session_id", "user_id"], ["_s_session", "_s_user"], "occurred_at", "_s_time",
        TILE_SESSION_BAND_S, TILE_SESSION_BAND_S, how="left", left_row_id="event_id",
    ).drop("_s_session", "_s_user", "_s_time")
    return slot_pairs(with_sessions, browses)


def friction_adjusted_cvr(tiles: DataFrame, sessions: DataFrame, browses: DataFrame) -> DataFrame:
    rows = friction_slot_rows(tiles, sessions, browses)
    scored = rows.withColumn("_score", friction_score(rows, fill_zero=True))
    credit = F.when(F.col("conversion_flag"), 1 - F.least(F.greatest(F.col("_score"), F.lit(0.0)), F.lit(1.0)))
    g = scored.groupBy(
        F.to_date("occurred_at").alias("day_date"), _surface(), "row_id", "position"
    ).agg(
        *_funnel_counts(),
        F.sum(F.coalesce(credit, F.lit(0.0))).alias("_credit"),
        F.avg("_score").alias("avg_friction_score"),
    )
    adj = F.when(F.col("clicks") != 0, F.col("_credit") / F.col("clicks"))
    return g.select(
        "day_date", "surface", "row_id", "position", "impressions", "clicks", "conversions",
        count_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        count_ratio(F.col("conversions"), F.col("clicks")).alias("cvr"),
        F.round(adj, 4).alias("cvr_adj_friction"),
        "avg_friction_score",
    )


def time_to_value(browses: DataFrame, searches: DataFrame, tiles: DataFrame,
                  notifications: DataFrame, engagements: DataFrame) -> DataFrame:
    """Per day: users touched (browse, search, tile, notification), how many
    played the same day, and minutes from first touch to first play."""
    touch_src = None
    for t in (browses, searches, tiles, notifications):
        part = t.select("user_id", "occurred_at")
        touch_src = part if touch_src is None else touch_src.unionByName(part)
    touches = touch_src.groupBy("user_id", F.to_date("occurred_at").alias("day_date")).agg(
        F.min("occurred_at").alias("first_touch")
    )
    plays = (
        engagements.where(is_play())
        .groupBy(F.col("user_id").alias("_p_user"), F.to_date("occurred_at").alias("_p_day"))
        .agg(F.min("occurred_at").alias("first_play"))
    )
    joined = touches.join(
        plays, (touches["user_id"] == plays["_p_user"]) & (touches["day_date"] == plays["_p_day"]),
        "left",
    )
    g = joined.groupBy("day_date").agg(
        F.count(F.lit(1)).alias("touched_users"),
        F.count("first_play").alias("users_with_play"),
        F.avg(minutes_between(F.col("first_touch"), F.col("first_play"))).alias("_mins"),
    )
    return g.select(
        "day_date", "touched_users", "users_with_play",
        F.round(F.col("_mins").cast("decimal(38,12)"), 2).cast("double").alias("avg_minutes_to_value"),
        count_ratio(F.col("users_with_play"), F.col("touched_users")).alias("same_day_touch_to_play_rate"),
    ).orderBy(F.col("day_date").asc_nulls_last())


def slot_quality(tiles: DataFrame, browses: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """All-time slot score: 0.4 ctr + 0.4 cvr + 0.1 dwell + 0.1 preview, each
    min-max scaled over slots from the rounded rates; dense rank by the
    unrounded score (NULL scores last). ``daily`` is micro_intent when it is
    already at hand. Its days hold every pair, so their sums are the slot's totals.
    Bounds and rank run over one row per slot."""
    daily = micro_intent(tiles, browses) if daily is None else daily
    slots = daily.groupBy("surface", "row_id", "position").agg(
        count_ratio(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        count_ratio(F.sum("conversions"), F.sum("clicks")).alias("cvr"),
        F.coalesce(F.avg(_nonzero("avg_dwell_ms")), F.lit(0.0)).alias("avg_dwell_ms"),
        F.coalesce(F.avg(_nonzero("avg_preview_watch_ms")), F.lit(0.0)).alias("avg_preview_ms"),
    )
    all_slots = Window.partitionBy()
    score = None
    for c, w in SLOT_WEIGHTS:
        term = F.lit(w) * minmax_term(F.col(c), F.min(c).over(all_slots), F.max(c).over(all_slots))
        score = term if score is None else score + term
    score = F.when(F.col("cvr").isNotNull(), score)
    rank_w = Window.orderBy(F.col("_score").desc_nulls_last())
    return (
        slots.withColumn("_score", score)
        .withColumn("quality_rank", F.dense_rank().over(rank_w))
        .select("surface", "row_id", "position", "ctr", "cvr", "avg_dwell_ms", "avg_preview_ms",
                F.round(F.col("_score").cast("decimal(38,12)"), 4).cast("double").alias("slot_quality_score"),
                "quality_rank")
    )


def renewal_cohort(commerce: DataFrame, start_steps=COHORT_START_STEPS) -> DataFrame:
    """Monthly renewal curve by month of first subscription, purchase or
    trial: per cohort and months since, user-months with any commerce event
    and how many of them had a renewal."""
    c = commerce.where(F.col("user_id").isNotNull()).select(
        "user_id", "occurred_at", "flow_step", "renewal_flag")
    cohorts = (
        c.where(F.col("flow_step").isin(list(start_steps)))
        .groupBy("user_id").agg(F.min("occurred_at").alias("_first"))
        .select("user_id", F.trunc(F.to_date("_first"), "month").alias("cohort_month"))
        .where(F.col("cohort_month").isNotNull())
    )
    activity = (
        c.where(F.col("occurred_at").isNotNull())
        .groupBy("user_id", F.trunc(F.to_date("occurred_at"), "month").alias("activity_month"))
        .agg(F.max(flag(F.col("renewal_flag"))).alias("any_renewal"))
    )
    j = cohorts.join(activity, "user_id").where(F.col("activity_month") >= F.col("cohort_month"))
    month_num = (
        (F.year("activity_month") - F.year("cohort_month")) * 12
        + (F.month("activity_month") - F.month("cohort_month"))
    ).cast("int")
    g = j.groupBy("cohort_month", month_num.alias("month_num")).agg(
        F.count(F.lit(1)).alias("cohort_size_or_obs"),
        F.sum("any_renewal").cast("long").alias("renewals"),
    )
    return g.select(
        "cohort_month", "month_num", "cohort_size_or_obs", "renewals",
        count_ratio(F.col("renewals"), F.col("cohort_size_or_obs")).alias("renewal_rate"),
    ).orderBy("cohort_month", "month_num")
