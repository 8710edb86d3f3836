"""Whole jobs: silver backfill, gold publishing, the dashboard refresh and the quarantine.

Jobs write catalog tables (see ``sources.dated_tables``); what follows reads them back, so a
lost executor never repeats earlier steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.plans import kpi, operations, reports, silver, star
from playpulse.plans.messages import rejected_messages
from playpulse.session import prepare_session
from playpulse.sources.dated_tables import DatedTables, staged
from playpulse.sources.topics import TOPICS


def backfill_silver(tables: DatedTables, bronze: DataFrame) -> DataFrame:
    """Upserts every bronze row, however late, into the seven silver tables. Engagements come
    last and are labelled anew. Repeating it on the same rows changes nothing. Returns the
    stored engagements."""
    prepare_session(tables.spark)
    operations.backfill(tables, bronze)
    return tables.read("silver_engagements").select(
        "event_id", "occurred_at", "user_id", "session_id", "content_id", "action", "funnel_stage",
        "playhead_sec", "play_source")


def read_silver(tables: DatedTables) -> dict[str, DataFrame]:
    """The stored silver tables by name, in their documented column order."""
    return {t.silver: tables.read(t.silver).select(*silver.silver_columns(t.topic)) for t in TOPICS}


STAR_TABLES = (
    "dim_user", "dim_content", "dim_device", "dim_location", "dim_time",
    "fact_session", "fact_engagement", "fact_tile_impression", "fact_search",
    "fact_notification", "fact_commerce",
)
WIDE_VIEWS = ("wide_session", "wide_engagement", "wide_tile_impression", "wide_search",
              "wide_notification", "wide_commerce")


def build_star(s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    sessions, engagements = s["silver_sessions"], s["silver_engagements"]
    tiles, searches = s["silver_tiles"], s["silver_searches"]
    notifications, commerce = s["silver_notifications"], s["silver_commerce"]
    return {
        "dim_user": star.dim_user(sessions),
        "dim_content": star.dim_content(sessions, tiles, searches),
        "dim_device": star.dim_device(sessions),
        "dim_location": star.dim_location(sessions),
        "dim_time": star.dim_time(sessions, engagements, tiles, searches, notifications, commerce),
        "fact_session": star.fact_session(sessions),
        "fact_engagement": star.fact_engagement(engagements),
        "fact_tile_impression": star.fact_tile_impression(tiles),
        "fact_search": star.fact_search(searches),
        "fact_notification": star.fact_notification(notifications),
        "fact_commerce": star.fact_commerce(commerce),
    }


def build_wide(g: dict[str, DataFrame]) -> dict[str, DataFrame]:
    user, time = g["dim_user"], g["dim_time"]
    out = {"wide_session": star.wide_session(g["fact_session"], user, g["dim_device"],
                                              g["dim_location"], time)}
    for name in WIDE_VIEWS[1:]:
        out[name] = star.widen(g[name.replace("wide_", "fact_")], user, time)
    return out


def build_kpis(s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tiles, browses = s["silver_tiles"], s["silver_browses"]
    daily = kpi.micro_intent(tiles, browses)
    return {
        "discovery_funnel": kpi.discovery_funnel(tiles, browses),
        "exposure_decay": kpi.exposure_decay(tiles),
        "notification_to_play": kpi.notification_to_play(s["silver_notifications"], s["silver_engagements"]),
        "friction_heatmap": kpi.friction_heatmap(s["silver_sessions"]),
        "play_source_mix": kpi.play_source_mix(s["silver_engagements"]),
        "micro_intent": daily,
        "friction_adjusted_cvr": kpi.friction_adjusted_cvr(tiles, s["silver_sessions"], browses),
        "time_to_value": kpi.time_to_value(browses, s["silver_searches"], tiles,
                                           s["silver_notifications"], s["silver_engagements"]),
        "slot_quality": kpi.slot_quality(tiles, browses, daily),
        "renewal_cohort": kpi.renewal_cohort(s["silver_commerce"]),
    }


def row_counts(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    """One row per table with its ``row_count``."""
    return reduce(DataFrame.unionByName, (
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_column), "row_count")
        for n, df in tables.items()))


def publish_gold(tables: DatedTables, silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Rebuilds the eleven star tables from silver, then registers them, the six wide views
    and the ten KPIs as temporary views. Returns one row per star table with its row count."""
    prepare_session(tables.spark)
    built = build_star(silver_tables)
    operations.at_once([lambda n=n: tables.replace_all(n, built[n]) for n in STAR_TABLES])
    stored = {n: tables.read(n).select(*built[n].columns) for n in STAR_TABLES}
    for name, df in {**stored, **build_wide(stored), **build_kpis(silver_tables)}.items():
        df.createOrReplaceTempView(name)
    return row_counts(stored, "table_name")


def dashboard_frames(gold: dict[str, DataFrame], kpis: dict[str, DataFrame],
                     period: reports.Period, countries=()) -> dict[str, DataFrame]:
    """Every dashboard frame for one period and country choice. Only the
    headline reacts to the countries; slot quality, exposure and the
    scorecard are all-time."""
    wide = build_wide(gold)
    trend = reports.funnel_trend(kpis["discovery_funnel"], period)
    best = reports.best_slots(kpis["discovery_funnel"], period)
    card = reports.slot_scorecard(kpis["slot_quality"])
    recent = reports.recent_friction_rows(kpis["friction_adjusted_cvr"], period)
    return {
        "headline_kpis": reports.headline_kpis(wide["wide_session"], wide["wide_engagement"],
                                               kpis["slot_quality"], period, countries),
        "funnel_trend": trend,
        "funnel_summary": reports.funnel_summary(trend),
        "leading_surfaces": reports.leading_surfaces(trend),
        "best_slots": best,
        "best_slots_summary": reports.best_slots_summary(best),
        "exposure_summary": reports.exposure_summary(kpis["exposure_decay"]),
        "slot_scorecard": card,
        "slot_scorecard_summary": reports.slot_scorecard_summary(card),
        "micro_intent_by_surface": reports.micro_intent_by_surface(kpis["micro_intent"], period),
        "time_to_value_summary": reports.time_to_value_summary(kpis["time_to_value"], period),
        "friction_cvr_trend": reports.friction_cvr_trend(recent),
        "friction_trend": reports.friction_trend(recent),
        "surface_breakdown": reports.surface_breakdown(recent),
    }


def dashboard_refresh(tables: DatedTables, silver_tables: dict[str, DataFrame],
                      period: reports.Period | None = None, countries=()) -> DataFrame:
    """Recomputes every dashboard frame and stores it; returns (frame, row_count). KPIs that
    several frames read are computed once."""
    prepare_session(tables.spark)
    gold = build_star(silver_tables)
    kpis = build_kpis(silver_tables)
    shared = ("discovery_funnel", "slot_quality", "friction_adjusted_cvr")
    kpis |= zip(shared, operations.at_once([lambda n=n: staged(kpis[n]) for n in shared]))
    period = period or reports.default_period(gold["dim_time"])
    frames = dashboard_frames(gold, kpis, period, countries)
    operations.at_once([lambda n=n: tables.replace_all(n, frames[n]) for n in frames])
    return row_counts({n: tables.read(n) for n in frames}, "frame")


def quarantine(tables: DatedTables, bronze: DataFrame) -> DataFrame:
    """Stores the refused rows of ``bronze`` with their reason, by landing day, in place of
    what the table holds for these days; returns them."""
    rejected = rejected_messages(bronze)
    tables.replace("rejected_messages", rejected.withColumn(tables.by, F.to_date("ingested_at")))
    return tables.read("rejected_messages").select(*rejected.columns)
