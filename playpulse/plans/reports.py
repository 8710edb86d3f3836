"""The dashboard's data work, finished in Spark: periods, headline figures,
top-k slot tables and per-surface and per-day roll-ups of the KPIs.

Only final rows ever reach the caller. Top-k reports keep a total order
(NULLs last, ties by slot) and are planned as a per-task top-k merge.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.plans.silver import is_play

DEFAULT_AS_OF = dt.date(2024, 4, 1)
PRESETS = ("last_7_days", "last_30_days", "last_90_days", "this_month", "last_month")


# --- periods -----------------------------------------------------------------

def date_bounds(dim_time: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First and last event date; [as_of - 30 days, as_of] when there is none."""
    g = dim_time.agg(F.min("occurred_date").alias("lo"), F.max("occurred_date").alias("hi"))
    empty = F.col("hi").isNull()
    return g.select(
        F.when(empty, F.date_sub(F.lit(as_of), 30)).otherwise(F.col("lo")).alias("min_date"),
        F.when(empty, F.lit(as_of)).otherwise(F.col("hi")).alias("max_date"),
    )


def _prior(start: Column, end: Column) -> tuple[Column, Column]:
    length = F.datediff(end, start)
    return F.date_sub(F.date_sub(start, length), 1), F.date_sub(start, 1)


def report_periods(spark: SparkSession, bounds: DataFrame) -> DataFrame:
    """Date range and prior range of each preset, anchored on the last date."""
    m = F.col("max_date")
    first_of_month = F.trunc(m, "month")
    ranges = {
        "last_7_days": (F.date_sub(m, 7), m),
        "last_30_days": (F.date_sub(m, 30), m),
        "last_90_days": (F.date_sub(m, 90), m),
        "this_month": (first_of_month, m),
        "last_month": (F.add_months(first_of_month, -1), F.date_sub(first_of_month, 1)),
    }
    rows = [
        bounds.select(F.lit(name).alias("preset"), s.alias("start_date"), e.alias("end_date"))
        for name, (s, e) in ranges.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    ps, pe = _prior(F.col("start_date"), F.col("end_date"))
    return out.select(
        "preset", "start_date", "end_date", ps.alias("prior_start"), pe.alias("prior_end"),
        F.datediff("end_date", "start_date").alias("period_days"),
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range as Columns (constants or scalar subqueries)."""
    start: Column
    end: Column

    @property
    def prior(self) -> "Period":
        s, e = _prior(self.start, self.end)
        return Period(s, e)

    def holds(self, day: Column) -> Column:
        return F.coalesce(day.between(self.start, self.end), F.lit(False))


def default_period(dim_time: DataFrame, days: int = 30,
                   as_of: dt.date = DEFAULT_AS_OF) -> Period:
    """[M - days, M] with M the latest event date (``as_of`` when there is
    none). M is one aggregate row, read once and used as a constant."""
    m = dim_time.agg(F.max("occurred_date")).first()[0] or as_of
    return Period(F.date_sub(F.lit(m), days), F.lit(m))


def fixed_period(start: dt.date, end: dt.date) -> Period:
    return Period(F.lit(start), F.lit(end))


def preset_period(bounds: DataFrame, preset: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> Period:
    """The date range of a dashboard preset (see ``report_periods``), or a
    custom [start, end] with ``preset='custom'``."""
    if preset == "custom":
        return fixed_period(start, end)
    row = report_periods(bounds.sparkSession, bounds).where(F.col("preset") == preset).first()
    if row is None:
        raise ValueError(f"unknown preset {preset!r}")
    return fixed_period(row["start_date"], row["end_date"])


def filter_period(df: DataFrame, time_col: str, period: Period, countries=(),
                  prior: bool = False) -> DataFrame:
    """Rows whose UTC date of ``time_col`` lies in the period (or in the
    equally long period just before it, with ``prior``), and whose country
    is listed (NULL shown as 'unknown'; all when empty)."""
    p = period.prior if prior else period
    return filter_countries(df.where(p.holds(F.to_date(time_col))), countries)


def country_options(dim_user: DataFrame) -> DataFrame:
    return (
        dim_user.select(F.coalesce("country", F.lit("unknown")).alias("country"))
        .distinct().orderBy("country")
    )


def filter_countries(df: DataFrame, countries) -> DataFrame:
    """Keep rows whose country (NULL shown as 'unknown') is listed; all when empty."""
    if not countries:
        return df
    return df.where(F.coalesce("country", F.lit("unknown")).isin(list(countries)))


# --- headline --------------------------------------------------------------

def headline_kpis(wide_session: DataFrame, wide_engagement: DataFrame, slot_quality: DataFrame,
                  period: Period, countries=()) -> DataFrame:
    """Sessions and plays in the period and the prior period, percent change,
    mean slot quality (all time) and the period length in days."""
    prior = period.prior
    s_day = F.to_date("hour_bucket")
    sessions = filter_countries(wide_session, countries).select(
        period.holds(s_day).alias("_now"), prior.holds(s_day).alias("_before")
    ).agg(F.count_if("_now").alias("sessions"), F.count_if("_before").alias("prev_sessions"))
    e_day = F.to_date("occurred_at")
    plays = filter_countries(wide_engagement.where(is_play()), countries).select(
        period.holds(e_day).alias("_now"), prior.holds(e_day).alias("_before")
    ).agg(F.count_if("_now").alias("plays"), F.count_if("_before").alias("prev_plays"))
    quality = slot_quality.agg(F.avg("slot_quality_score").alias("avg_slot_quality"))

    def change(now: str, before: str) -> Column:
        return F.when(F.col(before) != 0,
                      100.0 * (F.col(now) - F.col(before)) / F.col(before))

    # Three one-row frames side by side: stack them and take each column's
    # only non-NULL value.
    cols = ["sessions", "prev_sessions", "plays", "prev_plays", "avg_slot_quality"]
    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols])
    one = widen(sessions).unionByName(widen(plays), allowMissingColumns=False).unionByName(widen(quality))
    return one.agg(
        *[F.max(c).cast("long").alias(c) for c in cols[:4]], F.max("avg_slot_quality").alias("avg_slot_quality")
    ).select(
        "sessions", "plays", "prev_sessions", "prev_plays",
        change("sessions", "prev_sessions").alias("sessions_change_pct"),
        change("plays", "prev_plays").alias("plays_change_pct"),
        "avg_slot_quality",
        F.datediff(period.end, period.start).alias("period_days"),
    )


# --- discovery funnel ------------------------------------------------------

SLOT = ["surface", "row_id", "position"]


def _slot_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in SLOT]


def funnel_trend(funnel: DataFrame, period: Period, limit: int = 20000) -> DataFrame:
    return (
        funnel.where(F.col("hr").isNotNull() & period.holds(F.to_date("hr")))
        .orderBy(F.col("hr").desc(), *_slot_order())
        .limit(limit)
    )


def funnel_summary(trend: DataFrame) -> DataFrame:
    return trend.agg(
        F.avg("ctr").alias("avg_ctr"),
        F.avg("cvr_click_to_play").alias("avg_cvr"),
        F.sum("impressions").cast("long").alias("total_impressions"),
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.sum("conversions").cast("long").alias("total_conversions"),
        F.median("median_time_to_play_sec").cast("double").alias("median_time_to_play_sec"),
    )


def leading_surfaces(trend: DataFrame) -> DataFrame:
    means = trend.groupBy("surface").agg(
        F.avg("ctr").alias("ctr"), F.avg("cvr_click_to_play").alias("cvr"))
    out = None
    for metric in ("ctr", "cvr"):
        best = (
            means.orderBy(F.col(metric).desc_nulls_last(), F.col("surface").asc_nulls_last())
            .limit(1)
            .select(F.lit(metric).alias("metric"), "surface", F.col(metric).alias("mean_value"))
        )
        out = best if out is None else out.unionByName(best)
    return out


def best_slots(funnel: DataFrame, period: Period, min_impressions: int = 50, k: int = 30) -> DataFrame:
    g = (
        funnel.where(period.holds(F.to_date("hr")))
        .groupBy(*SLOT)
        .agg(F.avg("ctr").alias("avg_ctr"), F.avg("cvr_click_to_play").alias("avg_cvr"),
             F.sum("impressions").cast("long").alias("impressions"))
        .where(F.col("impressions") > min_impressions)
    )
    return (
        g.orderBy(F.col("avg_cvr").desc_nulls_last(), F.col("avg_ctr").desc_nulls_last(), *_slot_order())
        .limit(k)
        .select(*SLOT, "avg_ctr", "avg_cvr", "impressions",
                F.concat(F.col("surface"), F.lit(" - "), F.col("row_id"), F.lit("/"),
                         F.col("position").cast("string")).alias("slot"))
    )


def best_slots_summary(best: DataFrame) -> DataFrame:
    return best.agg(
        F.avg("avg_ctr").alias("avg_ctr"), F.avg("avg_cvr").alias("avg_cvr"),
        F.sum("impressions").cast("long").alias("total_impressions"),
        F.count(F.lit(1)).alias("slot_count"),
    )


def exposure_summary(decay: DataFrame) -> DataFrame:
    return decay.agg(
        F.avg("conv_rate").alias("avg_conv_rate"),
        F.max("exposure_seq").alias("max_exposure_seq"),
        F.sum("impressions").cast("long").alias("total_impressions"),
        F.sum("conversions").cast("long").alias("total_conversions"),
    )


def slot_scorecard(quality: DataFrame, k: int = 50) -> DataFrame:
    top = quality.orderBy(F.col("quality_rank").asc_nulls_last(), *_slot_order()).limit(k)
    # At most k rows, so a global window here is cheap.
    pos = F.row_number().over(Window.orderBy(F.col("quality_rank").asc_nulls_last(), *_slot_order()))
    return top.withColumn("_pos", pos).select(
        *quality.columns,
        F.concat(F.col("surface"), F.lit(" - Row "), F.col("row_id"), F.lit(" / Pos "),
                 F.col("position").cast("string")).alias("slot"),
        (F.col("_pos") <= 20).alias("in_top_20"),
        (F.col("_pos") <= 10).alias("in_top_10"),
    )


def slot_scorecard_summary(card: DataFrame) -> DataFrame:
    return card.agg(
        F.avg("slot_quality_score").alias("avg_score"),
        F.avg("ctr").alias("avg_ctr"), F.avg("cvr").alias("avg_cvr"),
    )


def micro_intent_by_surface(daily: DataFrame, period: Period, limit: int = 10000) -> DataFrame:
    recent = (
        daily.where(period.holds(F.col("day_date")))
        .orderBy(F.col("day_date").desc(), F.col("ctr").desc_nulls_last(), *_slot_order())
        .limit(limit)
    )
    return recent.groupBy("surface").agg(
        F.avg("avg_dwell_ms").alias("avg_dwell_ms"),
        F.avg("ctr").alias("avg_ctr"),
        F.avg("avg_preview_watch_ms").alias("avg_preview_watch_ms"),
        F.avg("cvr_click_to_play").alias("avg_cvr"),
    )


def time_to_value_summary(ttv: DataFrame, period: Period) -> DataFrame:
    return ttv.where(period.holds(F.col("day_date"))).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("touched_users").cast("long").alias("touched_users"),
        F.sum("users_with_play").cast("long").alias("users_with_play"),
        F.avg("same_day_touch_to_play_rate").alias("avg_touch_to_play_rate"),
        F.avg("avg_minutes_to_value").alias("avg_minutes_to_value"),
    )


def recent_friction_rows(fcvr: DataFrame, period: Period, limit: int = 10000) -> DataFrame:
    """The period's newest friction-adjusted slot rows, in a total order."""
    return (
        fcvr.where(period.holds(F.col("day_date")))
        .orderBy(F.col("day_date").desc(), *_slot_order())
        .limit(limit)
    )


def friction_cvr_trend(recent: DataFrame) -> DataFrame:
    daily = recent.groupBy("day_date").agg(
        F.avg("cvr").alias("cvr"), F.avg("cvr_adj_friction").alias("cvr_adj_friction"))
    long = daily.unpivot("day_date", ["cvr", "cvr_adj_friction"], "metric", "rate")
    # One row per day and metric: the per-metric window is small.
    overall = F.avg("rate").over(Window.partitionBy("metric"))
    return long.select("day_date", "metric", "rate", overall.alias("overall_rate"))


def friction_trend(recent: DataFrame) -> DataFrame:
    daily = recent.groupBy("day_date").agg(F.avg("avg_friction_score").alias("avg_friction_score"))
    # One row per day of at most ``limit`` rows: a global window is small.
    days = Window.partitionBy()
    return daily.select(
        "day_date", "avg_friction_score",
        F.avg("avg_friction_score").over(days).alias("mean_over_days"),
        F.min("avg_friction_score").over(days).alias("min_over_days"),
        F.max("avg_friction_score").over(days).alias("max_over_days"),
    )


def surface_breakdown(recent: DataFrame) -> DataFrame:
    per = recent.groupBy("surface").agg(
        F.avg("avg_friction_score").alias("avg_friction_score"),
        F.avg("cvr").alias("avg_cvr"),
        F.avg("cvr_adj_friction").alias("avg_cvr_adj"),
        F.sum("impressions").cast("long").alias("impressions"),
    )
    # One row per surface: a global window is small.
    across = F.avg("avg_cvr_adj").over(Window.partitionBy())
    return per.select("*", across.alias("across_surfaces_cvr_adj")).orderBy(
        F.col("avg_cvr_adj").desc_nulls_last(), F.col("surface").asc_nulls_last())
