"""Named queries over a folder of bronze tables.

Each function takes ``(spark, root)`` - ``root`` is a folder holding the seven
``<topic>_raw.parquet`` bronze tables and ``retention_config.parquet`` - and
returns a lazy DataFrame. They compose the plan functions, which themselves
take and return DataFrames, so the same logic serves batch jobs, streaming
micro-batches and tests.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

import datetime as dt
import uuid

from playpulse.plans import attribution, audience, audit, bronze as bronze_plans, kpi, messages
from playpulse.plans import jobs, refresh, reports, retention, silver, star
from playpulse.session import prepare_session, scratch_root
from playpulse.sources.dated_tables import DatedTables
from playpulse.sources.bronze import read_all_bronze, read_bronze, read_topic, stream_bronze
from playpulse.sources.topics import (
    BROWSE, COMMERCE, ENGAGEMENT, NOTIFICATION, SEARCH, SESSION, TILE, TOPICS,
)


class Layers:
    """Silver and gold frames over one bronze folder.

    Silver tables feed several KPIs each (and their global bounds), so each
    one is computed once and written to the session's shared scratch folder
    (``spark.checkpoint.dir``), then read back: parsing runs once, later
    stages read only the columns they need, and a lost executor recomputes
    from the written table instead of re-parsing bronze.
    """

    # Written tables of this process, by scratch folder, bronze folder, table
    # and the size, modification time and files of the bronze tables it was built
    # from, so an unchanged input is refined once and a changed one again.
    _written: dict[tuple, str] = {}

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True):
        self.spark = prepare_session(spark)
        self.root = root
        self.materialize = materialize

    def bronze(self, topic: str) -> DataFrame:
        return read_topic(self.spark, self.root, topic)

    def _input_stamp(self) -> tuple:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        stamp = []
        for t in TOPICS:
            p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{t.raw_table}.parquet")
            st = p.getFileSystem(conf).getFileStatus(p)
            files = tuple(sorted(self.bronze(t.topic).inputFiles()))
            stamp.append((t.raw_table, st.getLen(), st.getModificationTime(), hash(files)))
        return tuple(stamp)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once to the shared scratch folder and read back.

        Without a configured scratch folder the plan stays lazy: the same
        result, recomputed by each consumer."""
        if not self.materialize:
            return df
        try:
            scratch = scratch_root(self.spark)
        except RuntimeError:
            return df
        key = (scratch, self.root, name, self._input_stamp())
        path = Layers._written.get(key)
        if path is None:
            path = f"{scratch}/silver-{uuid.uuid4().hex}/{name}"
            df.write.mode("errorifexists").parquet(path)
            Layers._written[key] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def silver(self, topic: str) -> DataFrame:
        return self.stored(silver.silver_events(self.bronze(topic), topic), f"silver_{topic}")

    def warm(self, names=("sessions", "searches", "browses", "tiles", "commerce",
                          "notifications", "unlabelled_engagements")) -> "Layers":
        """Materialize independent tables at once: each is a small job on its
        own, so submitting them together keeps every task slot busy."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(lambda n: getattr(self, n), names))
        return self

    @cached_property
    def sessions(self) -> DataFrame:
        return self.silver(SESSION)

    @cached_property
    def searches(self) -> DataFrame:
        return self.silver(SEARCH)

    @cached_property
    def browses(self) -> DataFrame:
        return self.silver(BROWSE)

    @cached_property
    def tiles(self) -> DataFrame:
        return self.silver(TILE)

    @cached_property
    def commerce(self) -> DataFrame:
        return self.silver(COMMERCE)

    @cached_property
    def notifications(self) -> DataFrame:
        return self.silver(NOTIFICATION)

    @cached_property
    def unlabelled_engagements(self) -> DataFrame:
        return self.silver(ENGAGEMENT)

    @cached_property
    def engagements(self) -> DataFrame:
        labelled = attribution.label_engagements(
            self.unlabelled_engagements, self.searches, self.notifications, self.tiles
        )
        return self.stored(labelled.select(*silver.silver_columns(ENGAGEMENT)), "silver_labelled")

    # gold: dimensions, facts and wide views
    @cached_property
    def dim_user(self) -> DataFrame:
        return self.stored(star.dim_user(self.sessions), "dim_user")

    @cached_property
    def dim_content(self) -> DataFrame:
        return star.dim_content(self.sessions, self.tiles, self.searches)

    @cached_property
    def dim_device(self) -> DataFrame:
        return star.dim_device(self.sessions)

    @cached_property
    def dim_location(self) -> DataFrame:
        return star.dim_location(self.sessions)

    @cached_property
    def dim_time(self) -> DataFrame:
        return star.dim_time(self.sessions, self.engagements, self.tiles, self.searches,
                             self.notifications, self.commerce)

    @cached_property
    def event_hours(self) -> DataFrame:
        """dim_time without attribution: hours only depend on event times,
        so the engagement labels are not needed to build it."""
        hours = star.dim_time(self.sessions, self.unlabelled_engagements, self.tiles,
                              self.searches, self.notifications, self.commerce)
        return self.stored(hours, "event_hours")

    def fact(self, name: str) -> DataFrame:
        return {
            "fact_session": lambda: star.fact_session(self.sessions),
            "fact_engagement": lambda: star.fact_engagement(self.engagements),
            "fact_tile_impression": lambda: star.fact_tile_impression(self.tiles),
            "fact_search": lambda: star.fact_search(self.searches),
            "fact_notification": lambda: star.fact_notification(self.notifications),
            "fact_commerce": lambda: star.fact_commerce(self.commerce),
        }[name]()

    def wide(self, name: str) -> DataFrame:
        if name == "wide_session":
            return star.wide_session(self.fact("fact_session"), self.dim_user, self.dim_device,
                                     self.dim_location, self.event_hours)
        return star.widen(self.fact(name.replace("wide_", "fact_")), self.dim_user, self.event_hours)

    # KPIs
    @cached_property
    def discovery_funnel(self) -> DataFrame:
        return kpi.discovery_funnel(self.tiles, self.browses)

    @cached_property
    def micro_intent(self) -> DataFrame:
        return kpi.micro_intent(self.tiles, self.browses)

    @cached_property
    def slot_quality(self) -> DataFrame:
        return kpi.slot_quality(self.tiles, self.browses, self.micro_intent)

    @cached_property
    def friction_adjusted_cvr(self) -> DataFrame:
        return kpi.friction_adjusted_cvr(self.tiles, self.sessions, self.browses)

    @cached_property
    def exposure_decay(self) -> DataFrame:
        return kpi.exposure_decay(self.tiles)

    @cached_property
    def time_to_value(self) -> DataFrame:
        return kpi.time_to_value(self.browses, self.searches, self.tiles, self.notifications,
                                 self.engagements)

    def kpis(self) -> dict[str, DataFrame]:
        return {
            "discovery_funnel": self.discovery_funnel,
            "exposure_decay": self.exposure_decay,
            "notification_to_play": kpi.notification_to_play(self.notifications, self.engagements),
            "friction_heatmap": kpi.friction_heatmap(self.sessions),
            "play_source_mix": kpi.play_source_mix(self.engagements),
            "micro_intent": self.micro_intent,
            "friction_adjusted_cvr": self.friction_adjusted_cvr,
            "time_to_value": self.time_to_value,
            "slot_quality": self.slot_quality,
            "renewal_cohort": kpi.renewal_cohort(self.commerce),
        }

    @cached_property
    def period(self) -> reports.Period:
        return reports.default_period(self.event_hours)

    def policy(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/retention_config.parquet")


# --- bronze and messages ----------------------------------------------------

def valid_json_messages(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return messages.valid_json_messages(read_all_bronze(spark, root))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of all refused rows, stored by landing day."""
    prepare_session(spark)
    return jobs.quarantine(new_tables(spark, "quarantine", "landed_on"), read_all_bronze(spark, root))


def bronze_row_counts(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return bronze_plans.bronze_row_counts(spark, read_all_bronze(spark, root))


def topic_end_offsets(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return bronze_plans.topic_end_offsets(read_all_bronze(spark, root))


def preview_bronze(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return bronze_plans.preview_bronze(read_bronze(spark, root, "engagement_raw"), n=1)


# --- silver -------------------------------------------------------------------

def silver_envelope(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return silver.silver_envelope(read_all_bronze(spark, root))


def silver_sessions(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=False).sessions


def silver_searches(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=False).searches


def silver_browses(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=False).browses


def silver_tiles(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=False).tiles


def silver_commerce(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=False).commerce


def silver_notifications(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=False).notifications


def silver_engagements(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).engagements


def attribute_play_source(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).engagements.select("event_id", "play_source")


# --- utility and data quality ------------------------------------------------

AS_OF = dt.date(2024, 4, 1)


def exposure_sequence(spark: SparkSession, root: str) -> DataFrame:
    return kpi.exposure_sequence(Layers(spark, root).tiles).drop("clicked", "conversion_flag")


def retention_status(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    as_of = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    return retention.retention_status(layers.policy(), as_of)


# --- gold ----------------------------------------------------------------------

def dim_user(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_user


def dim_content(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_content


def dim_device(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_device


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_location


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).event_hours


def fact_session(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fact("fact_session")


def fact_engagement(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fact("fact_engagement")


def fact_tile_impression(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fact("fact_tile_impression")


def fact_search(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fact("fact_search")


def fact_notification(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fact("fact_notification")


def fact_commerce(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fact("fact_commerce")


def wide_session(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).wide("wide_session")


def wide_engagement(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).wide("wide_engagement")


def wide_tile_impression(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).wide("wide_tile_impression")


def wide_search(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).wide("wide_search")


def wide_notification(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).wide("wide_notification")


def wide_commerce(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).wide("wide_commerce")


# --- KPIs ----------------------------------------------------------------------

def tile_browse_pairs(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return kpi.tile_browse_pairs(layers.tiles, layers.browses)


def discovery_funnel(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).discovery_funnel


def discovery_funnel_approx(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return kpi.discovery_funnel(layers.tiles, layers.browses, approx=True)


def exposure_decay(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).exposure_decay


def notification_to_play(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return kpi.notification_to_play(layers.notifications, layers.unlabelled_engagements)


def notification_to_play_nearest(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return kpi.notification_to_play_nearest(layers.notifications, layers.unlabelled_engagements)


def friction_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return kpi.friction_heatmap(Layers(spark, root).sessions)


def play_source_mix(spark: SparkSession, root: str) -> DataFrame:
    return kpi.play_source_mix(Layers(spark, root).engagements)


def micro_intent(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).micro_intent


def friction_adjusted_cvr(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).friction_adjusted_cvr


def time_to_value(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return kpi.time_to_value(layers.browses, layers.searches, layers.tiles,
                             layers.notifications, layers.unlabelled_engagements)


def slot_quality(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).slot_quality


def renewal_cohort(spark: SparkSession, root: str) -> DataFrame:
    return kpi.renewal_cohort(Layers(spark, root).commerce)


# --- reports -----------------------------------------------------------------

def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_bounds(Layers(spark, root).event_hours, AS_OF)


def country_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_options(Layers(spark, root).dim_user)


def report_periods(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.report_periods(spark, reports.date_bounds(layers.event_hours, AS_OF))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.headline_kpis(layers.wide("wide_session"), layers.wide("wide_engagement"),
                                 layers.slot_quality, layers.period)


def funnel_trend(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.funnel_trend(layers.discovery_funnel, layers.period)


def funnel_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_summary(funnel_trend(spark, root))


def leading_surfaces(spark: SparkSession, root: str) -> DataFrame:
    return reports.leading_surfaces(funnel_trend(spark, root))


def best_slots(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.best_slots(layers.discovery_funnel, layers.period)


def best_slots_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_slots_summary(best_slots(spark, root))


def exposure_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.exposure_summary(Layers(spark, root).exposure_decay)


def slot_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.slot_scorecard(Layers(spark, root).slot_quality)


def slot_scorecard_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.slot_scorecard_summary(slot_scorecard(spark, root))


def micro_intent_by_surface(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.micro_intent_by_surface(layers.micro_intent, layers.period)


def time_to_value_summary(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.time_to_value_summary(time_to_value(spark, root), layers.period)


def _recent_friction(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.recent_friction_rows(layers.friction_adjusted_cvr, layers.period)


def friction_cvr_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.friction_cvr_trend(_recent_friction(spark, root))


def friction_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.friction_trend(_recent_friction(spark, root))


def surface_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.surface_breakdown(_recent_friction(spark, root))


# --- whole jobs (they write under the session's shared scratch folder) ------

def _run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under ``spark.checkpoint.dir``."""
    return f"{scratch_root(spark)}/{job}-{uuid.uuid4().hex}"


def new_tables(spark: SparkSession, job: str, by: str | None = "occurred_date") -> DatedTables:
    """A database of its own for one run of a job."""
    return DatedTables(spark, f"{job}_{uuid.uuid4().hex}", _run_folder(spark, job), by)


def backfill_silver(spark: SparkSession, root: str) -> DataFrame:
    return jobs.backfill_silver(new_tables(spark, "silver"), read_all_bronze(spark, root))


def publish_gold(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    silver_tables = {
        "silver_sessions": layers.sessions, "silver_searches": layers.searches,
        "silver_browses": layers.browses, "silver_tiles": layers.tiles,
        "silver_commerce": layers.commerce, "silver_notifications": layers.notifications,
        "silver_engagements": layers.engagements,
    }
    return jobs.publish_gold(new_tables(spark, "gold", None), silver_tables)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    silver_tables = new_tables(spark, "silver")
    jobs.backfill_silver(silver_tables, read_all_bronze(spark, root))
    return jobs.dashboard_refresh(new_tables(spark, "dashboard", None), jobs.read_silver(silver_tables))


#: Rows landed before this day are the history that the daily jobs start from.
DAILY_FROM = dt.date(2024, 3, 1)


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition: messages landed, repeated, missing, refused or late."""
    prepare_session(spark)
    return audit.landing_audit(read_all_bronze(spark, root))


def concurrent_streams(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of streams at the same time in each hour."""
    return audience.concurrent_streams(Layers(spark, root).sessions)


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    """For each title the ten most often played by the same users."""
    return audience.similar_titles(Layers(spark, root).unlabelled_engagements)
