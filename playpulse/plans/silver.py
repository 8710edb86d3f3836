"""Silver refinement: typed, de-duplicated event tables built from bronze.

Every topic shares a 15-column envelope (ids and both clocks); each adds its
payload fields. A raw row is *usable* when its message is a JSON object with a
non-blank string ``event_id``. Per (topic, event_id) the latest-landed row wins
(ingest time, then partition, offset and message text, all descending).

The dedup shuffle carries landed rows and their event id only: the message text,
which is the last tie-breaker, holds all other columns. They are read from the rows
that stay, as typed lookups on the message's VARIANT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions import json as J
from playpulse.functions.time import clock_columns, parse_event_time
from playpulse.operators.dedup import latest_per_key
from playpulse.plans.messages import event_id_of, with_parsed
from playpulse.sources.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from playpulse.sources.topics import (
    BROWSE, COMMERCE, ENGAGEMENT, NOTIFICATION, SEARCH, SESSION, TILE,
)

ID_COLUMNS = ["user_id", "household_id", "profile_id", "session_id", "device_id", "location_id"]
ENVELOPE_COLUMNS = [
    "event_id",
    "occurred_at", "occurred_date", "occurred_time", "occurred_hour",
    "received_at", "received_date", "received_time", "received_hour",
    *ID_COLUMNS,
]

# Payload fields per topic and how each is read:
#   text    the JSON string as sent        trim    text without surrounding white space
#   number  whole number (number or numeric string, rounded half away from zero)
#   flag    JSON true / false only         time    event time (see parse_event_time)
#   country '' becomes NULL, then upper-cased, not trimmed
#   json    nested value kept as JSON text
PAYLOADS: dict[str, list[tuple[str, str]]] = {
    SESSION: [
        ("content_id", "trim"), ("country", "country"), ("experiment_id", "trim"),
        ("variant", "trim"), ("start_ts", "time"), ("end_ts", "time"),
        ("duration_sec", "number"), ("playhead_sec", "number"),
        ("avg_bitrate_kbps", "number"), ("rebuffer_count", "number"),
        ("rebuffer_sec", "number"), ("join_time_ms", "number"),
        ("network_type", "text"), ("device_model", "text"),
    ],
    SEARCH: [
        ("query", "text"), ("results_returned", "number"),
        ("clicked_content_id", "trim"), ("latency_ms", "number"),
    ],
    BROWSE: [
        ("surface", "text"), ("view_type", "text"), ("nav_action", "text"),
        ("rail_id", "trim"), ("position", "number"), ("impression_value", "number"),
    ],
    TILE: [
        ("content_id", "trim"), ("tile_id", "trim"), ("row_id", "trim"),
        ("position", "number"), ("dwell_ms", "number"), ("preview_watch_ms", "number"),
        ("clicked", "flag"), ("conversion_flag", "flag"), ("conversion_latency_sec", "number"),
    ],
    COMMERCE: [
        ("flow_step", "text"), ("amount_cents", "number"), ("currency", "text"),
        ("plan_type", "text"), ("payment_method", "text"), ("promo_code", "text"),
        ("renewal_flag", "flag"), ("failure_reason", "text"),
    ],
    NOTIFICATION: [
        ("notif_id", "trim"), ("channel", "text"), ("template_id", "trim"),
        ("campaign_id", "trim"), ("sent_ts", "time"), ("opened_ts", "time"),
        ("cta_clicked", "flag"), ("content_targeted_id", "trim"),
    ],
    ENGAGEMENT: [
        ("content_id", "trim"), ("action", "text"), ("funnel_stage", "text"),
        ("playhead_sec", "number"), ("extra", "json"),
    ],
}


def latest_first() -> list[Column]:
    """Landing order, newest first: ingest time, partition, offset, message."""
    return [
        F.col("ingested_at").desc(), F.col("src_partition").desc(),
        F.col("src_offset").desc(), F.col("data").desc(),
    ]


def _read_field(doc: Column, name: str, kind: str, text: Column | None = None) -> Column:
    path = f"$.{name}"
    if kind == "text":
        c = J.text_field(doc, path)
    elif kind == "trim":
        c = J.trimmed_field(doc, path)
    elif kind == "number":
        c = J.number_field(doc, path)
    elif kind == "flag":
        c = J.boolean_field(doc, path)
    elif kind == "time":
        c = J.time_field(doc, path)
    elif kind == "country":
        c = F.upper(F.nullif(J.text_field(doc, path), F.lit("")))
    elif kind == "json":
        # Cut from the message text, so the nested value keeps the sender's
        # key order (the VARIANT form sorts object keys).
        as_variant = J.json_text_field(doc, path)
        if text is not None:
            # Strings come back unquoted from the text path; keep those as JSON.
            is_string = F.startswith(as_variant, F.lit('"'))
            c = F.when(is_string, as_variant).when(as_variant.isNotNull(), F.get_json_object(text, path))
        else:
            c = as_variant
    else:
        raise ValueError(kind)
    return c.alias(name)


def payload_columns(topic: str) -> list[str]:
    return [name for name, _ in PAYLOADS[topic]]


def silver_columns(topic: str) -> list[str]:
    cols = ENVELOPE_COLUMNS + payload_columns(topic)
    if topic == ENGAGEMENT:
        cols.append("play_source")
    return cols


def usable_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that can become events, with ``_doc`` and ``event_id``."""
    return (
        with_parsed(bronze)
        .where(F.col("_doc").isNotNull() & J.is_object_text(F.col("_text")))
        .withColumn("event_id", event_id_of(F.col("_doc")))
        .where(F.col("event_id") != "")
    )


def envelope(usable: DataFrame, topic: str | None = None) -> DataFrame:
    """Typed columns of usable rows: the envelope, plus the payload of
    ``topic`` when given. Keeps the bronze metadata used for dedup."""
    doc = F.col("_doc")
    occurred = parse_event_time(J.string_typed_field(doc, "$.occurred_at"))
    text = F.col("_text")
    payload = [_read_field(doc, n, k, text) for n, k in PAYLOADS[topic]] if topic else []
    return (
        usable.select(
            "src_topic", "src_partition", "src_offset", "data",
            F.col("ingested_at"), "event_id",
            occurred.alias("occurred_at"),
            *[J.trimmed_field(doc, f"$.{c}").alias(c) for c in ID_COLUMNS],
            *payload,
        )
        .select(
            "*",
            *clock_columns(F.col("occurred_at"), "occurred"),
            F.col("ingested_at").alias("received_at"),
            *clock_columns(F.col("ingested_at"), "received"),
        )
    )


def passes_late_gate(max_lag_hours: float = 6.0) -> Column:
    """Lateness gate: occurred_at no earlier than ingest time minus the lag
    (inclusive). NULL times fail; future times pass."""
    lag = F.make_dt_interval(secs=F.lit(max_lag_hours * 3600.0))
    return F.coalesce(F.col("occurred_at") >= F.col("ingested_at") - lag, F.lit(False))


def latest_events(bronze: DataFrame, topic: str | None = None, gate: bool = False) -> DataFrame:
    """The typed columns (see ``envelope``) of one usable row per (topic, event_id): the
    latest-landed one, or with ``gate`` the latest of those that pass the lateness gate."""
    rows = usable_rows(bronze)
    if gate:
        rows = rows.withColumn("occurred_at", J.time_field(F.col("_doc"), "$.occurred_at")).where(passes_late_gate())
    latest = latest_per_key(rows.select(*BRONZE_COLUMNS, "event_id"), ["src_topic", "event_id"], latest_first())
    return envelope(with_parsed(latest, known_valid=True), topic)


def silver_envelope(bronze: DataFrame, gate: bool = False) -> DataFrame:
    """Shared silver columns for every topic in ``bronze``; one row per
    (src_topic, event_id). With ``gate`` the lateness gate runs first."""
    return latest_events(bronze, gate=gate).select("src_topic", *ENVELOPE_COLUMNS)


def silver_events(bronze: DataFrame, topic: str, gate: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """The typed, de-duplicated silver table of one topic (engagements come
    with a NULL ``play_source``; attribution fills it). ``also`` names bronze
    metadata to keep beside the silver columns."""
    out = latest_events(bronze.where(F.col("src_topic") == topic), topic, gate)
    if topic == ENGAGEMENT:
        out = out.withColumn("play_source", F.lit(None).cast("string"))
    return out.select(*silver_columns(topic), *also)


def is_play(action: Column | None = None, stage: Column | None = None) -> Column:
    """A play: action exactly 'play' or funnel stage exactly 'conversion'."""
    action = F.col("action") if action is None else action
    stage = F.col("funnel_stage") if stage is None else stage
    return F.coalesce((action == "play") | (stage == "conversion"), F.lit(False))


def silver_schema(spark, topic: str):
    """The schema of a silver table (planned over an empty bronze frame)."""
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    return silver_events(empty, topic).schema
