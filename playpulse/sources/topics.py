"""The seven event topics and the names each layer gives them."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Topic:
    topic: str          # message topic
    bronze: str         # bronze table name
    raw_table: str      # bronze table file name
    landing_file: str   # NDJSON landing file name, without extension
    silver: str         # silver table name
    policy: str         # retention policy table name


# Names of the seven topics in each layer, in the order the refinement job
# merges them (engagements last, so attribution sees the other six).
TOPICS = (
    Topic("behav.stream_session", "STREAM_SESSION_RAW", "stream_session_raw",
          "bronze_stream_session", "silver_sessions", "STREAM_SESSION"),
    Topic("behav.search", "SEARCH_RAW", "search_raw",
          "bronze_search_event", "silver_searches", "SEARCH_EVENT"),
    Topic("behav.browse", "BROWSE_RAW", "browse_raw",
          "bronze_browse_event", "silver_browses", "BROWSE_EVENT"),
    Topic("behav.tile_impression", "TILE_IMPR_RAW", "tile_impr_raw",
          "bronze_tile_impression", "silver_tiles", "TILE_IMPRESSION"),
    Topic("behav.commerce", "COMMERCE_RAW", "commerce_raw",
          "bronze_commerce_event", "silver_commerce", "COMMERCE_EVENT"),
    Topic("behav.notification", "NOTIFICATION_RAW", "notification_raw",
          "bronze_notification_event", "silver_notifications", "NOTIFICATION_EVENT"),
    Topic("behav.engagement", "ENGAGEMENT_RAW", "engagement_raw",
          "bronze_engagement_event", "silver_engagements", "ENGAGEMENT_EVENT"),
)

BY_TOPIC = {t.topic: t for t in TOPICS}
BY_RAW = {t.raw_table: t for t in TOPICS}
BY_SILVER = {t.silver: t for t in TOPICS}
BY_POLICY = {t.policy: t for t in TOPICS}
BY_LANDING_FILE = {t.landing_file: t for t in TOPICS}

SESSION, SEARCH, BROWSE, TILE, COMMERCE, NOTIFICATION, ENGAGEMENT = (t.topic for t in TOPICS)
