"""Play-source attribution: which search, notification or tile led to each
engagement.

For an engagement of user ``u`` at time ``t`` the label is the first rule that
holds (bounds inclusive, session ignored, NULL users, content or times never
match):

1. ``home_row``      its ``extra.source`` is exactly the string 'tile_click';
2. ``search``        a search by ``u`` that clicked this content in [t - 1 min, t];
3. ``notification``  a notification to ``u`` with its call to action clicked,
   sent in [t - 6 h, t];
4. ``browse_row``    a clicked tile of ``u`` in [t - 1 min, t], any content;
5. ``unknown``       otherwise.

Each rule is an exact as-of existence test (see ``operators.recent``), so a
user with a long history never forms one big group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.operators.recent import flag_recent_evidence

SEARCH_WINDOW_S = 60
NOTIFICATION_WINDOW_S = 6 * 3600
TILE_WINDOW_S = 60

LABELS = ("home_row", "search", "notification", "browse_row", "unknown")


def tile_click_source(extra: Column) -> Column:
    """True when the JSON text ``extra`` is an object whose ``source`` is
    exactly the string 'tile_click'."""
    src = F.try_variant_get(F.try_parse_json(extra), "$.source", "variant")
    return F.coalesce(F.to_json(src) == F.lit('"tile_click"'), F.lit(False))


def label_engagements(engagements: DataFrame, searches: DataFrame,
                      notifications: DataFrame, tiles: DataFrame) -> DataFrame:
    """``engagements`` with ``play_source`` set by the rules, every row and
    action labelled. Other columns pass through unchanged."""
    base = engagements.drop("play_source") if "play_source" in engagements.columns else engagements
    e = flag_recent_evidence(
        base, ["user_id", "content_id"], "occurred_at",
        searches, ["user_id", "clicked_content_id"], "occurred_at",
        SEARCH_WINDOW_S, "_by_search",
    )
    e = flag_recent_evidence(
        e, ["user_id"], "occurred_at",
        notifications.where(F.col("cta_clicked")), ["user_id"], "sent_ts",
        NOTIFICATION_WINDOW_S, "_by_notification",
    )
    e = flag_recent_evidence(
        e, ["user_id"], "occurred_at",
        tiles.where(F.col("clicked")), ["user_id"], "occurred_at",
        TILE_WINDOW_S, "_by_tile",
    )
    label = (
        F.when(tile_click_source(F.col("extra")), F.lit("home_row"))
        .when(F.col("_by_search"), F.lit("search"))
        .when(F.col("_by_notification"), F.lit("notification"))
        .when(F.col("_by_tile"), F.lit("browse_row"))
        .otherwise(F.lit("unknown"))
    )
    return e.withColumn("play_source", label).drop("_by_search", "_by_notification", "_by_tile")


def needs_label(stored: Column) -> Column:
    """A stored label is open for (re)attribution when NULL or 'unknown'."""
    return stored.isNull() | (stored == "unknown")


def reattribute(engagements: DataFrame, searches: DataFrame, notifications: DataFrame,
                tiles: DataFrame, since: Column | None = None) -> DataFrame:
    """Relabel rows whose stored ``play_source`` is NULL or 'unknown' (and,
    with ``since``, that were received at or after it); real labels stay.

    Adds ``changed``: whether the label differs from the stored one. Only the
    open rows go through the attribution joins.
    """
    open_rows = needs_label(F.col("play_source"))
    if since is not None:
        open_rows = open_rows & (F.col("received_at") >= since)
    marked = engagements.withColumn("_open", F.coalesce(open_rows, F.lit(False)))
    todo = marked.where(F.col("_open")).withColumn("_stored", F.col("play_source"))
    done = marked.where(~F.col("_open")).withColumn("_stored", F.col("play_source"))
    relabelled = label_engagements(todo, searches, notifications, tiles)
    out = relabelled.unionByName(done.select(*relabelled.columns))
    changed = ~F.col("play_source").eqNullSafe(F.col("_stored"))
    return out.withColumn("changed", changed).drop("_open", "_stored")
