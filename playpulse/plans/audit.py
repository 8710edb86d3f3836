"""Audit of the landed messages, from topic to silver: what is repeated, missing, refused
or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.plans import silver
from playpulse.plans.messages import rejected_messages

PARTITION = ["src_topic", "src_partition"]
#: Offsets that are looked through in one piece for the first gap.
RANGE = 100_000


def first_gaps(offsets: DataFrame, size: int = RANGE) -> DataFrame:
    """The lowest missing offset of each partition, for partitions that miss some below
    their highest. ``offsets`` holds each one once.

    Offsets are counted in ranges; only the first range that is not full is put in order."""
    ranged = offsets.withColumn("part", F.floor(F.col("src_offset") / size))
    ranges = ranged.groupBy(*PARTITION, "part").agg(F.count(F.lit(1)).alias("n"))
    expected = F.row_number().over(Window.partitionBy(*PARTITION).orderBy("part")) - 1
    first = ranges.withColumn("expected", expected).where((F.col("part") != F.col("expected")) | (F.col("n") < size)).groupBy(
        *PARTITION).agg(F.min("expected").alias("part"))
    # In that range, an offset stands in its own place until the first is missing.
    inside = ranged.join(first, [*PARTITION, "part"])
    place = F.col("part") * size + F.row_number().over(Window.partitionBy(*PARTITION, "part").orderBy("src_offset")) - 1
    found = inside.withColumn("place", place).groupBy(*PARTITION).agg(
        F.min(F.when(F.col("place") != F.col("src_offset"), F.col("place"))).alias("gap"), F.max("place").alias("last"))
    return first.join(found, PARTITION, "left").select(
        *PARTITION, F.coalesce("gap", F.col("last") + 1, F.col("part") * size).alias("first_missing_offset"))


def landing_audit(bronze: DataFrame, max_lag_hours: float = 6.0) -> DataFrame:
    """One row per topic and partition: rows, distinct messages, missing and refused ones,
    and the events that reach silver or are dropped as late."""
    messages = bronze.groupBy(*PARTITION, "src_offset").agg(F.count(F.lit(1)).alias("rows"))
    landed = messages.groupBy(*PARTITION).agg(
        F.sum("rows").alias("landed_rows"), F.count(F.lit(1)).alias("messages"),
        (F.max("src_offset") + 1 - F.count(F.lit(1))).alias("missing_messages"))
    refused = rejected_messages(bronze).select(*PARTITION, "src_offset").distinct().groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("rejected_messages"))
    # An event counts in each partition that brought it, and is refined if any row was in time.
    seen = silver.envelope(silver.usable_rows(bronze)).groupBy("src_topic", "event_id").agg(
        F.max(silver.passes_late_gate(max_lag_hours)).alias("refined"), F.collect_set("src_partition").alias("partitions"))
    events = seen.select("src_topic", F.explode("partitions").alias("src_partition"), "refined").groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("refined").alias("refined_events"))
    gaps = first_gaps(messages.select(*PARTITION, "src_offset"))
    out = landed.join(gaps, PARTITION, "left").join(refused, PARTITION, "left").join(events, PARTITION, "left").fillna(
        0, ["rejected_messages", "events", "refined_events"])
    return out.select(
        *PARTITION, "landed_rows", "messages", "missing_messages",
        F.when(F.col("missing_messages") > 0, F.col("first_missing_offset")).cast("long").alias("first_missing_offset"),
        "rejected_messages", "events", "refined_events", (F.col("events") - F.col("refined_events")).alias("late_events"))
