"""Retention policy: status and the purge of expired silver rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.sources.topics import BY_POLICY


def retention_status(policy: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Policy rows with calendar days (UTC) since the last cleanup."""
    days = F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_cleanup_ts")).cast("long")
    return policy.select(
        "table_name", "retention_days", "last_cleanup_ts",
        days.alias("days_since_cleanup"), "enabled",
    ).orderBy("table_name")


def expired(as_of: dt.date, retention_days) -> F.Column:
    """Rows older than the cutoff; NULL dates never expire."""
    cutoff = F.date_sub(F.lit(as_of), retention_days.cast("int"))
    return F.coalesce(F.col("occurred_date") < cutoff, F.lit(False))


def purge(table: DataFrame, as_of: dt.date, retention_days: int) -> DataFrame:
    """The rows of a silver table that survive the purge."""
    return table.where(~expired(as_of, F.lit(int(retention_days))))


def apply_retention(spark: SparkSession, policy: DataFrame, tables: Mapping[str, DataFrame],
                    as_of: dt.date) -> DataFrame:
    """Report of a purge: per policy row, the cutoff, rows deleted and kept.

    ``tables`` maps silver table names to their frames. Counting is one
    aggregate per table with the policy's retention as a scalar subquery, so
    nothing is collected. Disabled tables delete nothing.
    """
    parts = []
    for name, frame in tables.items():
        policy_name = next(p for p, t in BY_POLICY.items() if t.silver == name)
        row = policy.where(F.col("table_name") == policy_name)
        days = row.select(F.first("retention_days")).scalar()
        on = row.select(F.first("enabled")).scalar()
        gone = F.coalesce(on, F.lit(False)) & expired(as_of, days)
        parts.append(
            frame.agg(
                F.count_if(gone).alias("rows_deleted"),
                F.count_if(~gone).alias("rows_kept"),
            ).withColumn("table_name", F.lit(policy_name))
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return policy.join(counts, "table_name", "left").select(
        "table_name", "enabled", "retention_days",
        F.date_sub(F.lit(as_of), F.col("retention_days").cast("int")).alias("cutoff_date"),
        F.coalesce("rows_deleted", F.lit(0)).cast("long").alias("rows_deleted"),
        F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"),
    )


def stamp_policy(policy: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The policy after a purge: enabled tables get ``last_cleanup_ts = run_at``."""
    return policy.select(
        "table_name", "retention_days",
        F.when(F.col("enabled"), F.lit(run_at)).otherwise(F.col("last_cleanup_ts")).alias("last_cleanup_ts"),
        "enabled",
    )
