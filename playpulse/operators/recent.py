"""Existence of recent evidence: an as-of lookup without a per-key window.

"Is there an evidence row with the same keys whose time lies in [t - w, t]?"
Evidence is first reduced to its earliest and latest time per key and time
bucket of width ``w`` (a partial aggregate, so a hot key costs one row per
bucket). For an event at ``t`` in bucket ``b``, evidence in ``b`` qualifies
exactly when its earliest time is <= t, and evidence in ``b - 1`` exactly when
its latest time is >= t - w; older buckets can never qualify. Each bucket row
therefore carries its own minimum and its predecessor's maximum, and one
equi-join on (keys, bucket) answers the question exactly, with inclusive
bounds. Work is spread by key *and* time, so no task holds a key's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.operators.keys import spread_null_key


def _bucket(micros, width: int):
    return F.floor(micros / F.lit(width)).cast("long")


def flag_recent_evidence(
    events: DataFrame,
    event_keys: Sequence[str],
    event_ts: str,
    evidence: DataFrame,
    evidence_keys: Sequence[str],
    evidence_ts: str,
    window_seconds: int,
    out: str,
    row_id: str = "event_id",
) -> DataFrame:
    """Adds boolean ``out`` to ``events``: true when some evidence row with
    equal keys (NULL never equal) has its time in [event_ts - w, event_ts]."""
    width = int(window_seconds) * 1_000_000
    ks = [f"_k{i}" for i in range(len(event_keys))]
    ev = evidence.select(
        *[F.col(c).cast("string").alias(k) for c, k in zip(evidence_keys, ks)],
        F.unix_micros(F.col(evidence_ts)).alias("_t"),
    ).where(F.col("_t").isNotNull())
    for k in ks:
        ev = ev.where(F.col(k).isNotNull())
    ev = ev.withColumn("_b", _bucket(F.col("_t"), width))
    per_bucket = ev.groupBy(*ks, "_b").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    own = per_bucket.select(*ks, "_b", "_lo", F.lit(None).cast("long").alias("_prev_hi"))
    nxt = per_bucket.select(
        *ks, (F.col("_b") + 1).alias("_b"), F.lit(None).cast("long").alias("_lo"),
        F.col("_hi").alias("_prev_hi"),
    )
    lookup = own.unionByName(nxt).groupBy(*ks, "_b").agg(
        F.min("_lo").alias("_lo"), F.max("_prev_hi").alias("_prev_hi")
    )

    t = F.unix_micros(F.col(event_ts))
    probe = events.withColumn("_t", t)
    for c, k in zip(event_keys, ks):
        probe = probe.withColumn(k, spread_null_key(F.col(c), F.col(row_id)))
    probe = probe.withColumn(
        "_b", F.coalesce(_bucket(F.col("_t"), width), F.lit(-(2**62)))
    )
    joined = probe.join(lookup, on=[*ks, "_b"], how="left")
    hit = F.col("_t").isNotNull() & (
        (F.col("_lo") <= F.col("_t")) | (F.col("_prev_hi") >= F.col("_t") - F.lit(width))
    )
    return joined.withColumn(out, F.coalesce(hit, F.lit(False))).drop(
        *ks, "_b", "_t", "_lo", "_prev_hi"
    )
