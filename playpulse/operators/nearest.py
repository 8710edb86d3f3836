"""First matching row at or after a time, within a horizon (as-of forward)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.operators.keys import spread_null_key

_BUCKET = 60 * 1_000_000


def first_within(
    left: DataFrame, left_keys: Sequence[str], left_ts: str, left_id: str,
    right: DataFrame, right_keys: Sequence[str], right_ts: str,
    horizon_s: int, out: str,
) -> DataFrame:
    """Adds ``out``: the earliest ``right_ts`` of a right row with equal keys
    (NULL never equal) in [left_ts, left_ts + horizon], or NULL.

    Minute buckets make it exact and skew-proof. Within the left row's own
    minute a running minimum over (keys, minute) finds the first right time
    at or after it; for later minutes the per-(keys, minute) minimum of the
    right side - one row per key and minute, however hot the key - is scanned
    over the next ``ceil(horizon / 1 min)`` minutes by a range window.
    """
    span = -(-int(horizon_s) * 1_000_000 // _BUCKET)
    ks = [f"_nk{i}" for i in range(len(left_keys))]
    r = right.select(
        *[F.col(c).cast("string").alias(k) for c, k in zip(right_keys, ks)],
        F.col(right_ts).alias("_t"),
    ).where(F.col("_t").isNotNull())
    for k in ks:
        r = r.where(F.col(k).isNotNull())
    r = r.withColumn("_h", F.floor(F.unix_micros("_t") / F.lit(_BUCKET)).cast("long"))

    l = left.select(
        F.col(left_id).alias("_id"),
        *[spread_null_key(F.col(c), F.col(left_id)).alias(k) for c, k in zip(left_keys, ks)],
        F.col(left_ts).alias("_t"),
    ).where(F.col("_t").isNotNull())
    l = l.withColumn("_h", F.floor(F.unix_micros("_t") / F.lit(_BUCKET)).cast("long"))

    # Same minute: union both sides; at equal times the left row sorts first so
    # a right row at exactly left_ts counts.
    both = l.select("_id", *ks, "_t", "_h", F.lit(0).alias("_side")).unionByName(
        r.select(F.lit(None).cast(left.schema[left_id].dataType).alias("_id"),
                 *ks, "_t", "_h", F.lit(1).alias("_side"))
    )
    ahead = Window.partitionBy(*ks, "_h").orderBy("_t", "_side").rowsBetween(0, Window.unboundedFollowing)
    same_hour = (
        both.withColumn("_first", F.min(F.when(F.col("_side") == 1, F.col("_t"))).over(ahead))
        .where(F.col("_side") == 0)
        .select("_id", *ks, "_t", "_h", "_first")
    )

    # Later minutes: minimum per (keys, minute), scanned over the next `span` minutes.
    per_hour = r.groupBy(*ks, "_h").agg(F.min("_t").alias("_m"))
    asks = l.select(*ks, "_h").distinct().withColumn("_m", F.lit(None).cast("timestamp"))
    later_w = Window.partitionBy(*ks).orderBy("_h").rangeBetween(1, span)
    later = (
        per_hour.unionByName(asks)
        .groupBy(*ks, "_h").agg(F.min("_m").alias("_m"))
        .withColumn("_later", F.min("_m").over(later_w))
        .select(*ks, "_h", "_later")
    )
    found = same_hour.join(later, on=[*ks, "_h"], how="left")
    limit = F.col("_t") + F.make_dt_interval(secs=F.lit(float(horizon_s)))
    first = F.coalesce(F.col("_first"), F.col("_later"))
    found = found.select(F.col("_id"), F.when(first <= limit, first).alias(out))
    return left.join(found, left[left_id] == found["_id"], "left").drop("_id")
