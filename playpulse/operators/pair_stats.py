"""Statistics over (left, right) pairs inside a forward time band, without
forming the pairs.

For left rows at ``s`` and right rows at ``t`` with equal keys, a pair is
``s <= t <= s + H`` with ``H`` a whole number of minutes. Work is done on a
minute grid: right rows are counted per (key, minute) - one row per key and
minute however hot the key is - and only the two edge minutes of a band are
resolved row by row, with running counts inside (key, minute) groups. The
interior of every band is a join of per-minute counts, bounded by minutes,
not by rows.

Outputs are the number of pairs per left row and, per left group, the
histogram of whole-minute differences ``minute(t) - minute(s)``, from which
exact medians and other order statistics follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.operators.band import band_join

_MIN = 60


def _minute(c: Column) -> Column:
    return F.date_trunc("minute", c)


def _edge_counts(probes: DataFrame, plays: DataFrame, ks: list[str], probe_first: bool) -> DataFrame:
    """Per probe (``_id``, ``_pt``), right rows in the probe's minute at or
    after it (``probe_first``) or at or before it (otherwise)."""
    p_side, r_side = (0, 1) if probe_first else (1, 0)
    both = probes.select("_id", *ks, F.col("_pt").alias("_t"), F.lit(p_side).alias("_side")).unionByName(
        plays.select(F.lit(None).cast(probes.schema["_id"].dataType).alias("_id"), *ks,
                     F.col("_rt").alias("_t"), F.lit(r_side).alias("_side"))
    )
    w = Window.partitionBy(*ks, _minute(F.col("_t"))).orderBy("_t", "_side")
    frame = (w.rowsBetween(0, Window.unboundedFollowing) if probe_first
             else w.rowsBetween(Window.unboundedPreceding, 0))
    is_right = F.when(F.col("_side") == r_side, 1).otherwise(0)
    return (both.withColumn("_n", F.sum(is_right).over(frame))
            .where(F.col("_side") == p_side).select("_id", "_n"))


def forward_band_stats(
    left: DataFrame, left_keys: Sequence[str], left_ts: str, left_id: str, group: Column,
    right: DataFrame, right_keys: Sequence[str], right_ts: str, horizon_minutes: int,
) -> tuple[DataFrame, DataFrame]:
    """Returns (``counts``, ``histogram``).

    ``counts``: every left row (all columns) plus ``pairs``, the number of
    right rows with equal keys (NULL never equal) in [left_ts, left_ts + H].
    ``histogram``: (``_group``, ``minutes``, ``pairs``) - pairs per value of
    ``group`` (a column of the left rows) and minute difference.
    """
    h = int(horizon_minutes)
    ks = [f"_pk{i}" for i in range(len(left_keys))]
    l = left.withColumn("_group", group)
    lk = l.select(
        F.col(left_id).alias("_id"), *[F.col(c).cast("string").alias(k) for c, k in zip(left_keys, ks)],
        F.col(left_ts).alias("_pt"), "_group",
    )
    for k in ks:
        lk = lk.where(F.col(k).isNotNull())
    lk = lk.where(F.col("_pt").isNotNull())
    r = right.select(*[F.col(c).cast("string").alias(k) for c, k in zip(right_keys, ks)],
                     F.col(right_ts).alias("_rt"))
    for k in ks:
        r = r.where(F.col(k).isNotNull())
    r = r.where(F.col("_rt").isNotNull())

    # Interior minutes 1 .. H-1 of every band: per-minute counts joined in a band.
    per_right = r.groupBy(*ks, _minute(F.col("_rt")).alias("_rm")).agg(F.count(F.lit(1)).alias("_rc"))
    per_left = lk.groupBy(*ks, _minute(F.col("_pt")).alias("_lm"), "_group").agg(
        F.count(F.lit(1)).alias("_lc"))
    rr = per_right.select(*[F.col(k).alias(f"r{k}") for k in ks], "_rm", "_rc")
    inner = band_join(per_left, rr, ks, [f"r{k}" for k in ks], "_lm", "_rm",
                      -_MIN, (h - 1) * _MIN, how="inner")
    diff = ((F.unix_seconds("_rm") - F.unix_seconds("_lm")) / _MIN).cast("long")
    interior_hist = inner.groupBy("_group", diff.alias("minutes")).agg(
        F.sum(F.col("_lc") * F.col("_rc")).alias("pairs"))
    interior = inner.groupBy(*ks, "_lm").agg(F.sum("_rc").alias("_mid"))

    # Edge minutes: the band's first minute from s on, its last up to s + H.
    first = _edge_counts(lk, r, ks, probe_first=True).withColumnRenamed("_n", "_first")
    ends = lk.withColumn("_pt", F.col("_pt") + F.make_dt_interval(mins=F.lit(h)))
    last = _edge_counts(ends, r, ks, probe_first=False).withColumnRenamed("_n", "_last")

    per_left_row = (
        lk.withColumn("_lm", _minute(F.col("_pt")))
        .join(interior, on=[*ks, "_lm"], how="left")
        .join(first, "_id", "left").join(last, "_id", "left")
        .select("_id", "_group",
                F.coalesce("_first", F.lit(0)).alias("_first"),
                F.coalesce("_mid", F.lit(0)).alias("_mid"),
                F.coalesce("_last", F.lit(0)).alias("_last"))
    )
    edge_hist = per_left_row.groupBy("_group").agg(
        F.sum("_first").alias("p0"), F.sum("_last").alias("pH")
    ).select("_group", F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("minutes"), F.col("p0").alias("pairs")),
        F.struct(F.lit(h).cast("long").alias("minutes"), F.col("pH").alias("pairs")),
    )).alias("e")).select("_group", "e.minutes", "e.pairs")
    histogram = (interior_hist.unionByName(edge_hist)
                 .groupBy("_group", "minutes").agg(F.sum("pairs").alias("pairs"))
                 .where(F.col("pairs") > 0))

    totals = per_left_row.select(
        "_id", (F.col("_first") + F.col("_mid") + F.col("_last")).alias("pairs"))
    counts = l.drop("_group").join(totals, l[left_id] == totals["_id"], "left").drop("_id").withColumn(
        "pairs", F.coalesce("pairs", F.lit(0)).cast("long"))
    return counts, histogram


def histogram_median(histogram: DataFrame, group: str = "_group", value: str = "minutes",
                     weight: str = "pairs") -> DataFrame:
    """Exact median per group of a weighted value histogram (mean of the two
    middle values for an even total). One row per value and group goes
    through a window, so the work is bounded by the number of values."""
    w_all = Window.partitionBy(group)
    w_run = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    h = (histogram.withColumn("_n", F.sum(weight).over(w_all))
         .withColumn("_cum", F.sum(weight).over(w_run))
         .withColumn("_prev", F.col("_cum") - F.col(weight)))
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    holds = lambda k: (F.col("_prev") < k) & (F.col("_cum") >= k)
    return h.groupBy(group).agg(
        ((F.max(F.when(holds(k1), F.col(value))) + F.max(F.when(holds(k2), F.col(value)))) / 2.0)
        .alias("median")
    )
