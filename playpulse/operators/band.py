"""Band joins: equal keys plus a time band, as a bucketed equi-join.

A plain equi-join on the keys with the band as a residual filter compares
every pair of rows that share a key, which is quadratic in a hot key. Here
the key is extended by a time bucket of width ``before + after``: each right
row is filed under the (at most two) buckets its band can reach, each left
row looks in its own bucket only. The pairs found are exactly those of the
plain band join - each once - while a hot key is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.operators.keys import spread_null_key

_NO_BUCKET = -(2**62)


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    before_s: float,
    after_s: float,
    how: str = "left",
    left_row_id: str | None = None,
) -> DataFrame:
    """Pairs (l, r) with equal keys (NULL never equal) and
    ``l.left_ts - before_s <= r.right_ts <= l.left_ts + after_s``.

    ``how`` is 'left' (unmatched left rows kept once, right columns NULL) or
    'inner'. Column names of the two sides must not clash. ``left_row_id``
    names a unique left column used to spread NULL-keyed left rows.
    """
    width = max(int(round((before_s + after_s) * 1_000_000)), 1)
    before = int(round(before_s * 1_000_000))
    after = int(round(after_s * 1_000_000))
    ks = [f"_bk{i}" for i in range(len(left_keys))]

    r = right
    for c in right_keys:
        r = r.where(F.col(c).isNotNull())
    rt = F.unix_micros(F.col(right_ts))
    r = r.where(rt.isNotNull()).withColumn(
        "_bb",
        F.array_distinct(F.array(
            F.floor((rt - F.lit(after)) / F.lit(width)).cast("long"),
            F.floor((rt + F.lit(before)) / F.lit(width)).cast("long"),
        )),
    )
    r = r.select(
        "*", *[F.col(c).cast("string").alias(k) for c, k in zip(right_keys, ks)],
        F.explode("_bb").alias("_b"),
    ).drop("_bb")

    lt = F.unix_micros(F.col(left_ts))
    l = left
    for c, k in zip(left_keys, ks):
        key = F.col(c).cast("string")
        if left_row_id is not None and how == "left":
            key = spread_null_key(F.col(c), F.col(left_row_id))
        l = l.withColumn(k, key)
    l = l.withColumn(
        "_b", F.coalesce(F.floor(lt / F.lit(width)).cast("long"), F.lit(_NO_BUCKET))
    )
    cond = [l[k] == r[k] for k in ks] + [
        l["_b"] == r["_b"],
        r[right_ts] >= l[left_ts] - F.make_dt_interval(secs=F.lit(before_s)),
        r[right_ts] <= l[left_ts] + F.make_dt_interval(secs=F.lit(after_s)),
    ]
    joined = l.join(r, on=cond, how=how)
    return joined.drop(*[l[k] for k in ks], l["_b"], *[r[k] for k in ks], r["_b"])
