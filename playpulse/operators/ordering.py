"""Numbering rows of a group in time order without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_time_order(df: DataFrame, groups: Sequence[str], ts: str, tie: str,
                         out: str = "seq", bucket: str = "minute") -> DataFrame:
    """Adds ``out`` = 1, 2, ... within each group (NULL keys form a group) by
    ``ts`` ascending, NULL times last, ties by ``tie`` ascending.

    Rows are numbered within (group, time bucket) and shifted by the number of
    rows in the group's earlier buckets; the shift comes from per-bucket
    counts, so a group with a long history is split across many tasks and
    only its bucket counts are ever gathered together. NULL-time rows are
    bucketed by the first characters of ``tie``, which keeps their order.
    """
    groups = list(groups)
    t = F.col(ts)
    b = df.withColumn("_nb_time", F.date_trunc(bucket, t)).withColumn(
        "_nb_tie", F.when(t.isNull(), F.substring(F.col(tie).cast("string"), 1, 2))
    )
    bucket_cols = ["_nb_time", "_nb_tie"]
    counts = b.groupBy(*groups, *bucket_cols).agg(F.count(F.lit(1)).alias("_nb_n"))
    earlier = Window.partitionBy(*groups).orderBy(
        F.col("_nb_time").asc_nulls_last(), F.col("_nb_tie").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_nb_off", F.coalesce(F.sum("_nb_n").over(earlier), F.lit(0))
    ).drop("_nb_n")
    within = Window.partitionBy(*groups, *bucket_cols).orderBy(
        t.asc_nulls_last(), F.col(tie).asc_nulls_last()
    )
    numbered = b.withColumn("_nb_rn", F.row_number().over(within))
    keys = [*groups, *bucket_cols]
    cond = [numbered[k].eqNullSafe(offsets[k]) for k in keys]
    joined = numbered.join(offsets, on=cond, how="inner")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (offsets["_nb_off"] + numbered["_nb_rn"]).cast("long").alias(out),
    )
