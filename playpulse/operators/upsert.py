"""Merge a batch into a table by key without a table format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           preserve: Sequence[str] = ()) -> DataFrame:
    """Rows of ``batch`` replace rows of ``target`` with equal ``keys``; the
    other target rows stay and new keys are inserted. No recency check.

    Columns in ``preserve`` keep the target's stored value on a match (the
    batch value is used for inserts). Both sides shuffle once on the keys.
    """
    keys = list(keys)
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    if preserve:
        stored = target.select(
            *keys, F.lit(True).alias("_matched"),
            *[F.col(c).alias(f"_stored_{c}") for c in preserve],
        )
        batch = batch.join(stored, on=keys, how="left")
        for c in preserve:
            batch = batch.withColumn(
                c, F.when(F.col("_matched"), F.col(f"_stored_{c}")).otherwise(F.col(c))
            )
        batch = batch.drop("_matched", *[f"_stored_{c}" for c in preserve])
    return kept.unionByName(batch.select(*target.columns))
