"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order`` (give a total order).

    It is the row that no other precedes. Filtering on a row number instead would make
    Spark sort whole input splits before the shuffle as well; few keys repeat, so that
    drops next to nothing, and large splits spill to disk.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_preceded", F.lag(F.lit(True)).over(w))
        .where(F.col("_preceded").isNull())
        .drop("_preceded")
    )
