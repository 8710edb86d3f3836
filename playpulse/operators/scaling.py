"""Weighted min-max scores with global bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[Column, Column]]:
    """Min and max of each column over all of ``df``, as constants.

    One aggregate job (partial per task, a single row at the end) computes
    all bounds; they enter the scoring plan as literals, so the bounded input
    is evaluated once more at most - no join, no single-partition window and
    no repeated subquery per bound.
    """
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                 *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    types = dict(df.dtypes)

    def lit(v, c):
        return F.lit(v).cast(types[c])

    return {c: (lit(row[f"lo_{c}"], c), lit(row[f"hi_{c}"], c)) for c in columns}


def minmax_term(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, or 0 unless ``hi > lo`` (NULL bounds give 0).

    A NULL ``x`` makes the term NULL only when the term is live."""
    live = F.coalesce(hi > lo, F.lit(False))
    return F.when(live, (x.cast("double") - lo.cast("double")) / (hi.cast("double") - lo.cast("double"))).otherwise(F.lit(0.0))


def weighted_score(terms: Sequence[tuple[float, Column, Column, Column]]) -> Column:
    """Sum of ``weight * minmax_term(x, lo, hi)`` over ``terms``."""
    total = None
    for w, x, lo, hi in terms:
        t = F.lit(float(w)) * minmax_term(x, lo, hi)
        total = t if total is None else total + t
    return total
