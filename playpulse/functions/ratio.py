"""Rounded ratios that agree across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_ratio(n: Column, d: Column, places: int = 4, scale: int = 1) -> Column:
    """``scale·n/d`` of non-negative whole counts, rounded half up to ``places``.

    Computed in integers, ``(2·s·n·10^p + d) div (2·d) / 10^p``, so the
    rounding is exact; NULL when ``d`` is 0 or NULL.
    """
    f = 10**places
    num = n.cast("long") * (2 * scale * f) + d.cast("long")
    return F.when(d != 0, (F.floor(num / (d.cast("long") * 2)) / f).cast("double"))


def round_half_up(x: Column, places: int) -> Column:
    """Round a double half away from zero (through decimal, so 0.125 → 0.13)."""
    return F.round(x.cast("decimal(38,12)"), places).cast("double")


def safe_div(n: Column, d: Column) -> Column:
    """``n / d`` as a double; NULL when ``d`` is 0 or NULL."""
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def flag(c: Column) -> Column:
    """1 when a boolean is true, 0 when false or NULL."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0))
