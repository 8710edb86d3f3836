"""Surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c: Column) -> Column:
    """Lower-case hex MD5 of the value's UTF-8 text; NULL in, NULL out."""
    return F.md5(c.cast("string"))


def composite_key(a: Column, b: Column) -> Column:
    """MD5 of two values joined by '|'; NULL when either is NULL."""
    return F.md5(F.concat(a.cast("string"), F.lit("|"), b.cast("string")))


def hour_key(ts: Column) -> Column:
    """Key of the UTC hour of ``ts``, formatted 'YYYY-MM-DD HH:00:00 +00:00'."""
    return F.md5(F.date_format(ts, "yyyy-MM-dd HH:00:00 xxx"))
