"""Join-key helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread_null_key(key: Column, salt: Column) -> Column:
    """A join key on which NULL matches nothing yet does not pile up.

    Outer and left joins must keep rows whose key is NULL, and a hash shuffle
    sends every such row to one task. Replacing NULL by a per-row value that
    no real key can equal (it starts with U+0000) spreads them out while they
    still find no partner.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), salt.cast("string")))
