"""Bringing the stored facts up to date, day by day.

A digest of each day's rows, whatever their order, tells which days changed. Only those are
rewritten; running the refresh again writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.plans.jobs import STAR_TABLES, build_star
from playpulse.plans.operations import at_once
from playpulse.sources.dated_tables import DatedTables, on_days, staged

DAY = "day"
FACTS = [t for t in STAR_TABLES if t.startswith("fact_")]


def by_day(fact: DataFrame) -> DataFrame:
    """The fact with its UTC day; rows without a time have a null day."""
    return fact.withColumn(DAY, F.to_date("occurred_at"))


def digests(rows: DataFrame) -> DataFrame:
    """(day, rows, digest): sums of two hashes of each row. A row's nulls are hashed too, as
    hash functions pass over them."""
    columns = sorted(rows.columns)
    nulls = F.concat(*(F.isnull(c).cast("int").cast("string") for c in columns))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)"))
    return rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"), F.struct(total(1).alias("a"), total(2).alias("b")).alias("digest"))


def refresh_fact(tables: DatedTables, name: str, fact: DataFrame) -> DataFrame:
    """Stores the days of ``fact`` that differ from the stored ones and drops those without
    rows. Returns each day's rows before and after, and whether it changed."""
    rows = by_day(fact)
    tables.create(name, rows)
    rows = staged(rows)
    old, new = digests(tables.read(name)).alias("old"), digests(rows).alias("new")
    report = staged(old.join(new, F.col("old.day").eqNullSafe(F.col("new.day")), "full").select(
        F.lit(name).alias("table_name"), F.coalesce("new.day", "old.day").alias(DAY),
        F.coalesce("old.rows", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("new.rows", F.lit(0)).cast("long").alias("rows_after"),
        (~F.col("old.digest").eqNullSafe(F.col("new.digest"))).alias("changed")))
    changed = [r.day for r in report.where("changed").select(DAY).collect()]  # dates, not rows
    if changed:
        tables.replace(name, rows.where(on_days(DAY, changed)), changed)
    return report


def refresh_gold(tables: DatedTables, silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Refreshes the six facts from silver and rebuilds the five dimensions. One row per fact
    and day that has rows before or after."""
    star = build_star(silver_tables)
    at_once([lambda n=n: tables.replace(n, star[n]) for n in STAR_TABLES if n not in FACTS])
    reports = at_once([lambda n=n: refresh_fact(tables, n, star[n]) for n in FACTS])
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
