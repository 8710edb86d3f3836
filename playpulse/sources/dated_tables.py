"""Catalog tables stored by day, whose days are replaced one by one.

These are plain Spark tables partitioned by a date: a change rewrites the days that it
touches and leaves the files of all others alone. Changes are written to the shared
scratch folder first, since a table can't be overwritten by a query that reads it; if a
run stops in between, the same change can be applied again. The first rows of a new table
go there directly.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.session import scratch_root

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def staged(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """``rows`` written to the scratch folder and read back, by ``spark`` if given: a stream
    hands its batches over in a session of its own."""
    path = f"{scratch_root(rows.sparkSession)}/staged-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def on_days(column: str, days: Iterable[dt.date | None]) -> Column:
    """Whether ``column`` is one of ``days``, of which null may be one."""
    dates = [d for d in days if d is not None]
    found = F.col(column).isin(dates) if dates else F.lit(False)
    return F.coalesce(found, F.lit(False)) | (F.col(column).isNull() & F.lit(None in set(days)))


class DatedTables:
    """The tables of one database. Those with a column ``by``, a date, are partitioned by it;
    others are replaced as a whole, and so are all if ``by`` is None."""

    def __init__(self, spark: SparkSession, database: str, location: str, by: str | None = "occurred_date"):
        self.spark, self.database, self.by = spark, database, by
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        spark.conf.set(OVERWRITE_MODE, "dynamic")

    def path(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create(self, name: str, rows: DataFrame) -> None:
        """Creates the empty table for ``rows``, by day if they have the date column."""
        columns = [f for f in rows.schema if f.name != self.by] + [f for f in rows.schema if f.name == self.by]
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        parts = f"PARTITIONED BY (`{self.by}`)" if self.by in rows.columns else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.path(name)} ({fields}) USING parquet {parts}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.path(name))

    def days(self, name: str) -> list[dt.date | None]:
        """The days that the table holds, from the catalog."""
        values = [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.path(name)}").collect()]
        return [None if v == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(v) for v in values]

    def drop_days(self, name: str, days: Iterable[dt.date | None]) -> None:
        parts = ", ".join(f"PARTITION (`{self.by}`={'null' if d is None else repr(d.isoformat())})" for d in days)
        if parts:
            self.spark.sql(f"ALTER TABLE {self.path(name)} DROP IF EXISTS {parts}")

    def replace(self, name: str, rows: DataFrame, days: Iterable[dt.date | None] = ()) -> None:
        """Puts ``rows`` in place of what the table holds for their days, or in place of all
        if it has no days. ``days`` names further ones to clear."""
        is_new = not self.exists(name)
        self.create(name, rows)
        if not is_new:
            rows = staged(rows, self.spark)
        if self.by in rows.columns:
            days = () if is_new else days
            cleared = set(days) - {r[0] for r in rows.select(self.by).distinct().collect()} if days else ()
            rows = rows.hint("rebalance", self.by)
            self.drop_days(name, cleared)
        rows.select(*self.read(name).columns).write.mode("overwrite").insertInto(self.path(name))

    def replace_all(self, name: str, rows: DataFrame) -> None:
        """Puts ``rows`` in place of everything that the table holds."""
        by_day = self.by in rows.columns and self.exists(name)
        self.replace(name, rows, self.days(name) if by_day else ())
