"""Silver tables against the reference SQL that rebuilds them from bronze."""

import duckdb
import pyarrow as pa
import pytest

from conftest import data_dir
from playpulse import queries as Q
from playpulse.plans.sql import over_bronze
from playpulse.sources.topics import TOPICS
from sql_check import assert_same, rows_of_duck, rows_of_spark


def bronze_con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TOPICS:
        con.execute(f"CREATE VIEW {t.raw_table} AS SELECT * FROM read_parquet('{folder}/{t.raw_table}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("table", [t.silver for t in TOPICS])
def test_silver_matches_reference_sql(spark, folder, table):
    df = getattr(Q, table)(spark, data_dir(folder))
    cols = df.columns
    want = rows_of_duck(bronze_con(data_dir(folder)), over_bronze(f"SELECT * FROM {table}"), cols)
    assert_same(rows_of_spark(df, cols), want)


READS_KPI = {"micro_intent": ["micro_intent_by_surface"],
             "friction_adjusted_cvr": ["friction_cvr_trend", "friction_trend", "surface_breakdown"],
             "discovery_funnel": ["funnel_trend", "funnel_summary", "leading_surfaces", "best_slots", "best_slots_summary"],
             "exposure_decay": ["exposure_summary"], "time_to_value": ["time_to_value_summary"],
             "slot_quality": ["slot_scorecard", "slot_scorecard_summary", "headline_kpis"]}
