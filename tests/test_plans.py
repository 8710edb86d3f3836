"""Plan shape: the jobs stay in the JVM and never compare all pairs."""

import pytest

from conftest import data_dir
from playpulse import queries as Q
from playpulse.plans import kpi, silver
from playpulse.sources.bronze import read_topic
from playpulse.sources.topics import BROWSE, TILE

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
NAMES = ["silver_envelope", "attribute_play_source", "exposure_sequence", "tile_browse_pairs",
         "discovery_funnel", "notification_to_play", "notification_to_play_nearest",
         "friction_heatmap", "friction_adjusted_cvr", "time_to_value", "slot_quality",
         "renewal_cohort", "headline_kpis", "wide_session"]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_or_pairwise_operators(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def silver_tables(spark):
    return [silver.silver_events(read_topic(spark, data_dir("sf0.001"), t), t) for t in (TILE, BROWSE)]


def test_events_are_typed_after_the_shuffle(spark):
    """Landed rows go through the shuffle once, without columns that repeat their text."""
    plan = silver_tables(spark)[0]._jdf.queryExecution().optimizedPlan().toString()
    before = plan[plan.index("Window ["):]
    assert "dwell_ms" in plan and "dwell_ms" not in before


def test_input_splits_are_not_sorted_to_find_the_latest_rows(spark):
    plan = silver_tables(spark)[0]._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "WindowGroupLimit" not in plan


def test_slot_quality_pairs_tiles_and_browses_once(spark):
    plan = kpi.slot_quality(*silver_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
