"""Reference SQL (DuckDB dialect) for the jobs, used by the tests.

``silver_from_bronze`` is a list of common table expressions that rebuilds
the silver tables (``silver_sessions`` ... ``silver_engagements``) from the
bronze tables; the other statements read tables of those names and, through
``DEPENDS``, each other. Some report statements also read the tables in ``KPI_TABLES``,
which the caller provides. ``over_bronze`` joins everything into one statement
that reads only bronze.
"""

from __future__ import annotations

from importlib import resources

_FACTS = ["engagement", "tile_impression", "search", "notification", "commerce"]

# Statements each statement reads, besides the silver tables.
DEPENDS: dict[str, list[str]] = {
    "wide_session": ["fact_session", "dim_user", "dim_device", "dim_location", "dim_time"],
    **{f"wide_{f}": [f"fact_{f}", "dim_user", "dim_time"] for f in _FACTS},
    "date_bounds": ["dim_time"],
    "country_options": ["dim_user"],
    "report_periods": ["date_bounds"],
    "funnel_trend": ["dim_time"],
    "funnel_summary": ["funnel_trend"],
    "leading_surfaces": ["funnel_trend"],
    "best_slots": ["dim_time"],
    "best_slots_summary": ["best_slots"],
    "slot_scorecard_summary": ["slot_scorecard"],
    "micro_intent_by_surface": ["dim_time"],
    "time_to_value_summary": ["dim_time"],
    "recent_friction_rows": ["dim_time"],
    "friction_cvr_trend": ["recent_friction_rows"],
    "friction_trend": ["recent_friction_rows"],
    "surface_breakdown": ["recent_friction_rows"],
    "headline_kpis": ["wide_session", "wide_engagement", "dim_time"],
}


#: KPI results that some report statements read as tables.
KPI_TABLES = ("micro_intent", "friction_adjusted_cvr", "discovery_funnel", "exposure_decay", "time_to_value", "slot_quality")


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _body(name: str) -> str:
    return "\n".join(l for l in statement(name).splitlines() if not l.startswith("--"))


def with_dependencies(name: str) -> str:
    """The statement of ``name`` preceded by the statements it reads."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in DEPENDS.get(n, []):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    if not deps:
        return statement(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n) AS main"


def over_bronze(body: str) -> str:
    """``body`` (a statement over silver table names) as one statement over
    the bronze tables."""
    return f"WITH {_body('silver_from_bronze')}\nSELECT * FROM (\n{body}\n) AS result"
