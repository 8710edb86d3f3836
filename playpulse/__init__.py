"""Clickstream analytics for a video-streaming service, built on Spark DataFrames.

Raw JSON events land in seven bronze tables (one per topic); the refinement jobs
turn them into typed, de-duplicated silver tables, attribute each engagement to
the search, notification or tile that led to it, and the gold layer builds a
star schema, ten KPIs and the dashboard's report frames.

Subpackages:

* ``functions``  - column expressions (JSON fields, event clocks, keys, ratios)
* ``sources``    - bronze tables, NDJSON landing files, topic messages
* ``operators``  - reusable relational building blocks (dedup, upsert, band and
  as-of joins, min-max scoring, time-ordered numbering)
* ``plans``      - the silver, attribution, gold, KPI and report jobs
* ``streaming``  - Structured Streaming landing, merge and live counts
"""

from playpulse.session import prepare_session, scratch_root

__all__ = ["prepare_session", "scratch_root"]
