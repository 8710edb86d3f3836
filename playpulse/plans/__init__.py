"""The jobs: bronze checks, silver refinement, attribution, gold, KPIs, reports."""
