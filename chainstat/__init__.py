"""Scorecard analytics on Spark.

Loads hole-by-hole disc golf scorecards stored as JSON text, deduplicates them,
builds a star schema of courses, layouts, holes, players, teams, rounds and
throws, and computes dashboards, statistics, data-quality checks and page
extractions as DataFrame jobs.
"""

__all__ = ["schema", "session"]
