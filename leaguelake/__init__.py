"""leaguelake: fantasy-football league analytics as Spark DataFrame jobs.

The package reads the raw landing tables of a fantasy football game (teams,
players, positions, gameweeks, fixtures, live gameweek documents and the fetch
log), stages and types them into a star schema, and builds league, team and
player reports from Spark's own operators.

Layout:
    sources/    readers of raw tables and JSON payloads, and table sinks
    functions/  column expressions shared by the models (casts, flags, ratios)
    operators/  reusable DataFrame operators (newest fetch, match rows, graphs)
    plans/      the models: ingest, staging, star schema, marts, analytics, jobs
    streaming/  Structured Streaming jobs over landed live documents
"""

__all__ = ["session"]
