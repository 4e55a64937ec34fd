"""Team-match rows: each match seen from both sides, from one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def team_match_rows(fixtures: DataFrame) -> DataFrame:
    """One row per (match, side) from a fact_fixtures-shaped frame.

    Columns: fixture_id, gameweek_id, kickoff_ts, is_finished, team_id,
    opponent_team_id, is_home, goals_for, goals_against, difficulty. The two
    sides come from ``inline`` of a two-element array, so the fixtures are
    scanned once rather than once per side as a union would.
    """
    def side(home: bool):
        me, them = ("home", "away") if home else ("away", "home")
        return F.struct(
            F.col("fixture_id").alias("fixture_id"),
            F.col("gameweek_id").alias("gameweek_id"),
            F.col("kickoff_ts").alias("kickoff_ts"),
            F.col("is_finished").alias("is_finished"),
            F.col(f"{me}_team_id").alias("team_id"),
            F.col(f"{them}_team_id").alias("opponent_team_id"),
            F.lit(home).alias("is_home"),
            F.col(f"{me}_score").alias("goals_for"),
            F.col(f"{them}_score").alias("goals_against"),
            F.col(f"{me}_difficulty").alias("difficulty"),
        )

    return fixtures.select(F.inline(F.array(side(True), side(False))))


def result_points(goals_for, goals_against, win: int = 3, draw: int = 1):
    """Points of one side: win, draw or 0; 0 when a score is NULL."""
    return (
        F.when(goals_for > goals_against, F.lit(win))
        .when(goals_for == goals_against, F.lit(draw))
        .otherwise(F.lit(0))
        .cast("long")
    )
