"""Staging: select, rename and cast raw columns; every row is kept.

Casts run with ANSI semantics, so a value that does not cast fails the job
instead of turning into NULL. Text stamps are read as UTC (see
``leaguelake.session.use_utc``); names and texts pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _project(df: DataFrame, spec) -> DataFrame:
    """spec: (output name, raw name, Spark type) in output order."""
    return df.select(*[F.col(src).cast(typ).alias(out) for out, src, typ in spec])


TEAM_COLUMNS = [
    ("team_id", "id", "long"),
    ("team_name", "name", "string"),
    ("team_short_name", "short_name", "string"),
    ("strength", "strength", "long"),
    ("strength_overall_home", "strength_overall_home", "long"),
    ("strength_overall_away", "strength_overall_away", "long"),
    ("strength_attack_home", "strength_attack_home", "long"),
    ("strength_attack_away", "strength_attack_away", "long"),
    ("strength_defence_home", "strength_defence_home", "long"),
    ("strength_defence_away", "strength_defence_away", "long"),
    ("team_code", "code", "long"),
    ("pulse_id", "pulse_id", "long"),
    ("loaded_at", "extraction_timestamp", "timestamp"),
]

PLAYER_COLUMNS = [
    ("player_id", "id", "long"),
    ("player_code", "code", "long"),
    ("first_name", "first_name", "string"),
    ("second_name", "second_name", "string"),
    ("player_name", "web_name", "string"),
    ("position_id", "element_type", "long"),
    ("team_id", "team", "long"),
    ("team_code", "team_code", "long"),
    ("player_region", "region", "long"),
    ("birth_date", "birth_date", "date"),
    ("team_join_date", "team_join_date", "timestamp"),
    ("squad_number", "squad_number", "long"),
    ("photo", "photo", "string"),
    ("corners_indirect_fk_order", "corners_and_indirect_freekicks_order", "long"),
    ("corners_indirect_fk_text", "corners_and_indirect_freekicks_text", "string"),
    ("direct_fk_order", "direct_freekicks_order", "long"),
    ("direct_fk_text", "direct_freekicks_text", "string"),
    ("penalties_order", "penalties_order", "long"),
    ("penalties_text", "penalties_text", "string"),
    ("loaded_at", "extraction_timestamp", "timestamp"),
]

POSITION_COLUMNS = [
    ("position_id", "id", "long"),
    ("singular_name", "singular_name", "string"),
    ("singular_name_short", "singular_name_short", "string"),
    ("plural_name", "plural_name", "string"),
    ("plural_name_short", "plural_name_short", "string"),
    ("squad_min_play", "squad_min_play", "long"),
    ("squad_max_play", "squad_max_play", "long"),
    ("loaded_at", "extraction_timestamp", "timestamp"),
]

GAMEWEEK_COLUMNS = [
    ("gameweek_id", "id", "long"),
    ("gameweek_name", "name", "string"),
    ("deadline_time", "deadline_time", "timestamp"),
    ("deadline_time_epoch", "deadline_time_epoch", "long"),
    ("loaded_at", "extraction_timestamp", "timestamp"),
]

FIXTURE_COLUMNS = [
    ("fixture_id", "id", "long"),
    ("gameweek_id", "event", "long"),
    ("home_team_id", "team_h", "long"),
    ("away_team_id", "team_a", "long"),
    ("kickoff_ts", "kickoff_time", "timestamp"),
    ("home_score", "team_h_score", "long"),
    ("away_score", "team_a_score", "long"),
    ("home_difficulty", "team_h_difficulty", "long"),
    ("away_difficulty", "team_a_difficulty", "long"),
    ("is_finished", "finished", "boolean"),
    ("loaded_at", "extraction_timestamp", "timestamp"),
]

# From a flat raw_weekly_stats row (keys plus the stats fields under raw names).
WEEKLY_STATS_COLUMNS = [
    ("gameweek_id", "gameweek_id", "long"),
    ("player_id", "player_id", "long"),
    ("minutes", "minutes", "long"),
    ("goals", "goals_scored", "long"),
    ("assists", "assists", "long"),
    ("clean_sheets", "clean_sheets", "long"),
    ("goals_conceded", "goals_conceded", "long"),
    ("own_goals", "own_goals", "long"),
    ("penalties_saved", "penalties_saved", "long"),
    ("penalties_missed", "penalties_missed", "long"),
    ("yellow_cards", "yellow_cards", "long"),
    ("red_cards", "red_cards", "long"),
    ("saves", "saves", "long"),
    ("bonus", "bonus", "long"),
    ("bps", "bps", "long"),
    ("total_points", "total_points", "long"),
    ("influence_score", "influence", "double"),
    ("creativity_score", "creativity", "double"),
    ("threat_score", "threat", "double"),
    ("ict_score", "ict_index", "double"),
    ("clearances_blocks_interceptions", "clearances_blocks_interceptions", "long"),
    ("recoveries", "recoveries", "long"),
    ("tackles", "tackles", "long"),
    ("defensive_contribution", "defensive_contribution", "long"),
    ("expected_goals", "expected_goals", "double"),
    ("expected_assists", "expected_assists", "double"),
    ("expected_goal_involvements", "expected_goal_involvements", "double"),
    ("expected_goals_conceded", "expected_goals_conceded", "double"),
    ("in_dreamteam", "in_dreamteam", "boolean"),
    ("loaded_at", "extraction_timestamp", "timestamp"),
]


def stg_static_teams(raw: DataFrame) -> DataFrame:
    return _project(raw, TEAM_COLUMNS)


def stg_static_players(raw: DataFrame) -> DataFrame:
    return _project(raw, PLAYER_COLUMNS)


def stg_static_positions(raw: DataFrame) -> DataFrame:
    return _project(raw, POSITION_COLUMNS)


def stg_static_gameweeks(raw: DataFrame) -> DataFrame:
    return _project(raw, GAMEWEEK_COLUMNS)


def stg_fact_fixtures(raw: DataFrame) -> DataFrame:
    return _project(raw, FIXTURE_COLUMNS)


def stg_fact_weekly_stats(raw_weekly_stats: DataFrame) -> DataFrame:
    """Two keys and the stats the models use, from flat raw_weekly_stats rows."""
    return _project(raw_weekly_stats, WEEKLY_STATS_COLUMNS)
