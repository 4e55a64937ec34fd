"""Star schema: four dimensions and two facts over the staged tables.

Dimensions hold the current state only, keyed by natural ids; nothing enforces
the keys, so a repeated id stays repeated. ``Warehouse`` wires raw tables
through staging into these models lazily, so one query plan reads only the
raw columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.plans import ingest, staging
from leaguelake.sources.raw import RawTables

DIM_PLAYER_COLUMNS = [
    "player_id", "player_code", "team_id", "position_id", "player_name", "first_name",
    "second_name", "player_region", "birth_date", "squad_number", "photo",
    "corners_indirect_fk_order", "corners_indirect_fk_text", "direct_fk_order",
    "direct_fk_text", "penalties_order", "penalties_text", "loaded_at",
]

# Player attributes copied into the weekly fact.
PLAYER_FACT_COLUMNS = [
    "corners_indirect_fk_order", "corners_indirect_fk_text", "direct_fk_order",
    "direct_fk_text", "penalties_order", "penalties_text",
]

FACT_WEEKLY_COLUMNS = [
    "gameweek_id", "player_id", "team_id", "position_id", "minutes", "goals", "assists",
    "clean_sheets", "goals_conceded", "own_goals", "penalties_saved", "penalties_missed",
    "yellow_cards", "red_cards", "saves", "bonus", "bps", "xg", "xa", "xgi", "xgc",
    "influence_score", "creativity_score", "threat_score", "clearances_blocks_interceptions",
    "recoveries", "tackles", "defensive_contribution", "total_points", "in_dreamteam",
    *PLAYER_FACT_COLUMNS, "loaded_at",
]


def dim_team(stg_teams: DataFrame) -> DataFrame:
    return stg_teams.select([c for c, _, _ in staging.TEAM_COLUMNS])


def dim_player(stg_players: DataFrame) -> DataFrame:
    """Staged players reordered, without team_code and team_join_date."""
    return stg_players.select(*DIM_PLAYER_COLUMNS)


def dim_position(stg_positions: DataFrame) -> DataFrame:
    return stg_positions.select([c for c, _, _ in staging.POSITION_COLUMNS])


def dim_gameweek(stg_gameweeks: DataFrame) -> DataFrame:
    return stg_gameweeks.select([c for c, _, _ in staging.GAMEWEEK_COLUMNS])


def fact_fixtures(stg_fixtures: DataFrame) -> DataFrame:
    """One row per match, played or not."""
    return stg_fixtures.select([c for c, _, _ in staging.FIXTURE_COLUMNS])


def fact_weekly_stats(stg_weekly: DataFrame, stg_players: DataFrame) -> DataFrame:
    """Staged weekly stats with the player's current team, position and duties.

    A left join keeps stats of players no longer listed, with those columns
    NULL. ``loaded_at`` is the stats row's own. The player side is projected
    to the joined columns first, so no name clashes and the scan stays narrow.
    Players are looked up where their stats lie, so the stats stay placed by player.
    """
    players = stg_players.select(
        "player_id",
        F.col("team_id"),
        F.col("position_id"),
        *PLAYER_FACT_COLUMNS,
    )
    ws = stg_weekly.withColumnsRenamed(
        {
            "expected_goals": "xg",
            "expected_assists": "xa",
            "expected_goal_involvements": "xgi",
            "expected_goals_conceded": "xgc",
        }
    ).drop("ict_score")
    return ws.join(players.hint("shuffle_hash"), "player_id", "left").select(*FACT_WEEKLY_COLUMNS)


class Warehouse:
    """Staging, dimensions and facts as lazy DataFrames.

    Build it from the landing tables with ``from_landing`` (live rows are
    cut to the load range and reduced to the newest fetch), or from tables a
    load run saved with ``from_frames``. ``raw_weekly_stats`` is a function, called
    when a model first needs the weekly stats, as picking newest fetches counts rows.
    """

    def __init__(self, teams, players, positions, gameweeks, fixtures, raw_weekly_stats):
        self.raw_teams = teams
        self.raw_players = players
        self.raw_positions = positions
        self.raw_gameweeks = gameweeks
        self.raw_fixtures = fixtures
        self._build_weekly_stats = raw_weekly_stats

    @classmethod
    def from_landing(cls, spark: SparkSession, root: str) -> "Warehouse":
        raw = RawTables(spark, root)
        return cls(raw.teams, raw.players, raw.positions, raw.gameweeks, raw.fixtures,
                   lambda: ingest.newest_flat_stats(raw.live, raw.gameweeks))

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Warehouse":
        return cls(
            frames["raw_static_teams"],
            frames["raw_static_players"],
            frames["raw_static_positions"],
            frames["raw_static_gameweeks"],
            frames["raw_fixtures"],
            lambda: frames["raw_weekly_stats"],
        )

    @cached_property
    def raw_weekly_stats(self) -> DataFrame:
        return self._build_weekly_stats()

    @cached_property
    def stg_static_teams(self) -> DataFrame:
        return staging.stg_static_teams(self.raw_teams)

    @cached_property
    def stg_static_players(self) -> DataFrame:
        return staging.stg_static_players(self.raw_players)

    @cached_property
    def stg_static_positions(self) -> DataFrame:
        return staging.stg_static_positions(self.raw_positions)

    @cached_property
    def stg_static_gameweeks(self) -> DataFrame:
        return staging.stg_static_gameweeks(self.raw_gameweeks)

    @cached_property
    def stg_fact_fixtures(self) -> DataFrame:
        return staging.stg_fact_fixtures(self.raw_fixtures)

    @cached_property
    def stg_fact_weekly_stats(self) -> DataFrame:
        return staging.stg_fact_weekly_stats(self.raw_weekly_stats)

    @cached_property
    def dim_team(self) -> DataFrame:
        return dim_team(self.stg_static_teams)

    @cached_property
    def dim_player(self) -> DataFrame:
        return dim_player(self.stg_static_players)

    @cached_property
    def dim_position(self) -> DataFrame:
        return dim_position(self.stg_static_positions)

    @cached_property
    def dim_gameweek(self) -> DataFrame:
        return dim_gameweek(self.stg_static_gameweeks)

    @cached_property
    def fact_fixtures(self) -> DataFrame:
        return fact_fixtures(self.stg_fact_fixtures)

    @cached_property
    def fact_weekly_stats(self) -> DataFrame:
        return fact_weekly_stats(self.stg_fact_weekly_stats, self.stg_static_players)


# Expected-result SQL (DuckDB) for the staging, dimension and fact models, as a CTE
# chain over the landing tables. Report SQL appends its own select to it.
LOAD_BOUND_SQL = "(select coalesce(max(case when finished then id end), 0) from raw_static_gameweeks)"

STAR_CTES_SQL = f"""
with s as (
    select * exclude (rn) from (
        select r.*, row_number() over (
            partition by gameweek_id, id
            order by cast(extraction_timestamp as timestamp) desc, fetch_id desc) as rn
        from raw_live_elements r
        where gameweek_id between 1 and {LOAD_BOUND_SQL}
    ) where rn = 1
),
stg_fact_weekly_stats as (
    select cast(gameweek_id as bigint) as gameweek_id, cast(id as bigint) as player_id,
        cast(stats.minutes as bigint) as minutes, cast(stats.goals_scored as bigint) as goals,
        cast(stats.assists as bigint) as assists, cast(stats.clean_sheets as bigint) as clean_sheets,
        cast(stats.goals_conceded as bigint) as goals_conceded, cast(stats.own_goals as bigint) as own_goals,
        cast(stats.penalties_saved as bigint) as penalties_saved,
        cast(stats.penalties_missed as bigint) as penalties_missed,
        cast(stats.yellow_cards as bigint) as yellow_cards, cast(stats.red_cards as bigint) as red_cards,
        cast(stats.saves as bigint) as saves, cast(stats.bonus as bigint) as bonus,
        cast(stats.bps as bigint) as bps, cast(stats.total_points as bigint) as total_points,
        cast(stats.influence as double) as influence_score,
        cast(stats.creativity as double) as creativity_score,
        cast(stats.threat as double) as threat_score, cast(stats.ict_index as double) as ict_score,
        cast(stats.clearances_blocks_interceptions as bigint) as clearances_blocks_interceptions,
        cast(stats.recoveries as bigint) as recoveries, cast(stats.tackles as bigint) as tackles,
        cast(stats.defensive_contribution as bigint) as defensive_contribution,
        cast(stats.expected_goals as double) as expected_goals,
        cast(stats.expected_assists as double) as expected_assists,
        cast(stats.expected_goal_involvements as double) as expected_goal_involvements,
        cast(stats.expected_goals_conceded as double) as expected_goals_conceded,
        cast(stats.in_dreamteam as boolean) as in_dreamteam,
        cast(extraction_timestamp as timestamp) as loaded_at
    from s
),
stg_static_players as (
    select cast(id as bigint) as player_id, cast(code as bigint) as player_code, first_name, second_name,
        web_name as player_name, cast(element_type as bigint) as position_id, cast(team as bigint) as team_id,
        cast(team_code as bigint) as team_code, cast(region as bigint) as player_region,
        cast(birth_date as date) as birth_date, cast(team_join_date as timestamp) as team_join_date,
        cast(squad_number as bigint) as squad_number, cast(photo as varchar) as photo,
        cast(corners_and_indirect_freekicks_order as bigint) as corners_indirect_fk_order,
        corners_and_indirect_freekicks_text as corners_indirect_fk_text,
        cast(direct_freekicks_order as bigint) as direct_fk_order, direct_freekicks_text as direct_fk_text,
        cast(penalties_order as bigint) as penalties_order, penalties_text,
        cast(extraction_timestamp as timestamp) as loaded_at
    from raw_static_players
),
dim_team as (
    select cast(id as bigint) as team_id, name as team_name, short_name as team_short_name,
        cast(strength as bigint) as strength,
        cast(strength_overall_home as bigint) as strength_overall_home,
        cast(strength_overall_away as bigint) as strength_overall_away,
        cast(strength_attack_home as bigint) as strength_attack_home,
        cast(strength_attack_away as bigint) as strength_attack_away,
        cast(strength_defence_home as bigint) as strength_defence_home,
        cast(strength_defence_away as bigint) as strength_defence_away,
        cast(code as bigint) as team_code, cast(pulse_id as bigint) as pulse_id,
        cast(extraction_timestamp as timestamp) as loaded_at
    from raw_static_teams
),
dim_player as (
    select player_id, player_code, team_id, position_id, player_name, first_name, second_name,
        player_region, birth_date, squad_number, photo, corners_indirect_fk_order,
        corners_indirect_fk_text, direct_fk_order, direct_fk_text, penalties_order, penalties_text,
        loaded_at
    from stg_static_players
),
dim_position as (
    select cast(id as bigint) as position_id, singular_name, singular_name_short, plural_name,
        plural_name_short, cast(squad_min_play as bigint) as squad_min_play,
        cast(squad_max_play as bigint) as squad_max_play,
        cast(extraction_timestamp as timestamp) as loaded_at
    from raw_static_positions
),
dim_gameweek as (
    select cast(id as bigint) as gameweek_id, name as gameweek_name,
        cast(deadline_time as timestamp) as deadline_time,
        cast(deadline_time_epoch as bigint) as deadline_time_epoch,
        cast(extraction_timestamp as timestamp) as loaded_at
    from raw_static_gameweeks
),
fact_fixtures as (
    select cast(id as bigint) as fixture_id, cast(event as bigint) as gameweek_id,
        cast(team_h as bigint) as home_team_id, cast(team_a as bigint) as away_team_id,
        cast(kickoff_time as timestamp) as kickoff_ts, cast(team_h_score as bigint) as home_score,
        cast(team_a_score as bigint) as away_score, cast(team_h_difficulty as bigint) as home_difficulty,
        cast(team_a_difficulty as bigint) as away_difficulty, cast(finished as boolean) as is_finished,
        cast(extraction_timestamp as timestamp) as loaded_at
    from raw_fixtures
),
fact_weekly_stats as (
    select ws.gameweek_id, ws.player_id, p.team_id, p.position_id, ws.minutes, ws.goals, ws.assists,
        ws.clean_sheets, ws.goals_conceded, ws.own_goals, ws.penalties_saved, ws.penalties_missed,
        ws.yellow_cards, ws.red_cards, ws.saves, ws.bonus, ws.bps, ws.expected_goals as xg,
        ws.expected_assists as xa, ws.expected_goal_involvements as xgi,
        ws.expected_goals_conceded as xgc, ws.influence_score, ws.creativity_score, ws.threat_score,
        ws.clearances_blocks_interceptions, ws.recoveries, ws.tackles, ws.defensive_contribution,
        ws.total_points, ws.in_dreamteam, p.corners_indirect_fk_order, p.corners_indirect_fk_text,
        p.direct_fk_order, p.direct_fk_text, p.penalties_order, p.penalties_text, ws.loaded_at
    from stg_fact_weekly_stats ws left join stg_static_players p on ws.player_id = p.player_id
)
"""

STG_STATIC_PLAYERS_SQL = STAR_CTES_SQL + "select * from stg_static_players"
STG_FACT_WEEKLY_STATS_SQL = STAR_CTES_SQL + "select * from stg_fact_weekly_stats"
# The other staged views carry exactly the columns of the model built on them.
STG_STATIC_TEAMS_SQL = STAR_CTES_SQL + "select * from dim_team"
STG_STATIC_POSITIONS_SQL = STAR_CTES_SQL + "select * from dim_position"
STG_STATIC_GAMEWEEKS_SQL = STAR_CTES_SQL + "select * from dim_gameweek"
STG_FACT_FIXTURES_SQL = STAR_CTES_SQL + "select * from fact_fixtures"
DIM_TEAM_SQL = STAR_CTES_SQL + "select * from dim_team"
DIM_PLAYER_SQL = STAR_CTES_SQL + "select * from dim_player"
DIM_POSITION_SQL = STAR_CTES_SQL + "select * from dim_position"
DIM_GAMEWEEK_SQL = STAR_CTES_SQL + "select * from dim_gameweek"
FACT_FIXTURES_SQL = STAR_CTES_SQL + "select * from fact_fixtures"
FACT_WEEKLY_STATS_SQL = STAR_CTES_SQL + "select * from fact_weekly_stats"
