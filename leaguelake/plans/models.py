"""The warehouse models as jobs over a folder of landing tables.

Each function takes a session and the folder holding the landing tables and
returns the model's DataFrame, built lazily from the raw Parquet files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.plans import (
    fixture_reports, forecasts, ingest, jobs, landed, marts_matches, marts_players, marts_teams, player_history,
    player_patterns, player_reports, quality, ratings, season_finish, squads,
)
from leaguelake.plans.star import Warehouse
from leaguelake.session import fresh_path, use_utc
from leaguelake.sources import sinks
from leaguelake.sources.raw import RawTables, table_path
from leaguelake.streaming import alerts, live


def _wh(spark: SparkSession, root: str) -> Warehouse:
    use_utc(spark)
    return Warehouse.from_landing(spark, root)


def latest_finished_gameweek(spark: SparkSession, root: str) -> DataFrame:
    return ingest.latest_finished_gameweek(RawTables(spark, root).gameweeks)


def gameweeks_to_load(spark: SparkSession, root: str) -> DataFrame:
    return ingest.gameweeks_to_load(RawTables(spark, root).gameweeks)


def flatten_live_stats(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flatten_live_stats(RawTables(spark, root).live)


def stg_static_players(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_static_players


def stg_static_teams(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_static_teams


def stg_static_positions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_static_positions


def stg_static_gameweeks(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_static_gameweeks


def stg_fact_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_fact_fixtures


def stg_fact_weekly_stats(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_fact_weekly_stats


def dim_team(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_team


def dim_player(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_player


def dim_position(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_position


def dim_gameweek(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_gameweek


def fact_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_fixtures


def fact_weekly_stats(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_weekly_stats


def mart_league_table(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_matches.league_table(wh.fact_fixtures, wh.dim_team)


def mart_team_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_matches.team_summary(wh.fact_fixtures, wh.dim_team)


def mart_gameweek_team_performance(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_matches.gameweek_team_performance(wh.fact_fixtures, wh.dim_team)


def mart_team_home_away(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_matches.team_home_away(wh.fact_fixtures, wh.dim_team)


def team_home_away_totals(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_matches.team_home_away_totals(wh.fact_fixtures, wh.dim_team)


def mart_team_upcoming_fixtures(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_matches.team_upcoming_fixtures(wh.fact_fixtures, wh.dim_team)


def mart_gameweek_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_matches.gameweek_summary(wh.stg_fact_weekly_stats, wh.fact_fixtures)


def mart_gameweek_player_performance(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_players.gameweek_player_performance(wh.fact_weekly_stats, wh.dim_player, wh.dim_team, wh.dim_position)


def mart_player_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_players.player_summary(wh.fact_weekly_stats, wh.dim_player, wh.dim_team, wh.dim_position)


def mart_top_scorers(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_players.top_scorers(wh.fact_weekly_stats, wh.dim_player, wh.dim_team, wh.dim_position)


def mart_top_assists(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_players.top_assists(wh.fact_weekly_stats, wh.dim_player, wh.dim_team, wh.dim_position)


def mart_top_cleansheets(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_players.top_cleansheets(wh.fact_weekly_stats, wh.dim_player, wh.dim_position)


def mart_top_saves(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_players.top_saves(wh.fact_weekly_stats, wh.dim_player, wh.dim_position)


def mart_team_offensive(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_teams.team_offensive(wh.fact_weekly_stats, wh.dim_player, wh.dim_team)


def mart_team_defensive(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_teams.team_defensive(wh.fact_weekly_stats, wh.dim_player, wh.dim_team)


def mart_team_setpiece_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_teams.team_setpiece_profile(wh.fact_weekly_stats, wh.dim_player, wh.dim_team)


def mart_team_top_key_player(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_teams.team_top_key_player(wh.fact_weekly_stats, wh.dim_player, wh.dim_team, wh.dim_position)


def team_category_leaders(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts_teams.team_category_leaders(wh.fact_weekly_stats, wh.dim_player, wh.dim_team, wh.dim_position)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return fixture_reports.head_to_head(_wh(spark, root).fact_fixtures)


def team_form_last5(spark: SparkSession, root: str) -> DataFrame:
    return fixture_reports.team_form_last5(_wh(spark, root).fact_fixtures)


def blank_and_double_gameweeks(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return fixture_reports.blank_and_double_gameweeks(wh.fact_fixtures, wh.dim_team, wh.dim_gameweek)


def fixture_difficulty_outlook(spark: SparkSession, root: str) -> DataFrame:
    return fixture_reports.fixture_difficulty_outlook(_wh(spark, root).fact_fixtures)


def fixture_ticker(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return fixture_reports.fixture_ticker(wh.fact_fixtures, wh.dim_team, wh.raw_gameweeks)


def captaincy_return(spark: SparkSession, root: str) -> DataFrame:
    return player_reports.captaincy_return(_wh(spark, root).stg_fact_weekly_stats)


def clean_sheet_streaks(spark: SparkSession, root: str) -> DataFrame:
    return fixture_reports.clean_sheet_streaks(_wh(spark, root).fact_fixtures)


def team_rest_days(spark: SparkSession, root: str) -> DataFrame:
    return fixture_reports.team_rest_days(_wh(spark, root).fact_fixtures)


def player_availability_by_team(spark: SparkSession, root: str) -> DataFrame:
    return player_reports.player_availability_by_team(RawTables(spark, root).players)


def player_rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return player_reports.player_rolling_form(_wh(spark, root).stg_fact_weekly_stats)


def player_points_consistency(spark: SparkSession, root: str) -> DataFrame:
    return player_reports.player_points_consistency(_wh(spark, root).stg_fact_weekly_stats)


def value_for_money(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return player_reports.value_for_money(wh.stg_fact_weekly_stats, wh.raw_players)


def position_totals_rollup(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return player_reports.position_totals_rollup(wh.stg_fact_weekly_stats, wh.raw_players)


def points_histogram_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    return player_reports.points_histogram_by_gameweek(_wh(spark, root).stg_fact_weekly_stats)


def approx_distinct_players_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    return player_reports.approx_distinct_players_by_gameweek(RawTables(spark, root).live)


def approx_points_quantiles_by_position(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return player_reports.approx_points_quantiles_by_position(wh.stg_fact_weekly_stats, wh.raw_players)


def stratified_sample_player_weeks(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return player_reports.stratified_sample_player_weeks(wh.stg_fact_weekly_stats, wh.raw_players)


def dream_team_points(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return player_reports.dream_team_points(wh.stg_fact_weekly_stats, wh.raw_players, wh.raw_positions)


def fetch_health_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return quality.fetch_health_by_gameweek(raw.fetch_log, raw.live)


def stats_corrections_audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return quality.stats_corrections_audit(RawTables(spark, root).live)


def raw_cast_audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    raw = RawTables(spark, root)
    return quality.raw_cast_audit({name: getattr(raw, name) for name in quality.cast_checks()})


# Run time and check time of the registered load jobs: midday after the
# snapshot the landing tables were taken from.
DEFAULT_RUN_TS = datetime(2026, 4, 5, 12, 0, 0)
# Minimum strength of the teams the guarded overwrite keeps.
DEFAULT_MIN_STRENGTH = 4
# Gameweeks the incremental loader reloads after seeding the rest.
DEFAULT_RELOAD_GAMEWEEKS = (1, 2, 3)


def dim_player_history(spark: SparkSession, root: str) -> DataFrame:
    return player_history.player_versions(RawTables(spark, root).raw_player_snapshots)


def player_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return player_history.price_changes(RawTables(spark, root).raw_player_snapshots)


def player_ownership_trend(spark: SparkSession, root: str) -> DataFrame:
    return player_history.ownership_trend(RawTables(spark, root).raw_player_snapshots)


def price_hold_times(spark: SparkSession, root: str) -> DataFrame:
    return player_history.price_hold_times(RawTables(spark, root).raw_player_snapshots)


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    return player_patterns.player_retention(_wh(spark, root).stg_fact_weekly_stats)


def player_form_breaks(spark: SparkSession, root: str) -> DataFrame:
    return player_patterns.player_form_breaks(_wh(spark, root).stg_fact_weekly_stats)


def players_returning_together(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return player_patterns.players_returning_together(wh.stg_fact_weekly_stats, wh.raw_players)


def team_totals_as_played(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return player_history.team_totals_as_played(
        wh.stg_fact_weekly_stats, RawTables(spark, root).raw_player_snapshots, wh.raw_players)


def team_points_by_source(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return player_history.team_points_by_source(wh.stg_fact_weekly_stats, wh.raw_players)


def load_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    return landed.load_documents(RawTables(spark, root).landed_documents, fresh_path(spark, "raw-from-documents"))


def stat_key_drift(spark: SparkSession, root: str) -> DataFrame:
    return landed.stat_key_drift(RawTables(spark, root).landed_documents)


def player_points_by_match(spark: SparkSession, root: str) -> DataFrame:
    return landed.player_points_by_match(RawTables(spark, root).landed_documents)


def drop_nested_gameweek_keys(spark: SparkSession, root: str) -> DataFrame:
    return ingest.drop_nested_gameweek_keys(RawTables(spark, root).gameweeks, DEFAULT_RUN_TS)


def fill_missing_stamps(spark: SparkSession, root: str) -> DataFrame:
    return ingest.fill_missing_stamps(RawTables(spark, root).players, DEFAULT_RUN_TS).select(
        "id", "extraction_timestamp"
    )


def refresh_raw(spark: SparkSession, root: str) -> DataFrame:
    return jobs.refresh_raw(spark, root, fresh_path(spark, "raw"), DEFAULT_RUN_TS)


def materialize_warehouse(spark: SparkSession, root: str) -> DataFrame:
    raw_root = fresh_path(spark, "raw")
    jobs.refresh_raw(spark, root, raw_root, DEFAULT_RUN_TS)
    return jobs.materialize_warehouse(spark, raw_root, fresh_path(spark, "warehouse"))


def publish_models_for_bi(spark: SparkSession, root: str) -> DataFrame:
    raw_root = fresh_path(spark, "raw")
    jobs.refresh_raw(spark, root, raw_root, DEFAULT_RUN_TS)
    target = fresh_path(spark, "published")
    return jobs.publish_models(spark, raw_root, target, "league_" + target.rsplit("-", 1)[1])


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return jobs.source_freshness(spark, root, DEFAULT_RUN_TS)


def ndjson_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ndjson_roundtrip(RawTables(spark, root).teams, fresh_path(spark, "teams-json"))


def overwrite_table_guarded(spark: SparkSession, root: str) -> DataFrame:
    teams = RawTables(spark, root).teams.select("id", "name", "strength")
    new = teams.where(F.col("strength") >= DEFAULT_MIN_STRENGTH)
    return jobs.overwrite_guarded(teams, new, fresh_path(spark, "teams-guarded"))


def load_gameweeks_incremental(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    raw = RawTables(spark, root)
    rows = jobs.weekly_rows(raw.live, raw.gameweeks)
    target = fresh_path(spark, "weekly-by-gameweek")
    reload = [int(g) for g in DEFAULT_RELOAD_GAMEWEEKS]
    sinks.load_partitions(rows.where(~F.col("gameweek_id").isin(reload)), target)
    for _ in range(2):
        jobs.load_gameweeks_incremental(rows, target, reload)
    return jobs.read_incremental(spark, target)


def live_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "live-quarantine")
    return jobs.quarantine_live_rows(spark, root, f"{base}/quarantine", f"{base}/passing")


def live_stats_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = fresh_path(spark, "weekly-upsert")
    return live.live_stats_upsert(spark, table_path(root, "raw_live_elements"), f"{base}/table", f"{base}/checkpoint")


def live_gameweek_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = fresh_path(spark, "live-leaderboard")
    return live.live_gameweek_leaderboard(
        spark, table_path(root, "raw_live_elements"), RawTables(spark, root).gameweeks, f"{base}/table",
        f"{base}/checkpoint",
    )


def live_rows_per_hour(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = fresh_path(spark, "live-per-hour")
    return live.live_rows_per_hour(spark, table_path(root, "raw_live_elements"), f"{base}/partials",
                                   f"{base}/checkpoint")


def points_correction_alerts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = fresh_path(spark, "points-alerts")
    return alerts.points_correction_alerts(
        spark, table_path(root, "raw_live_elements"), f"{base}/table", f"{base}/checkpoint")


def live_fetch_completeness(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = fresh_path(spark, "fetch-completeness")
    return alerts.live_fetch_completeness(
        spark, table_path(root, "fetch_log"), table_path(root, "raw_live_elements"), f"{base}/table", f"{base}/checkpoint")


def fetch_sessions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = fresh_path(spark, "fetch-sessions")
    return live.fetch_sessions(spark, table_path(root, "fetch_log"), f"{base}/landed", f"{base}/checkpoint")


def _leagues(wh: Warehouse) -> DataFrame:
    return ratings.league_membership(wh.fact_fixtures, wh.dim_team)


def league_membership(spark: SparkSession, root: str) -> DataFrame:
    return _leagues(_wh(spark, root))


def standings_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ratings.standings_by_gameweek(wh.fact_fixtures, _leagues(wh))


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ratings.elo_ratings(wh.fact_fixtures, _leagues(wh))


def massey_ratings(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ratings.massey_ratings(wh.fact_fixtures, _leagues(wh))


def team_pagerank(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ratings.team_pagerank(wh.fact_fixtures, _leagues(wh))


def poisson_team_strength(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ratings.poisson_team_strength(wh.fact_fixtures, _leagues(wh))


def season_finish_odds(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return season_finish.season_finish_odds(wh.fact_fixtures, _leagues(wh))


def best_squad_by_league(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return squads.best_squad_by_league(wh.stg_fact_weekly_stats, wh.raw_players, wh.raw_positions, _leagues(wh))


def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return forecasts.match_outcome_model(wh.fact_fixtures, wh.dim_team)


def player_points_forecast(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return forecasts.player_points_forecast(wh.stg_fact_weekly_stats, wh.raw_gameweeks, wh.raw_players)


def player_role_clusters(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return forecasts.player_role_clusters(wh.stg_fact_weekly_stats, wh.raw_players)


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return forecasts.similar_players(wh.stg_fact_weekly_stats, wh.raw_players)
