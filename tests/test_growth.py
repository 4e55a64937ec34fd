"""Steps whose tasks must not grow with the tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from leaguelake.operators import latest
from leaguelake.operators.latest import latest_per_key
from leaguelake.plans import (
    jobs, player_history, player_patterns, quality, season_finish,
)
from leaguelake.plans.star import Warehouse
from leaguelake.sources import sinks
from leaguelake.sources.raw import RawTables
from leaguelake.streaming import alerts


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_rows_are_shuffled_before_they_are_sorted(spark):
    rows = spark.createDataFrame([(1, 1, 2, "a")], "gw long, id long, version long, payload string")
    plan = plan_of(latest_per_key(rows, ["gw", "id"], [rows.version], placed_by=["id"]))
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange")[1] and "Aggregate" not in plan


def test_partitions_of_newest_rows_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(latest, "PARTITION_ROWS", 10)
    rows = spark.range(100).select((F.col("id") % 3).alias("gw"), "id", F.lit(0).alias("version"))
    newest = latest_per_key(rows, ["gw", "id"], [F.col("version")], placed_by=["id"])
    assert newest.count() == 100
    joined = plan_of(newest.hint("merge").join(rows.select("id"), "id"))
    assert joined.count("hashpartitioning(id#") == joined.count(", 12), ") == 2
    assert joined.count("Sort [") == 2
    monkeypatch.undo()
    assert [latest.partitions_for(n) for n in (0, 6_000_000, 60_000_000, 4_000_000_000)] == [2, 26, 200, 2000]


def test_saved_weekly_stats_are_joined_and_summed_by_player_without_a_shuffle(spark, small_root, tmp_path):
    raw_root, target = str(tmp_path / "raw"), str(tmp_path / "warehouse")
    jobs.refresh_raw(spark, small_root, raw_root, "2026-04-05T12:00:00")
    jobs.materialize_warehouse(spark, raw_root, target)
    for table in (f"{raw_root}/raw_weekly_stats", f"{target}/fact_weekly_stats"):
        saved = sinks.read_current(spark, table)
        players = spark.range(20).select(F.col("id").alias("player_id"))
        joined = plan_of(saved.join(players.hint("shuffle_hash"), "player_id"))
        assert joined.count("Exchange") == 1 and "Exchange" not in plan_of(saved.groupBy("player_id").count())
        plain = spark.read.parquet(sinks.current_version(spark, table))
        assert saved.count() == plain.count() > 0 and saved.exceptAll(plain).isEmpty()


def test_large_saved_tables_are_not_shuffled_for_an_order(spark, small_root):
    wh = Warehouse.from_landing(spark, small_root)
    marts = jobs.mart_builders({m: getattr(wh, m) for m in jobs.CORE_MODELS}, wh.stg_fact_weekly_stats)
    for model in ("mart_gameweek_player_performance", "mart_player_summary", "mart_team_home_away"):
        assert model in jobs.UNORDERED_MODELS and "rangepartitioning" not in plan_of(marts[model]())


def test_snapshots_are_shuffled_and_sorted_once(spark):
    rows = spark.createDataFrame([(1, 1, 50), (1, 1, 50), (1, 2, 51)], "id long, gameweek_id long, now_cost long")
    once = player_history._once(rows)
    plan = plan_of(once.withColumn("before", F.lag("now_cost").over(player_history._by_time())))
    assert once.count() == 2
    assert plan.count("Exchange") == plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_fetch_health_tells_copies_apart_without_hash_tables_of_all_rows(spark):
    log = spark.createDataFrame([(1, 7, 200, None)], "gameweek_id long, fetch_id long, http_status long, error string")
    live = spark.createDataFrame([(1, 7, 1), (1, 7, 1), (1, 7, 2)], "gameweek_id long, fetch_id long, id long")
    health = quality.fetch_health_by_gameweek(log, live)
    assert health.select("fetches_with_rows", "rows_landed", "duplicate_rows").first() == (1, 3, 1)
    assert "keys=[gameweek_id#" in plan_of(health) and ", id#" not in "".join(
        line for line in plan_of(health).splitlines() if "Aggregate(" in line)


def test_checked_live_rows_are_shuffled_once(spark, small_root):
    raw = RawTables(spark, small_root)
    plan = plan_of(quality.check_live_rows(raw.live, raw.players, raw.gameweeks))
    whole = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "stats#" in line]
    assert not whole and "Exchange hashpartitioning(id#" in plan


def test_readings_are_compared_in_the_order_that_removed_copies(spark):
    rows = spark.createDataFrame([], alerts.READINGS)
    plan = plan_of(alerts.correction_alerts(alerts.each_once(rows)))
    assert plan.count("Exchange") <= 1 and "Aggregate" not in plan


def test_seasons_are_played_out_in_more_tasks_for_more_matches(spark, monkeypatch):
    monkeypatch.setattr(season_finish, "MATCHES_PER_TASK", 2)
    matches = [(i, 2 * i, 2 * i + 1, False) for i in range(1, 21)]
    fx = spark.createDataFrame(matches, "fixture_id long, home_team_id long, away_team_id long, is_finished boolean")
    fx = fx.withColumns({c: F.lit(None).cast("long") for c in (
        "gameweek_id", "home_score", "away_score", "home_difficulty", "away_difficulty", "kickoff_ts")})
    leagues = spark.createDataFrame([(t, t // 2) for t in range(2, 42)], "team_id long, league_id long")
    odds = season_finish.season_finish_odds(fx, leagues)
    assert "hashpartitioning(league_id" in plan_of(odds) and ", 11), REPARTITION_BY_NUM" in plan_of(odds)
    assert {round(r.p_first, 9) for r in odds.collect()} == {0.5}


def test_baskets_are_searched_in_more_parts_for_more_baskets(spark, monkeypatch):
    parts = []

    class Search(FPGrowth):
        def fit(self, baskets):
            parts.append(baskets.rdd.getNumPartitions())
            return super().fit(baskets)

    monkeypatch.setattr(player_patterns, "FPGrowth", Search)
    monkeypatch.setattr(player_patterns, "BASKETS_PER_PART", 2)
    ws = spark.createDataFrame([(p, g, 6) for p in (1, 2) for g in range(8)], "player_id long, gameweek_id long, total_points long")
    players = spark.createDataFrame([(1, 1), (2, 1)], "id long, team long")
    found = player_patterns.players_returning_together(ws, players).collect()
    assert [(r.player_ids, r.gameweeks) for r in found] == [("1,2", 8)] and parts == [5]
