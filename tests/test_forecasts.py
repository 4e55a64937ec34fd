"""Learned models checked on held-out data and against brute-force answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from leaguelake.plans import models
from leaguelake.plans.star import STAR_CTES_SQL
from tests.support import duck_query, spark_rows


def test_match_outcomes_are_probabilities(spark, mid_root):
    got = spark_rows(models.match_outcome_model(spark, mid_root))
    fx = pd.read_parquet(f"{mid_root}/raw_fixtures.parquet")
    teams = set(pd.read_parquet(f"{mid_root}/raw_static_teams.parquet").id)
    upcoming = fx[fx.finished.eq(False) & fx.team_h.isin(teams) & fx.team_a.isin(teams)]
    assert sorted(got.fixture_id) == sorted(upcoming.id)
    p = got[["p_home", "p_draw", "p_away"]].to_numpy()
    assert ((p >= 0) & (p <= 1)).all()
    assert np.allclose(p.sum(axis=1), 1.0, atol=1e-9)


def test_points_forecast_beats_player_means(spark, mid_root):
    got = spark_rows(models.player_points_forecast(spark, mid_root))
    ws = duck_query(mid_root, STAR_CTES_SQL + "select gameweek_id, player_id, total_points from stg_fact_weekly_stats")
    latest = ws.gameweek_id.max()
    target = ws[(ws.gameweek_id == latest) & ws.total_points.notna()]
    earlier = ws[ws.gameweek_id < latest].groupby("player_id").total_points.mean()
    assert sorted(got.player_id) == sorted(target.player_id)
    merged = target.merge(got, on="player_id")
    baseline = merged.player_id.map(earlier).fillna(0.0)
    mae = (merged.predicted_points - merged.total_points).abs().mean()
    base = (baseline - merged.total_points).abs().mean()
    assert mae < base, (mae, base)


def test_role_clusters_cover_profiled_players(spark, mid_root):
    got = spark_rows(models.player_role_clusters(spark, mid_root))
    assert got.player_id.is_unique
    assert got.cluster.between(0, 5).all()
    assert got.total_minutes.min() >= 450
    assert got.cluster.nunique() > 1


def _exact_top5(mid_root: str) -> tuple[dict, dict]:
    ws = duck_query(mid_root, STAR_CTES_SQL + """
        select player_id, sum(coalesce(minutes, 0)) as mins,
            sum(coalesce(goals, 0)) as g, sum(coalesce(assists, 0)) as a, sum(coalesce(expected_goals, 0)) as xg,
            sum(coalesce(expected_assists, 0)) as xa, sum(coalesce(saves, 0)) as s,
            sum(coalesce(clearances_blocks_interceptions, 0)) as c, sum(coalesce(tackles, 0)) as t,
            sum(coalesce(recoveries, 0)) as r
        from stg_fact_weekly_stats group by player_id""")
    players = pd.read_parquet(f"{mid_root}/raw_static_players.parquet")[["id", "element_type"]]
    prof = ws[ws.mins >= 900].merge(players, left_on="player_id", right_on="id")
    cols = ["g", "a", "xg", "xa", "s", "c", "t", "r"]
    vec = prof[cols].to_numpy(float) / prof.mins.to_numpy(float)[:, None] * 90
    norm = np.linalg.norm(vec, axis=1)
    keep = norm > 0
    prof, vec, norm = prof[keep], vec[keep], norm[keep]
    unit = vec / norm[:, None]
    ids, pos = prof.player_id.to_numpy(), prof.element_type.to_numpy()
    cos = unit @ unit.T
    top, lookup = {}, {}
    for i in range(len(ids)):
        same = np.nonzero((pos == pos[i]) & (ids != ids[i]))[0]
        order = same[np.lexsort((ids[same], -cos[i, same]))][:5]
        top[ids[i]] = set(ids[order])
        for j in same:
            lookup[(ids[i], ids[j])] = cos[i, j]
    return top, lookup


def test_similar_players_exact_cosines_and_recall(spark, mid_root):
    got = spark_rows(models.similar_players(spark, mid_root))
    top, lookup = _exact_top5(mid_root)
    assert not got.duplicated(["player_id", "rank"]).any()
    assert got.groupby("player_id").size().max() <= 5
    for p, q, s in zip(got.player_id, got.similar_player_id, got.similarity):
        assert (p, q) in lookup
        assert s == pytest.approx(lookup[(p, q)], rel=1e-9, abs=1e-12)
    returned = set(zip(got.player_id, got.similar_player_id))
    wanted = {(p, q) for p, qs in top.items() for q in qs}
    assert len(wanted & returned) >= 0.9 * len(wanted)
