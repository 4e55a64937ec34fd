"""Sketch-based and combinatorial reports checked against exact answers."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from leaguelake.plans import models, player_reports
from leaguelake.plans.star import STAR_CTES_SQL, Warehouse
from tests.support import duck_query, spark_rows


@pytest.fixture(params=["mid_root", "odd_root"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def _weekly(root: str) -> pd.DataFrame:
    return duck_query(root, STAR_CTES_SQL + "select gameweek_id, player_id, minutes, total_points "
                                            "from stg_fact_weekly_stats")


def test_approx_distinct_players_within_five_percent(spark, root):
    exact = duck_query(root, "select gameweek_id, count(distinct id) as d, count(*) as n "
                             "from raw_live_elements group by gameweek_id").set_index("gameweek_id")
    got = spark_rows(models.approx_distinct_players_by_gameweek(spark, root)).set_index("gameweek_id")
    assert sorted(got.index) == sorted(exact.index)
    for gw, row in exact.iterrows():
        assert abs(got.loc[gw, "distinct_players"] - row.d) <= 0.05 * row.d
        assert got.loc[gw, "rows_landed"] == row.n


def test_approx_quantiles_rank_error(spark, root):
    ws = _weekly(root)
    players = pd.read_parquet(f"{root}/raw_static_players.parquet")[["id", "element_type"]]
    rows = ws[(ws.minutes > 0) & ws.total_points.notna()].merge(players, left_on="player_id", right_on="id")
    got = spark_rows(models.approx_points_quantiles_by_position(spark, root)).set_index("position_id")
    assert sorted(got.index) == sorted(rows.element_type.unique())
    for pos, grp in rows.groupby("element_type"):
        values = np.sort(grp.total_points.to_numpy())
        n = len(values)
        assert got.loc[pos, "appearances"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[pos, col]
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks), (pos, col, v)
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            assert ranks.min() <= hi and ranks.max() >= lo, (pos, col, v, ranks.min(), ranks.max(), q * n)


def test_stratified_sample_sizes_and_repeatability(spark, mid_root):
    wh = Warehouse.from_landing(spark, mid_root)
    first = spark_rows(player_reports.stratified_sample_player_weeks(wh.stg_fact_weekly_stats, wh.raw_players))
    again = spark_rows(player_reports.stratified_sample_player_weeks(wh.stg_fact_weekly_stats, wh.raw_players))
    other = spark_rows(player_reports.stratified_sample_player_weeks(wh.stg_fact_weekly_stats, wh.raw_players,
                                                                     seed=99))
    key = ["gameweek_id", "player_id"]
    assert first.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    assert not first.sort_values(key).reset_index(drop=True).equals(other.sort_values(key).reset_index(drop=True))
    assert not first.duplicated(key).any()
    ws = _weekly(mid_root)
    players = pd.read_parquet(f"{mid_root}/raw_static_players.parquet")[["id", "element_type"]]
    strata = ws.merge(players, left_on="player_id", right_on="id", how="left")
    keys = set(zip(strata.gameweek_id, strata.player_id))
    assert set(zip(first.gameweek_id, first.player_id)) <= keys
    stratum_of = {(g, p): e for g, p, e in zip(strata.gameweek_id, strata.player_id, strata.element_type)}
    for g, p, e in zip(first.gameweek_id, first.player_id, first.position_id):
        expect = stratum_of[(g, p)]
        assert (pd.isna(e) and pd.isna(expect)) or e == expect
    counts = first.groupby(first.position_id.fillna(-1)).size()
    for stratum, n in strata.groupby(strata.element_type.fillna(-1)).size().items():
        taken = counts.get(stratum, 0)
        assert abs(taken - 0.01 * n) <= 3 * np.sqrt(0.01 * 0.99 * n) + 1, (stratum, taken, n)


def _best_eleven(points_by_pos: dict[int, list[int]], limits: dict[int, tuple[int, int]]):
    best = None
    ranges = [range(lo, hi + 1) for lo, hi in limits.values()]
    for counts in itertools.product(*ranges):
        if sum(counts) != 11:
            continue
        total = 0
        for pos, c in zip(limits, counts):
            pts = points_by_pos.get(pos, [])
            if c > len(pts):
                break
            total += sum(pts[:c])
        else:
            best = total if best is None else max(best, total)
    return best


def test_dream_team_matches_formation_search(spark, root):
    ws = _weekly(root)
    players = pd.read_parquet(f"{root}/raw_static_players.parquet")[["id", "element_type"]]
    positions = pd.read_parquet(f"{root}/raw_static_positions.parquet")
    limits = {int(r.id): (int(r.squad_min_play), int(r.squad_max_play)) for r in positions.itertuples()}
    cands = ws[ws.total_points.notna()].merge(players, left_on="player_id", right_on="id")
    cands = cands[cands.element_type.isin(list(limits))]
    got = spark_rows(models.dream_team_points(spark, root)).set_index("gameweek_id")
    assert sorted(got.index) == sorted(ws.gameweek_id.unique())
    for gw in ws.gameweek_id.unique():
        grp = cands[cands.gameweek_id == gw]
        by_pos = {int(p): sorted(g.total_points.astype(int), reverse=True) for p, g in grp.groupby("element_type")}
        expect = _best_eleven(by_pos, limits)
        assert got.loc[gw, "candidates"] == len(grp)
        if expect is None:
            assert pd.isna(got.loc[gw, "best_xi_points"])
        else:
            assert got.loc[gw, "best_xi_points"] == expect
