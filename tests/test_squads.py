"""Best squads of small made-up leagues against a search through all squads."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from leaguelake.plans import squads


def most_points(team, position, cost, points, quotas, budget, per_team):
    most = None
    for squad in map(list, combinations(range(len(team)), sum(quotas.values()))):
        fits = cost[squad].sum() <= budget and np.unique(team[squad], return_counts=True)[1].max() <= per_team
        if fits and all((position[squad] == k).sum() == n for k, n in quotas.items()):
            most = max(points[squad].sum(), points[squad].sum() if most is None else most)
    return most


@pytest.mark.parametrize("seed", range(12))
def test_best_squad_matches_all_squads(seed):
    rng = np.random.default_rng(seed)
    n, quotas = 18, {1: 1, 2: 2, 3: 2}
    team, position = rng.integers(0, 4, n), rng.integers(1, 4, n)
    cost, points = rng.integers(30, 130, n), rng.integers(-5, 200, n)
    budget = int(rng.integers(200, 450))
    squad = squads.best_squad(team, position, cost, points, quotas, budget, 2, least_share=1)
    most = most_points(team, position, cost, points, quotas, budget, 2)
    if most is None:
        assert squad is None
    else:
        assert points[squad].sum() == most and cost[squad].sum() <= budget
        assert np.unique(team[squad], return_counts=True)[1].max() <= 2


def test_full_league_with_the_fewest_teams():
    rng = np.random.default_rng(7)
    team, position = np.repeat(np.arange(5), 30), np.tile(np.repeat([1, 2, 3, 4], [3, 10, 11, 6]), 5)
    points = rng.integers(0, 200, 150)
    cost = 40 + points // 4 + rng.integers(0, 20, 150)
    squad = squads.best_squad(team, position, cost, points, {1: 2, 2: 5, 3: 5, 4: 3})
    assert cost[squad].sum() <= 1000 and np.bincount(team[squad]).tolist() == [3] * 5
    assert np.bincount(position[squad]).tolist() == [0, 2, 5, 5, 3]


def test_leagues_without_a_squad_are_left_out(spark):
    players = spark.createDataFrame(
        [(1, 10, 1, 50), (2, 10, 2, 40), (3, 11, 2, 60), (4, 11, 2, None), (5, 20, 1, 50), (6, 99, 2, 10), (7, 10, 9, 1)],
        "id long, team long, element_type long, now_cost long")
    ws = spark.createDataFrame([(3, 9), (3, 5), (2, None), (4, 90)], "player_id long, total_points long")
    positions = spark.createDataFrame([(1, 1), (2, 1), (9, None)], "id long, squad_select long")
    leagues = spark.createDataFrame([(10, 10), (11, 10), (20, 20)], "team_id long, league_id long")
    found = squads.best_squad_by_league(ws, players, positions, leagues).collect()
    assert [tuple(r) for r in found] == [(10, [1, 3], 14, 110)]
