"""Form breaks and players returning together, against searches through all cuts and all groups of made-up players."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from leaguelake.plans import player_history, player_patterns


def cheapest_cut(values: list[int]) -> list[int]:
    n, best = len(values), None
    penalty = 2 * np.var(values) * np.log(n)
    for breaks in range(n // 4 + 1):
        for cut in combinations(range(4, n - 3), breaks):
            edges = [0, *cut, n]
            if breaks and min(np.diff(edges)) < 4:
                continue
            cost = sum(np.var(values[a:b]) * (b - a) for a, b in zip(edges, edges[1:])) + penalty * breaks
            if best is None or cost < best[0] - 1e-9:
                best = cost, edges[:-1]
    return best[1]


def test_stretches_match_a_search_of_all_cuts():
    rng = np.random.default_rng(6)
    series = [np.append(rng.integers(0, 3, rng.integers(0, 9)), rng.integers(0, 12, rng.integers(1, 9))) for _ in range(150)]
    series += [np.array([5] * 9), np.array([0] * 4 + [9] * 4), np.array([0] * 4 + [9] * 4 + [0] * 4), np.array([3])]
    found = player_patterns.stretch_starts(series)
    assert found == [cheapest_cut(s.tolist()) for s in series]
    assert max(map(len, found)) > 1


def test_form_breaks_list_appearances_only(spark):
    rows = [(1, g, 90, 0) for g in range(1, 5)] + [(1, g, 90, 9) for g in range(6, 11)] + [(1, 5, 0, 50), (1, 11, 90, None)]
    ws = spark.createDataFrame([*rows, (2, 3, 10, -1), (3, 3, 0, 4)],
                               "player_id long, gameweek_id long, minutes long, total_points long")
    assert sorted(map(tuple, player_patterns.player_form_breaks(ws).collect())) == [
        (1, 1, 1, 4, 4, 0.0), (1, 2, 6, 10, 5, 9.0), (2, 1, 3, 3, 1, -1.0)]
    assert player_patterns.player_form_breaks(ws.limit(0)).isEmpty()


def test_groups_match_a_count_of_all_groups(spark):
    rng = np.random.default_rng(8)
    team = {p: p // 5 for p in range(10)}
    rows = [(p, g, int(rng.integers(2, 9))) for p in team for g in range(1, 13) if rng.random() < 0.9]
    ws = spark.createDataFrame([*rows, (99, 1, 9), (3, 20, None)], "player_id long, gameweek_id long, total_points long")
    players = spark.createDataFrame([*team.items(), (50, None)], "id long, team long")
    returned = {(p, g) for p, g, points in rows if points >= 5}
    expected = {}
    for t in (0, 1):
        mine = [p for p in team if team[p] == t]
        weeks = {g for p, g, _ in [*rows, (3, 20, 0)] if p in mine}
        for size in range(2, 6):
            for group in combinations(mine, size):
                times = sum(all((p, g) in returned for p in group) for g in weeks)
                if times >= 4:
                    share = np.prod([sum((p, g) in returned for g in weeks) / len(weeks) for p in group])
                    expected[",".join(map(str, group))] = (t, size, times, pytest.approx(times / len(weeks) / share))
    found = player_patterns.players_returning_together(ws, players).collect()
    assert expected and {r.player_ids: (r.team_id, r.players, r.gameweeks, r.lift) for r in found} == expected


def test_open_prices_count_as_at_risk(spark):
    prices = {1: [(1, 50), (2, 50), (5, 51), (6, 50)], 2: [(1, 40), (9, 40)], 3: [(4, 60), (6, 61), (8, None)]}
    rows = [(p, g, cost) for p, seen in prices.items() for g, cost in seen]
    snapshots = spark.createDataFrame([*rows, rows[0]], "id long, gameweek_id long, now_cost long")
    found = player_history.price_hold_times(snapshots).collect()
    assert sorted(map(tuple, found)) == [
        ("listing", 2, 3, 1, pytest.approx(2 / 3)), ("listing", 4, 2, 1, pytest.approx(1 / 3)), ("rise", 1, 1, 1, 0.0)]
