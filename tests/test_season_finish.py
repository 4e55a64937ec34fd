"""Chances of the first place on small made-up leagues, against all series of results."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from leaguelake.plans import season_finish


def all_series(points: dict, matches: list, shares: tuple) -> dict:
    first = dict.fromkeys(points, 0.0)
    for results in product(range(3), repeat=len(matches)):
        final, weight = dict(points), 1.0
        for (home, away), result in zip(matches, results):
            weight *= shares[result]
            final[home] += (3, 1, 0)[result]
            final[away] += (0, 1, 3)[result]
        top = [t for t in final if final[t] == max(final.values())]
        for team in top:
            first[team] += weight / len(top)
    return first


@pytest.mark.parametrize("enumerated, error", [(9, 1e-9), (0, 0.01)])
def test_chances_match_all_series(enumerated, error):
    points, shares = {1: 10, 2: 8, 3: 9, 4: 0}, (0.5, 0.3, 0.2)
    matches = [(1, 2), (3, 1), (2, 3), (4, 1), (3, 4), (2, 4)]
    remaining = np.array([sum(t in m for m in matches) for t in points])
    found = season_finish.first_place_chances(
        np.array(list(points)), np.array(list(points.values())), remaining, np.array(matches), *shares[:2],
        seed=5, enumerated=enumerated)
    expected = all_series(points, matches, shares)
    assert np.abs(found - [expected[t] for t in points]).max() < error
    assert found.sum() == pytest.approx(1)


def test_points_and_shares_by_league(spark):
    fx = spark.createDataFrame([
        (1, 1, 2, 2, 0, True), (2, 2, 1, 1, 1, True), (3, 1, 2, None, None, True), (4, 2, 1, 5, 0, None),
        (5, 1, 2, 4, 4, False), (6, 7, 8, None, None, False), (7, 5, 6, 1, 0, True),
    ], "fixture_id long, home_team_id long, away_team_id long, home_score long, away_score long, is_finished boolean")
    fx = fx.selectExpr("*", "1L as gameweek_id", "timestamp'2025-09-01' as kickoff_ts", "3L as home_difficulty",
                       "3L as away_difficulty")
    leagues = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (7, 7), (8, 7), (9, 9)], "team_id long, league_id long")
    found = {r.team_id: tuple(r)[1:] for r in season_finish.season_finish_odds(fx, leagues).collect()}
    assert set(found) == {1, 2, 5, 6, 7, 8}
    assert found[1] == (1, 4, 1, pytest.approx(6.0), pytest.approx(1.0))
    assert found[2] == (1, 1, 1, pytest.approx(1.5), pytest.approx(0.0))
    assert found[5] == (5, 3, 0, 3.0, 1.0) and found[6] == (5, 0, 0, 0.0, 0.0)
    assert [found[t] for t in (7, 8)] == [(7, 0, 1, pytest.approx(4 / 3), pytest.approx(0.5))] * 2
