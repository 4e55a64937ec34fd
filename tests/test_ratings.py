"""Ratings checked against independent whole-league computations in NumPy.

The library fits each league on its own; these checks replay or solve the
whole fixture list at once, so they also confirm that splitting by league
changes nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from leaguelake.plans import models
from tests.support import spark_rows


def _played(root: str) -> pd.DataFrame:
    fx = pd.read_parquet(f"{root}/raw_fixtures.parquet")
    keep = fx["finished"].eq(True) & fx["team_h_score"].notna() & fx["team_a_score"].notna()
    return fx[keep].copy()


@pytest.fixture(params=["mid_root", "odd_root"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def test_elo_replay(spark, root):
    fx = _played(root)
    fx = fx[fx["kickoff_time"].notna()].copy()
    fx["ko"] = pd.to_datetime(fx["kickoff_time"], utc=True)
    fx = fx.sort_values(["ko", "id"], kind="mergesort")
    rating, games = {}, {}
    for h, a, hs, as_ in zip(fx.team_h, fx.team_a, fx.team_h_score, fx.team_a_score):
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
        games[h], games[a] = games.get(h, 0) + 1, games.get(a, 0) + 1
    got = spark_rows(models.elo_ratings(spark, root)).set_index("team_id")
    assert sorted(got.index) == sorted(rating)
    for t, r in rating.items():
        assert got.loc[t, "rating"] == pytest.approx(r, rel=1e-12)
        assert got.loc[t, "matches"] == games[t]


def test_massey_least_squares(spark, root):
    fx = _played(root)
    teams = np.unique(np.concatenate([fx.team_h, fx.team_a]))
    idx = {t: i for i, t in enumerate(teams)}
    x = np.zeros((len(fx), len(teams)))
    x[np.arange(len(fx)), [idx[t] for t in fx.team_h]] += 1
    x[np.arange(len(fx)), [idx[t] for t in fx.team_a]] -= 1
    y = (fx.team_h_score - fx.team_a_score).to_numpy(float)
    got = spark_rows(models.massey_ratings(spark, root)).set_index("team_id")
    assert sorted(got.index) == list(teams)
    r = got.loc[teams, "rating"].to_numpy()
    # Optimal: the residual is orthogonal to every column (normal equations).
    assert np.allclose(x.T @ (x @ r - y), 0, atol=1e-7)
    # Ratings sum to zero within each connected component.
    comp = {t: t for t in teams}

    def find(t):
        while comp[t] != t:
            comp[t] = comp[comp[t]]
            t = comp[t]
        return t

    for h, a in zip(fx.team_h, fx.team_a):
        comp[find(h)] = find(a)
    sums = pd.Series(r, index=teams).groupby([find(t) for t in teams]).sum()
    assert np.allclose(sums.to_numpy(), 0, atol=1e-8)


def test_pagerank_power_iteration(spark, root):
    fx = _played(root)
    teams = np.unique(np.concatenate([fx.team_h, fx.team_a]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for h, a, hs, as_ in zip(fx.team_h, fx.team_a, fx.team_h_score, fx.team_a_score):
        if hs > as_:
            w[idx[a], idx[h]] += hs - as_
        elif as_ > hs:
            w[idx[h], idx[a]] += as_ - hs
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(5000):
        dangling = p[out == 0].sum()
        flow = (p[out > 0] / out[out > 0]) @ w[out > 0]
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(nxt - p).max() < 1e-16:
            break
        p = nxt
    got = spark_rows(models.team_pagerank(spark, root)).set_index("team_id")
    assert sorted(got.index) == list(teams)
    assert got["rank_score"].sum() == pytest.approx(1.0, rel=1e-9)
    assert np.allclose(got.loc[teams, "rank_score"].to_numpy(), p, rtol=1e-6, atol=0)


def test_poisson_strengths_fit_goals(spark, mid_root):
    got = spark_rows(models.poisson_team_strength(spark, mid_root))
    assert got["team_id"].is_unique
    # Centred per league, finite, and stronger attacks score more on average.
    assert got.groupby("league_id")["attack"].sum().abs().max() < 1e-6
    assert np.isfinite(got[["attack", "defence", "base_rate", "home_advantage"]].to_numpy()).all()
    fx = _played(mid_root)
    scored = pd.concat([
        fx[["team_h", "team_h_score"]].set_axis(["team_id", "goals"], axis=1),
        fx[["team_a", "team_a_score"]].set_axis(["team_id", "goals"], axis=1),
    ]).groupby("team_id")["goals"].mean()
    merged = got.set_index("team_id").join(scored)
    assert np.corrcoef(merged["attack"], merged["goals"])[0, 1] > 0.8
