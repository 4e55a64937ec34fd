"""League structure and team ratings from the fixture list.

Leagues are the connected components of the fixture graph. Ratings that are
inherently sequential or global within a league (Elo replay, least-squares and
Poisson fits, PageRank) run per league in ``applyInPandas``: leagues never
share a match, so each fit needs only its own league's rows, and Spark spreads
the leagues over the cluster. A league is a few hundred matches, so each
group is small; PageRank's only cross-league term, its normalisation, is a
single global sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.columns import is_true
from leaguelake.operators.graph import connected_components
from leaguelake.operators.matches import result_points, team_match_rows

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0
DAMPING = 0.85


def league_membership(fx: DataFrame, team: DataFrame) -> DataFrame:
    """team_id, league_id (smallest team id of its component) and league_size."""
    nodes = team.select(F.col("team_id").alias("node"))
    edges = fx.select(F.col("home_team_id").alias("src"), F.col("away_team_id").alias("dst"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("league_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("team_id"), F.col("label").alias("league_id"), "league_size"
    )


def standings_by_gameweek(fx: DataFrame, leagues: DataFrame) -> DataFrame:
    """Cumulative table of every league after each gameweek it played.

    Per league, every team gets a row for every gameweek in which the league
    had a counted match; totals are running sums over the team's own matches,
    and the position ranks the league at that gameweek.
    """
    counted = fx.where(is_true("is_finished") & F.col("gameweek_id").isNotNull())
    rows = team_match_rows(counted)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    per_gw = rows.groupBy("team_id", "gameweek_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(result_points(gf, ga)).alias("points"),
        F.sum(F.coalesce(gf, F.lit(0))).alias("gf"),
        F.sum(F.coalesce(gf, F.lit(0)) - F.coalesce(ga, F.lit(0))).alias("gd"),
    )
    member = leagues.select("team_id", "league_id")
    league_gws = rows.join(member, "team_id").select("league_id", "gameweek_id").distinct()
    grid = member.join(league_gws, "league_id")
    w = Window.partitionBy("team_id").orderBy("gameweek_id").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.join(per_gw, ["team_id", "gameweek_id"], "left").select(
        "team_id", "gameweek_id", "league_id",
        F.sum(F.coalesce("played", F.lit(0))).over(w).cast("long").alias("played"),
        F.sum(F.coalesce("points", F.lit(0))).over(w).cast("long").alias("points"),
        F.sum(F.coalesce("gd", F.lit(0))).over(w).cast("long").alias("goal_difference"),
        F.sum(F.coalesce("gf", F.lit(0))).over(w).cast("long").alias("goals_for"),
    )
    rank = Window.partitionBy("league_id", "gameweek_id").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), "team_id"
    )
    return cum.withColumn("position", F.row_number().over(rank).cast("long"))


def _played(fx: DataFrame) -> DataFrame:
    return fx.where(is_true("is_finished") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def _with_league(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    return matches.join(
        leagues.select(F.col("team_id").alias("home_team_id"), "league_id"), "home_team_id"
    )


def _elo_league(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["kickoff_us", "fixture_id"], kind="mergesort")
    rating: dict[int, float] = {}
    played: dict[int, int] = {}
    for h, a, hs, as_ in zip(pdf.home_team_id, pdf.away_team_id, pdf.home_score, pdf.away_score):
        rh, ra = rating.get(h, ELO_START), rating.get(a, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / ELO_SCALE))
        score = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
        rating[h] = rh + ELO_K * (score - expected)
        rating[a] = ra - ELO_K * (score - expected)
        played[h] = played.get(h, 0) + 1
        played[a] = played.get(a, 0) + 1
    return pd.DataFrame({"team_id": list(rating), "rating": list(rating.values()),
                         "matches": [played[t] for t in rating]})


def elo_ratings(fx: DataFrame, leagues: DataFrame) -> DataFrame:
    """Elo after replaying played matches in kickoff order, per league."""
    matches = _played(fx).where(F.col("kickoff_ts").isNotNull()).select(
        "fixture_id", "home_team_id", "away_team_id", "home_score", "away_score",
        F.unix_micros("kickoff_ts").alias("kickoff_us"),
    )
    return _with_league(matches, leagues).groupBy("league_id").applyInPandas(
        _elo_league, "team_id long, rating double, matches long"
    )


def _massey_league(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = np.unique(np.concatenate([pdf.home_team_id.to_numpy(), pdf.away_team_id.to_numpy()]))
    idx = {t: i for i, t in enumerate(teams)}
    n, m = len(teams), len(pdf)
    x = np.zeros((m, n))
    x[np.arange(m), [idx[t] for t in pdf.home_team_id]] += 1.0
    x[np.arange(m), [idx[t] for t in pdf.away_team_id]] -= 1.0
    y = (pdf.home_score - pdf.away_score).to_numpy(dtype=float)
    # The minimum-norm least-squares solution is orthogonal to the indicator
    # of every connected component, so ratings sum to 0 within each.
    r = np.linalg.lstsq(x, y, rcond=None)[0]
    return pd.DataFrame({"team_id": teams, "rating": r})


def massey_ratings(fx: DataFrame, leagues: DataFrame) -> DataFrame:
    """Least-squares ratings explaining goal differences, summing to 0 per component."""
    matches = _played(fx).select("home_team_id", "away_team_id", "home_score", "away_score")
    return _with_league(matches, leagues).groupBy("league_id").applyInPandas(
        _massey_league, "team_id long, rating double"
    )


def _pagerank_league(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = np.unique(np.concatenate([pdf.home_team_id.to_numpy(), pdf.away_team_id.to_numpy()]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    h = np.array([idx[t] for t in pdf.home_team_id])
    a = np.array([idx[t] for t in pdf.away_team_id])
    margin = (pdf.home_score - pdf.away_score).to_numpy(dtype=float)
    decided = margin != 0
    loser = np.where(margin > 0, a, h)[decided]
    winner = np.where(margin > 0, h, a)[decided]
    weight = np.abs(margin[decided])
    out_w = np.bincount(loser, weights=weight, minlength=n)
    share = weight / out_w[loser]
    # x = 1 + d * P^T x, where dangling nodes pass nothing; the teleport and
    # dangling mass are the same constant for every node, so the global
    # PageRank is x scaled by one factor fixed by the sum over all leagues.
    x = np.ones(n)
    for _ in range(10_000):
        nxt = 1.0 + DAMPING * np.bincount(winner, weights=share * x[loser], minlength=n)
        if np.max(np.abs(nxt - x)) <= 1e-15 * np.max(np.abs(nxt)):
            x = nxt
            break
        x = nxt
    return pd.DataFrame({"team_id": teams, "x": x})


def team_pagerank(fx: DataFrame, leagues: DataFrame) -> DataFrame:
    """PageRank over results, credit flowing from loser to winner by margin.

    Per league, x solves x = 1 + d * P^T x. Every node's teleport and dangling
    share is one common constant c, so the global solution is c * x, and
    c = 1 / sum(x) because scores sum to 1.
    """
    matches = _played(fx).select("home_team_id", "away_team_id", "home_score", "away_score")
    x = _with_league(matches, leagues).groupBy("league_id").applyInPandas(_pagerank_league, "team_id long, x double")
    total = x.agg(F.sum("x")).scalar()
    return x.select("team_id", (F.col("x") / total).alias("rank_score"))


def _poisson_league(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = np.unique(np.concatenate([pdf.home_team_id.to_numpy(), pdf.away_team_id.to_numpy()]))
    idx = {t: i for i, t in enumerate(teams)}
    n, m = len(teams), len(pdf)
    h = np.array([idx[t] for t in pdf.home_team_id])
    a = np.array([idx[t] for t in pdf.away_team_id])
    # Two observations per match: home goals and away goals.
    rows = 2 * m
    x = np.zeros((rows, 2 + 2 * n))
    y = np.concatenate([pdf.home_score.to_numpy(dtype=float), pdf.away_score.to_numpy(dtype=float)])
    x[:, 0] = 1.0
    x[:m, 1] = 1.0
    x[np.arange(m), 2 + h] = 1.0
    x[np.arange(m), 2 + n + a] = -1.0
    x[m + np.arange(m), 2 + a] = 1.0
    x[m + np.arange(m), 2 + n + h] = -1.0
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(max(y.mean(), 1e-3))
    ridge = np.full(x.shape[1], 1e-6)
    ridge[:2] = 0.0
    for _ in range(100):
        mu = np.exp(np.clip(x @ beta, -20, 20))
        grad = x.T @ (y - mu) - ridge * beta
        hess = (x * mu[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        beta += step
        if np.max(np.abs(step)) < 1e-10:
            break
    att, dfn = beta[2:2 + n], beta[2 + n:]
    base = beta[0] + att.mean() - dfn.mean()
    played = np.bincount(h, minlength=n) + np.bincount(a, minlength=n)
    return pd.DataFrame({
        "team_id": teams, "attack": att - att.mean(), "defence": dfn - dfn.mean(),
        "home_advantage": np.full(n, beta[1]), "base_rate": np.full(n, base), "matches": played,
    })


def poisson_team_strength(fx: DataFrame, leagues: DataFrame) -> DataFrame:
    """Attack and defence per team from a Poisson goals model, fitted per league.

    Expected goals of a side are exp(base_rate + home_advantage (home only) +
    attack - opponent's defence); attack and defence are centred on 0 within
    each league. Fitted by Newton's method with a tiny ridge for leagues
    whose results leave a strength undetermined.
    """
    matches = _played(fx).select("home_team_id", "away_team_id", "home_score", "away_score")
    schema = "team_id long, attack double, defence double, home_advantage double, base_rate double, matches long"
    fitted = _with_league(matches, leagues).groupBy("league_id").applyInPandas(_poisson_league, schema)
    return fitted.join(leagues.select("team_id", "league_id"), "team_id").select(
        "team_id", "league_id", "attack", "defence", "home_advantage", "base_rate", "matches"
    )


# Expected-result SQL (DuckDB) over the landing tables: components by recursive reachability.
_LEAGUES_SQL = """
with recursive e as (
    select team_h as a, team_a as b from raw_fixtures union select team_a, team_h from raw_fixtures
),
nodes as (
    select id as n from raw_static_teams union select team_h from raw_fixtures union select team_a from raw_fixtures
),
reach(n, m) as (
    select n, n from nodes where n is not null
    union
    select r.n, e.b from reach r join e on r.m = e.a
),
lab as (select n as team_id, min(m) as league_id from reach group by n),
leagues as (
    select team_id, league_id, count(*) over (partition by league_id) as league_size from lab
)
"""

LEAGUE_MEMBERSHIP_SQL = _LEAGUES_SQL + """
select team_id, league_id, cast(league_size as bigint) as league_size from leagues
"""

STANDINGS_BY_GAMEWEEK_SQL = _LEAGUES_SQL + """
, c as (
    select event as gw, team_h as team_id, team_h_score as gf, team_a_score as ga
    from raw_fixtures where finished = true and event is not null
    union all
    select event, team_a, team_a_score, team_h_score from raw_fixtures where finished = true and event is not null
),
lg as (select distinct l.league_id, c.gw from c join leagues l on c.team_id = l.team_id),
grid as (select l.team_id, l.league_id, lg.gw from leagues l join lg on l.league_id = lg.league_id),
tot as (
    select g.team_id, g.gw as gameweek_id, g.league_id, count(c.team_id) as played,
        coalesce(sum(case when c.gf > c.ga then 3 when c.gf = c.ga then 1 else 0 end), 0) as points,
        coalesce(sum(coalesce(c.gf, 0) - coalesce(c.ga, 0)), 0) as goal_difference,
        coalesce(sum(coalesce(c.gf, 0)), 0) as goals_for
    from grid g left join c on c.team_id = g.team_id and c.gw <= g.gw
    group by g.team_id, g.gw, g.league_id
)
select team_id, gameweek_id, league_id, cast(played as bigint) as played, cast(points as bigint) as points,
    cast(goal_difference as bigint) as goal_difference, cast(goals_for as bigint) as goals_for,
    cast(row_number() over (partition by league_id, gameweek_id
        order by points desc, goal_difference desc, goals_for desc, team_id) as bigint) as position
from tot
"""
