"""How each league may finish: every remaining match played out by the league's own shares of results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.functions.columns import is_false, is_true
from leaguelake.operators.matches import result_points, team_match_rows

# Seasons played out per league. The standard error of a chance is at most 0.5 / sqrt(TRIALS), or 0.0025.
TRIALS = 40_000
# Up to this many deciding matches all series of results are weighed instead: 3^9 are 19,683.
ENUMERATED_MATCHES = 9
# Five seasons of a league of 20 teams.
MATCHES_PER_TASK = 1_900
SHARES = ("p_home", "p_draw", "p_away")


def season_finish_odds(fx: DataFrame, leagues: DataFrame) -> DataFrame:
    """Points now, expected final points and the chance of finishing first, for every team with a match.

    Played matches have both scores; remaining ones are exactly unfinished. Each
    remaining match is a home win, draw or away win with the shares of its league's
    played matches, a third each if there are none. Teams level at the top share the
    first place. Chances are exact in leagues with few deciding matches left, else
    simulated with a seed of the league's own, so reruns agree.
    """
    played = is_true("is_finished") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    matches = fx.withColumns({"is_played": played, "is_left": is_false("is_finished")})
    member = leagues.select(F.col("team_id").alias("home_team_id"), "league_id")
    margin = F.sign(F.col("home_score") - F.col("away_score"))
    shares = matches.where("is_played").join(member, "home_team_id").groupBy("league_id").agg(
        *[F.avg((margin == side).cast("double")).alias(p) for p, side in zip(SHARES, (1, 0, -1))])

    counted = F.when(F.col("is_finished"), result_points(F.col("goals_for"), F.col("goals_against"))).otherwise(0)
    home_left, away_left = (F.count_if(is_false("is_finished") & (F.col("is_home") == home)) for home in (True, False))
    teams = team_match_rows(matches).where("team_id is not null").groupBy("team_id").agg(
        F.coalesce(F.sum(counted), F.lit(0)).alias("points_now"), home_left.alias("home_left"), away_left.alias("away_left"))
    third = F.lit(1 / 3)
    home, draw, away = (F.coalesce(p, third) for p in SHARES)
    expected = (F.col("points_now") + F.col("home_left") * (3 * home + draw) + F.col("away_left") * (3 * away + draw))
    teams = teams.join(leagues.select("team_id", "league_id"), "team_id").join(shares, "league_id", "left").select(
        "team_id", "league_id", "points_now", (F.col("home_left") + F.col("away_left")).alias("remaining"),
        expected.alias("expected_points"), home.alias("p_home"), draw.alias("p_draw"))
    left = matches.where("is_left").join(member, "home_team_id").select(
        F.col("league_id").alias("league"), "home_team_id", "away_team_id")
    # A league is a few rows but much work, so the number of tasks must not follow the bytes.
    tasks = 1 + fx.count() // MATCHES_PER_TASK
    teams, left = teams.repartition(tasks, "league_id"), left.repartition(tasks, "league")
    return teams.groupBy("league_id").cogroup(left.groupBy("league")).applyInPandas(
        _play_out, "team_id long, league_id long, points_now long, remaining long, expected_points double, p_first double")


def _play_out(teams: pd.DataFrame, left: pd.DataFrame) -> pd.DataFrame:
    out = teams.drop(columns=["p_home", "p_draw"])
    if len(teams):
        share = teams[["p_home", "p_draw"]].iloc[0].tolist()
        out["p_first"] = first_place_chances(
            teams.team_id.to_numpy(), teams.points_now.to_numpy(), teams.remaining.to_numpy(),
            left[["home_team_id", "away_team_id"]].dropna().sort_values(["home_team_id", "away_team_id"]).astype("int64").to_numpy(), *share,
            seed=int(teams.league_id.iloc[0]) % 2**32)
    return out


def first_place_chances(
    teams: np.ndarray, points: np.ndarray, remaining: np.ndarray, matches: np.ndarray,
    p_home: float, p_draw: float, seed: int, enumerated: int = ENUMERATED_MATCHES,
) -> np.ndarray:
    """Each team's chance of the most final points; ``matches`` are (home, away) pairs of teams.

    Only teams that can still reach today's top decide, and only matches of theirs are played.
    """
    rivals = np.flatnonzero(points + 3 * remaining >= points.max())
    place = {team: i for i, team in enumerate(teams[rivals].tolist())}
    decisive = [(place.get(h), place.get(a)) for h, a in matches.tolist() if h in place or a in place]
    chances = np.array([p_home, p_draw, 1 - p_home - p_draw])
    exact = len(decisive) <= enumerated
    runs = 3 ** len(decisive) if exact else TRIALS
    lead = points[rivals] - points[rivals].min()
    final = np.repeat(lead.astype("int32")[:, None], runs, axis=1)
    weight = np.full(runs, 1 / (1 if exact else runs))
    draws = np.random.default_rng(seed)
    for i, (home, away) in enumerate(decisive):
        if exact:
            result = np.arange(runs) // 3**i % 3
            weight *= chances[result]
            not_home, is_away = result > 0, result > 1
        else:
            drawn = draws.random(runs)
            not_home, is_away = drawn >= p_home, drawn >= p_home + p_draw
        # 3, 1 or 0 points for the home team and 0, 1 or 3 for the other, without a lookup per match played.
        if home is not None:
            final[home] += 3 - 2 * not_home.view("int8") - is_away.view("int8")
        if away is not None:
            final[away] += not_home.view("int8") + 2 * is_away.view("int8")
    top = final == final.max(axis=0)
    first = np.zeros(len(teams))
    first[rivals] = (top / top.sum(axis=0)) @ weight
    return first / first.sum()
