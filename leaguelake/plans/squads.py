"""The best fantasy squad of every league, within budget, position quotas and a limit per team.

A price on cost turns the budget into part of each player's value. What is left
is a small problem over the teams of one league, which is solved exactly: how many
players of each position every team gives. The price at which the squad's cost
passes the budget bounds what any squad can reach. As long as the best squad found
is too far below that bound, one player is set in or out and both cases are solved.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 1000
PER_TEAM = 3
# The squad has at least this share of the most points that any valid squad has.
LEAST_SHARE = 0.995
IMPOSSIBLE = -1e15
# Added to the value of players who must be in the squad; above any value, below ``IMPOSSIBLE``.
REQUIRED = 1e9


def best_squad_by_league(ws: DataFrame, players: DataFrame, positions: DataFrame, leagues: DataFrame) -> DataFrame:
    """league_id, player_ids in ascending order, squad_points and squad_cost of every league that has a valid squad.

    Players without a price or a league take no part, players without stat lines
    have no points, and of rows that share a player id the smallest counts. ``positions`` has a few rows, whose ``squad_select`` are read first.
    """
    quotas = {r.id: r.squad_select for r in positions.where("squad_select > 0").select("id", "squad_select").collect()}
    points = ws.groupBy("player_id").agg(F.sum("total_points").alias("points"))
    row = F.min(F.struct(F.col("team").alias("team_id"), "element_type", "now_cost"))
    listed = players.where("id is not null and now_cost is not null").groupBy(F.col("id").alias("player_id")).agg(
        row.alias("row")).select("player_id", "row.*")
    pool = listed.where(F.col("element_type").isin(list(quotas))).join(leagues.select("team_id", "league_id"), "team_id").join(
        points, "player_id", "left").fillna(0, "points")

    def choose(league: pd.DataFrame) -> pd.DataFrame:
        league = league.sort_values("player_id", ignore_index=True)
        squad = best_squad(*(league[c].to_numpy() for c in ("team_id", "element_type", "now_cost", "points")), quotas)
        if squad is None:
            return pd.DataFrame()
        chosen = league.iloc[squad]
        return pd.DataFrame([(league.league_id[0], chosen.player_id.tolist(), chosen.points.sum(),
                              chosen.now_cost.sum())], columns=["league_id", "player_ids", "squad_points", "squad_cost"])

    return pool.groupBy("league_id").applyInPandas(
        choose, "league_id long, player_ids array<long>, squad_points long, squad_cost long")


class _Teams:
    """Squads of one league by the value of its players alone, without the budget."""

    def __init__(self, team: np.ndarray, position: np.ndarray, quotas: dict[int, int], per_team: int):
        kinds = list(quotas)
        self.shape = tuple(quotas[k] + 1 for k in kinds)
        self.groups = [[np.flatnonzero((team == t) & (position == k)) for k in kinds] for t in np.unique(team)]
        given = [g for g in product(*(range(min(n, per_team + 1)) for n in self.shape)) if sum(g) <= per_team]
        self.given = np.array(given, np.int64).reshape(len(given), len(kinds))
        states = np.indices(self.shape).reshape(len(kinds), -1).T
        before = states[None] - self.given[:, None]
        known = (before >= 0).all(axis=2)
        steps = np.array([int(np.prod(self.shape[i + 1 :])) for i in range(len(kinds))], np.int64)
        # One place past the last state stands for states that do not exist.
        self.before = np.where(known, before @ steps, len(states))

    def best(self, value: np.ndarray) -> np.ndarray | None:
        """The squad of the most value, or None if no squad fills the quotas."""
        reached = np.full(self.before.shape[1] + 1, IMPOSSIBLE)
        reached[0] = 0
        steps = []
        for groups in self.groups:
            ranked = [g[np.argsort(-value[g], kind="stable")] for g in groups]
            gain = np.zeros(len(self.given))
            for i, group in enumerate(ranked):
                sums = np.append(0, np.cumsum(value[group]))
                counts = self.given[:, i]
                gain += np.where(counts < len(sums), sums[np.minimum(counts, len(sums) - 1)], IMPOSSIBLE)
            options = reached[self.before] + gain[:, None]
            choice = options.argmax(axis=0)
            reached[:-1] = np.maximum(options[choice, np.arange(len(choice))], IMPOSSIBLE)
            steps.append((ranked, choice))
        state, squad = len(reached) - 2, []
        if reached[state] <= IMPOSSIBLE / 2:
            return None
        for ranked, choice in reversed(steps):
            option = choice[state]
            squad += [group[:n] for group, n in zip(ranked, self.given[option])]
            state = self.before[option, state]
        return np.sort(np.concatenate(squad)) if squad else np.empty(0, np.int64)


def best_squad(
    team: np.ndarray, position: np.ndarray, cost: np.ndarray, points: np.ndarray, quotas: dict[int, int],
    budget: int = BUDGET, per_team: int = PER_TEAM, least_share: float = LEAST_SHARE,
) -> np.ndarray | None:
    """Places of a valid squad with at least ``least_share`` of the most points, or None if there is none."""
    teams = _Teams(team, position, quotas, per_team)
    best, most = None, -np.inf

    def solve(forced: dict[int, bool]) -> tuple[float, int | None]:
        """A bound on the points of squads with these players in or out, and the player to decide next."""
        nonlocal best, most
        extra = np.zeros(len(cost))
        for player, inside in forced.items():
            extra[player] = REQUIRED if inside else IMPOSSIBLE

        def at(price: float | None) -> np.ndarray | None:
            squad = teams.best((points - price * cost if price is not None else -cost.astype(float)) + extra)
            fits = squad is not None and all((player in squad) == inside for player, inside in forced.items())
            return squad if fits else None

        over, under = at(0.0), at(None)
        for squad in (over, under):
            if squad is not None and cost[squad].sum() <= budget and points[squad].sum() > most:
                best, most = squad, points[squad].sum()
        if over is None or under is None or cost[under].sum() > budget:
            return -np.inf, None
        if cost[over].sum() <= budget:
            return points[over].sum(), None
        while True:
            price = (points[over].sum() - points[under].sum()) / (cost[over].sum() - cost[under].sum())
            bound = points[under].sum() + price * (budget - cost[under].sum())
            squad = at(price)
            if points[squad].sum() - price * (cost[squad].sum() - budget) <= bound + 1e-6:
                differing = np.setdiff1d(over, under)
                return bound, int(differing[np.argmax(points[differing])])
            if cost[squad].sum() > budget:
                over = squad
            else:
                under = squad
                if points[squad].sum() > most:
                    best, most = squad, points[squad].sum()

    order = count()
    open_cases: list = []

    def add(forced: dict[int, bool]) -> None:
        bound, player = solve(forced)
        if player is not None:
            heappush(open_cases, (-bound, next(order), player, forced))

    add({})
    while open_cases:
        bound, _, player, forced = heappop(open_cases)
        if most >= np.floor(-bound + 1e-6) or most >= -bound * least_share > 0:
            break
        for inside in (True, False):
            add({**forced, player: inside})
    return best
