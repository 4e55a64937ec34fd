"""Player and team marts on two made-up teams, with expected rows worked out by hand."""

from __future__ import annotations

import pytest

from leaguelake.operators.graph import connected_components

STATS = ("goals", "assists", "saves", "clean_sheets", "goals_conceded", "minutes", "bonus", "bps", "total_points",
         "penalties_saved", "penalties_missed", "tackles", "clearances_blocks_interceptions", "recoveries",
         "defensive_contribution")
RATES = ("xg", "xa", "xgi", "xgc", "influence_score", "creativity_score", "threat_score")


@pytest.fixture(scope="module")
def tables(spark):
    def line(gameweek, player, team, **stats):
        return (gameweek, player, team, *[stats.get(s, 0) for s in STATS], *[float(stats.get(r, 0)) for r in RATES])

    rows = [
        line(1, 1, 10, saves=4, clean_sheets=1, minutes=90, total_points=7, penalties_saved=1, tackles=1, recoveries=2),
        line(2, 1, 10, saves=2, goals_conceded=2, xgc=3, minutes=90, total_points=2, tackles=None),
        line(1, 2, 10, goals=2, xg=1, assists=1, minutes=45, total_points=13, penalties_missed=1),
        line(1, 3, 20, assists=3, minutes=0, total_points=9),
        line(1, 9, 20, goals=5, minutes=90, total_points=20),  # no longer listed
    ]
    schema = "gameweek_id long, player_id long, team_id long, " + ", ".join(
        [f"{s} long" for s in STATS] + [f"{r} double" for r in RATES])
    ws = spark.createDataFrame(rows, schema)
    player = spark.createDataFrame(
        [(1, "Keeper", 10, 1, None, None, None), (2, "Striker", 10, 4, 1, 1, None), (3, "Winger", 20, 3, None, None, 2)],
        "player_id long, player_name string, team_id long, position_id long, penalties_order long, direct_fk_order long,"
        " corners_indirect_fk_order long")
    team = spark.createDataFrame([(10, "Reds"), (20, "Blues")], "team_id long, team_name string")
    pos = spark.createDataFrame([(1, "GKP", "Goalkeeper"), (3, "MID", "Midfielder"), (4, "FWD", "Forward")],
                                "position_id long, singular_name_short string, singular_name string")
    return ws, player, team, pos


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_long_chain_is_one_component(spark):
    import random

    ids = list(range(2000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(5000,)], "node long")
    found = connected_components(nodes, edges).groupBy("label").count().collect()
    assert sorted(map(tuple, found)) == [(0, 2000), (5000, 1)]
    with pytest.raises(RuntimeError):
        connected_components(nodes, edges, max_rounds=1)
