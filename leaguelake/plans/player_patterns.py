"""Patterns in players' seasons: who keeps playing, whose form changes, and who scores together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelake.plans.star import STAR_CTES_SQL
from leaguelake.session import shared_dir

# Sketches of 2^17 hashes are exact up to about 131,000 players a gameweek; beyond that the error stays near 0.3%.
LOG_SKETCH_SIZE = 17
SHORTEST_STRETCH = 4
# Costs of cut series that differ by no more than this are equal.
SAME_COST = 1e-9
RETURN_POINTS = 5
TOGETHER_AT_LEAST = 4
BASKETS_PER_PART = 10_000


def player_retention(ws: DataFrame) -> DataFrame:
    """For every two gameweeks in which anyone played: the players of the first, and about how many also played in the second.

    Each gameweek becomes one row with a sketch of its players, so the stat lines
    are read once and only sketches are compared.
    """
    weeks = ws.where("minutes > 0").groupBy("gameweek_id").agg(
        F.count_distinct("player_id").alias("players"), F.theta_sketch_agg("player_id", LOG_SKETCH_SIZE).alias("sketch"))
    last = weeks.agg(F.max("gameweek_id").alias("last"))
    earlier = weeks.join(F.broadcast(last), F.col("gameweek_id") < F.col("last")).select(
        F.col("gameweek_id").alias("from_gameweek"), "players", F.col("sketch").alias("before"),
        F.explode(F.sequence(F.col("gameweek_id") + 1, "last")).alias("to_gameweek"))
    later = weeks.select(F.col("gameweek_id").alias("to_gameweek"), F.col("sketch").alias("after"))
    both = F.theta_sketch_estimate(F.theta_intersection("before", "after"))
    return earlier.join(later, "to_gameweek").select(
        "from_gameweek", "to_gameweek", "players", F.least("players", both).alias("retained"))


def player_form_breaks(ws: DataFrame) -> DataFrame:
    """Every player's season in stretches of steady points, cut where the penalised squared error is least.

    Stretches have at least ``SHORTEST_STRETCH`` appearances; each break costs twice
    the series' variance times the log of its length. A player's series is one short array.
    """
    appeared = ws.where("minutes > 0 and total_points is not null")
    series = appeared.groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("gameweek_id", "total_points"))).alias("series"))

    @F.pandas_udf("array<int>")
    def starts(points: pd.Series) -> pd.Series:
        return pd.Series(stretch_starts(points.tolist()))

    cut = series.withColumn("starts", starts("series.total_points"))

    def stretch(start: Column, place: Column) -> Column:
        end = F.coalesce(F.get("starts", place + 1), F.size("series"))
        rows = F.slice("series", start + 1, end - start)
        total = F.aggregate(rows, F.lit(0).cast("long"), lambda total, row: total + row["total_points"])
        return F.struct(
            (place + 1).cast("long").alias("stretch"), F.get(rows, F.lit(0))["gameweek_id"].alias("first_gameweek"),
            F.element_at(rows, -1)["gameweek_id"].alias("last_gameweek"), F.size(rows).cast("long").alias("appearances"),
            (total / F.size(rows)).alias("mean_points"))

    return cut.select("player_id", F.inline(F.transform("starts", stretch)))


def stretch_starts(series: list[np.ndarray], shortest: int = SHORTEST_STRETCH) -> list[list[int]]:
    """Where the stretches of each series start, for many series at once.

    The series are aligned at their ends. From the last place back, the best cut of the
    rest is kept for every place; equal costs prefer fewer breaks, then earlier ones.
    """
    lengths = np.array([len(s) for s in series])
    n = int(lengths.max(initial=0))
    values = np.zeros((len(series), n))
    for row, one in zip(values, series):
        row[n - len(one) :] = one
    sums, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (values, values**2))
    penalty = 2 * (squares[:, n] / lengths - (sums[:, n] / lengths) ** 2).clip(0) * np.log(lengths)
    cost, breaks = np.zeros((len(series), n + 1)), np.zeros((len(series), n + 1), int)
    following = np.full((len(series), n + 1), n)
    for start in range(n - 1, -1, -1):
        ends = np.array([*range(start + shortest, n - shortest + 1), n])
        total = sums[:, ends] - sums[:, [start]]
        options = squares[:, ends] - squares[:, [start]] - total**2 / (ends - start)
        options = options + cost[:, ends] + np.where(ends < n, penalty[:, None], 0)
        count = breaks[:, ends] + (ends < n)
        equal = options <= options.min(axis=1, keepdims=True) + SAME_COST
        best = np.where(equal, count, n + 1).argmin(axis=1)
        rows = np.arange(len(series))
        cost[:, start], breaks[:, start], following[:, start] = options[rows, best], count[rows, best], ends[best]
    found = []
    for length, after in zip(lengths.tolist(), following.tolist()):
        at, own = n - length, []
        while at < n:
            own.append(at - (n - length))
            at = after[at]
        found.append(own)
    return found


def players_returning_together(ws: DataFrame, players: DataFrame) -> DataFrame:
    """Groups of teammates who all had at least ``RETURN_POINTS`` in the same gameweek ``TOGETHER_AT_LEAST`` times.

    A frequent-itemset search over one basket per team and gameweek. ``lift`` compares
    how often a group returned together with what its members' own shares would give.
    """
    shared_dir(ws.sparkSession)
    listed = players.where("team is not null").select(F.col("id").alias("player_id"), F.col("team").alias("team_id"))
    lines = ws.select("player_id", "gameweek_id", "total_points").join(listed.distinct(), "player_id")
    returned = F.when(F.col("total_points") >= RETURN_POINTS, F.col("player_id"))
    baskets = lines.groupBy("team_id", "gameweek_id").agg(F.collect_set(returned).alias("items")).checkpoint()
    weeks = baskets.groupBy("team_id").agg(F.count("*").alias("weeks"))
    used = baskets.where(F.size("items") > 0)
    # Half a basket below the limit, so that rounding cannot raise it.
    count = used.count()
    search = FPGrowth(minSupport=min(1.0, (TOGETHER_AT_LEAST - 0.5) / max(count, TOGETHER_AT_LEAST)))
    # The search builds its trees in as many parts as the baskets have, whose size must not grow with the input.
    found = search.fit(used.repartition(1 + count // BASKETS_PER_PART)).freqItemsets.where(F.col("freq") >= TOGETHER_AT_LEAST).checkpoint()
    alone = found.where(F.size("items") == 1).select(F.col("items")[0].alias("player_id"), F.col("freq").alias("own"))
    groups = found.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items").cast("array<string>"), ",").alias("player_ids"),
        F.size("items").cast("long").alias("players"), F.col("freq").alias("gameweeks"), F.explode("items").alias("player_id"))
    shares = groups.join(alone, "player_id").join(listed.distinct(), "player_id").join(weeks, "team_id")
    return shares.groupBy("team_id", "player_ids", "players", "gameweeks", "weeks").agg(
        F.product(F.col("own") / F.col("weeks")).alias("by_chance")).select(
        "team_id", "player_ids", "players", "gameweeks",
        (F.col("gameweeks") / F.col("weeks") / F.col("by_chance")).alias("lift"))


PLAYER_RETENTION_SQL = STAR_CTES_SQL + """
, played as (select distinct gameweek_id as g, player_id as p from stg_fact_weekly_stats where minutes > 0),
sizes as (select g, count(*) as players from played group by g)
select a.g as from_gameweek, b.g as to_gameweek, a.players, (
    select count(*) from played x join played y using (p) where x.g = a.g and y.g = b.g) as retained
from sizes a join sizes b on a.g < b.g
"""
