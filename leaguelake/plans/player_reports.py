"""Player reports over the weekly stats: availability, rolling form,
consistency, value, rollups, distributions, sketches, samples and the best
possible eleven.

``ws`` is the staged weekly stats (one row per gameweek and player, newest
fetch, decimal texts as doubles); ``players`` is the raw player table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.columns import safe_divide

# Availability codes of the status column, compared exactly.
STATUS_CODES = {"available": "a", "doubtful": "d", "injured": "i", "suspended": "s", "unavailable": "u"}

# Point bands of the gameweek histogram: label and inclusive upper bound.
POINT_BANDS = [("<0", -1), ("0", 0), ("1-2", 2), ("3-5", 5), ("6-9", 9), ("10-14", 14)]
TOP_BAND = "15+"

ELEVEN = 11


def player_availability_by_team(players: DataFrame) -> DataFrame:
    """Listed players per team value (NULL included) by availability status."""
    status = F.col("status")
    known = F.coalesce(status.isin(*STATUS_CODES.values()), F.lit(False))
    return players.groupBy(F.col("team").alias("team_id")).agg(
        F.count(F.lit(1)).alias("players"),
        *[F.count_if(status == code).alias(name) for name, code in STATUS_CODES.items()],
        F.count_if(~known).alias("other"),
    )


def player_rolling_form(ws: DataFrame, span: int = 4) -> DataFrame:
    """Points, minutes and rows over gameweeks g-span+1..g, by gameweek id range."""
    w = Window.partitionBy("player_id").orderBy("gameweek_id").rangeBetween(-(span - 1), 0)
    return ws.select(
        "gameweek_id", "player_id",
        F.sum("total_points").over(w).alias("points_last4"),
        F.sum("minutes").over(w).alias("minutes_last4"),
        F.count(F.lit(1)).over(w).alias("rows_last4"),
    )


def player_points_consistency(ws: DataFrame) -> DataFrame:
    """Appearances (minutes > 0), mean, sample deviation and range of points."""
    return ws.where(F.col("minutes") > 0).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.avg("total_points").alias("mean_points"),
        F.stddev_samp("total_points").alias("stddev_points"),
        F.min("total_points").alias("min_points"),
        F.max("total_points").alias("max_points"),
    )


def value_for_money(ws: DataFrame, players: DataFrame) -> DataFrame:
    """Season points per million of current price (now_cost is in tenths)."""
    totals = ws.groupBy("player_id").agg(F.sum("total_points").alias("total_points"))
    p = players.select(F.col("id").alias("player_id"), F.col("now_cost").cast("long").alias("now_cost"))
    return totals.join(p, "player_id").select(
        "player_id", "total_points", "now_cost",
        safe_divide(F.col("total_points"), F.col("now_cost") / F.lit(10.0)).alias("points_per_million"),
    )


def position_totals_rollup(ws: DataFrame, players: DataFrame) -> DataFrame:
    """Goals, assists and points per team and position, team subtotals and a total.

    ``grouping_id`` tells subtotal rows from groups whose team or position is
    itself NULL, so a NULL team stays its own group. The grand total is there
    even when there are no stats.
    """
    p = players.select(F.col("id").alias("player_id"), F.col("team").alias("team_id"),
                       F.col("element_type").alias("position_id"))
    lines = ws.join(p, "player_id")
    rolled = lines.rollup("team_id", "position_id").agg(
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("total_points").alias("points"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "team_position").when(F.col("gid") == 1, "team").otherwise("all")
    columns = [level.alias("level"), "team_id", "position_id", "goals", "assists", "points"]
    if lines.isEmpty():
        total = lines.agg(*[F.sum(c).alias(n) for c, n in
                         (("goals", "goals"), ("assists", "assists"), ("total_points", "points"))])
        blank = F.lit(None).cast("long")
        return total.select(F.lit("all").alias("level"), blank.alias("team_id"), blank.alias("position_id"),
                            "goals", "assists", "points")
    return rolled.select(*columns)


def points_band(points) -> F.Column:
    expr = F.when(points.isNull(), F.lit("null"))
    for label, upper in POINT_BANDS:
        expr = expr.when(points <= upper, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def points_histogram_by_gameweek(ws: DataFrame) -> DataFrame:
    """Player rows per gameweek and fixed band of total points."""
    return ws.groupBy("gameweek_id", points_band(F.col("total_points")).alias("band")).agg(
        F.count(F.lit(1)).alias("players")
    )


def approx_distinct_players_by_gameweek(live: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players and exact row count per gameweek.

    Sketches merge map-side, so a hot gameweek costs one small buffer per task.
    """
    return live.groupBy("gameweek_id").agg(
        F.approx_count_distinct("id", rsd).alias("distinct_players"),
        F.count(F.lit(1)).alias("rows_landed"),
    )


def approx_points_quantiles_by_position(ws: DataFrame, players: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of points per position, from a quantile sketch.

    The sketch's rank error is at most appearances / accuracy.
    """
    p = players.select(F.col("id").alias("player_id"), F.col("element_type").alias("position_id"))
    played = ws.where((F.col("minutes") > 0) & F.col("total_points").isNotNull()).join(p, "player_id")
    q = F.percentile_approx("total_points", [0.5, 0.9, 0.99], accuracy)
    return played.groupBy("position_id").agg(F.count(F.lit(1)).alias("appearances"), q.alias("q")).select(
        "position_id", "appearances",
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def stratified_sample_player_weeks(ws: DataFrame, players: DataFrame, fraction: float = 0.01,
                                   seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample of player-gameweek keys, per position stratum.

    Each key is kept when a seeded 64-bit hash of it falls below the fraction,
    so the sample depends only on the key and the seed, never on partitioning,
    and every stratum is sampled at the same rate.
    """
    p = players.groupBy(F.col("id").alias("player_id")).agg(F.min("element_type").alias("position_id"))
    keys = ws.select("gameweek_id", "player_id").join(p, "player_id", "left")
    unit = F.pmod(F.xxhash64("gameweek_id", "player_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return keys.where(unit < F.lit(fraction)).select("gameweek_id", "player_id", F.col("position_id").cast("long"))


def dream_team_points(ws: DataFrame, players: DataFrame, positions: DataFrame) -> DataFrame:
    """Most points an eleven could score per gameweek under formation limits.

    Greedy is exact here: take each position's best ``squad_min_play``
    players, then fill the remaining places with the best of the rest,
    never more than ``squad_max_play`` per position. Only the top
    ``squad_max_play`` of each position can be picked, so the per-position
    ranking is a top-k window (planned as a group limit before the shuffle),
    and the fill step ranks a dozen rows per gameweek.
    """
    pos = positions.select(
        F.col("id").alias("position_id"),
        F.col("squad_min_play").alias("min_play"),
        F.col("squad_max_play").alias("max_play"),
    )
    p = players.select(F.col("id").alias("player_id"), F.col("element_type").alias("position_id"))
    cands = ws.where(F.col("total_points").isNotNull()).select("gameweek_id", "player_id", "total_points").join(
        p, "player_id"
    ).join(pos, "position_id")
    n_cands = (
        ws.select("gameweek_id").distinct()
        .join(cands.groupBy("gameweek_id").agg(F.count(F.lit(1)).alias("n")), "gameweek_id", "left")
        .select("gameweek_id", F.coalesce("n", F.lit(0)).cast("long").alias("candidates"))
    )
    cap = int(positions.agg(F.coalesce(F.max("squad_max_play"), F.lit(0))).first()[0] or 0)
    w = Window.partitionBy("gameweek_id", "position_id").orderBy(F.desc("total_points"), "player_id")
    top = cands.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.lit(max(cap, 1))).where(
        F.col("rn") <= F.col("max_play")
    )
    # Per gameweek and listed position: how many candidates and the mandatory points.
    pos_list = positions.agg(
        F.collect_list(F.struct(F.col("id").alias("position_id"), F.col("squad_min_play").alias("min_play"),
                                F.col("squad_max_play").alias("max_play")))
    ).scalar()
    grid = n_cands.select("gameweek_id", F.inline(pos_list))
    per_pos = top.groupBy("gameweek_id", "position_id").agg(
        F.count(F.lit(1)).alias("n_top"),
        F.sum(F.when(F.col("rn") <= F.col("min_play"), F.col("total_points"))).alias("must_points"),
    )
    feas = grid.join(per_pos, ["gameweek_id", "position_id"], "left").groupBy("gameweek_id").agg(
        F.sum("min_play").alias("sum_min"),
        F.sum(F.least(F.coalesce("n_top", F.lit(0)), F.col("max_play"))).alias("room"),
        F.bool_and(F.coalesce("n_top", F.lit(0)) >= F.col("min_play")).alias("mins_met"),
        F.sum(F.coalesce("must_points", F.lit(0))).alias("must_points"),
    )
    optional = top.where(F.col("rn") > F.col("min_play"))
    wo = Window.partitionBy("gameweek_id").orderBy(F.desc("total_points"), "player_id")
    fill = (
        optional.join(feas.select("gameweek_id", "sum_min"), "gameweek_id")
        .withColumn("k", F.row_number().over(wo))
        .where(F.col("k") <= F.lit(ELEVEN) - F.col("sum_min"))
        .groupBy("gameweek_id")
        .agg(F.sum("total_points").alias("fill_points"))
    )
    valid = F.col("mins_met") & (F.col("sum_min") <= ELEVEN) & (F.col("room") >= ELEVEN)
    return (
        n_cands.join(feas, "gameweek_id", "left")
        .join(fill, "gameweek_id", "left")
        .select(
            "gameweek_id",
            F.when(valid, F.col("must_points") + F.coalesce("fill_points", F.lit(0))).cast("long").alias("best_xi_points"),
            "candidates",
        )
    )


def captaincy_return(ws: DataFrame) -> DataFrame:
    """Per gameweek, the best captain pick in hindsight against the field.

    The top scorer of the gameweek (ties to the smaller player id), the points
    a captain choice of them returned (doubled), how many players played and
    their mean points. One aggregation per gameweek: the pick is a ``max_by``
    that merges map-side, so the hot gameweek costs one small buffer per task.
    """
    scored = ws.where(F.col("total_points").isNotNull())
    best = F.max_by(
        F.struct("player_id", "total_points"), F.struct(F.col("total_points"), -F.col("player_id"))
    )
    played = F.col("minutes") > 0
    return scored.groupBy("gameweek_id").agg(
        best.alias("best"),
        F.count(F.when(played, F.lit(1))).alias("played"),
        F.avg(F.when(played, F.col("total_points"))).alias("mean_points_played"),
    ).select(
        "gameweek_id", F.col("best.player_id").alias("player_id"), F.col("best.total_points").alias("total_points"),
        (F.col("best.total_points") * 2).cast("long").alias("captain_points"),
        F.col("played").cast("long").alias("played"), "mean_points_played",
    )


# Expected-result SQL (DuckDB) over the landing tables.
def _sql(body: str) -> str:
    from leaguelake.plans.star import STAR_CTES_SQL

    return STAR_CTES_SQL + body


PLAYER_AVAILABILITY_BY_TEAM_SQL = """
select team as team_id, cast(count(*) as bigint) as players,
    cast(count(*) filter (where status = 'a') as bigint) as available,
    cast(count(*) filter (where status = 'd') as bigint) as doubtful,
    cast(count(*) filter (where status = 'i') as bigint) as injured,
    cast(count(*) filter (where status = 's') as bigint) as suspended,
    cast(count(*) filter (where status = 'u') as bigint) as unavailable,
    cast(count(*) filter (where status is null or status not in ('a', 'd', 'i', 's', 'u')) as bigint) as other
from raw_static_players group by team
"""

PLAYER_ROLLING_FORM_SQL = _sql("""
select gameweek_id, player_id,
    cast(sum(total_points) over w as bigint) as points_last4,
    cast(sum(minutes) over w as bigint) as minutes_last4,
    cast(count(*) over w as bigint) as rows_last4
from stg_fact_weekly_stats
window w as (partition by player_id order by gameweek_id range between 3 preceding and current row)
""")

PLAYER_POINTS_CONSISTENCY_SQL = _sql("""
select player_id, cast(count(*) as bigint) as appearances, avg(total_points) as mean_points,
    stddev_samp(total_points) as stddev_points, min(total_points) as min_points, max(total_points) as max_points
from stg_fact_weekly_stats where minutes > 0 group by player_id
""")

VALUE_FOR_MONEY_SQL = _sql("""
, t as (select player_id, sum(total_points) as tp from stg_fact_weekly_stats group by player_id)
select t.player_id, cast(t.tp as bigint) as total_points, p.now_cost,
    t.tp / nullif(p.now_cost / 10.0, 0) as points_per_million
from t join raw_static_players p on t.player_id = p.id
""")

POSITION_TOTALS_ROLLUP_SQL = _sql("""
, j as (
    select p.team as team_id, p.element_type as position_id, w.goals, w.assists, w.total_points
    from stg_fact_weekly_stats w join raw_static_players p on w.player_id = p.id
)
select case grouping(team_id, position_id) when 0 then 'team_position' when 1 then 'team' else 'all' end as level,
    team_id, position_id, cast(sum(goals) as bigint) as goals, cast(sum(assists) as bigint) as assists,
    cast(sum(total_points) as bigint) as points
from j group by rollup (team_id, position_id)
""")

POINTS_HISTOGRAM_BY_GAMEWEEK_SQL = _sql("""
select gameweek_id,
    case when total_points is null then 'null' when total_points < 0 then '<0' when total_points = 0 then '0'
        when total_points <= 2 then '1-2' when total_points <= 5 then '3-5' when total_points <= 9 then '6-9'
        when total_points <= 14 then '10-14' else '15+' end as band,
    cast(count(*) as bigint) as players
from stg_fact_weekly_stats group by 1, 2
""")

CAPTAINCY_RETURN_SQL = _sql("""
, r as (
    select *, row_number() over (partition by gameweek_id order by total_points desc, player_id) as rn
    from stg_fact_weekly_stats where total_points is not null
),
f as (
    select gameweek_id, count(*) filter (where minutes > 0) as played,
        avg(case when minutes > 0 then total_points end) as mean_points_played
    from stg_fact_weekly_stats where total_points is not null group by gameweek_id
)
select r.gameweek_id, r.player_id, r.total_points, cast(r.total_points * 2 as bigint) as captain_points,
    cast(f.played as bigint) as played, f.mean_points_played
from r join f on r.gameweek_id = f.gameweek_id where r.rn = 1
""")
