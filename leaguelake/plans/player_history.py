"""Reports over the weekly player snapshots: versions of a player, price and ownership
over time, and team totals by the team a player belonged to when the points were scored.

``snapshots`` has one row per player and gameweek, some of them repeated. ``ws`` is
the staged weekly stats and ``players`` the raw player table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leaguelake.functions.columns import PLAIN_DECIMAL
from leaguelake.operators.latest import latest_per_key

# Fantasy points for a goal and for a clean sheet, by position id.
GOAL_POINTS = {1: 10, 2: 6, 3: 5, 4: 4}
CLEAN_SHEET_POINTS = {1: 4, 2: 4, 3: 1, 4: 0}


def _by_time() -> WindowSpec:
    return Window.partitionBy("player_id").orderBy("gameweek_id")


def _once(snapshots: DataFrame) -> DataFrame:
    """Each snapshot once, placed by player and sorted as the windows need it, so that one sort serves all."""
    return latest_per_key(snapshots.withColumnRenamed("id", "player_id"), ["player_id", "gameweek_id"],
                          [F.col("gameweek_id")], placed_by=["player_id"])


def player_versions(snapshots: DataFrame) -> DataFrame:
    """One row per version of a player: a run of snapshots with equal team, status and price."""
    values = F.struct("team", "status", "now_cost")
    rows = _once(snapshots.select("id", "gameweek_id", "team", "status", "now_cost"))
    starts = rows.withColumn("same", F.lag(values).over(_by_time()).eqNullSafe(values)).where("not same")
    following = F.lead("gameweek_id").over(_by_time())
    return starts.select(
        "player_id", F.row_number().over(_by_time()).cast("long").alias("version"), F.col("team").alias("team_id"),
        "status", "now_cost", F.col("gameweek_id").alias("valid_from_gameweek"),
        (following - 1).alias("valid_to_gameweek"), following.isNull().alias("is_current"))


def price_changes(snapshots: DataFrame) -> DataFrame:
    """How each player's price moved: first and last price, rises and falls, and the latest change."""
    rows = _once(snapshots.where("now_cost is not null").select("id", "gameweek_id", "now_cost"))
    first, last = F.min_by("now_cost", "gameweek_id"), F.max_by("now_cost", "gameweek_id")
    return rows.withColumn("step", F.col("now_cost") - F.lag("now_cost").over(_by_time())).groupBy("player_id").agg(
        first.alias("start_cost"), last.alias("latest_cost"), (last - first).alias("net_change"),
        F.count_if(F.col("step") > 0).alias("rises"), F.count_if(F.col("step") < 0).alias("falls"),
        F.min("now_cost").alias("lowest_cost"), F.max("now_cost").alias("highest_cost"),
        F.max(F.when(F.col("step") != 0, F.col("gameweek_id"))).alias("last_change_gameweek"))


def ownership_trend(snapshots: DataFrame) -> DataFrame:
    """Ownership in percent per gameweek, and its change since the last snapshot and over four gameweeks."""
    text = F.regexp_replace("selected_by_percent", r"^\s+|\s+\z", "")
    rows = _once(snapshots.select("id", "gameweek_id", F.when(
        text.rlike(PLAIN_DECIMAL), text).cast("double").alias("ownership")))
    four_back = F.max("ownership").over(_by_time().rangeBetween(-4, -4))
    return rows.select(
        "player_id", "gameweek_id", "ownership",
        (F.col("ownership") - F.lag("ownership").over(_by_time())).alias("change_since_last"),
        (F.col("ownership") - four_back).alias("change_over_4"))


def price_hold_times(snapshots: DataFrame) -> DataFrame:
    """How long prices hold after a listing, rise or fall, as a Kaplan-Meier estimate.

    A price that still holds counts as at risk for as long as it has been seen. Only
    the few different lengths of each kind of start are ordered, never the players.
    """
    seen = _once(snapshots.where("now_cost is not null").select("id", "gameweek_id", "now_cost"))
    before, last = F.lag("now_cost").over(_by_time()), F.max("gameweek_id").over(Window.partitionBy("player_id"))
    marked = seen.withColumns({"before": before, "last": last}).where("before is null or before != now_cost")
    ended = F.lead("gameweek_id").over(_by_time())
    spells = marked.select(
        F.when(F.col("before").isNull(), "listing").when(F.col("now_cost") > F.col("before"), "rise").otherwise(
            "fall").alias("started_by"),
        ended.isNotNull().alias("has_ended"), (F.coalesce(ended, "last") - F.col("gameweek_id")).alias("gameweeks"))
    lengths = spells.groupBy("started_by", "gameweeks").agg(
        F.count("*").alias("spells"), F.count_if("has_ended").alias("ended"))
    at_least = Window.partitionBy("started_by").orderBy(F.desc("gameweeks"))
    up_to = Window.partitionBy("started_by").orderBy("gameweeks")
    at_risk = lengths.withColumn("at_risk", F.sum("spells").over(at_least)).where("ended > 0")
    return at_risk.select("started_by", "gameweeks", "at_risk", "ended",
                          F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to).alias("share_held"))


def team_totals_as_played(ws: DataFrame, snapshots: DataFrame, players: DataFrame) -> DataFrame:
    """Season totals by a player's team at the time, beside the points by current team.

    A stat line takes the team of the player's latest snapshot up to its gameweek,
    else that of the earliest one. Snapshots and stat lines share one window over
    each player's season, so no join pairs them up.
    """
    stats = ws.select("player_id", "gameweek_id", "goals", "assists", "total_points", F.lit(True).alias("is_stat"))
    marks = snapshots.select(F.col("id").alias("player_id"), "gameweek_id", "team")
    so_far = F.last("team", ignorenulls=True).over(_by_time().rangeBetween(Window.unboundedPreceding, 0))
    later = F.first("team", ignorenulls=True).over(_by_time().rangeBetween(0, Window.unboundedFollowing))
    placed = stats.unionByName(marks, allowMissingColumns=True).withColumn("team_then", F.coalesce(so_far, later))
    now = players.select(F.col("id").alias("player_id"), F.col("team").alias("team_now"))
    none = F.lit(0).cast("long")
    credits = placed.where("is_stat").join(now, "player_id", "left").select(F.inline(F.array(
        F.struct(F.col("team_then").alias("team_id"), "goals", "assists", "total_points",
                 none.alias("current_team_points")),
        F.struct(F.col("team_now").alias("team_id"), none.alias("goals"), none.alias("assists"),
                 none.alias("total_points"), F.col("total_points").alias("current_team_points")))))
    totals = ["goals", "assists", "total_points", "current_team_points"]
    return credits.where("team_id is not null").groupBy("team_id").agg(
        *[F.coalesce(F.sum(c), none).alias(c) for c in totals])


def team_points_by_source(ws: DataFrame, players: DataFrame) -> DataFrame:
    """Each team's points per gameweek, split by what they were given for."""
    def stat(name):
        return F.coalesce(F.col(name), F.lit(0))

    def by_position(points):
        return F.coalesce(F.get(F.array(*[F.lit(points.get(i, 0)) for i in range(5)]), F.when(
            F.col("element_type").between(0, 4), F.col("element_type")).cast("int")), F.lit(0))

    parts = {
        "appearance_points": F.when(stat("minutes") >= 60, 2).when(stat("minutes") >= 1, 1).otherwise(0),
        "goal_points": stat("goals") * by_position(GOAL_POINTS),
        "assist_points": stat("assists") * 3,
        "clean_sheet_points": stat("clean_sheets") * by_position(CLEAN_SHEET_POINTS),
        "bonus_points": stat("bonus"),
        "card_points": -stat("yellow_cards") - stat("red_cards") * 3,
        "total_points": stat("total_points"),
    }
    listed = players.select(F.col("id").alias("player_id"), F.col("team").alias("team_id"), "element_type")
    sums = ws.join(listed, "player_id").groupBy("team_id", "gameweek_id").agg(
        *[F.sum(points).alias(name) for name, points in parts.items()])
    *sources, total = parts
    return sums.select("team_id", "gameweek_id", *sources,
                       (F.col(total) - sum(map(F.col, sources), F.lit(0))).alias("other_points"), total)


PLAYER_VERSIONS_SQL = """
with s as (select distinct id, gameweek_id, team, status, now_cost from raw_player_snapshots),
n as (select *, row_number() over (partition by id order by gameweek_id)
    - row_number() over (partition by id, team, status, now_cost order by gameweek_id) as run from s),
v as (select id, team, status, now_cost, min(gameweek_id) as first_gw from n group by id, team, status, now_cost, run)
select id as player_id, row_number() over w as version, team as team_id, status, now_cost,
    first_gw as valid_from_gameweek, lead(first_gw) over w - 1 as valid_to_gameweek,
    lead(first_gw) over w is null as is_current
from v window w as (partition by id order by first_gw)
"""

PRICE_CHANGES_SQL = """
with s as (select distinct id, gameweek_id, now_cost from raw_player_snapshots where now_cost is not null),
p as (select *, lag(now_cost) over (partition by id order by gameweek_id) as before from s)
select id as player_id, arg_min(now_cost, gameweek_id) as start_cost, arg_max(now_cost, gameweek_id) as latest_cost,
    arg_max(now_cost, gameweek_id) - arg_min(now_cost, gameweek_id) as net_change,
    count(*) filter (where now_cost > before) as rises, count(*) filter (where now_cost < before) as falls,
    min(now_cost) as lowest_cost, max(now_cost) as highest_cost,
    max(gameweek_id) filter (where now_cost <> before) as last_change_gameweek
from p group by id
"""

OWNERSHIP_TREND_SQL = """
with s as (select distinct id, gameweek_id, case when regexp_full_match(trim(selected_by_percent),
    '-?[0-9]+([.][0-9]+)?') then cast(trim(selected_by_percent) as double) end as own from raw_player_snapshots)
select s.id as player_id, s.gameweek_id, s.own as ownership,
    s.own - lag(s.own) over (partition by s.id order by s.gameweek_id) as change_since_last,
    s.own - four.own as change_over_4
from s left join s four on four.id = s.id and four.gameweek_id = s.gameweek_id - 4
"""

# Weekly stats: the newest fetch per gameweek and player.
_WEEKLY_SQL = """
with w as (
    select gameweek_id, id, unnest(stats) from (
        select *, row_number() over (partition by gameweek_id, id
            order by cast(extraction_timestamp as timestamp) desc, fetch_id desc) as nth
        from raw_live_elements
        where gameweek_id between 1 and (select coalesce(max(id), 0) from raw_static_gameweeks where finished)
    ) where nth = 1
)
"""

TEAM_TOTALS_AS_PLAYED_SQL = _WEEKLY_SQL + """
, c as (
    select w.*, coalesce(
        (select arg_max(team, s.gameweek_id) from raw_player_snapshots s where s.id = w.id and s.gameweek_id <= w.gameweek_id),
        (select arg_min(team, s.gameweek_id) from raw_player_snapshots s where s.id = w.id)) as team_then
    from w
),
a as (select team_then as team_id, sum(goals_scored) as goals, sum(assists) as assists, sum(total_points) as points
    from c where team_then is not null group by 1),
b as (select p.team as team_id, sum(total_points) as points
    from w join raw_static_players p on p.id = w.id where p.team is not null group by 1)
select coalesce(a.team_id, b.team_id) as team_id, cast(coalesce(goals, 0) as bigint) as goals,
    cast(coalesce(assists, 0) as bigint) as assists, cast(coalesce(a.points, 0) as bigint) as total_points,
    cast(coalesce(b.points, 0) as bigint) as current_team_points
from a full join b on a.team_id = b.team_id
"""

TEAM_POINTS_BY_SOURCE_SQL = _WEEKLY_SQL + """
, q as (
    select p.team as team_id, w.gameweek_id,
        sum(case when minutes >= 60 then 2 when minutes > 0 then 1 else 0 end) as appearance_points,
        sum(coalesce(goals_scored, 0) * case element_type when 1 then 10 when 2 then 6 when 3 then 5 when 4 then 4 else 0 end)
            as goal_points,
        sum(coalesce(assists, 0)) * 3 as assist_points,
        sum(coalesce(clean_sheets, 0) * case when element_type in (1, 2) then 4 when element_type = 3 then 1 else 0 end)
            as clean_sheet_points,
        sum(coalesce(bonus, 0)) as bonus_points,
        -sum(coalesce(yellow_cards, 0)) - 3 * sum(coalesce(red_cards, 0)) as card_points,
        sum(coalesce(total_points, 0)) as total_points
    from w join raw_static_players p on p.id = w.id group by all
)
select team_id, gameweek_id, cast(appearance_points as bigint) as appearance_points, cast(goal_points as bigint) as goal_points,
    cast(assist_points as bigint) as assist_points, cast(clean_sheet_points as bigint) as clean_sheet_points,
    cast(bonus_points as bigint) as bonus_points, cast(card_points as bigint) as card_points,
    cast(total_points - appearance_points - goal_points - assist_points - clean_sheet_points - bonus_points - card_points
        as bigint) as other_points, cast(total_points as bigint) as total_points
from q
"""

PRICE_HOLD_TIMES_SQL = """
with s as (select distinct id, gameweek_id as g, now_cost as c from raw_player_snapshots where now_cost is not null),
m as (select *, lag(c) over (partition by id order by g) as b, max(g) over (partition by id) as z from s),
spells as (
    select case when b is null then 'listing' when c > b then 'rise' else 'fall' end as started_by,
        coalesce(lead(g) over (partition by id order by g), z) - g as n,
        lead(g) over (partition by id order by g) is not null as over
    from m where b is null or b <> c),
steps as (
    select e.started_by, e.n, count(*) as ended,
        (select count(*) from spells r where r.started_by = e.started_by and r.n >= e.n) as at_risk
    from spells e where e.over group by e.started_by, e.n)
select started_by, n as gameweeks, at_risk, ended,
    (select product(1 - f.ended / f.at_risk) from steps f where f.started_by = e.started_by and f.n <= e.n) as share_held
from steps e
"""
