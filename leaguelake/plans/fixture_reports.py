"""Fixture-list reports: head-to-head records, recent form, blank and double
gameweeks, difficulty outlook, clean-sheet runs and rest between matches.

Per-team orderings use windows partitioned by team, so a partition holds one
team's season (a few dozen matches) however large the league set grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.columns import flag, is_false, is_true
from leaguelake.operators.matches import result_points, team_match_rows
from leaguelake.plans.ingest import latest_gw_value

MICROS_PER_HOUR = 3_600_000_000
# Sort key that puts matches without a kickoff after every scheduled one.
LAST_MICROS = 2**63 - 1


def head_to_head(fx: DataFrame) -> DataFrame:
    """One row per unordered pair of teams that met in finished matches.

    ``team_a_id`` is the smaller id; a NULL score counts as a match with no
    result, and goals add NULL as 0.
    """
    h, a = F.col("home_team_id"), F.col("away_team_id")
    first = F.least(h, a)
    a_home = h == first
    a_goals = F.when(a_home, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(a_home, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = fx.where(is_true("is_finished")).select(
        first.alias("team_a_id"), F.greatest(h, a).alias("team_b_id"),
        a_goals.alias("ag"), b_goals.alias("bg"),
    )
    return pairs.groupBy("team_a_id", "team_b_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(flag(F.col("ag") > F.col("bg"))).alias("team_a_wins"),
        F.sum(flag(F.col("bg") > F.col("ag"))).alias("team_b_wins"),
        F.sum(flag(F.col("ag") == F.col("bg"))).alias("draws"),
        F.sum(F.coalesce("ag", F.lit(0))).cast("long").alias("team_a_goals"),
        F.sum(F.coalesce("bg", F.lit(0))).cast("long").alias("team_b_goals"),
    )


def team_form_last5(fx: DataFrame, n: int = 5) -> DataFrame:
    """Results of each team's last ``n`` finished matches, most recent first."""
    rows = team_match_rows(fx.where(is_true("is_finished")))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    letter = F.when(gf > ga, "W").when(gf == ga, "D").when(gf < ga, "L").otherwise("-")
    w = Window.partitionBy("team_id").orderBy(F.desc_nulls_last("kickoff_ts"), F.desc("fixture_id"))
    recent = rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    return recent.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rn", letter.alias("r")))), lambda x: x["r"]), ""
        ).alias("form"),
        F.sum(result_points(gf, ga)).alias("points_last5"),
    )


def blank_and_double_gameweeks(fx: DataFrame, team: DataFrame, gameweek: DataFrame) -> DataFrame:
    """Team-gameweek pairs with no fixture (blank) or more than one (double).

    Every listed team is paired with every listed gameweek by exploding the
    gameweek ids (a fixed, small set) from a scalar subquery, so no join
    builds the grid; fixture counts then attach by an equi-join.
    """
    gw_ids = gameweek.agg(F.array_sort(F.collect_set("gameweek_id"))).scalar()
    grid = team.select("team_id").where(F.col("team_id").isNotNull()).distinct().select(
        "team_id", F.explode(gw_ids).alias("gameweek_id")
    )
    counts = (
        team_match_rows(fx.where(F.col("gameweek_id").isNotNull()))
        .groupBy("team_id", "gameweek_id")
        .agg(F.count(F.lit(1)).alias("fixtures"))
    )
    return (
        grid.join(counts, ["team_id", "gameweek_id"], "left")
        .select("team_id", "gameweek_id", F.coalesce("fixtures", F.lit(0)).cast("long").alias("fixtures"))
        .where(F.col("fixtures") != 1)
    )


def fixture_difficulty_outlook(fx: DataFrame, n: int = 5) -> DataFrame:
    """Average difficulty of each team's next ``n`` scheduled unplayed matches."""
    rows = team_match_rows(fx.where(is_false("is_finished") & F.col("kickoff_ts").isNotNull()))
    w = Window.partitionBy("team_id").orderBy("kickoff_ts", "fixture_id")
    nxt = rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    return nxt.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(flag(F.col("is_home"))).alias("home_matches"),
        F.avg("difficulty").alias("avg_difficulty"),
    )


def clean_sheet_streaks(fx: DataFrame) -> DataFrame:
    """Longest and current runs of finished matches without conceding.

    A running "last break" position turns the run length at each match into
    one window pass; a NULL opponent score breaks a run.
    """
    rows = team_match_rows(fx.where(is_true("is_finished")))
    w = Window.partitionBy("team_id").orderBy(F.asc_nulls_last("kickoff_ts"), "fixture_id")
    cs = F.coalesce(F.col("goals_against") == 0, F.lit(False))
    seq = rows.select("team_id", "kickoff_ts", "fixture_id", cs.alias("cs")).withColumn(
        "rn", F.row_number().over(w)
    )
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = seq.withColumn(
        "last_break", F.coalesce(F.max(F.when(~F.col("cs"), F.col("rn"))).over(upto), F.lit(0))
    ).withColumn("run", F.when(F.col("cs"), F.col("rn") - F.col("last_break")).otherwise(F.lit(0)))
    return seq.groupBy("team_id").agg(
        F.max("run").cast("long").alias("longest_run"),
        F.max_by("run", "rn").cast("long").alias("current_run"),
    )


def team_rest_days(fx: DataFrame) -> DataFrame:
    """Whole hours since the team's previous scheduled match; NULL for its first."""
    rows = team_match_rows(fx.where(F.col("kickoff_ts").isNotNull()))
    w = Window.partitionBy("team_id").orderBy("kickoff_ts", "fixture_id")
    prev = F.lag("kickoff_ts").over(w)
    gap = F.unix_micros(F.col("kickoff_ts")) - F.unix_micros(prev)
    return rows.select(
        "team_id", "fixture_id", "kickoff_ts",
        F.floor(gap / F.lit(MICROS_PER_HOUR)).cast("long").alias("rest_hours"),
    )


def fixture_ticker(fx: DataFrame, team: DataFrame, gameweeks: DataFrame, horizon: int = 5) -> DataFrame:
    """The fantasy planning grid: each listed team by each of the next ``horizon`` gameweeks.

    The gameweeks are those after the latest finished one that exist in the
    gameweek list. Per cell: how many unplayed matches the team has there (0 is
    a blank, 2 or more a double), the opponents' short names with venue in
    kickoff order, and the summed difficulty (NULL on a blank). The grid is
    generated per team row, so no cross join is planned.
    """
    latest = latest_gw_value(gameweeks)
    listed_gws = gameweeks.select(F.col("id").alias("gameweek_id"))
    grid = team.select(
        "team_id", F.explode(F.sequence(latest + F.lit(1), latest + F.lit(horizon))).alias("gameweek_id")
    ).join(listed_gws, "gameweek_id", "left_semi")
    rows = team_match_rows(fx.where(is_false("is_finished") & F.col("gameweek_id").isNotNull()))
    names = team.select(F.col("team_id").alias("opponent_team_id"), F.col("team_short_name").alias("opponent"))
    labelled = rows.join(names, "opponent_team_id", "left").select(
        "team_id", "gameweek_id", "difficulty",
        F.struct(
            F.coalesce(F.unix_micros("kickoff_ts"), F.lit(LAST_MICROS)).alias("at"),
            F.col("fixture_id"),
            F.concat(
                F.coalesce(F.col("opponent"), F.col("opponent_team_id").cast("string")),
                F.when(F.col("is_home"), F.lit(" (H)")).otherwise(F.lit(" (A)")),
            ).alias("label"),
        ).alias("m"),
    )
    cells = labelled.groupBy("team_id", "gameweek_id").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.concat_ws(", ", F.transform(F.sort_array(F.collect_list("m")), lambda m: m["label"])).alias("opponents"),
        F.sum("difficulty").alias("difficulty"),
    )
    return grid.join(cells, ["team_id", "gameweek_id"], "left").select(
        "team_id", F.col("gameweek_id").cast("long").alias("gameweek_id"),
        F.coalesce("fixtures", F.lit(0)).cast("long").alias("fixtures"), "opponents",
        F.col("difficulty").cast("long").alias("difficulty"),
    )


# Expected-result SQL (DuckDB) over the landing tables.
def _sql(body: str) -> str:
    from leaguelake.plans.star import STAR_CTES_SQL

    return STAR_CTES_SQL + body


_SIDES_SQL = """
, sides as (
    select fixture_id, gameweek_id, kickoff_ts, is_finished, home_team_id as team_id, home_score as gf,
        away_score as ga, true as is_home, home_difficulty as difficulty from fact_fixtures
    union all
    select fixture_id, gameweek_id, kickoff_ts, is_finished, away_team_id, away_score, home_score, false,
        away_difficulty from fact_fixtures
)
"""

HEAD_TO_HEAD_SQL = _sql("""
, p as (
    select least(home_team_id, away_team_id) as a, greatest(home_team_id, away_team_id) as b,
        case when home_team_id < away_team_id then home_score else away_score end as ag,
        case when home_team_id < away_team_id then away_score else home_score end as bg
    from fact_fixtures where is_finished = true
)
select a as team_a_id, b as team_b_id, cast(count(*) as bigint) as matches,
    cast(count(*) filter (where ag > bg) as bigint) as team_a_wins,
    cast(count(*) filter (where bg > ag) as bigint) as team_b_wins,
    cast(count(*) filter (where ag = bg) as bigint) as draws,
    cast(sum(coalesce(ag, 0)) as bigint) as team_a_goals, cast(sum(coalesce(bg, 0)) as bigint) as team_b_goals
from p group by a, b
""")

TEAM_FORM_LAST5_SQL = _sql(_SIDES_SQL + """
, r as (
    select *, row_number() over (partition by team_id order by kickoff_ts desc nulls last, fixture_id desc) as rn,
        case when gf > ga then 'W' when gf = ga then 'D' when gf < ga then 'L' else '-' end as letter
    from sides where is_finished = true
)
select team_id, cast(count(*) as bigint) as matches, string_agg(letter, '' order by rn) as form,
    cast(sum(case when letter = 'W' then 3 when letter = 'D' then 1 else 0 end) as bigint) as points_last5
from r where rn <= 5 group by team_id
""")

BLANK_AND_DOUBLE_GAMEWEEKS_SQL = _sql(_SIDES_SQL + """
, grid as (
    select distinct t.team_id, g.gameweek_id from dim_team t, dim_gameweek g
    where t.team_id is not null and g.gameweek_id is not null
),
c as (select team_id, gameweek_id, count(*) as n from sides where gameweek_id is not null group by 1, 2)
select g.team_id, g.gameweek_id, cast(coalesce(c.n, 0) as bigint) as fixtures
from grid g left join c on g.team_id = c.team_id and g.gameweek_id = c.gameweek_id
where coalesce(c.n, 0) <> 1
""")

FIXTURE_DIFFICULTY_OUTLOOK_SQL = _sql(_SIDES_SQL + """
, r as (
    select *, row_number() over (partition by team_id order by kickoff_ts, fixture_id) as rn
    from sides where is_finished = false and kickoff_ts is not null
)
select team_id, cast(count(*) as bigint) as matches, cast(count(*) filter (where is_home) as bigint) as home_matches,
    avg(difficulty) as avg_difficulty
from r where rn <= 5 group by team_id
""")

CLEAN_SHEET_STREAKS_SQL = _sql(_SIDES_SQL + """
, r as (
    select team_id, coalesce(ga = 0, false) as cs,
        row_number() over (partition by team_id order by kickoff_ts asc nulls last, fixture_id) as rn
    from sides where is_finished = true
),
g as (
    select *, rn - row_number() over (partition by team_id, cs order by rn) as grp from r
),
runs as (
    select team_id, count(*) as len, max(rn) as end_rn from g where cs group by team_id, grp
),
last as (select team_id, max(rn) as n from r group by team_id)
select l.team_id, cast(coalesce(max(runs.len), 0) as bigint) as longest_run,
    cast(coalesce(max(case when runs.end_rn = l.n then runs.len end), 0) as bigint) as current_run
from last l left join runs on l.team_id = runs.team_id
group by l.team_id
""")

TEAM_REST_DAYS_SQL = _sql(_SIDES_SQL + """
select team_id, fixture_id, kickoff_ts,
    cast(floor((epoch_us(kickoff_ts) - epoch_us(lag(kickoff_ts) over (partition by team_id
        order by kickoff_ts, fixture_id))) / 3600000000) as bigint) as rest_hours
from sides where kickoff_ts is not null
""")

FIXTURE_TICKER_SQL = _sql("""
, lg as (select coalesce(max(case when finished then id end), 0) as l from raw_static_gameweeks),
grid as (
    select t.team_id, g.id as gameweek_id
    from dim_team t, raw_static_gameweeks g, lg where g.id between lg.l + 1 and lg.l + 5
),
sides as (
    select fixture_id, gameweek_id, kickoff_ts, home_team_id as team_id, away_team_id as opp, ' (H)' as venue,
        home_difficulty as difficulty from fact_fixtures where is_finished = false and gameweek_id is not null
    union all
    select fixture_id, gameweek_id, kickoff_ts, away_team_id, home_team_id, ' (A)', away_difficulty
    from fact_fixtures where is_finished = false and gameweek_id is not null
),
cells as (
    select s.team_id, s.gameweek_id, count(*) as fixtures, sum(s.difficulty) as difficulty,
        string_agg(coalesce(o.team_short_name, cast(s.opp as varchar)) || s.venue, ', '
                   order by s.kickoff_ts asc nulls last, s.fixture_id) as opponents
    from sides s left join dim_team o on o.team_id = s.opp
    group by s.team_id, s.gameweek_id
)
select g.team_id, cast(g.gameweek_id as bigint) as gameweek_id, cast(coalesce(c.fixtures, 0) as bigint) as fixtures,
    c.opponents, cast(c.difficulty as bigint) as difficulty
from grid g left join cells c on g.team_id = c.team_id and g.gameweek_id = c.gameweek_id
""")
