"""A saved league table that is kept up to date from changed matches alone.

The folder of the table holds three tables with versions: ``matches``, the list that
was last taken in; ``totals``, signed sums for each team with the version of the list
they stem from; and ``league_table``. A run that stops halfway thus neither loses nor
repeats a change: the next one compares with the list that the totals name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.functions.columns import flag, is_true
from leaguelake.operators.matches import team_match_rows
from leaguelake.sources import sinks

MATCH_COLUMNS = ["fixture_id", "home_team_id", "away_team_id", "home_score", "away_score", "is_finished"]
# Sums of a team; the counts of known scores tell a sum of nothing from nought.
TOTALS = ["played", "wins", "draws", "losses", "goals_for", "scores_for", "goals_against", "scores_against"]
REPORTED = ["played", "points", "goal_difference"]


def changed_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Matches that differ between two lists, with ``times``: above 0 to add, below 0 to take back."""
    both = old.select(*MATCH_COLUMNS, F.lit(-1).alias("times")).union(new.select(*MATCH_COLUMNS, F.lit(1).alias("times")))
    return both.groupBy(*MATCH_COLUMNS).agg(F.sum("times").alias("times")).where("times != 0")


def signed_totals(changes: DataFrame) -> DataFrame:
    """What the changes add to each team's ``TOTALS``."""
    # The sides of a match keep no other columns, so its times travel as its gameweek.
    matches = changes.where(is_true("is_finished")).selectExpr(
        "*", "times as gameweek_id", "cast(null as timestamp) as kickoff_ts", "0 as home_difficulty", "0 as away_difficulty")
    scored, conceded, times = F.col("goals_for"), F.col("goals_against"), F.col("gameweek_id")
    parts = [F.lit(1), flag(scored > conceded), flag(scored == conceded), flag(scored < conceded),
             F.coalesce(scored, F.lit(0)), flag(scored.isNotNull()),
             F.coalesce(conceded, F.lit(0)), flag(conceded.isNotNull())]
    return team_match_rows(matches).groupBy("team_id").agg(
        *[F.sum(part * times).alias(name) for name, part in zip(TOTALS, parts)])


def table_from_totals(totals: DataFrame, team: DataFrame) -> DataFrame:
    """The league table of all listed teams with a finished match."""
    scored, conceded = (F.when(F.col(f"scores_{side}") > 0, F.col(f"goals_{side}")) for side in ("for", "against"))
    return totals.join(team.select("team_id", "team_name"), "team_id").select(
        "team_id", "team_name", "played", "wins", "draws", "losses", scored.alias("goals_for"),
        conceded.alias("goals_against"), (scored - conceded).alias("goal_difference"),
        (F.col("wins") * 3 + F.col("draws")).alias("points"))


def update_league_table(spark: SparkSession, matches: DataFrame, team: DataFrame, target: str) -> DataFrame:
    """Take in the current list of matches and return the teams whose saved rows changed.

    Only matches that differ from the last list are summed. Without a saved table
    every match is new. Values before and after are NULL on the side without a row.
    """
    def save(rows: DataFrame, name: str) -> str:
        done = sinks.overwrite_table(rows, f"{target}/{name}", skip_empty=False)
        if done.status == "failed":
            raise RuntimeError(f"writing {name} failed: {done.error}")
        return done.path

    listed = save(matches.select(*MATCH_COLUMNS), "matches")
    current = spark.read.parquet(listed)
    if sinks.current_version(spark, f"{target}/totals"):
        totals = sinks.read_current(spark, f"{target}/totals")
        known = totals.where("team_id is null").first()  # the row that names the list
        changes, totals = changed_matches(spark.read.parquet(known.matches), current), totals.where("team_id is not null")
        moved = totals.select("team_id", *TOTALS).union(signed_totals(changes))
    else:
        moved = signed_totals(changed_matches(current.limit(0), current))
    summed = moved.where("team_id is not null").groupBy("team_id").agg(*[F.sum(c).alias(c) for c in TOTALS])
    source = spark.createDataFrame([(listed,)], "matches string")
    totals = spark.read.parquet(save(
        summed.where("played != 0").unionByName(source, allowMissingColumns=True), "totals")).where("team_id is not null")
    table = table_from_totals(totals, team)
    before = sinks.current_version(spark, f"{target}/league_table")
    after = spark.read.parquet(save(table, "league_table"))
    return changed_rows(spark.read.parquet(before) if before else after.limit(0), after)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Teams whose rows differ in any column, with the reported columns of both sides."""
    old, new = (t.select("team_id", F.struct(*t.columns).alias(side)) for t, side in ((before, "old"), (after, "new")))
    return old.join(new, "team_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "team_id", *[F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in REPORTED
                     for side, name in (("old", "before"), ("new", "after"))])
