"""Data-quality checks on the landing tables: fetch health, stat corrections,
cast audits, quarantine of bad live rows and source freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from leaguelake.functions.columns import (
    as_datetime,
    iso_date_ok,
    iso_timestamp_ok,
    plain_decimal_ok,
    utc_timestamp,
)

# Decimal-text stats of a live element, staged as doubles.
DECIMAL_STATS = (
    "influence", "creativity", "threat", "ict_index", "expected_goals", "expected_assists",
    "expected_goal_involvements", "expected_goals_conceded",
)
# Count stats that may legitimately be negative.
SIGNED_STATS = ("bps", "total_points")

WARN_HOURS = 6
ERROR_HOURS = 24


def _failed(fetch_log: DataFrame):
    return (F.col("http_status") != 200) | F.col("error").isNotNull()


def fetch_health_by_gameweek(fetch_log: DataFrame, live: DataFrame) -> DataFrame:
    """Fetch attempts, failures and landed rows per gameweek of the fetch log.

    Live rows are hash-partitioned once by (gameweek, fetch) and numbered there, so
    that copies are told apart by a sort that can spill; the per-gameweek roll-up
    only moves one row per fetch.
    """
    attempts = fetch_log.where(F.col("gameweek_id").isNotNull()).groupBy("gameweek_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_failed(fetch_log)).alias("failed"),
    )
    per_fetch = (
        live.select("gameweek_id", "fetch_id", "id")
        .repartition("gameweek_id", "fetch_id")
        .withColumn("nth", F.row_number().over(Window.partitionBy("gameweek_id", "fetch_id", "id").orderBy("id")))
        .groupBy("gameweek_id", "fetch_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("nth") == 1).alias("pairs"))
    )
    landed = per_fetch.groupBy("gameweek_id").agg(
        F.count(F.lit(1)).alias("fetches_with_rows"),
        F.sum("rows").alias("rows_landed"),
        F.sum("pairs").alias("pairs"),
    )
    return attempts.join(landed, "gameweek_id", "left").select(
        "gameweek_id", "attempts", "failed",
        (F.col("attempts") - F.col("failed")).alias("succeeded"),
        F.coalesce("fetches_with_rows", F.lit(0)).cast("long").alias("fetches_with_rows"),
        F.coalesce("rows_landed", F.lit(0)).cast("long").alias("rows_landed"),
        F.coalesce(F.col("rows_landed") - F.col("pairs"), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def stats_corrections_audit(live: DataFrame) -> DataFrame:
    """Stat lines whose points, bonus or bps differ between first and last fetch."""
    order = F.struct(utc_timestamp("extraction_timestamp"), F.col("fetch_id"))
    vals = F.struct(
        F.col("stats.total_points").alias("points"), F.col("stats.bonus").alias("bonus"),
        F.col("stats.bps").alias("bps"),
    )
    g = live.groupBy("gameweek_id", F.col("id").alias("player_id")).agg(
        F.countDistinct("fetch_id").alias("fetches"),
        F.min_by(vals, order).alias("first"),
        F.max_by(vals, order).alias("last"),
    )
    changed = None
    for f in ("points", "bonus", "bps"):
        c = ~F.col(f"first.{f}").eqNullSafe(F.col(f"last.{f}"))
        changed = c if changed is None else changed | c
    return g.where((F.col("fetches") >= 2) & changed).select(
        "gameweek_id", "player_id", "fetches",
        F.col("first.points").alias("first_points"), F.col("last.points").alias("last_points"),
        F.col("first.bonus").alias("first_bonus"), F.col("last.bonus").alias("last_bonus"),
        F.col("first.bps").alias("first_bps"), F.col("last.bps").alias("last_bps"),
    )


# Per raw table: (column label, column expression, check) for every text column staging casts.
def cast_checks(live_stats_prefix: str = "stats") -> dict[str, list[tuple[str, str, object]]]:
    ts = ("extraction_timestamp", "extraction_timestamp", iso_timestamp_ok)
    return {
        "raw_static_teams": [ts],
        "raw_static_players": [ts, ("birth_date", "birth_date", iso_date_ok),
                               ("team_join_date", "team_join_date", iso_timestamp_ok)],
        "raw_static_positions": [ts],
        "raw_static_gameweeks": [ts, ("deadline_time", "deadline_time", iso_timestamp_ok)],
        "raw_fixtures": [ts, ("kickoff_time", "kickoff_time", iso_timestamp_ok)],
        "raw_live_elements": [ts] + [
            (f"{live_stats_prefix}.{c}", f"{live_stats_prefix}.{c}", plain_decimal_ok) for c in DECIMAL_STATS
        ],
    }


def raw_cast_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null and uncastable values per raw text column, one scan per table."""
    parts = []
    for name, checks in cast_checks().items():
        df = tables[name]
        aggs = []
        for i, (label, expr, ok) in enumerate(checks):
            c = F.col(expr)
            aggs += [F.count(c).alias(f"n{i}"), F.count_if(c.isNotNull() & ~ok(c)).alias(f"b{i}")]
        row = df.agg(*aggs)
        structs = [
            F.struct(F.lit(name).alias("table_name"), F.lit(label).alias("column_name"),
                     F.col(f"n{i}").alias("non_null"), F.col(f"b{i}").alias("bad"))
            for i, (label, _, _) in enumerate(checks)
        ]
        parts.append(row.select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bad_value(live: DataFrame):
    fields = live.schema["stats"].dataType.fields
    bad = None
    for name in DECIMAL_STATS:
        c = F.col(f"stats.{name}")
        cond = c.isNull() | ~F.coalesce(plain_decimal_ok(c), F.lit(False))
        bad = cond if bad is None else bad | cond
    for f in fields:
        if isinstance(f.dataType, LongType) and f.name not in SIGNED_STATS:
            bad = bad | F.coalesce(F.col(f"stats.{f.name}") < 0, F.lit(False))
    return bad


def check_live_rows(live: DataFrame, players: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Distinct landed live rows with their copy count and first failing check.

    Identical rows are grouped once, so each distinct row is checked once. Rows are
    placed by player before, where the known players join them without a second shuffle.
    ``_reason`` is unknown_player, unknown_gameweek or bad_value, or NULL
    when the row passes; rows without stats are told apart by ``stats``.
    """
    cols = live.columns
    grouped = live.repartition("id").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    known_players = players.select(F.col("id").alias("_pid")).distinct().withColumn("_known_player", F.lit(True))
    known_gws = gameweeks.select(F.col("id").alias("_gid")).distinct().withColumn("_known_gw", F.lit(True))
    checked = (
        grouped.join(known_players, F.col("id") == F.col("_pid"), "left")
        .join(known_gws, F.col("gameweek_id") == F.col("_gid"), "left")
    )
    reason = (
        F.when(F.col("_known_player").isNull(), F.lit("unknown_player"))
        .when(F.col("_known_gw").isNull(), F.lit("unknown_gameweek"))
        .when(_bad_value(live), F.lit("bad_value"))
    )
    return checked.select(*cols, "_copies", F.when(F.col("stats").isNotNull(), reason).alias("_reason"))


def split_checked(checked: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(quarantined, passing) from checked rows; copies come back by exploding a count.

    Quarantined rows carry one reason each: null_stats (every copy), duplicate
    (all copies of an identical row but one), or the row's failing check.
    """
    null_stats = F.col("stats").isNull()
    reasons = F.when(null_stats, F.array_repeat(F.lit("null_stats"), F.col("_copies").cast("int"))).otherwise(
        F.concat(
            F.array_repeat(F.lit("duplicate"), (F.col("_copies") - 1).cast("int")),
            F.when(F.col("_reason").isNotNull(), F.array(F.col("_reason"))).otherwise(F.array().cast("array<string>")),
        )
    )
    quarantined = checked.select("fetch_id", "gameweek_id", "id", F.explode(reasons).alias("reason"))
    passing = checked.where(~null_stats & F.col("_reason").isNull()).select(*cols)
    return quarantined, passing


def live_rows_quarantine(live: DataFrame, players: DataFrame, gameweeks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed live rows into (quarantined, passing), one reason per quarantined row."""
    return split_checked(check_live_rows(live, players, gameweeks), live.columns)


def source_freshness(stamps: dict[str, DataFrame], as_of: datetime | str, warn_hours: int = WARN_HOURS,
                     error_hours: int = ERROR_HOURS) -> DataFrame:
    """Age of each table's newest extraction stamp, graded pass, warn or error.

    ``stamps`` maps a table name to a frame with an ``extraction_timestamp``
    text column. Both thresholds are strict; a table with no stamp is error.
    """
    as_of_lit = F.lit(as_datetime(as_of)).cast("timestamp")
    parts = []
    for name, df in stamps.items():
        parts.append(df.agg(F.max(utc_timestamp("extraction_timestamp")).alias("max_loaded_at"))
                     .select(F.lit(name).alias("table_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    diff = F.unix_micros(as_of_lit) - F.unix_micros(F.col("max_loaded_at"))
    secs = F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(F.ceil(diff / F.lit(1_000_000)))
    status = (
        F.when(diff.isNull(), "error")
        .when(diff > error_hours * 3_600_000_000, "error")
        .when(diff > warn_hours * 3_600_000_000, "warn")
        .otherwise("pass")
    )
    return out.withColumn("age_seconds", secs.cast("long")).withColumn("status", status)


# Expected-result SQL (DuckDB) over the landing tables.
FETCH_HEALTH_BY_GAMEWEEK_SQL = """
with a as (
    select gameweek_id, count(*) as attempts,
        count(*) filter (where http_status <> 200 or error is not null) as failed
    from fetch_log where gameweek_id is not null group by gameweek_id
),
l as (
    select gameweek_id, count(distinct fetch_id) as fetches_with_rows, count(*) as rows_landed,
        count(*) - count(distinct (fetch_id, id)) as duplicate_rows
    from raw_live_elements group by gameweek_id
)
select a.gameweek_id, cast(attempts as bigint) as attempts, cast(failed as bigint) as failed,
    cast(attempts - failed as bigint) as succeeded,
    cast(coalesce(fetches_with_rows, 0) as bigint) as fetches_with_rows,
    cast(coalesce(rows_landed, 0) as bigint) as rows_landed,
    cast(coalesce(duplicate_rows, 0) as bigint) as duplicate_rows
from a left join l on a.gameweek_id = l.gameweek_id
"""

STATS_CORRECTIONS_AUDIT_SQL = """
with r as (
    select gameweek_id, id, fetch_id, cast(extraction_timestamp as timestamp) as ts,
        stats.total_points as p, stats.bonus as b, stats.bps as s
    from raw_live_elements
),
g as (
    select gameweek_id, id, count(distinct fetch_id) as fetches,
        arg_min(struct_pack(p := p, b := b, s := s), struct_pack(t := ts, f := fetch_id)) as fst,
        arg_max(struct_pack(p := p, b := b, s := s), struct_pack(t := ts, f := fetch_id)) as lst
    from r group by gameweek_id, id
)
select gameweek_id, id as player_id, cast(fetches as bigint) as fetches, fst.p as first_points, lst.p as last_points,
    fst.b as first_bonus, lst.b as last_bonus, fst.s as first_bps, lst.s as last_bps
from g
where fetches >= 2 and (fst.p is distinct from lst.p or fst.b is distinct from lst.b or fst.s is distinct from lst.s)
"""
