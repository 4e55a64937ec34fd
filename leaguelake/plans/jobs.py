"""Jobs that read and write tables: the raw refresh, the warehouse build,
round trips through JSON, guarded replacement, incremental gameweek loads,
quarantine of bad live rows and the freshness check.

Each job takes its input and output locations as arguments and returns a
small report or the table it wrote, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leaguelake.operators.latest import partitions_for
from leaguelake.plans import ingest, marts_matches, marts_players, marts_teams, quality
from leaguelake.plans.star import Warehouse
from leaguelake.session import use_utc
from leaguelake.sources import payloads, sinks
from leaguelake.sources.raw import RAW_TABLES, RawTables

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows_written", LongType()),
    StructField("status", StringType()),
])
MODEL_REPORT_SCHEMA = StructType([StructField("model", StringType()), StructField("row_count", LongType())])
# Independent table writes submitted together from the driver.
DEFAULT_CONCURRENT_WRITES = 4


def raw_builders(raw: RawTables, run_ts: datetime | str) -> dict[str, Callable[[], DataFrame]]:
    """How each of the six raw tables is shaped from the landing tables."""
    return {
        "raw_static_teams": lambda: ingest.fill_missing_stamps(raw.teams, run_ts),
        "raw_static_players": lambda: ingest.fill_missing_stamps(raw.players, run_ts),
        "raw_static_positions": lambda: ingest.fill_missing_stamps(raw.positions, run_ts),
        "raw_static_gameweeks": lambda: ingest.drop_nested_gameweek_keys(raw.gameweeks, run_ts),
        "raw_fixtures": lambda: ingest.fill_missing_stamps(raw.fixtures, run_ts),
        "raw_weekly_stats": lambda: ingest.newest_flat_stats(raw.live, raw.gameweeks),
    }


def refresh_raw(spark: SparkSession, landing_root: str, target_root: str, run_ts: datetime | str) -> DataFrame:
    """One extract-and-load run: rebuild the six raw tables under ``target_root``.

    Live gameweeks above the latest finished one are cut, each gameweek and
    player keeps its newest fetch, nested gameweek keys are dropped and stamps
    are filled. An empty input leaves that table's old version current, and a
    failed table does not stop the others; the report says which happened.
    Weekly stats are saved in buckets of players, as they were placed to pick the
    newest fetch, so that models built from them need not shuffle them again.
    """
    use_utc(spark)
    raw = RawTables(spark, landing_root)

    def load(name: str, build: Callable[[], DataFrame]) -> tuple:
        try:
            buckets = player_buckets(raw) if name == "raw_weekly_stats" else None
            res = sinks.overwrite_table(build(), f"{target_root}/{name}", buckets=buckets)
        except Exception as exc:
            res = sinks.WriteResult("failed", None, None, str(exc)[:500])
        return name, res.rows_written, res.status

    rows = run_concurrently(load, raw_builders(raw, run_ts).items())
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def player_buckets(raw: RawTables) -> sinks.Buckets | None:
    """The buckets in which picking the newest fetch leaves the weekly stats; none without rows."""
    rows = ingest.in_load_range(raw.live, raw.gameweeks).count()
    return sinks.Buckets(partitions_for(rows), "player_id") if rows else None


def run_concurrently(task, items, workers: int = DEFAULT_CONCURRENT_WRITES) -> list:
    """Run independent Spark jobs from a few driver threads, results in input order.

    Each table is its own Spark job; submitting them together lets small
    tables share the cluster instead of queueing behind one another.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(lambda kv: task(*kv), items))


def read_raw_tables(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    return {name: sinks.read_current(spark, f"{raw_root}/{name}") for name in RAW_TABLES}


CORE_MODELS = ("dim_team", "dim_player", "dim_position", "dim_gameweek", "fact_fixtures", "fact_weekly_stats")
STAGING_VIEWS = ("stg_static_teams", "stg_static_players", "stg_static_positions", "stg_static_gameweeks",
                 "stg_fact_fixtures", "stg_fact_weekly_stats")
# Tables built in no order. They are written as their last step leaves them, without another shuffle.
UNORDERED_MODELS = (*CORE_MODELS, "mart_gameweek_player_performance", "mart_player_summary", "mart_team_home_away")


def mart_builders(t: dict[str, DataFrame], stg_weekly: DataFrame,
                  season: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """How each mart is built; ``season`` has the lines of ``season_lines`` if they are at hand."""
    fx, team, player, pos, ws = t["fact_fixtures"], t["dim_team"], t["dim_player"], t["dim_position"], t["fact_weekly_stats"]
    season = ws if season is None else season
    return {
        "mart_league_table": lambda: marts_matches.league_table(fx, team),
        "mart_team_summary": lambda: marts_matches.team_summary(fx, team),
        "mart_gameweek_team_performance": lambda: marts_matches.gameweek_team_performance(fx, team),
        "mart_team_home_away": lambda: marts_matches.paired_venues(fx, team),
        "mart_team_upcoming_fixtures": lambda: marts_matches.team_upcoming_fixtures(fx, team),
        "mart_gameweek_summary": lambda: marts_matches.gameweek_summary(stg_weekly, fx),
        "mart_gameweek_player_performance": lambda: marts_players.named_stat_lines(ws, player, team, pos),
        "mart_player_summary": lambda: marts_players.season_totals(season, player, team, pos),
        "mart_top_scorers": lambda: marts_players.top_scorers(season, player, team, pos),
        "mart_top_assists": lambda: marts_players.top_assists(season, player, team, pos),
        "mart_top_cleansheets": lambda: marts_players.top_cleansheets(season, player, pos),
        "mart_top_saves": lambda: marts_players.top_saves(season, player, pos),
        "mart_team_offensive": lambda: marts_teams.team_offensive(season, player, team),
        "mart_team_defensive": lambda: marts_teams.team_defensive(season, player, team),
        "mart_team_setpiece_profile": lambda: marts_teams.team_setpiece_profile(season, player, team),
        "mart_team_top_key_player": lambda: marts_teams.team_top_key_player(season, player, team, pos),
    }


def materialize_warehouse(spark: SparkSession, raw_root: str, target_root: str) -> DataFrame:
    """Build and save the 22 warehouse tables from the raw tables.

    Staging is published as temporary views. The four dimensions and two
    facts are written first; the marts are then built from the saved copies,
    so the weekly stats are deduplicated and joined once, not once per mart.
    Weekly stats saved in buckets of players stay in them, and no mart shuffles them.
    Season marts only add lines up, so each player's lines are summed once for all nine
    and kept in a folder of this run until the marts are saved.
    Every table is fully replaced; the report lists each with its row count.
    """
    use_utc(spark)
    wh = Warehouse.from_frames(read_raw_tables(spark, raw_root))
    buckets = sinks.current_buckets(spark, f"{raw_root}/raw_weekly_stats")
    for view in STAGING_VIEWS:
        getattr(wh, view).createOrReplaceTempView(view)

    def save(model: str, build: Callable[[], DataFrame]) -> tuple:
        rows = build() if model in UNORDERED_MODELS else unsorted(build())
        res = sinks.overwrite_table(rows, f"{target_root}/{model}", skip_empty=False,
                                    buckets=buckets if model == "fact_weekly_stats" else None)
        _raise_on_failure(model, res)
        return model, res.rows_written

    report = run_concurrently(save, {m: partial(getattr, wh, m) for m in CORE_MODELS}.items())
    saved = {m: sinks.read_current(spark, f"{target_root}/{m}") for m in CORE_MODELS}
    season_root = f"{target_root}/_season-{uuid.uuid4().hex[:12]}"
    try:
        lines = marts_players.season_lines(saved["fact_weekly_stats"])
        _raise_on_failure("season lines", sinks.overwrite_table(lines, season_root, skip_empty=False, buckets=buckets))
        season = sinks.read_current(spark, season_root)
        report += run_concurrently(save, mart_builders(saved, wh.stg_fact_weekly_stats, season).items())
    finally:
        sinks.remove_folder(spark, season_root)
    return spark.createDataFrame(report, MODEL_REPORT_SCHEMA)


def unsorted(df: DataFrame) -> DataFrame:
    """``df`` in evenly filled partitions: Spark drops a final sort below the rebalancing."""
    return df.hint("rebalance")


def publish_models(spark: SparkSession, raw_root: str, target_root: str, schema: str) -> DataFrame:
    """Build the 22 warehouse tables, publish each and return their data dictionary.

    Each model is a plain Parquet folder, ``target_root``/<model>, which any tool can
    read, and also has the name ``schema``.<model> in the catalog. The folders are
    replaced by renames after every table is written, so a failed build leaves all previous
    rows readable; replaced folders are kept under ``_replaced-*``. The dictionary is
    read back from the published folders and published beside them as
    ``data_dictionary``: one row per model and column with its position, type, and
    counts of rows and NULLs.
    """
    run = uuid.uuid4().hex[:12]
    built = f"{target_root}/_built-{run}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{target_root}'")

    def put_in_place(name: str) -> DataFrame:
        public = f"{target_root}/{name}"
        sinks.replace_folder(
            spark, sinks.current_version(spark, f"{built}/{name}"), public, f"{target_root}/_replaced-{run}/{name}")
        sinks.name_folder(spark, public, f"{schema}.{name}")
        return spark.read.parquet(public)

    models = [r.model for r in materialize_warehouse(spark, raw_root, built).collect()]
    entries = reduce(DataFrame.unionByName, [describe_columns(put_in_place(m), m) for m in models])
    _raise_on_failure("data_dictionary", sinks.overwrite_table(entries, f"{built}/data_dictionary"))
    return put_in_place("data_dictionary")


def describe_columns(table: DataFrame, model: str) -> DataFrame:
    """Position, type, row count and NULL count of every column, from one pass over the table."""
    counts = table.agg(F.count("*").alias("row_count"), F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(at).cast("long").alias("position"),
                 F.lit(kind).alias("column_type"), F.count_if(F.col(name).isNull()).alias("null_count"))
        for at, (name, kind) in enumerate(table.dtypes, 1)]).alias("columns"))
    return counts.select("row_count", F.inline("columns")).select(
        F.lit(model).alias("model"), "column_name", "position", "column_type", "row_count", "null_count")


def _raise_on_failure(model: str, res: sinks.WriteResult) -> None:
    if res.status == "failed":
        raise RuntimeError(f"writing {model} failed: {res.error}")


def ndjson_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as newline-delimited JSON and read it back under its schema."""
    payloads.write_ndjson(df, path)
    return payloads.load_ndjson(df.sparkSession, path, df.schema)


def overwrite_guarded(initial: DataFrame, new_rows: DataFrame, target: str) -> DataFrame:
    """Seed ``target`` with ``initial``, then replace it with ``new_rows`` unless empty."""
    sinks.overwrite_table(initial, target)
    sinks.overwrite_table(new_rows, target)
    return sinks.read_current(initial.sparkSession, target)


INCREMENTAL_COLUMNS = ["gameweek_id", "player_id", "fetch_id", "minutes", "total_points"]


def weekly_rows(live: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """S as stored by the incremental loader: keys, fetch id and two stats."""
    narrow = live.select("gameweek_id", "id", "fetch_id", "extraction_timestamp", "stats.minutes", "stats.total_points")
    return ingest.weekly_stats(narrow, gameweeks).select(
        "gameweek_id", F.col("id").alias("player_id"), "fetch_id", "minutes", "total_points")


def load_gameweeks_incremental(rows: DataFrame, target: str, gameweeks: Iterable[int]) -> None:
    """Load each listed gameweek's rows as its own run, replacing its partition only."""
    for gw in gameweeks:
        sinks.load_partitions(rows.where(F.col("gameweek_id") == F.lit(gw)), target)


def read_incremental(spark: SparkSession, target: str) -> DataFrame:
    schema = ", ".join(f"{c} long" for c in INCREMENTAL_COLUMNS)
    return spark.read.schema(schema).parquet(target).select(*INCREMENTAL_COLUMNS)


def quarantine_live_rows(spark: SparkSession, landing_root: str, quarantine_path: str, passing_path: str) -> DataFrame:
    """Write the quarantined live rows and the passing rows; return the quarantine."""
    raw = RawTables(spark, landing_root)
    # Both outputs come from one pass of the checks, kept for the two writes.
    checked = quality.check_live_rows(raw.live, raw.players, raw.gameweeks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad, good = quality.split_checked(checked, raw.live.columns)
        bad.write.mode("errorifexists").parquet(quarantine_path)
        good.write.mode("errorifexists").parquet(passing_path)
    finally:
        checked.unpersist()
    return spark.read.parquet(quarantine_path)


def source_freshness(spark: SparkSession, landing_root: str, as_of: datetime | str) -> DataFrame:
    """Freshness of the five static and fixture tables and of the weekly stats.

    The newest stamp of the live rows in the load range is that of the weekly
    stats too, which keep each player's newest fetch.
    """
    use_utc(spark)
    raw = RawTables(spark, landing_root)
    stamps = {name: getattr(raw, name) for name in
              ("raw_static_teams", "raw_static_players", "raw_static_positions", "raw_static_gameweeks",
               "raw_fixtures")}
    stamps["raw_weekly_stats"] = ingest.in_load_range(raw.live, raw.gameweeks)
    return quality.source_freshness(stamps, as_of)


# Expected-result SQL (DuckDB) over the landing tables, for the registered runs of
# these jobs (run and check time 2026-04-05 12:00 UTC, minimum strength 4).
def _weekly_sql(body: str) -> str:
    from leaguelake.plans.star import STAR_CTES_SQL

    return STAR_CTES_SQL + body


REFRESH_RAW_SQL = _weekly_sql("""
select * from (values
    ('raw_static_teams', (select count(*) from raw_static_teams)),
    ('raw_static_players', (select count(*) from raw_static_players)),
    ('raw_static_positions', (select count(*) from raw_static_positions)),
    ('raw_static_gameweeks', (select count(*) from raw_static_gameweeks)),
    ('raw_fixtures', (select count(*) from raw_fixtures)),
    ('raw_weekly_stats', (select count(*) from s))
) t(table_name, n)
""").replace("select * from (values", "select table_name, cast(n as bigint) as rows_written, "
             "case when n > 0 then 'loaded' else 'skipped' end as status from (values")

NDJSON_ROUNDTRIP_SQL = "select * from raw_static_teams"

OVERWRITE_TABLE_GUARDED_SQL = """
select id, name, strength from raw_static_teams
where strength >= 4 or not exists (select 1 from raw_static_teams where strength >= 4)
"""

LOAD_GAMEWEEKS_INCREMENTAL_SQL = _weekly_sql("""
select gameweek_id, id as player_id, fetch_id, stats.minutes as minutes, stats.total_points as total_points from s
""")

SOURCE_FRESHNESS_SQL = _weekly_sql("""
, m as (
    select 'raw_static_teams' as table_name, max(cast(extraction_timestamp as timestamp)) as max_loaded_at
    from raw_static_teams
    union all select 'raw_static_players', max(cast(extraction_timestamp as timestamp)) from raw_static_players
    union all select 'raw_static_positions', max(cast(extraction_timestamp as timestamp)) from raw_static_positions
    union all select 'raw_static_gameweeks', max(cast(extraction_timestamp as timestamp)) from raw_static_gameweeks
    union all select 'raw_fixtures', max(cast(extraction_timestamp as timestamp)) from raw_fixtures
    union all select 'raw_weekly_stats', max(cast(extraction_timestamp as timestamp)) from s
),
a as (
    select table_name, max_loaded_at,
        cast(trunc((epoch_us(timestamp '2026-04-05 12:00:00') - epoch_us(max_loaded_at)) / 1000000) as bigint)
            as age_seconds
    from m
)
select table_name, max_loaded_at, age_seconds,
    case when age_seconds is null then 'error' when age_seconds > 86400 then 'error'
        when age_seconds > 21600 then 'warn' else 'pass' end as status
from a
""")

LIVE_ROWS_QUARANTINE_SQL = """
with g as (
    select fetch_id, gameweek_id, id, stats, extraction_timestamp, landed_at, count(*) as copies
    from raw_live_elements group by all
),
c as (
    select g.*,
        case
            when id not in (select id from raw_static_players where id is not null) then 'unknown_player'
            when gameweek_id not in (select id from raw_static_gameweeks where id is not null) then 'unknown_gameweek'
            when """ + " or ".join(
    f"stats.{c} is null or not coalesce(regexp_full_match(stats.{c}, '-?[0-9]+(\\.[0-9]+)?'), false)"
    for c in ("influence", "creativity", "threat", "ict_index", "expected_goals", "expected_assists",
              "expected_goal_involvements", "expected_goals_conceded")
) + " or " + " or ".join(
    f"coalesce(stats.{c} < 0, false)"
    for c in ("minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded", "own_goals",
              "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "saves", "bonus",
              "clearances_blocks_interceptions", "recoveries", "tackles", "defensive_contribution", "starts")
) + """ then 'bad_value'
        end as reason
    from g
)
select fetch_id, gameweek_id, id, 'null_stats' as reason from c, range(copies) where stats is null
union all
select fetch_id, gameweek_id, id, 'duplicate' from c, range(copies - 1) where stats is not null
union all
select fetch_id, gameweek_id, id, reason from c where stats is not null and reason is not null
"""
