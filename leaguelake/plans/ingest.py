"""Ingest transforms: load bounds, live-stat flattening and extraction stamps.

These shape the landed payload tables into the six raw tables a load run
writes. Everything stays a DataFrame expression; the load bound is a scalar
subquery, so it reaches the Parquet scan of the live rows as a runtime filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelake.functions.columns import stamp_text, utc_timestamp
from leaguelake.operators.latest import latest_per_key

# Keys of a flattened live row; they win over any same-named stats field.
LIVE_KEYS = ("gameweek_id", "player_id", "extraction_timestamp")
# Exact decimal wide enough for microseconds times 2**64 plus a shifted fetch id.
ORDER_KEY_TYPE = "decimal(38,0)"
# Stand-in for a missing stamp: below every real one, and small enough that
# the encoded key stays within 38 digits.
NO_STAMP_MICROS = -(2**62)
# Nested gameweek keys that are not loaded.
NESTED_GAMEWEEK_KEYS = ("overrides", "chip_plays", "h2h_matches")


def latest_finished_gameweek(gameweeks: DataFrame) -> DataFrame:
    """One row, ``latest_gw``: the largest id whose ``finished`` is true, else 0."""
    return gameweeks.agg(
        F.coalesce(F.max(F.when(F.col("finished") == F.lit(True), F.col("id"))), F.lit(0))
        .cast("long")
        .alias("latest_gw")
    )


def latest_gw_value(gameweeks: DataFrame):
    """The load bound as a scalar-subquery column, usable inside filters."""
    return latest_finished_gameweek(gameweeks).scalar()


def gameweeks_to_load(gameweeks: DataFrame) -> DataFrame:
    """Every gameweek id from 1 to the load bound; none when it is 0."""
    return (
        latest_finished_gameweek(gameweeks)
        .where(F.col("latest_gw") > 0)
        .select(F.explode(F.sequence(F.lit(1).cast("long"), F.col("latest_gw"))).alias("gw_id"))
    )


def in_load_range(live: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Live rows whose gameweek lies in 1..latest finished gameweek."""
    return live.where(F.col("gameweek_id").between(F.lit(1), latest_gw_value(gameweeks)))


def newest_fetch(live: DataFrame) -> DataFrame:
    """One live row per (gameweek_id, id): latest extraction stamp, then largest fetch_id.

    Identical repeated rows collapse, and the arrival order (``landed_at``)
    never matters.
    """
    return latest_per_key(
        live,
        ["gameweek_id", "id"],
        [utc_timestamp("extraction_timestamp"), F.col("fetch_id")],
    )


def weekly_stats(live: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """S: the loaded live rows, one per gameweek and player, newest fetch.

    Columns: gameweek_id, id, fetch_id, stats, extraction_timestamp, landed_at.
    """
    return newest_fetch(in_load_range(live, gameweeks))


def newest_order_key(ts: Column, fetch_id: Column) -> Column:
    """(stamp, fetch_id) as one exact decimal that sorts like the pair.

    The stamp's microseconds fill the high digits and the fetch id, shifted to
    be non-negative, the low 64 bits; a missing stamp sorts lowest, as it does
    in a struct.
    """
    micros = F.coalesce(F.unix_micros(ts), F.lit(NO_STAMP_MICROS)).cast(ORDER_KEY_TYPE)
    shifted = fetch_id.cast(ORDER_KEY_TYPE) + F.lit(str(2**63)).cast(ORDER_KEY_TYPE)
    return (micros * F.lit(str(2**64)).cast(ORDER_KEY_TYPE) + shifted).cast(ORDER_KEY_TYPE)


def newest_flat_stats(live: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Flattened weekly stats of the load range, newest fetch per gameweek and player.

    The same rows as ``flatten_live_stats(weekly_stats(...))``, but flattened first, so
    that only the stats a report reads are scanned and shuffled. Rows are placed by
    player, as most reports group or join by player next.
    """
    rows = in_load_range(live, gameweeks)
    order = newest_order_key(utc_timestamp("extraction_timestamp"), F.col("fetch_id"))
    flat = flatten_live_stats(rows.withColumn("_order", order), "_order")
    return latest_per_key(flat, ["gameweek_id", "player_id"], [F.col("_order")], placed_by=["player_id"]).drop("_order")


def flatten_live_stats(live: DataFrame, *more: str) -> DataFrame:
    """One flat row per live row: keys, stamp, then every stats field as landed, and ``more`` columns.

    A NULL ``stats`` keeps the keys and stamp with every stats column NULL.
    Stats fields named like a key are dropped so the key wins.
    """
    fields = [f.name for f in live.schema["stats"].dataType.fields if f.name not in LIVE_KEYS]
    return live.select(
        F.col("gameweek_id"),
        F.col("id").alias("player_id"),
        F.col("extraction_timestamp"),
        *[F.col(f"stats.{name}").alias(name) for name in fields],
        *more,
    )


def drop_nested_keys(df: DataFrame, keys=NESTED_GAMEWEEK_KEYS) -> DataFrame:
    """Remove nested keys where present; absent names are ignored."""
    return df.drop(*keys)


def stamp_extraction(df: DataFrame, run_ts: datetime | str, overwrite: bool = False) -> DataFrame:
    """Set ``extraction_timestamp`` to the run time: always, or only where NULL."""
    stamp = stamp_text(run_ts)
    if overwrite or "extraction_timestamp" not in df.columns:
        value = stamp
    else:
        value = F.coalesce(F.col("extraction_timestamp"), stamp)
    return df.withColumn("extraction_timestamp", value)


def drop_nested_gameweek_keys(gameweeks: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Gameweek rows ready to load: nested keys removed, every row stamped with run_ts."""
    return stamp_extraction(drop_nested_keys(gameweeks), run_ts, overwrite=True)


def fill_missing_stamps(df: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Rows keep their extraction stamp; a NULL one becomes the run time."""
    return stamp_extraction(df, run_ts, overwrite=False)


# Expected-result SQL (DuckDB) over the landing tables.
LATEST_FINISHED_GAMEWEEK_SQL = """
select cast(coalesce(max(case when finished then id end), 0) as bigint) as latest_gw
from raw_static_gameweeks
"""

GAMEWEEKS_TO_LOAD_SQL = """
select cast(g as bigint) as gw_id
from (select coalesce(max(case when finished then id end), 0) as l from raw_static_gameweeks) b,
     range(1, b.l + 1) t(g)
"""

FLATTEN_LIVE_STATS_SQL = """
select gameweek_id, id as player_id, extraction_timestamp, unnest(stats)
from raw_live_elements
"""

# For the registered runs of the stamping transforms (run time 2026-04-05 12:00 UTC).
DROP_NESTED_GAMEWEEK_KEYS_SQL = """
select * exclude (overrides, chip_plays, extraction_timestamp),
    '2026-04-05T12:00:00.000000' as extraction_timestamp
from raw_static_gameweeks
"""

FILL_MISSING_STAMPS_SQL = """
select id, coalesce(extraction_timestamp, '2026-04-05T12:00:00.000000') as extraction_timestamp
from raw_static_players
"""
