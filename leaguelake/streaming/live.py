"""Streaming jobs over the landed live documents and the fetch log.

Every job reads landed Parquet files with Structured Streaming, keeps its
progress in a checkpoint under the shared folder, and can be stopped and
restarted at any point:

* the weekly-stats upsert and the live leaderboard save each micro-batch's newest
  rows under its batch id and pick the newest of all batches when read, so no
  write touches another batch's rows and a replayed batch replaces only itself;
* the hourly volume job writes one partial aggregate per micro-batch under the
  batch id, so a replayed batch overwrites its own partial and nothing counts
  twice; the final report re-aggregates the partials;
* the fetch-session job lands the log through the exactly-once file sink and
  sessionises the landed rows with a session window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaguelake.functions.columns import utc_timestamp
from leaguelake.operators.latest import latest_per_key
from leaguelake.sources.sinks import _fs

LATE_AFTER = "48 hours"
SESSION_GAP = "6 hours"
UPSERT_KEYS = ["gameweek_id", "id"]
UPSERT_COLUMNS = [*UPSERT_KEYS, "fetch_id", "extraction_timestamp", "stats"]


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path``.

    Spark's file source wants a folder or a glob; a single landed file is read
    through a glob that matches only that file.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.isFile(p):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(writer) -> None:
    """Process everything available now, then stop; re-raise a failed query."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def newest_rows(df: DataFrame) -> DataFrame:
    return latest_per_key(df, UPSERT_KEYS, [utc_timestamp("extraction_timestamp"), F.col("fetch_id")])


def landed_schema(spark: SparkSession, path: str) -> StructType:
    """The columns and stats fields of all files landed so far."""
    return spark.read.option("mergeSchema", True).parquet(path).schema


def upsert_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Run ``stream`` to the end, saving each micro-batch's newest rows under its batch id."""

    def save(batch: DataFrame, batch_id: int) -> None:
        newest_rows(batch.select(*UPSERT_COLUMNS)).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    run_to_end(stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint))


def read_upserted(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The newest row per gameweek and player over all saved batches.

    A batch was saved with one row for each, so a single batch is read as it is.
    """
    rows = spark.read.schema(StructType([schema[c] for c in UPSERT_COLUMNS])).parquet(target).select(*UPSERT_COLUMNS)
    fs, folder = _fs(spark, target)
    batches = [s for s in fs.listStatus(folder) if s.getPath().getName().startswith("batch=")]
    return newest_rows(rows) if len(batches) > 1 else rows


def live_stats_upsert(spark: SparkSession, live_path: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a weekly stats table upserted to the newest fetch per gameweek and player."""
    schema = landed_schema(spark, live_path)
    upsert_stream(stream_files(spark, live_path, schema, max_files_per_trigger), target, checkpoint)
    return read_upserted(spark, target, schema).select(
        "gameweek_id", F.col("id").alias("player_id"), "fetch_id",
        utc_timestamp("extraction_timestamp").alias("loaded_at"), "stats.*")


def rank_by_points(board: DataFrame) -> DataFrame:
    """rank = 1 + number of rows with strictly more points; NULL points get NULL.

    Computed from a histogram of point values (one row per distinct value),
    so no window ever holds the whole board.
    """
    hist = board.where(F.col("total_points").isNotNull()).groupBy("total_points").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.orderBy(F.desc("total_points")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select("total_points", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    return board.join(hist, "total_points", "left").withColumn(
        "rank", F.when(F.col("total_points").isNotNull(), F.col("ahead") + 1).cast("long")
    ).drop("ahead")


def live_gameweek_leaderboard(spark: SparkSession, live_path: str, gameweeks: DataFrame, target: str,
                              checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live points table of the current gameweek, kept as new documents land."""
    schema = landed_schema(spark, live_path)
    current = gameweeks.where(F.col("is_current") == F.lit(True)).select(F.col("id").alias("gameweek_id"))
    stream = stream_files(spark, live_path, schema, max_files_per_trigger).join(current, "gameweek_id")
    upsert_stream(stream, target, checkpoint)
    board = read_upserted(spark, target, schema).select(
        F.col("id").alias("player_id"), "fetch_id", "stats.minutes", "stats.total_points")
    return rank_by_points(board).select("player_id", "fetch_id", "minutes", "total_points", "rank")


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per hour window and fetch: rows on time and rows landing too late."""
    w = F.window(utc_timestamp("extraction_timestamp"), "1 hour")
    late = F.col("landed_at") > F.col("win.end") + F.expr(f"INTERVAL {LATE_AFTER}")
    return (
        batch.select(w.alias("win"), "fetch_id", "landed_at")
        .groupBy(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), "fetch_id")
        .agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"))
    )


def live_rows_per_hour(spark: SparkSession, live_path: str, partials: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly landed live rows by fetch time; late rows reported, not counted."""
    schema = spark.read.parquet(live_path).schema

    def write_partial(df: DataFrame, batch_id: int) -> None:
        hourly_partials(df).write.mode("overwrite").parquet(f"{partials}/batch={batch_id}")

    run_to_end(
        stream_files(spark, live_path, schema, max_files_per_trigger)
        .writeStream.foreachBatch(write_partial)
        .option("checkpointLocation", checkpoint)
    )
    per_fetch = spark.read.parquet(partials).groupBy("window_start", "window_end", "fetch_id").agg(
        F.sum("on_time").alias("on_time"), F.sum("late").alias("late")
    )
    return per_fetch.groupBy("window_start", "window_end").agg(
        F.sum("on_time").cast("long").alias("rows_counted"),
        F.count_if(F.col("on_time") > 0).alias("fetches"),
        F.sum("late").cast("long").alias("late_rows"),
    )


def fetch_sessions(spark: SparkSession, fetch_log_path: str, landed: str, checkpoint: str,
                   gap: str = SESSION_GAP, max_files_per_trigger: int | None = None) -> DataFrame:
    """Polling sessions per gameweek: attempts at most ``gap`` apart share one."""
    schema = spark.read.parquet(fetch_log_path).schema
    run_to_end(
        stream_files(spark, fetch_log_path, schema, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", landed)
        .option("checkpointLocation", checkpoint)
    )
    log = spark.read.schema(schema).parquet(landed).where(F.col("gameweek_id").isNotNull())
    return sessionize_attempts(log, gap)


def sessionize_attempts(log: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Polling sessions per gameweek from fetch attempts.

    Two passes, so a hot gameweek never lands in one task: attempts are first
    summed per gameweek and time slice one gap wide (a hash aggregate that
    combines map-side; attempts in one slice are less than a gap apart, so
    they share a session). The few slice summaries per gameweek are then
    joined into sessions by a session window whose gap is stretched by each
    slice's own span, so two slices merge exactly when their nearest attempts
    are at most a gap apart.
    """
    gap_us = F.unix_micros(F.lit("1970-01-01").cast("timestamp") + F.expr(f"INTERVAL {gap}"))
    t = F.unix_micros("requested_at")
    failed = (F.col("http_status") != 200) | F.col("error").isNotNull()
    slices = log.groupBy("gameweek_id", F.floor(t / gap_us).alias("slice")).agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failed"),
    )
    span_us = F.unix_micros("last_at") - F.unix_micros("first_at") + gap_us
    secs = (span_us.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    stretched = F.session_window("first_at", F.make_interval(secs=secs))
    return (
        slices.groupBy("gameweek_id", stretched)
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("attempts").alias("attempts"),
            F.sum("failed").alias("failed"),
        )
        .drop("session_window")
    )


# Expected-result SQL (DuckDB) for the final tables, over the whole landing tables.
_NEWEST_SQL = """
select * exclude (rn) from (
    select r.*, row_number() over (partition by gameweek_id, id
        order by cast(extraction_timestamp as timestamp) desc, fetch_id desc) as rn
    from raw_live_elements r {where}
) where rn = 1
"""

LIVE_STATS_UPSERT_STREAM_SQL = """
select gameweek_id, id as player_id, fetch_id, cast(extraction_timestamp as timestamp) as loaded_at, unnest(stats)
from (""" + _NEWEST_SQL.format(where="") + ")"

LIVE_GAMEWEEK_LEADERBOARD_SQL = """
with b as (
    select id as player_id, fetch_id, stats.minutes as minutes, stats.total_points as total_points
    from (""" + _NEWEST_SQL.format(
    where="where gameweek_id in (select id from raw_static_gameweeks where is_current = true)") + """)
)
select player_id, fetch_id, minutes, total_points,
    case when total_points is not null then cast(1 + (select count(*) from b b2 where b2.total_points > b.total_points)
        as bigint) end as rank
from b
"""

LIVE_ROWS_PER_HOUR_SQL = """
with r as (
    select fetch_id, date_trunc('hour', cast(extraction_timestamp as timestamp)) as window_start,
        landed_at at time zone 'UTC' as landed
    from raw_live_elements
),
f as (
    select window_start, window_start + interval 1 hour as window_end, fetch_id,
        count(*) filter (where landed <= window_start + interval 1 hour + interval 48 hour) as on_time,
        count(*) filter (where landed > window_start + interval 1 hour + interval 48 hour) as late
    from r group by all
)
select window_start, window_end, cast(sum(on_time) as bigint) as rows_counted,
    cast(count(*) filter (where on_time > 0) as bigint) as fetches, cast(sum(late) as bigint) as late_rows
from f group by window_start, window_end
"""

FETCH_SESSIONS_SQL = """
with r as (
    select gameweek_id, requested_at at time zone 'UTC' as t,
        (http_status <> 200 or error is not null) as bad
    from fetch_log where gameweek_id is not null
),
s as (
    select *, sum(case when prev is null or t - prev > interval 6 hour then 1 else 0 end)
        over (partition by gameweek_id order by t rows unbounded preceding) as sid
    from (select *, lag(t) over (partition by gameweek_id order by t) as prev from r)
)
select gameweek_id, min(t) as session_start, max(t) as session_end, cast(count(*) as bigint) as attempts,
    cast(count(*) filter (where bad) as bigint) as failed
from s group by gameweek_id, sid
"""
