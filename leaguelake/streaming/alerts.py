"""Watching the live feed: corrected points and fetches that brought no rows.

Both jobs keep what a report needs of every micro-batch under the batch's id, so a
replayed batch replaces only itself, and rows may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguelake.functions.columns import utc_timestamp
from leaguelake.operators.latest import latest_per_key
from leaguelake.streaming.live import landed_schema, run_to_end, stream_files

STOOD_FOR = "48 hours"
ON_TIME_WITHIN = "24 hours"
READINGS = "gameweek_id long, id long, at timestamp, fetch_id long, points long"
ALERTS = ("gameweek_id long, player_id long, fetch_id long, changed_at timestamp, old_points long, new_points long,"
          " stood_since timestamp")


def point_readings(live: DataFrame) -> DataFrame:
    """Each player's points by gameweek and fetch; repeated rows count once."""
    return each_once(live.where("stats.total_points is not null").select(
        "gameweek_id", "id", utc_timestamp("extraction_timestamp").alias("at"), "fetch_id",
        F.col("stats.total_points").alias("points")))


def each_once(readings: DataFrame) -> DataFrame:
    """Different readings, placed by player and sorted by time, so that one sort also serves the comparison in time."""
    columns = ["gameweek_id", "id", "at", "fetch_id", "points"]
    return latest_per_key(readings, columns, [F.col("points")], placed_by=["gameweek_id", "id"])


def correction_alerts(readings: DataFrame, stood_for: str = STOOD_FOR) -> DataFrame:
    """Readings that differ from the one before, if that value had stood for at least ``stood_for``.

    A value stands from the first of its unbroken run of equal readings, in order of
    fetch time, then fetch id.
    """
    player = Window.partitionBy("gameweek_id", "id").orderBy("at", "fetch_id")
    before = F.lag("points").over(player)
    runs = readings.withColumn("old_points", before).withColumn(
        "run_start", F.when(F.col("old_points").isNull() | (F.col("old_points") != F.col("points")), F.col("at")))
    earlier = player.rowsBetween(Window.unboundedPreceding, -1)
    changes = runs.withColumn("stood_since", F.last("run_start", ignorenulls=True).over(earlier)).where(
        "old_points != points")
    return changes.where(F.col("at") >= F.col("stood_since") + F.expr(f"INTERVAL {stood_for}")).select(
        "gameweek_id", F.col("id").alias("player_id"), "fetch_id", F.col("at").alias("changed_at"), "old_points",
        F.col("points").alias("new_points"), "stood_since")


def points_correction_alerts(spark: SparkSession, live_path: str, target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all new live rows, then return the alerts of the whole feed.

    ``target`` holds the readings by batch and gameweek, and alerts by batch. A batch
    works out anew all alerts of the gameweeks that it has readings of, and of no
    other; the newest batch of a gameweek counts. Late documents thus take their place
    by fetch time, and an alert that they refute goes.
    """
    readings, alerts = f"{target}/readings", f"{target}/alerts"

    def update(batch: DataFrame, batch_id: int) -> None:
        point_readings(batch).write.mode("overwrite").partitionBy("gameweek_id").parquet(f"{readings}/batch={batch_id}")
        saved = spark.read.schema(f"{READINGS}, batch long").parquet(readings)
        touched = saved.where(F.col("batch") == batch_id).select("gameweek_id").distinct()
        ids = [r.gameweek_id for r in touched.collect()]  # one value for each gameweek, so partitions are pruned
        mine = F.col("gameweek_id").isin([i for i in ids if i is not None])
        mine = mine | F.col("gameweek_id").isNull() if None in ids else mine
        # A row without a player says that the gameweek was worked out, even if no alert is left.
        found = correction_alerts(each_once(saved.where(mine).drop("batch"))).unionByName(touched, allowMissingColumns=True)
        found.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    schema = landed_schema(spark, live_path)
    run_to_end(stream_files(spark, live_path, schema, max_files_per_trigger).writeStream.foreachBatch(update).option(
        "checkpointLocation", checkpoint))
    saved = spark.read.schema(f"{ALERTS}, batch long").parquet(alerts)
    newest = saved.where("player_id is null").groupBy(F.col("gameweek_id").alias("gameweek")).agg(
        F.max("batch").alias("newest"))
    current = F.col("gameweek_id").eqNullSafe(F.col("gameweek")) & (F.col("batch") == F.col("newest"))
    return saved.where("player_id is not null").join(F.broadcast(newest), current, "semi").drop("batch")


def fetch_completeness(fetches: DataFrame, arrivals: DataFrame, within: str = ON_TIME_WITHIN) -> DataFrame:
    """Players on time and first arrival of every fetch; a fetch is missing if no row came ``within`` its time.

    ``arrivals`` has each player's ``landed_at`` by fetch; repeated arrivals do no harm.
    """
    first = arrivals.groupBy("fetch_id", "id").agg(F.min("landed_at").alias("landed_at"))
    on_time = F.col("landed_at") <= F.col("requested_at") + F.expr(f"INTERVAL {within}")
    known = fetches.join(first, "fetch_id", "left").withColumn("landed_at", F.when(on_time, F.col("landed_at")))
    return known.groupBy("fetch_id", "gameweek_id", "requested_at").agg(
        F.count(F.when(F.col("landed_at").isNotNull(), F.col("id"))).alias("players_on_time"),
        F.min("landed_at").alias("first_landed_at"), F.min("landed_at").isNull().alias("is_missing"))


def live_fetch_completeness(spark: SparkSession, fetch_log_path: str, live_path: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all new fetches and live rows, then report on every successful live fetch so far."""
    def successful(log: DataFrame) -> DataFrame:
        return log.where("gameweek_id is not null and http_status = 200 and error is null").select(
            "fetch_id", "gameweek_id", "requested_at")

    def arrived(live: DataFrame) -> DataFrame:
        return live.groupBy("fetch_id", "id").agg(F.min("landed_at").alias("landed_at"))

    kept = []
    for name, path, keep in (("fetches", fetch_log_path, successful), ("arrivals", live_path, arrived)):
        folder, schema = f"{target}/{name}", spark.read.parquet(path).schema

        def save(batch: DataFrame, batch_id: int, folder: str = folder, keep=keep) -> None:
            keep(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

        run_to_end(stream_files(spark, path, schema, max_files_per_trigger).writeStream.foreachBatch(save).option(
            "checkpointLocation", f"{checkpoint}/{name}"))
        kept.append(spark.read.schema(keep(spark.createDataFrame([], schema)).schema).parquet(folder))
    return fetch_completeness(kept[0].distinct(), kept[1])


# Expected-result SQL (DuckDB) for the final tables, over the whole landing tables.
POINTS_CORRECTION_ALERTS_SQL = """
with r as (
    select distinct gameweek_id, id, fetch_id, cast(extraction_timestamp as timestamp) as t, stats.total_points as p
    from raw_live_elements where stats.total_points is not null
),
numbered as (select *, row_number() over (partition by gameweek_id, id order by t, fetch_id) as n from r)
select b.gameweek_id, b.id as player_id, b.fetch_id, b.t as changed_at, a.p as old_points, b.p as new_points, (
    select min(s.t) from numbered s where s.gameweek_id = a.gameweek_id and s.id = a.id and s.n <= a.n and not exists (
        select 1 from numbered o where o.gameweek_id = a.gameweek_id and o.id = a.id and o.n between s.n and a.n
        and o.p <> a.p)) as stood_since
from numbered a join numbered b on a.gameweek_id = b.gameweek_id and a.id = b.id and b.n = a.n + 1 and a.p <> b.p
where b.t >= stood_since + interval 48 hour
"""

LIVE_FETCH_COMPLETENESS_SQL = """
select f.fetch_id, f.gameweek_id, f.requested_at at time zone 'UTC' as requested_at,
    count(distinct r.id) as players_on_time, min(r.landed_at) at time zone 'UTC' as first_landed_at,
    count(r.landed_at) = 0 as is_missing
from (select distinct fetch_id, gameweek_id, requested_at from fetch_log
    where gameweek_id is not null and http_status = 200 and error is null) f
left join raw_live_elements r on r.fetch_id = f.fetch_id and r.landed_at <= f.requested_at + interval 24 hour
group by all
"""
