"""Streaming jobs stopped and restarted mid-way give the same result as one
pass over all landed files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leaguelake.streaming import alerts, live
from tests.support import assert_same_rows, duck_query, spark_rows


def _land(table, folder, parts: list[int]):
    """Write the rows whose fetch_id falls in the given parts (mod 3) as one file each."""
    folder.mkdir(exist_ok=True)
    fetch = table.column("fetch_id").to_pylist()
    for part in parts:
        keep = [i for i, f in enumerate(fetch) if f % 3 == part]
        pq.write_table(table.take(keep), folder / f"part-{part}.parquet")


def test_upsert_resumes_after_stop(spark, odd_root, tmp_path):
    table = pq.read_table(f"{odd_root}/raw_live_elements.parquet")
    landing = tmp_path / "landing"
    target, checkpoint = str(tmp_path / "weekly"), str(tmp_path / "ckpt")
    _land(table, landing, [0])
    live.live_stats_upsert(spark, str(landing), target, checkpoint, max_files_per_trigger=1)
    _land(table, landing, [1, 2])
    got = live.live_stats_upsert(spark, str(landing), target, checkpoint, max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    again = live.live_stats_upsert(spark, str(landing), target, checkpoint, max_files_per_trigger=1)
    expected = duck_query(odd_root, live.LIVE_STATS_UPSERT_STREAM_SQL)
    assert_same_rows(spark_rows(got), expected)
    assert_same_rows(spark_rows(again), expected)


def test_a_single_saved_batch_is_not_merged_again(spark, tmp_path):
    landing, target, checkpoint = tmp_path / "landing", str(tmp_path / "weekly"), str(tmp_path / "ckpt")
    columns = "gameweek_id long, id long, fetch_id long, extraction_timestamp string, stats struct<minutes: long>"

    def load(*rows):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(str(landing))
        table = live.live_stats_upsert(spark, str(landing), target, checkpoint)
        found = table.select("gameweek_id", "player_id", "fetch_id", "minutes").collect()
        return "Window" in table._jdf.queryExecution().executedPlan().toString(), sorted(map(str, map(tuple, found)))

    # A repeated row, an older fetch, and rows without a gameweek or stats.
    newest, older = (1, 7, 3, "2026-01-02T00:00:00", (90,)), (1, 7, 2, "2026-01-01T00:00:00", (45,))
    first = load(newest, newest, older, (None, 7, 1, None, (5,)), (None, 7, 2, None, (6,)), (1, 8, 1, None, None))
    assert first == (False, ["(1, 7, 3, 90)", "(1, 8, 1, None)", "(None, 7, 2, 6)"])
    second = load(older, (1, 8, 2, "2026-01-01T00:00:00", (10,)))
    assert second == (True, ["(1, 7, 3, 90)", "(1, 8, 2, 10)", "(None, 7, 2, 6)"])


def test_upsert_survives_a_stop_inside_a_batch_write(spark, odd_root, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    _land(pq.read_table(f"{odd_root}/raw_live_elements.parquet"), landing, [0, 1, 2])
    target, checkpoint = str(tmp_path / "weekly"), str(tmp_path / "ckpt")
    whole, batches = live.newest_rows, []

    def stops_in_second_batch(df):
        batches.append(df)
        lost = F.when(F.col("id") % 7 == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
        return whole(df).withColumn("id", lost) if len(batches) == 2 else whole(df)

    with monkeypatch.context() as patched:
        patched.setattr(live, "newest_rows", stops_in_second_batch)
        with pytest.raises(StreamingQueryException):
            live.live_stats_upsert(spark, str(landing), target, checkpoint, max_files_per_trigger=1)
    got = live.live_stats_upsert(spark, str(landing), target, checkpoint, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), duck_query(odd_root, live.LIVE_STATS_UPSERT_STREAM_SQL))


def test_hourly_volume_counts_each_row_once_across_restarts(spark, odd_root, tmp_path):
    table = pq.read_table(f"{odd_root}/raw_live_elements.parquet")
    landing = tmp_path / "landing"
    partials, checkpoint = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    _land(table, landing, [0, 1])
    live.live_rows_per_hour(spark, str(landing), partials, checkpoint, max_files_per_trigger=1)
    _land(table, landing, [2])
    got = live.live_rows_per_hour(spark, str(landing), partials, checkpoint, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), duck_query(odd_root, live.LIVE_ROWS_PER_HOUR_SQL))


def test_alerts_and_completeness_resume_with_documents_out_of_order(spark, odd_root, tmp_path):
    table, log = pq.read_table(f"{odd_root}/raw_live_elements.parquet"), f"{odd_root}/fetch_log.parquet"
    landing, target, checkpoint = tmp_path / "landing", str(tmp_path / "kept"), str(tmp_path / "ckpt")

    def run():
        return (alerts.points_correction_alerts(spark, str(landing), f"{target}/a", f"{checkpoint}/a", 1),
                alerts.live_fetch_completeness(spark, log, str(landing), f"{target}/b", f"{checkpoint}/b", 1))

    for parts in ([2], [0, 1], []):
        _land(table, landing, parts)
        changed, complete = run()
    assert_same_rows(spark_rows(changed), duck_query(odd_root, alerts.POINTS_CORRECTION_ALERTS_SQL))
    assert_same_rows(spark_rows(complete), duck_query(odd_root, alerts.LIVE_FETCH_COMPLETENESS_SQL))


def test_values_that_stood_exactly_long_enough(spark):
    import datetime as dt

    start, hour = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    # Made-up readings of one player: hours since the start, fetch and points.
    readings = [(0, 1, 5), (20, 2, 5), (48, 3, 7), (49, 4, 5), (97, 5, 6), (97, 6, 8), (144, 7, 9)]
    table = spark.createDataFrame(
        [(1, 9, start + h * hour, fetch, points) for h, fetch, points in readings], alerts.READINGS)
    found = alerts.correction_alerts(table).orderBy("fetch_id").collect()
    assert [(r.fetch_id, r.old_points, r.new_points, r.stood_since) for r in found] == [
        (3, 5, 7, start), (5, 5, 6, start + 49 * hour)]


def _sessions_by_hand(events, gap):
    out = []
    for gw in sorted({g for g, _, _ in events}):
        times = sorted((t, bad) for g, t, bad in events if g == gw)
        cur = None
        for t, bad in times:
            if cur is not None and t - cur[1] <= gap:
                cur = (cur[0], t, cur[2] + 1, cur[3] + bad)
            else:
                if cur is not None:
                    out.append((gw, *cur))
                cur = (t, t, 1, bad)
        out.append((gw, *cur))
    return sorted(out)


def test_sessions_split_exactly_at_the_gap(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 1, 5, 59, 0)
    six = dt.timedelta(hours=6)
    tiny = dt.timedelta(microseconds=1)
    # Made-up attempts: exactly one gap apart, just over, several inside one slice, across slice edges.
    offsets = [dt.timedelta(0), six, 2 * six + tiny, 2 * six + 2 * tiny, 3 * six + 3 * tiny + dt.timedelta(minutes=1),
               5 * six, 5 * six + dt.timedelta(minutes=2), 9 * six]
    events = [(29, base + o, i % 3 == 0) for i, o in enumerate(offsets)] + [(7, base, False), (7, base + six + tiny, True)]
    rows = [(g, t, 503 if bad else 200, None) for g, t, bad in events]
    log = spark.createDataFrame(rows, "gameweek_id long, requested_at timestamp, http_status long, error string")
    got = sorted(tuple(r) for r in live.sessionize_attempts(log).select(
        "gameweek_id", "session_start", "session_end", "attempts", "failed").collect())
    assert got == _sessions_by_hand([(g, t, int(b)) for g, t, b in events], six)
