"""Payload readers, the guarded table overwrite and per-gameweek reloads."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from leaguelake.plans import jobs, quality
from leaguelake.sources import payloads, sinks
from tests.support import assert_same_rows, spark_rows

# A made-up static snapshot for the test: two teams, one player (with an
# accented name and a quoted decimal), one position and one gameweek.
BOOTSTRAP = {
    "teams": [{"id": 1, "name": "Alpha ", "short_name": "ALP", "strength": 4},
              {"id": 2, "name": "Bêta", "short_name": "BET", "strength": None}],
    "elements": [{"id": 10, "web_name": "Zoë", "team": 1, "element_type": 3, "selected_by_percent": "12.5"}],
    "element_types": [{"id": 3, "singular_name_short": "MID", "squad_min_play": 2, "squad_max_play": 5}],
    "events": [{"id": 1, "finished": True, "chip_plays": [], "overrides": None}],
}


def test_bootstrap_splits_into_tables(spark, tmp_path):
    path = tmp_path / "bootstrap.json"
    path.write_text(json.dumps(BOOTSTRAP, ensure_ascii=False, indent=2))
    doc = payloads.read_bootstrap(spark, str(path))
    teams = payloads.split_bootstrap(doc, "teams").select("id", "name", "strength").orderBy("id").collect()
    assert [tuple(r) for r in teams] == [(1, "Alpha ", 4), (2, "Bêta", None)]
    players = payloads.split_bootstrap(doc, "elements").collect()
    assert players[0]["web_name"] == "Zoë" and players[0]["selected_by_percent"] == "12.5"
    assert payloads.split_bootstrap(doc, "no_such_key").count() == 0


def test_bad_live_document_is_skipped_not_fatal(spark, tmp_path):
    good = tmp_path / "gw_id=1"
    bad = tmp_path / "gw_id=2"
    good.mkdir()
    bad.mkdir()
    (good / "live.json").write_text(json.dumps({"elements": [{"id": 10, "stats": {"minutes": 90}}]}))
    # Deliberately truncated JSON, made up for the test.
    (bad / "live.json").write_text('{"elements": [{"id": 10, "stats": {"minutes": ')
    stats = StructType([StructField("minutes", LongType())])
    element = StructType([StructField("id", LongType()), StructField("stats", stats)])
    schema = StructType([StructField("elements", ArrayType(element)), StructField("gw_id", IntegerType())])
    parsed, skipped = payloads.read_live_gameweeks(spark, str(tmp_path), schema)
    assert [r.gw_id for r in skipped.collect()] == [2]
    assert [r.gw_id for r in parsed.collect()] == [1]


def test_ndjson_round_trip_keeps_nulls_and_text(spark, odd_root, tmp_path):
    teams = spark.read.parquet(f"{odd_root}/raw_static_teams.parquet")
    back = jobs.ndjson_roundtrip(teams, str(tmp_path / "teams"))
    assert_same_rows(spark_rows(back), spark_rows(teams))


def test_overwrite_keeps_old_rows_on_empty_or_failed_input(spark, tmp_path):
    target = str(tmp_path / "table")
    first = spark.range(5).withColumnRenamed("id", "x")
    assert sinks.overwrite_table(first, target).status == "loaded"
    assert sinks.overwrite_table(first.where("x < 0"), target).status == "skipped"
    failing = first.select(F.when(F.col("x") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("x")).alias("x"))
    res = sinks.overwrite_table(failing, target)
    assert res.status == "failed"
    assert sorted(r.x for r in sinks.read_current(spark, target).collect()) == [0, 1, 2, 3, 4]
    assert sinks.overwrite_table(first.where("x > 2"), target).status == "loaded"
    assert sorted(r.x for r in sinks.read_current(spark, target).collect()) == [3, 4]


def test_rows_are_counted_without_reading_the_saved_table(spark, tmp_path, monkeypatch):
    def read(*_):
        raise AssertionError("the saved table is read again")

    monkeypatch.setattr(DataFrameReader, "parquet", read)
    rows = spark.range(7)
    buckets = sinks.Buckets(3, "id")
    saved = [sinks.overwrite_table(rows.repartition(3, "id"), str(tmp_path / "bucketed"), buckets=buckets)]
    saved += [sinks.overwrite_table(df, str(tmp_path / f"table-{i}"), skip_empty=False) for i, df in enumerate(
        [rows, jobs.unsorted(rows.orderBy("id")), rows.where("id > 9"), rows.where("false"), rows.groupBy("id").count()])]
    assert [(s.status, s.rows_written) for s in saved] == [("loaded", n) for n in (7, 7, 7, 0, 0, 7)]


def test_replaced_folder_and_its_name_show_only_current_rows(spark, tmp_path):
    public, name = str(tmp_path / "table"), f"shown_{tmp_path.name}"
    for i, n in enumerate((5, 2, 1)):
        spark.range(n).write.parquet(str(tmp_path / f"new-{i}"))
        sinks.replace_folder(spark, str(tmp_path / f"new-{i}"), public, str(tmp_path / f"_old-{i}" / "table"))
        sinks.name_folder(spark, public, name)
        assert spark.table(name).count() == spark.read.parquet(public).count() == n
    with pytest.raises(Exception):
        sinks.replace_folder(spark, str(tmp_path / "missing"), public, str(tmp_path / "_old-9" / "table"))
    assert spark.table(name).count() == 1
    spark.sql(f"DROP VIEW {name}")


def test_published_models_can_be_read_by_other_tools(spark, small_root, tmp_path, monkeypatch):
    def read(model):
        return duckdb.sql(f"select * from '{tmp_path}/public/{model}/*.parquet'").df()

    schema = f"league_{tmp_path.name}".replace("-", "_")
    raw = [str(tmp_path / "raw-1"), str(tmp_path / "raw-2")]
    jobs.refresh_raw(spark, small_root, raw[0], "2026-04-05T12:00:00")
    jobs.refresh_raw(spark, small_root, raw[1], "2026-04-05T12:00:00")
    teams = sinks.read_current(spark, f"{raw[1]}/raw_static_teams")
    sinks.overwrite_table(teams.where("id <= 4"), f"{raw[1]}/raw_static_teams")
    for raw_root, expected in ((raw[0], teams.count()), (raw[1], 4)):
        dictionary = jobs.publish_models(spark, raw_root, str(tmp_path / "public"), schema).toPandas()
        assert len(read("dim_team")) == spark.table(f"{schema}.dim_team").count() == expected
        assert len(read("fact_weekly_stats")) == spark.table(f"{schema}.fact_weekly_stats").count() > 0
        assert dictionary.model.nunique() == 22
        assert set(dictionary[dictionary.model == "dim_team"].row_count) == {expected}
        assert len(read("data_dictionary")) == len(dictionary)
    monkeypatch.setattr(jobs.marts_players, "top_saves", lambda *_: spark.range(1).select(F.raise_error(F.lit("stopped"))))
    with pytest.raises(RuntimeError, match="mart_top_saves"):
        jobs.publish_models(spark, raw[0], str(tmp_path / "public"), schema)
    assert len(read("dim_team")) == 4
    spark.sql(f"DROP SCHEMA {schema} CASCADE")


def test_saved_tables_are_not_sorted_first(spark):
    plan = jobs.unsorted(spark.range(9).orderBy("id"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" not in plan


def test_reloading_a_gameweek_leaves_one_copy(spark, tmp_path):
    target = str(tmp_path / "weekly")
    rows = spark.createDataFrame(
        [(1, 10, 100, 90, 5), (1, 11, 100, 0, None), (2, 10, 101, 45, 7)],
        "gameweek_id long, player_id long, fetch_id long, minutes long, total_points long",
    )
    jobs.load_gameweeks_incremental(rows, target, [1, 2])
    jobs.load_gameweeks_incremental(rows, target, [1])
    got = jobs.read_incremental(spark, target).orderBy("gameweek_id", "player_id").collect()
    assert [tuple(r) for r in got] == [(1, 10, 100, 90, 5), (1, 11, 100, 0, None), (2, 10, 101, 45, 7)]


@pytest.mark.parametrize("hours,status", [(1, "pass"), (7, "warn"), (30, "error")])
def test_freshness_bands(spark, hours, status):
    stamps = {"t": spark.createDataFrame([("2026-04-05T00:00:00.000000",)], "extraction_timestamp string")}
    got = quality.source_freshness(stamps, f"2026-04-05T{hours:02d}:00:00" if hours < 24 else "2026-04-06T06:00:00")
    assert got.collect()[0]["status"] == status


def test_warehouse_build_saves_every_model_and_reruns_the_same(spark, odd_root, tmp_path):
    from leaguelake.plans import models
    from leaguelake.plans.star import Warehouse

    raw_root, target = str(tmp_path / "raw"), str(tmp_path / "warehouse")
    loaded = {r.table_name: r.status for r in jobs.refresh_raw(spark, odd_root, raw_root, models.DEFAULT_RUN_TS).collect()}
    assert set(loaded.values()) == {"loaded"}
    first = {r.model: r.row_count for r in jobs.materialize_warehouse(spark, raw_root, target).collect()}
    assert len(first) == 22
    # Expected: every model computed directly over the refreshed raw tables.
    wh = Warehouse.from_frames(jobs.read_raw_tables(spark, raw_root))
    core = {m: getattr(wh, m) for m in jobs.CORE_MODELS}
    expected = dict(core) | {m: build() for m, build in jobs.mart_builders(core, wh.stg_fact_weekly_stats).items()}
    assert set(expected) == set(first)
    for model, count in first.items():
        saved = sinks.read_current(spark, f"{target}/{model}")
        assert saved.count() == count
        assert_same_rows(spark_rows(saved.select(*expected[model].columns)), spark_rows(expected[model]))
    again = {r.model: r.row_count for r in jobs.materialize_warehouse(spark, raw_root, target).collect()}
    assert again == first
