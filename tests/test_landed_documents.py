"""Raw tables from landed JSON documents. All documents here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from leaguelake.plans import landed
from leaguelake.sources import sinks

SNAPSHOT = {
    "events": [{"id": 1, "finished": True, "chip_plays": []}, {"id": 2, "finished": True, "chip_plays": []},
               {"id": 3, "finished": True, "chip_plays": []}, {"id": 4, "finished": False, "chip_plays": []}],
    "teams": [{"id": 1, "name": "Bêta"}], "element_types": [{"id": 1, "singular_name": "Goalkeeper"}],
    "elements": [{"id": 7, "web_name": "Zoë", "news": None}],
}
FIRST = {"elements": [{"id": 7, "stats": {"minutes": 90}, "explain": [
    {"fixture": 5, "stats": [{"identifier": "minutes", "points": 2, "value": 90}]},
    {"fixture": 6, "stats": [{"identifier": "goals_scored", "points": 4, "value": 1}]}]}, {"id": 8, "explain": []}]}
SECOND = {"elements": [{"id": 7, "stats": {"minutes": 10, "tackles": "3"}}, {"id": 8, "stats": None}]}


@pytest.fixture(scope="module")
def documents(spark):
    bodies = [
        ("bootstrap-static", None, json.dumps(SNAPSHOT)), ("fixtures", None, json.dumps([{"id": 5, "event": None}])),
        ("event/1/live", 1, json.dumps({"elements": []})), ("event/1/live", 1, json.dumps(FIRST)),
        ("event/2/live", 2, json.dumps(SECOND)), ("event/2/live", 2, '"a text"'),
        ("event/3/live", 3, json.dumps(FIRST)[:-9]), ("event/4/live", 4, json.dumps(FIRST)),
    ]
    start = dt.datetime(2026, 1, 1)
    rows = [(i, 1, endpoint, gameweek, start + dt.timedelta(hours=i), 200, body)
            for i, (endpoint, gameweek, body) in enumerate(bodies)]
    rows += [(90, 2, "fixtures", None, start, 200, "[]"), (91, 1, "fixtures", None, start + dt.timedelta(9), 503, None)]
    return spark.createDataFrame(rows, "doc_id long, game_id long, endpoint string, gameweek_id long, "
                                       "fetched_at timestamp, http_status long, body string")


def test_load_turns_new_keys_into_columns_and_counts_skipped_gameweeks(spark, documents, tmp_path):
    report = {r.table_name: tuple(r)[1:] for r in landed.load_documents(documents, str(tmp_path)).collect()}
    assert report == {
        "raw_static_players": (1, "extraction_timestamp,game_id,id,news,web_name", 0),
        "raw_static_teams": (1, "extraction_timestamp,game_id,id,name", 0),
        "raw_static_positions": (1, "extraction_timestamp,game_id,id,singular_name", 0),
        "raw_static_gameweeks": (4, "extraction_timestamp,finished,game_id,id", 0),
        "raw_fixtures": (1, "event,extraction_timestamp,game_id,id", 0),
        "raw_weekly_stats": (4, "extraction_timestamp,game_id,gameweek_id,minutes,player_id,tackles", 1),
    }
    stats = sinks.read_current(spark, f"{tmp_path}/raw_weekly_stats").orderBy("gameweek_id", "player_id")
    assert [tuple(r) for r in stats.select("gameweek_id", "player_id", "minutes", "tackles").collect()] == [
        (1, 7, 90, None), (1, 8, None, None), (2, 7, 10, "3"), (2, 8, None, None)]


def test_load_without_documents_reports_empty_tables(documents, tmp_path):
    report = landed.load_documents(documents.where("false"), str(tmp_path)).collect()
    assert len(report) == 6
    assert all(tuple(r)[1:] == (0, "", 0) for r in report)


def test_stat_keys(documents):
    keys = {r.stat_key: tuple(r)[1:] for r in landed.stat_key_drift(documents).collect()}
    assert len(keys) == 27
    assert keys["minutes"] == (3, 0, 1, 4, "number", True)
    assert keys["tackles"] == (1, 0, 2, 2, "string", True)
    assert keys["saves"] == (0, 0, None, None, "", True)


def test_points_by_match(documents):
    got = landed.player_points_by_match(documents).where("gameweek_id = 1").orderBy("fixture_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 7, 5, 90, 0, 2, 2), (1, 1, 7, 6, 0, 1, 4, 2)]


def test_only_whole_bodies_of_the_right_kind_are_readable(spark):
    whole = ['{"a":1}', '\n\t {"a":{"b":[1,2]}} \n', "{}"]
    broken = ['{"a":1} trailing', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1},"b":2', '{"a":1}]', "[1,2]", '"text"', "7", "", " ",
              '{"a":', None]
    rows = [(i, "event/1/live", 200, body) for i, body in enumerate(whole + broken)]
    rows += [(100, "fixtures", 200, "\n[1,2]"), (101, "fixtures", 200, "[1,2]]"), (102, "fixtures", 200, "[1],[2]"),
             (103, "fixtures", 200, "{}"), (104, "fixtures", 503, "[]"), (105, "fixtures", 200, "[]")]
    documents = spark.createDataFrame(rows, "doc_id long, endpoint string, http_status long, body string")
    assert sorted(r.doc_id for r in landed.readable_documents(documents).collect()) == [0, 1, 2, 100, 105]


def test_keys_named_like_own_columns_are_left_out(spark, documents, tmp_path):
    snapshot = json.dumps(SNAPSHOT | {"teams": [{"id": 1, "Extraction_Timestamp": "x", "game_id": 9}]})
    renamed = documents.withColumn("body", F.when(F.col("endpoint") == "bootstrap-static", snapshot).otherwise(F.col("body")))
    report = {r.table_name: r.column_names for r in landed.load_documents(renamed, str(tmp_path)).collect()}
    assert report["raw_static_teams"] == "extraction_timestamp,game_id,id"
