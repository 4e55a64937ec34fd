"""From landed JSON documents to raw tables.

``documents`` has one row per fetched document: its game, endpoint, gameweek (live
documents only), fetch time, HTTP status and body as text. Bodies are parsed once
into variants, so keys that appear during a season become columns by themselves.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelake.plans.ingest import NESTED_GAMEWEEK_KEYS
from leaguelake.plans.jobs import run_concurrently
from leaguelake.plans.staging import WEEKLY_STATS_COLUMNS
from leaguelake.session import shared_dir
from leaguelake.sources import sinks

log = logging.getLogger(__name__)

# Raw tables filled from the arrays of a static snapshot.
SNAPSHOT_ARRAYS = {
    "raw_static_players": "elements",
    "raw_static_teams": "teams",
    "raw_static_positions": "element_types",
    "raw_static_gameweeks": "events",
}
SNAPSHOT, FIXTURES = "bootstrap-static", "fixtures"
# JSON types by the first letters of Spark's names for a variant's type.
JSON_TYPES = {"ARRAY": "array", "BOOLEAN": "boolean", "OBJECT": "object", "STRING": "string"}
KEY_COLUMNS = ("player_id", "gameweek_id", "extraction_timestamp")


def readable_documents(documents: DataFrame) -> DataFrame:
    """Documents fetched with success whose body is whole JSON of the right kind, parsed as ``doc``."""
    kind = F.when(F.col("endpoint") == FIXTURES, F.col("body").rlike(r"^[ \t\r\n]*\[")).otherwise(
        F.col("body").rlike(r"^[ \t\r\n]*\{"))
    parsed = documents.where(F.col("http_status") == 200).where(kind).where(is_one_value("body"))
    return parsed.withColumn("doc", F.try_parse_json("body")).where("doc is not null").drop("body")


def is_one_value(body: str) -> Column:
    """Whether nothing follows the first JSON value of ``body``.

    Spark's parsers stop after that value. What follows it breaks the list or the
    object that the body is put into here: no text can end or go on both.
    """
    listed = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    named = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return (listed == 1) & (F.size(named) == 1)


def newest_documents(documents: DataFrame) -> DataFrame:
    """The newest readable document of every game, endpoint and gameweek."""
    order = F.struct("fetched_at", "doc_id")
    return readable_documents(documents).groupBy("game_id", "endpoint", "gameweek_id").agg(
        F.max_by(F.struct("fetched_at", "doc"), order).alias("newest")
    ).select("game_id", "endpoint", "gameweek_id", "newest.*")


def _items(docs: DataFrame, path: str, *keys: str) -> DataFrame:
    """One row per item of the array at ``path``."""
    return docs.select("game_id", F.col("fetched_at").alias("extraction_timestamp"), *keys, F.explode(
        F.try_variant_get("doc", path, "array<variant>")).alias("item"))


def _as_columns(items: DataFrame, value: Column) -> DataFrame:
    """``items`` with every key that any ``value`` has as a column; always-null keys become text.

    A key named like a column of ``items`` is left out.
    """
    found = items.select(value.alias("value")).agg(F.schema_of_variant_agg("value")).first()[0]
    if not found.startswith("OBJECT<"):
        return items.drop("item")
    kind = re.sub(r"\b(VOID|VARIANT)\b", "STRING", found).replace("OBJECT<", "STRUCT<")
    own = [c for c in items.columns if c != "item"]
    found = items.select(*own, F.try_variant_get(value, "$", kind).alias("fields"))
    taken = {c.lower() for c in own}
    keys = [k for k in found.schema["fields"].dataType.names if k.lower() not in taken]
    return found.select(*own, *[F.col("fields")[k].alias(k) for k in keys])


def load_documents(documents: DataFrame, target_root: str) -> DataFrame:
    """Load the six raw tables from landed documents and report on each.

    Games without a readable snapshot or match list are left out. Live gameweeks
    count up to a game's latest finished one; those without a readable document are
    reported as skipped. A table without new rows keeps its old version, and a
    failed table doesn't stop the others; it is reported with NULL rows.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    docs = newest_documents(documents).checkpoint()
    complete = docs.groupBy("game_id").agg(F.collect_set("endpoint").alias("found")).where(
        F.array_contains("found", SNAPSHOT) & F.array_contains("found", FIXTURES)).select("game_id")
    docs = docs.join(complete, "game_id", "left_semi")
    snapshots, live = docs.where(F.col("endpoint") == SNAPSHOT), docs.where("gameweek_id is not null")
    finished = _items(snapshots, "$.events").where(F.try_variant_get("item", "$.finished", "boolean")).groupBy(
        "game_id").agg(F.max(F.try_variant_get("item", "$.id", "long")).alias("latest"))
    due = finished.select("game_id", F.explode(F.sequence(F.lit(1).cast("long"), "latest")).alias("gameweek_id"))
    in_range = live.join(due, ["game_id", "gameweek_id"])
    skipped = due.join(live, ["game_id", "gameweek_id"], "left_anti").count()

    def weekly() -> DataFrame:
        elements = _items(in_range, "$.elements", "gameweek_id")
        keyed = elements.withColumn("player_id", F.try_variant_get("item", "$.id", "long"))
        return _as_columns(keyed, F.try_variant_get("item", "$.stats", "variant"))

    builders = {name: lambda path=f"$.{array}": _as_columns(_items(snapshots, path), F.col("item")).drop(
        *NESTED_GAMEWEEK_KEYS) for name, array in SNAPSHOT_ARRAYS.items()}
    builders["raw_fixtures"] = lambda: _as_columns(
        _items(docs.where(F.col("endpoint") == FIXTURES), "$"), F.col("item"))
    builders["raw_weekly_stats"] = weekly

    def load(name: str, build) -> tuple:
        missing = skipped if name == "raw_weekly_stats" else 0
        try:
            table = build()
            done = sinks.overwrite_table(table, f"{target_root}/{name}")
        except Exception as reason:  # reported below; the other tables go on
            log.warning("loading %s failed: %s", name, reason)
            return name, None, "", missing
        if done.error:
            log.warning("loading %s failed: %s", name, done.error)
        return name, done.rows_written, ",".join(sorted(table.columns)) if done.rows_written else "", missing

    return spark.createDataFrame(
        run_concurrently(load, builders.items()),
        "table_name string, rows_written long, column_names string, gameweeks_skipped long")


def stat_key_drift(documents: DataFrame) -> DataFrame:
    """Every stat key the source ever sent or staging reads: how often, when and with which JSON types."""
    live = readable_documents(documents.where("gameweek_id is not null")).withColumnRenamed(
        "fetched_at", "extraction_timestamp").select("gameweek_id", F.explode(
            F.try_variant_get("doc", "$.elements", "array<variant>")).alias("item"))
    stats = live.select("gameweek_id", F.explode(
        F.try_variant_get("item", "$.stats", "map<string,variant>")).alias("stat_key", "value"))
    spark_type = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kind = F.when(spark_type != "VOID", F.coalesce(F.try_element_at(
        F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair]), spark_type), F.lit("number")))
    found = stats.withColumn("kind", kind).groupBy("stat_key").agg(
        F.count("*").alias("occurrences"), F.count_if(F.col("kind").isNull()).alias("null_values"),
        F.min("gameweek_id").alias("first_gameweek"), F.max("gameweek_id").alias("last_gameweek"),
        F.array_join(F.sort_array(F.collect_set("kind")), ",").alias("value_types"))
    staged = documents.sparkSession.createDataFrame(
        [(raw, True) for _, raw, _ in WEEKLY_STATS_COLUMNS if raw not in KEY_COLUMNS],
        "stat_key string, is_staged boolean")
    return found.join(staged, "stat_key", "full").fillna(
        {"occurrences": 0, "null_values": 0, "value_types": "", "is_staged": False})


def player_points_by_match(documents: DataFrame) -> DataFrame:
    """Minutes, goals and points of every player in every match, from the newest live documents."""
    entry = "struct<identifier:string,points:bigint,value:bigint>"
    element = f"array<struct<id:bigint,explain:array<struct<fixture:bigint,stats:array<{entry}>>>>>"
    live = newest_documents(documents.where("gameweek_id is not null"))
    matches = live.select("game_id", "gameweek_id", F.inline(F.try_variant_get("doc", "$.elements", element))).select(
        "game_id", "gameweek_id", F.col("id").alias("player_id"), F.inline("explain"))

    def total(field: str, *identifiers: str) -> Column:
        entries = F.filter("stats", lambda s: s["identifier"].isin(*identifiers)) if identifiers else F.col("stats")
        summed = F.aggregate(entries, F.lit(0).cast("long"), lambda n, s: n + F.coalesce(s[field], F.lit(0)))
        return F.coalesce(F.sum(summed), F.lit(0))

    by_match = matches.groupBy("game_id", "gameweek_id", "player_id", F.col("fixture").alias("fixture_id")).agg(
        total("value", "minutes").alias("minutes"), total("value", "goals_scored").alias("goals"),
        total("points").alias("points"))
    gameweek = ["game_id", "gameweek_id", "player_id"]
    return by_match.join(by_match.groupBy(*gameweek).agg(F.count("*").alias("matches_in_gameweek")), gameweek)
