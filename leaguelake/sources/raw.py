"""The raw landing tables, read as Parquet from one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six tables a load run writes, plus the two landing tables behind them.
STATIC_TABLES = (
    "raw_static_teams",
    "raw_static_players",
    "raw_static_positions",
    "raw_static_gameweeks",
)
RAW_TABLES = STATIC_TABLES + ("raw_fixtures", "raw_weekly_stats")
LANDING_TABLES = STATIC_TABLES + ("raw_fixtures", "raw_live_elements", "fetch_log")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan.

    Live rows land in many files, and later ones may have new stats fields, so
    their schemas are merged; a field missing from a file reads as NULL.
    """
    merged = name == "raw_live_elements"
    return spark.read.option("mergeSchema", merged).parquet(table_path(root, name))


class RawTables:
    """Lazy accessors for the landing tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        setattr(self, name, df)
        return df

    @property
    def teams(self) -> DataFrame:
        return self.raw_static_teams

    @property
    def players(self) -> DataFrame:
        return self.raw_static_players

    @property
    def positions(self) -> DataFrame:
        return self.raw_static_positions

    @property
    def gameweeks(self) -> DataFrame:
        return self.raw_static_gameweeks

    @property
    def fixtures(self) -> DataFrame:
        return self.raw_fixtures

    @property
    def live(self) -> DataFrame:
        return self.raw_live_elements
