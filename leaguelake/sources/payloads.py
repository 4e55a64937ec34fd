"""Readers of landed JSON payloads and newline-delimited JSON tables.

A multi-line JSON document is not splittable, so read parallelism comes from
many landed files; newline-delimited JSON splits freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def read_bootstrap(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The static snapshot: one row per document with its arrays; bad JSON fails."""
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_fixtures(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The match list: a top-level JSON array gives one row per match; bad JSON fails."""
    return read_bootstrap(spark, path, schema)


def read_live_gameweeks(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Live documents under ``gw_id=N/`` folders as (parsed, skipped).

    Unparsable documents are kept apart with their gameweek instead of failing
    the run. The parsed frame is persisted so the corrupt-record column can be
    queried on its own.
    """
    full = schema if CORRUPT in schema.fieldNames() else StructType([*schema.fields, StructField(CORRUPT, StringType())])
    df = (
        spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT).schema(full).json(path)
    ).persist()
    skipped = df.where(F.col(CORRUPT).isNotNull()).select(F.col("gw_id").cast("long").alias("gw_id")).distinct()
    parsed = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT).withColumn("gw_id", F.col("gw_id").cast("long"))
    return parsed, skipped


def split_bootstrap(doc: DataFrame, key: str) -> DataFrame:
    """One table from one array of the snapshot; a missing or untyped key gives no rows."""
    if key not in doc.columns or not str(doc.schema[key].dataType).startswith("ArrayType(StructType"):
        return doc.sparkSession.createDataFrame([], StructType([]))
    return doc.select(F.inline(key))


def write_ndjson(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, NULL fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def load_ndjson(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read newline-delimited JSON, under a schema when given, else inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
