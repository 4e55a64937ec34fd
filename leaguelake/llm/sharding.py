"""Shuffle a corpus into training shards in two passes.

The first pass scatters rows uniformly into memory-sized buckets by a seeded
hash. The second gives every bucket a Fisher-Yates shuffle and writes it, its
rows dealt to the shards in turn, so that all shards have the same number of rows,
give or take one. The order is random over the whole corpus, and the same seed
always gives the same shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from leaguelake.llm.columns import spare_name

BUCKET_BYTES = 32 << 20


def shuffle_rows(
    docs: DataFrame, shards: int = 8, seed: int = 20, doc_id: str = "doc_id", text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (without gaps from 0 in each shard) in a random order.

    Rows scatter by id and text together, so neither copies of a text nor a null
    id gather in one bucket. An empty table gives no rows.
    """
    bucket, key = spare_name(docs, "bucket"), spare_name(docs, "scatter_key")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = 1 + total // bucket_bytes
    kept = docs.drop("shard", "slot")
    scattered = kept.withColumn(key, F.xxhash64(F.lit(seed), doc_id, text)).withColumn(
        bucket, F.pmod(F.col(key), F.lit(buckets))
    )
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)  # one row for each bucket
    starts = scattered.groupBy(bucket).agg(F.count("*").alias("members")).select(
        bucket, F.coalesce(F.sum("members").over(before), F.lit(0)).alias("first_place")
    )

    def fisher_yates(rows: pa.Table, start: pa.Table) -> pa.Table:
        # Shuffled partitions arrive in any order; sorting first makes reruns agree.
        order = np.argsort(rows.column(key).to_numpy(), kind="stable")
        np.random.default_rng([seed, start.column(bucket)[0].as_py()]).shuffle(order)
        place = start.column("first_place")[0].as_py() + np.arange(len(order))
        shuffled = rows.drop_columns([key, bucket]).take(pa.array(order))
        return shuffled.append_column("shard", pa.array((place % shards).astype(np.int32))).append_column(
            "slot", pa.array(place // shards))

    schema = StructType([*kept.schema.fields, StructField("shard", IntegerType()), StructField("slot", LongType())])
    return scattered.groupBy(bucket).cogroup(starts.groupBy(bucket)).applyInArrow(fisher_yates, schema)


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 20) -> DataFrame:
    """Write the shuffled corpus to ``path``, one folder for each shard, and return it as written."""
    shuffle_rows(docs, shards, seed).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.parquet(path)
