"""Text quality by perplexity under a character n-gram model with modified Kneser-Ney smoothing.

The model is trained on trusted texts. N-grams are 64-bit numbers, one 16-bit
character code after another, so contexts and shorter n-grams are shifts and
masks of their keys, and all counts, contexts and back-off weights meet in joins
on those keys, sharded like any other table.

Documents are packed where they are read into compressed blocks of bounded size,
each listing the distinct n-grams and the ids it holds. The blocks lie in a table
bucketed by block, so trusted ids and n-gram chances travel to them: no text
ever shuffles, and no task or broadcast ever holds the whole model.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from leaguelake.llm.columns import slice_bounds, spare_name, text_slices
from leaguelake.session import fresh_path
from leaguelake.sources.sinks import remove_folder

ORDER, CODE_BITS = 4, 16
BLOCK_BYTES = 32 << 20
# Spark allows 100,000 buckets to a table. Beyond this many, a bucket holds several blocks.
MAX_BUCKETS = 20_000
NONE = np.empty(0, np.int64)


def gram_keys(text: str) -> np.ndarray:
    """One key for each character of a lower-cased text and its end, with the three codes before it."""
    codes = np.frombuffer(f"\n\n\n{' '.join(text.lower().split())}\n".encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.minimum(codes, 0xFFFF).astype(np.uint64)
    keys = codes[3:].copy()
    for back in (1, 2, 3):
        keys |= codes[3 - back : len(codes) - back] << np.uint64(CODE_BITS * back)
    return keys.view(np.int64)


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of many texts with their counts, worked out piece by piece."""
    keys, counts = [], []
    for part in text_slices(texts):
        found, n = np.unique(np.concatenate([gram_keys(t) for t in part if t] or [NONE]), return_counts=True)
        keys.append(found)
        counts.append(n)
    if not keys:
        return NONE, NONE
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << (CODE_BITS * order)) - 1))


def _discounts(counts: DataFrame) -> list[float]:
    """The discounts for counts of one, two, and three or more."""
    seen = {r.n: r.grams for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n1, n2, n3, n4 = (seen.get(i, 0) for i in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(found)]


def pack_blocks(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """``docs`` as compressed blocks of about ``block_bytes`` of text, saved as a table bucketed by ``block``.

    Each block has its rows (``packed``), their ids and the distinct n-grams of their texts.
    The table lies at ``path``, a new folder that all machines share, and has its name.
    """
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slice_bounds(batch.column(text), block_bytes):
                rows = batch.slice(start, stop - start)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(rows)
                packed = sink.getvalue().to_pybytes()
                yield pa.RecordBatch.from_pydict({
                    "block": [zlib.crc32(packed)], "packed": [packed], "ids": [rows.column(doc_id).to_pylist()],
                    "grams": [_counted(rows.column(text))[0]]})

    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # With fewer buckets than shuffle partitions, Spark would deal the blocks out again.
    buckets = max(min(1 + total // block_bytes, max_buckets), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ids = docs.schema[doc_id].dataType.simpleString()
    # Readers hold a whole row group at once, so a group has few blocks.
    docs.mapInArrow(pack, f"block long, packed binary, ids array<{ids}>, grams array<long>").write.option(
        "parquet.block.size", BLOCK_BYTES).bucketBy(buckets, "block").saveAsTable(
            table_name(path), format="parquet", path=path)
    return spark.read.table(table_name(path))


def table_name(path: str) -> str:
    return path.rsplit("/", 1)[1].replace("-", "_")


def _unpacked(blocks: pa.Table) -> Iterator[pa.Table]:
    """The rows of one key's blocks; there are several only if they or their checksums are equal."""
    for packed in blocks.column("packed"):
        yield pa.ipc.open_stream(packed.as_buffer()).read_all()


def gram_counts(blocks: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(gram, n) over the texts of all rows whose id is in ``trusted``."""

    def count(block: pa.Table, good: pa.Table) -> pa.Table:
        keys, counts = [NONE], [NONE]
        for rows in _unpacked(block) if len(good) else ():
            chosen = rows.filter(pc.is_in(rows.column(doc_id), good.column("id").combine_chunks()))
            for texts in chosen.column(text).chunks:
                found, n = _counted(texts)
                keys.append(found)
                counts.append(n)
        return pa.table({"gram": np.concatenate(keys), "n": np.concatenate(counts)})

    good = blocks.select(F.col("block").alias("holder"), F.explode("ids").alias("id")).join(
        trusted.select(F.col(doc_id).alias("id")), "id", "left_semi")
    return blocks.select("block", "packed").groupBy("block").cogroup(good.groupBy("holder")).applyInArrow(
        count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def log_probabilities(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """(gram, log_p) of every asked n-gram: its last character's chance after the others, in nats.

    The longest n-grams count as often as they occur, shorter ones by how many
    different characters come before them. Every order gives up its discounts to
    the next shorter one, the shortest to all character codes alike.
    """
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = levels[order + 1].select(_suffix(order).alias("gram")).groupBy("gram").agg(
            F.count("*").alias("n"))
    chance = asked.select(F.lit(0).cast("long").alias("gram")).distinct().withColumn("p", F.lit(1.0 / (1 << CODE_BITS)))
    for order in range(1, ORDER + 1):
        once, twice, more = _discounts(levels[order])
        cut = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        known = levels[order].select("gram", "n", (F.col("n") - cut).alias("left"))
        context = F.shiftrightunsigned("gram", CODE_BITS)
        contexts = known.groupBy(context.alias("context")).agg(
            F.sum("n").alias("total"), (F.sum(F.col("n") - F.col("left")) / F.sum("n")).alias("passed_on"))
        wanted = asked.select((_suffix(order) if order < ORDER else F.col("gram")).alias("gram")).distinct()
        shorter = chance.select(F.col("gram").alias("shorter"), F.col("p").alias("shorter_p"))
        chance = wanted.withColumns({
            "context": context, "shorter": _suffix(order - 1) if order > 1 else F.lit(0).cast("long"),
        }).join(known.select("gram", "left"), "gram", "left").join(contexts, "context", "left").join(
            shorter, "shorter").select("gram", (
                F.coalesce(F.col("left") / F.col("total"), F.lit(0.0))
                + F.coalesce("passed_on", F.lit(1.0)) * F.col("shorter_p")).alias("p"))
    return chance.select("gram", F.log("p").alias("log_p"))


def score_perplexity(
    docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Every row's columns but ``text``, with its ``perplexity`` by the model of the rows whose id is in ``trusted``.

    Texts without any character but white space, null ones too, have a null
    perplexity. A column ``perplexity`` of ``docs`` is replaced. The result is
    checkpointed, and the table of packed blocks in the shared folder is dropped again.
    """
    spark, docs = docs.sparkSession, docs.drop("perplexity")

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("gram")
        grams, log_p = answers.column("gram").to_numpy(), answers.column("log_p").to_numpy()
        scored = []
        for rows in _unpacked(block):
            found = []
            for value in (t for chunk in rows.column(text).chunks for part in text_slices(chunk) for t in part):
                readable = bool(value) and not value.isspace()
                found.append(float(np.exp(-log_p[np.searchsorted(grams, gram_keys(value))].mean())) if readable else None)
            scored.append(rows.drop_columns([text]).append_column("perplexity", pa.array(found, pa.float64())))
        return pa.concat_tables(scored)

    kept = [field for field in docs.schema if field.name != text]
    path = fresh_path(spark, "text-blocks")
    try:
        blocks = pack_blocks(docs, path, doc_id, text, block_bytes, max_buckets)
        held = blocks.select(F.col("block").alias("holder"), F.explode("grams").alias("gram"))
        counts = gram_counts(blocks, trusted, doc_id, text).checkpoint()
        model = log_probabilities(counts, held.select("gram").distinct().checkpoint())
        return blocks.select("block", "packed").groupBy("block").cogroup(
            held.join(model, "gram").groupBy("holder")
        ).applyInArrow(score, StructType([*kept, StructField("perplexity", DoubleType())])).checkpoint()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name(path)}")
        remove_folder(spark, path)


def judge_quality(scored: DataFrame, quantile: float = 0.99, lang: str = "lang") -> DataFrame:
    """Add ``threshold`` and ``keep``: whether the perplexity is within its language's quantile.

    ``scored`` has ``perplexity`` and ``trusted`` (boolean), best set for texts that
    the model has not counted. The quantile is that of
    the language's trusted texts; languages without any, null included, take the
    one of all trusted texts. Rows without a perplexity are not kept.
    """
    own = spare_name(scored, "threshold_lang")
    limits = scored.where("trusted").groupBy(F.col(lang).alias(own)).agg(
        F.percentile_approx("perplexity", quantile, 10000).alias("threshold"))
    overall = scored.where("trusted").agg(F.percentile_approx("perplexity", quantile, 10000).alias("overall")).first()
    found = scored.join(limits, F.col(lang).eqNullSafe(F.col(own)), "left").drop(own)
    threshold = F.coalesce("threshold", F.lit(overall.overall).cast("double"))
    return found.withColumn("threshold", threshold).withColumn(
        "keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
