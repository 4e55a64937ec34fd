"""Mix sources to target weights by cube-method balanced sampling.

Every document is taken a whole number of times plus a fraction of one. The cube
method turns the fractions into whole takes: it moves them through the null
space of the balance constraints, so that each source keeps its total of words
and of documents, until only a small landing problem is left.

Documents are worked on in blocks of bounded size. What a block leaves undecided
(a few of its smallest documents) meets the rest of its source in the next
level; the last level holds one block for each source and lands.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.llm.columns import spare_name, word_count
from leaguelake.session import shared_dir

BLOCK_ROWS = 2048
UNIT = "source string, unit long, level int, block long, whole boolean, size long, rows long, share double"


def source_targets(sizes: DataFrame, weights: Sequence[int], total: float, most: float) -> DataFrame:
    """Add ``target`` to one row for each source with its ``source_size``.

    Sources by code point, null last, take the weights in turn and share ``total``
    times all sizes; no target is above ``most`` times its source's size, and what
    is cut is shared again by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limits = sizes.withColumn("weight", turn.cast("double")).withColumn("limit", most * F.col("source_size"))
    # Filled up in this order, a source is at its limit if the level reaches it.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = limits.withColumn("level", (
        total * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))
    ) / F.sum("weight").over(rest)).withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
    final = F.min(F.when(F.col("open"), F.struct((F.col("limit") / F.col("weight")).alias("at"), "level"))).over(everything)
    return level.withColumn("target", F.coalesce(F.least("limit", final["level"] * F.col("weight")), "limit")).select(
        "source", "source_size", "target")


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), total: float = 1.5, most: int = 2, seed: int = 11,
    text: str = "text",
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    A source's words times copies come to its target within about one small
    document. Rows equal in id, text and source share one decision. A null source
    is a source of its own, null texts have no words; sources without words are
    not taken. Reruns with the same seed agree.
    """
    shared_dir(docs.sparkSession)
    unit, own = spare_name(docs, "unit"), spare_name(docs, "decided_unit")
    key = F.xxhash64("doc_id", F.lit(0), text, F.lit(1), "source")
    sized = docs.withColumn("size", word_count(text)).withColumn(unit, key)
    units = sized.groupBy(F.col(unit).alias("unit")).agg(
        F.min("source").alias("source"), F.sum("size").alias("size"), F.count("*").alias("rows")).checkpoint()
    sizes = units.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"), F.count("*").alias("units"))
    targets = source_targets(sizes.drop("units"), weights, total, most).join(
        sizes.select(F.col("source").alias("name"), "units"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                               .otherwise(0.0)).withColumnRenamed("source", "name").checkpoint()
    start = units.join(rates, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "unit", "size", "rows", (F.col("rate") - F.floor("rate")).alias("share"))
    taken = _decide(start, seed)
    decided = units.join(taken, "unit").join(rates, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("unit").alias(own), F.col("source_size").cast("long").alias("source_size"), "target",
        (F.floor("rate") + F.col("share")).cast("int").alias("copies"))
    kept = [sized[c] for c in sized.columns if c not in ("source_size", "target", "copies", unit)]
    return sized.join(decided, sized[unit] == decided[own]).select(*kept, decided["source_size"], "target", "copies")


def repeat_rows(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: every row as often as it is taken."""
    turn = spare_name(mixed, "turn")
    return mixed.where("copies > 0").withColumn(turn, F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)


def _decide(units: DataFrame, seed: int) -> DataFrame:
    """(unit, share) with every share brought to 0 or 1, level by level."""
    done, level = None, 0
    while True:
        counts = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).withColumnRenamed(
            "source", "name")
        blocked = units.join(counts, F.col("source").eqNullSafe(F.col("name"))).select(
            "source", "unit", F.lit(level).alias("level"),
            F.pmod(F.xxhash64(F.lit(seed + level), "unit"), F.col("blocks")).alias("block"),
            (F.col("blocks") == 1).alias("whole"), "size", "rows", "share")

        def settle(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
            source, number = key[0].as_py(), key[1].as_py()
            name = zlib.crc32(repr(source).encode())
            return settle_block(block, np.random.default_rng([seed, level, name, number]))

        moved = blocked.groupBy("source", "block").applyInArrow(settle, UNIT).checkpoint()
        final = moved.where("share in (0, 1)").select("unit", "share")
        done = final if done is None else done.unionByName(final)
        units = moved.where("share not in (0, 1)").select("source", "unit", "size", "rows", "share")
        if units.isEmpty():
            return done
        level += 1


def settle_block(block: pa.Table, rng: np.random.Generator) -> pa.Table:
    """One block's flight; a block that is all there is of its source also lands."""
    block = block.sort_by([("size", "descending"), ("unit", "ascending")])
    size = block.column("size").to_numpy().astype(float)
    rows = block.column("rows").to_numpy().astype(float)
    share = block.column("share").to_numpy().copy()
    goal = share @ size
    words = size / max(size.mean(), 1.0)
    fly(share, np.stack([words, rows]), rng)
    if block.column("whole")[0].as_py():
        land(share, size, goal, rng)
    return block.set_column(block.column_names.index("share"), "share", pa.array(share))


def land(share: np.ndarray, size: np.ndarray, goal: float, rng: np.random.Generator) -> None:
    """Decide the few shares still open, then swap documents while that brings the words nearer to ``goal``."""
    fly(share, size[None, :] / max(size.mean(), 1.0), rng)
    fly(share, np.empty((0, len(share))), rng)
    while True:
        over = share @ size - goal
        taken, left = np.flatnonzero(share == 1), np.flatnonzero(share == 0)[::-1]  # those left by ascending size
        if not len(taken) or not len(left):
            return
        wanted = size[taken] - over
        above = np.minimum(np.searchsorted(size[left], wanted), len(left) - 1)
        partner = np.where(np.abs(size[left[above]] - wanted) <= np.abs(size[left[above - 1]] - wanted), above, above - 1)
        miss = np.abs(size[left[partner]] - wanted)
        best = int(np.argmin(miss))
        if miss[best] >= abs(over) - 1e-6:
            return
        share[taken[best]], share[left[partner[best]]] = 0.0, 1.0


def fly(share: np.ndarray, balance: np.ndarray, rng: np.random.Generator) -> None:
    """Move the shares to 0 or 1, in place, while ``balance @ share`` stays as it is.

    The largest document moves first and all smaller open ones make up for it
    together, so that those left open in the end are small. Each move goes as far
    as it can in one of two directions, by chances that keep every expected share.
    """
    tiny = 1e-9
    for i in range(len(share)):
        while tiny < share[i] < 1 - tiny:
            rest = share[i + 1 :]
            others = balance[:, i + 1 :] * ((rest > tiny) & (rest < 1 - tiny))
            gram = others @ others.T
            weights = np.linalg.pinv(gram, rcond=1e-9) @ balance[:, i] if len(gram) else np.empty(0)
            if not np.allclose(gram @ weights, balance[:, i], rtol=1e-6, atol=1e-9):
                break  # the smaller ones can't make up for it
            step = np.append(1.0, -weights @ others)
            free = np.abs(step) > 1e-15
            at, along = share[i:][free], step[free]
            up = np.min(np.where(along > 0, 1 - at, at) / np.abs(along))
            down = np.min(np.where(along > 0, at, 1 - at) / np.abs(along))
            share[i:] += step * (up if rng.random() * (up + down) < down else -down)
            share[i:][share[i:] < tiny] = 0.0
            share[i:][share[i:] > 1 - tiny] = 1.0
    np.copyto(share, np.round(share), where=(share <= tiny) | (share >= 1 - tiny))
