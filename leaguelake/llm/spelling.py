"""Groups spelling variants of words: each rare word with the frequent word it may stand for.

Two words are near if one inserted, deleted or replaced code point turns one into
the other. Such words have nearly the same letter counts, so words are compared in
blocks by length and by how many letters they have of each of a few letter groups:
an edit can only lead to the same or an adjacent block. One matrix product of two
blocks' letter counts gives the squared distances of all their words; only pairs at
most two apart are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leaguelake.llm.columns import slice_bounds, text_or_empty
from leaguelake.session import shared_dir

LETTERS = "[A-Za-zÀ-ÿ]"
# Letters are dealt to groups by code point; all other signs belong to the last group.
GROUPS = 5
GROUP_LETTERS = ["".join(chr(c) for c in range(0x61, 0x100) if c % GROUPS == g) for g in range(GROUPS - 1)]
# Columns of the letter counts; letters that share one can only seem nearer than they are.
LETTER_COLUMNS = 64
BLOCK_WORDS = 4096
# Below this length all squared distances are exact in single precision.
LONG_WORD = 2000
SLICE_BYTES = 1 << 20
COUNTS = [StructField("word", StringType()), StructField("n", LongType())]
# How a word takes part in a block: as one of its own, as the other side of those, or sent from an adjacent block.
HOME, TWIN, GUEST = 0, 1, 2


def document_words(docs: DataFrame, shortest: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word, n): how often each run of at least ``shortest`` Latin letters occurs in a text.

    A-Z count as their small letters. A null text has no words. Very long texts take
    as much memory as their different words.
    """
    runs = re.compile(f"{LETTERS}{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in slice_bounds(texts, SLICE_BYTES):
                # Lower-casing bytes changes A-Z alone.
                found = [Counter(runs.findall(t.lower().decode())) for t in texts.slice(start, stop - start).cast("binary").to_pylist()]
                rows = np.repeat(np.arange(start, stop), [len(c) for c in found])
                yield pa.record_batch({
                    "doc_id": ids.take(pa.array(rows)), "word": pa.array([w for c in found for w in c], pa.string()),
                    "n": pa.array([n for c in found for n in c.values()], pa.int64())})

    chosen = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    return chosen.mapInArrow(count, StructType([chosen.schema["doc_id"], *COUNTS]))


def count_words(words: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n): total ``n`` of all words of at least ``shortest`` code points, if ``least`` or more; nulls don't count."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of near words, in both directions, from distinct words with their ``n``."""
    own = _letter_groups(F.col("word"))
    copies = counts.select("word", "n", own.alias("own")).select(
        "word", "n", "own", F.explode(_blocks_to_meet(F.col("own"))).alias("block"))
    at_home = F.col("own") == F.col("block")
    sizes = copies.groupBy("block").agg(
        F.count(F.when(at_home, 1)).alias("homes"), F.count("*").alias("guests")).where("homes > 0").select(
        "block", *((1 + F.floor(F.col(c) / BLOCK_WORDS)).cast("int").alias(c) for c in ("homes", "guests")))
    placed = copies.join(sizes, "block")
    # Every part of a large block's own words meets every part of its guests.
    key = F.xxhash64("word")
    all_parts = {c: F.explode(F.sequence(F.lit(0), F.col(c) - 1)).alias(f"{c}_part") for c in ("homes", "guests")}
    one_part = {c: F.pmod(key, F.col(c)).cast("int").alias(f"{c}_part") for c in ("homes", "guests")}
    own_words = placed.where(at_home).select(
        "block", "word", "n", F.lit(HOME).alias("role"), one_part["homes"], all_parts["guests"])
    guests = placed.select(
        "block", "word", "n", F.when(at_home, TWIN).otherwise(GUEST).alias("role"), all_parts["homes"], one_part["guests"])
    return own_words.union(guests).groupBy("block", "homes_part", "guests_part").applyInArrow(
        _near_in_block, "word string, near string, near_n long")


def group_variants(words: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word counted by ``count_words``.

    ``words`` has rows of ``word`` with their numbers of occurrences ``n``. ``form`` is the near word
    that occurs most, ties to the smaller one in code-point order, if it occurs at
    least ``ratio`` times as often as the word; else null, as is its count ``form_n``.
    ``root`` is reached by following forms to the last; a word without a form is its
    own. No words give no rows.
    """
    shared_dir(words.sparkSession)  # names the checkpoint folder
    counts = count_words(words, shortest, least).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    judged = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends. Each pass doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return reached


def _letter_groups(word: Column) -> Column:
    """How many letters of each group a word has; their sum is its length."""
    found = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in GROUP_LETTERS]
    return F.array(*found, F.length(word) - sum(found[1:], found[0]))


def _blocks_to_meet(groups: Column) -> Column:
    """The own block, those with one letter less, and those with one letter moved to a later group.

    Every two adjacent blocks meet once, at the one that the other is sent to.
    """
    def moved(i: int, j: int | None) -> Column:
        step = [-(g == i) + (g == j) for g in range(GROUPS)]
        return F.when(F.get(groups, F.lit(i)) > 0, F.zip_with(groups, F.array(*map(F.lit, step)), lambda a, b: a + b))

    ways = [moved(i, j) for i in range(GROUPS) for j in (None, *range(i + 1, GROUPS))]
    return F.array_compact(F.array(groups, *ways))


def _near_in_block(block: pa.Table) -> pa.Table:
    """The near pairs between a block's own words, all of one length, and its guests, as long or one letter longer."""
    role = block.column("role").to_numpy()
    words, counts = block.column("word").to_numpy(), block.column("n").to_numpy()
    own = np.flatnonzero(role == HOME)
    found = [(own[:0], own[:0])]
    if len(own):
        left = _code_points(words[own])
        longer = np.fromiter(map(len, words), np.int64, len(words)) > left.shape[1]
        for kind, size in ((TWIN, False), (GUEST, False), (GUEST, True)):
            others = np.flatnonzero((role == kind) & (longer == size))
            for at in range(0, len(others), BLOCK_WORDS):
                part = others[at : at + BLOCK_WORDS]
                a, b = _near_rows(left, _code_points(words[part]))
                found.append((own[a], part[b]))
                if kind == GUEST:  # own words meet each other in both orders, guests only here
                    found.append((part[b], own[a]))
    word, near = (np.concatenate(side) for side in zip(*found))
    return pa.table({"word": pa.array(words[word], pa.string()), "near": pa.array(words[near], pa.string()),
                     "near_n": counts[near]})


def _near_rows(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of near words in two tables of code points, the second's as long as the first's or longer by one."""
    kind = np.float32 if long.shape[1] < LONG_WORD else np.float64
    ours, theirs = (_letter_counts(side).astype(kind) for side in (short, long))
    ones = [np.ones((len(side), 1), kind) for side in (ours, theirs)]
    # |x|^2 - 2xy + |y|^2 in one product.
    left = np.hstack([-2 * ours, (ours**2).sum(1, keepdims=True), ones[0]])
    right = np.hstack([theirs, ones[1], (theirs**2).sum(1, keepdims=True)])
    a, b = np.divmod(np.flatnonzero(left @ right.T <= 2), len(right))
    width = short.shape[1]
    if long.shape[1] == width:
        real = (short[a] != long[b]).sum(1) == 1
    else:
        start = np.logical_and.accumulate(short[a] == long[b, :width], axis=1).sum(1)
        end = np.logical_and.accumulate(short[a, ::-1] == long[b, :0:-1], axis=1).sum(1)
        real = start + end >= width
    return a[real], b[real]


def _letter_counts(points: np.ndarray) -> np.ndarray:
    rows, width = points.shape
    cells = np.repeat(np.arange(rows) * LETTER_COLUMNS, width) + points.ravel() % LETTER_COLUMNS
    return np.bincount(cells, minlength=rows * LETTER_COLUMNS).reshape(rows, LETTER_COLUMNS)


def _code_points(words: np.ndarray) -> np.ndarray:
    """A row of code points for each word; all are equally long."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
