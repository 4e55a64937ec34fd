"""Toxicity of whole texts from a weighted lexicon.

Texts are folded (lower case, lookalike letters and digits brought to one form)
and matched against all lexicon entries at once by an Aho-Corasick automaton. An
entry counts at the start of a word, unless it lies inside an exception phrase
such as "trash can". The summed weights are set against the text's length.

The lexicon holds word beginnings, so that inflected forms count too. Entries and
weights, and how length enters the score, are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.llm.columns import spare_name, text_or_empty, text_slices
from leaguelake.session import shared_dir

# Letters, digits and signs written in place of a Latin letter; i and l count as one letter.
LOOKALIKES = {
    "a": "4@аα", "b": "8ь", "c": "сϲ", "d": "ԁ", "e": "3еε", "h": "һ",
    "i": "1!|lіιıӏ", "j": "ј", "k": "кκ", "m": "м", "n": "η", "o": "0оο",
    "p": "рρ", "s": "5$ѕ", "t": "7тτ", "u": "υ", "v": "ν", "x": "хχ",
    "y": "у",
}
FOLD = str.maketrans({sign: letter for letter, signs in LOOKALIKES.items() for sign in signs})
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "idiot-proof", "class clown", "stupid question")
SHORTEST_ENTRY, LONGEST_ENTRY = 4, 9


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, exception phrases, and the score's coefficients."""

    entries: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    base: float = -3.0
    by_weight: float = 4.0
    by_length: float = 1.0


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon):
    from ahocorasick import Automaton

    found = Automaton()
    for entry, weight in lexicon.entries:
        found.add_word(fold(entry), (len(entry), weight))
    for phrase in lexicon.exceptions:  # replaces an entry of the same spelling
        found.add_word(fold(phrase), (len(phrase), None))
    found.make_automaton()
    return found


def matched_weight(text: str, lexicon: Lexicon) -> float:
    """Summed weight of the entries that start a word outside exception phrases."""
    if not lexicon.entries:
        return 0.0
    folded = fold(text)
    hits, excused = [], []
    for last, (length, weight) in _automaton(lexicon).iter(folded):
        first = last - length + 1
        if first == 0 or not folded[first - 1].isalnum():
            (excused if weight is None else hits).append((first, last, weight))
    best: dict[int, float] = {}
    excused.sort(reverse=True)
    covered = -1  # the last place of all exception phrases that start up to here
    for first, last, weight in sorted(hits):
        while excused and excused[-1][0] <= first:
            covered = max(covered, excused.pop()[1])
        if last > covered:
            best[first] = max(weight, best.get(first, 0.0))
    return sum(best.values())


def match_lexicon(docs: DataFrame, lexicon: Lexicon, text: str = "text", to: str = "lexicon_match") -> DataFrame:
    """Add ``to`` with the fields ``weight``, the sum over all matches, and ``words``, the text's length in words."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("weight double, words long")
    def match(texts: pa.Array) -> pa.Array:
        found = [(matched_weight(t, shared.value), len(t.split())) for part in text_slices(texts) for t in part]
        weights, words = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(weights, pa.float64()), pa.array(words, pa.int64())], ["weight", "words"])

    return docs.withColumn(to, match(text_or_empty(text)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1: the matched weight, set against the length. Null and empty texts match nothing."""
    docs = docs.drop("toxicity")
    found = spare_name(docs, "lexicon_match")
    strength = F.lit(lexicon.base) + F.lit(lexicon.by_weight) * F.log1p(f"{found}.weight") - F.lit(
        lexicon.by_length) * F.log1p(f"{found}.words")
    return match_lexicon(docs, lexicon, text, found).select(*docs.columns, (1 / (1 + F.exp(-strength))).alias("toxicity"))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_entries: int = 1000, min_texts: int = 4, min_share: float = 0.01,
    min_ratio: float = 20.0, exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn from the ``text`` of ``docs`` and ``toxic`` (1 or 0) of ``labels``, which share ``doc_id``.

    About ``per_class`` labels of each kind are used, picked by a hash of the id, so
    that the labels fit beside every part of the documents and no text has to move
    to find its label. Null ids and labels are left out.
    An entry is a word beginning found in at least ``min_texts`` toxic texts, in a
    ``min_share`` of them, and ``min_ratio`` times as often there as in others; its weight is the log of that
    ratio. At most ``max_entries`` entries are kept, the best first. Without
    examples of both labels the lexicon is empty and every text scores low.
    """
    shared_dir(docs.sparkSession)
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon((), tuple(exceptions))
    share = F.lit(1.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, F.lit(min(1.0, per_class / size))).otherwise(share)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    known = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(picked), "doc_id").select(
        "text", "toxic").checkpoint()
    total = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic_texts, other_texts = total.get(1, 0), total.get(0, 0)
    counts = known.mapInArrow(_word_beginnings, "entry string, toxic int").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    ratio = ((F.col("toxic") + 0.5) / (toxic_texts + 1)) / ((F.col("other") + 0.5) / (other_texts + 1))
    found = counts.where(F.col("toxic") >= max(min_texts, min_share * toxic_texts)).withColumn("weight", F.log(ratio)).where(ratio >= min_ratio)
    best = found.orderBy(F.desc(F.col("toxic") * F.col("weight")), F.desc(F.length("entry")), "entry").limit(10 * max_entries)
    entries: dict[str, float] = {}
    for row in best.collect():
        if len(entries) < max_entries and not any(row.entry.startswith(e) or e.startswith(row.entry) for e in entries):
            entries[row.entry] = row.weight
    lexicon = Lexicon(tuple(entries.items()), tuple(exceptions))
    seen = match_lexicon(known, lexicon).select("lexicon_match.*", "toxic").toPandas()
    return _fit(lexicon, seen["weight"].to_numpy(), seen["words"].to_numpy(), seen["toxic"].to_numpy())


def _word_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct word beginnings of every entry length, with its label."""
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {w[:LONGEST_ENTRY] for w in map(_bare, set(fold(text).split()))}
            found = {w[:n] for w in words for n in range(SHORTEST_ENTRY, len(w) + 1)}
            yield pa.RecordBatch.from_pydict({
                "entry": pa.array(list(found), pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32())})


def _bare(word: str) -> str:
    """The word's first run of letters and digits."""
    word = word.lstrip("\"'([{<*#%&-_.,;:?")
    for i, sign in enumerate(word):
        if not sign.isalnum():
            return word[:i]
    return word


def _fit(lexicon: Lexicon, weight: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> Lexicon:
    """Logistic regression of the label on matched weight and length, lightly held to the starting values."""
    x = np.stack([np.ones(len(toxic)), np.log1p(weight), -np.log1p(words)], axis=1)
    start = np.array([lexicon.base, lexicon.by_weight, lexicon.by_length])
    b, hold = start.copy(), np.diag([0.01, 0.1, 1.0])
    each = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1)) * len(toxic)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (each * (toxic - p)) - hold @ (b - start)
        step = np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + hold, slope)
        b += np.clip(step, -1, 1)
        b[2] = max(b[2], 0.0)
    return Lexicon(lexicon.entries, lexicon.exceptions, *b.tolist())
