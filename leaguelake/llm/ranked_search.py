"""Ranked lexical search: the best documents for each item by the rare terms that they share.

Documents are read twice: to count in how many of them each term of the items
occurs, and to rank them. For ranking, each task turns a block of texts into postings of
the items' terms. Per item it sets one bit for each term that a document holds. Documents
with equal bits form a group, and the best score that a group can reach follows from its
bits. Groups are scored from the highest such bound down until none left can still enter the item's best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.llm.columns import slice_bounds
from leaguelake.session import fresh_path

# Item text searched for in one pass over the documents; its terms are sent to every task.
ITEM_BYTES = 8 << 20
SLICE_BYTES = 8 << 20
# Fields of a task's counts that are not terms.
DOCUMENTS, ALL_TERMS = -1, -2
# Stands for a null id inside the tasks, and sorts first like one.
NO_ID = np.iinfo(np.int64).min
# Ranking is spread over this many parts of each item's candidates before the last merge.
MERGE_PARTS = 256

TERM_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and how many each text has.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z is lower-cased.
    """
    filled = pc.fill_null(texts, "")
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(filled)], filled), " ")[0].as_buffer()
    raw = np.frombuffer(joined, np.uint8)
    inside = TERM_BYTE[raw]
    edges = np.diff(inside, prepend=False, append=False).nonzero()[0]
    starts, stops = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    terms = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[raw[inside]])])
    text_ends = np.cumsum(pc.binary_length(filled).to_numpy() + 1)
    return terms, np.diff(np.searchsorted(starts, text_ends), prepend=0)


@dataclass
class Items:
    """Items whose documents are sought: every distinct term once, and each item's terms with their counts."""

    ids: pa.Array
    terms: pa.Array
    own_terms: list[np.ndarray]
    own_counts: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    documents: int = 0
    all_terms: int = 0

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Items:
        terms, counts = split_terms(texts)
        coded = terms.dictionary_encode()
        parts = np.split(coded.indices.to_numpy(), np.cumsum(counts)[:-1])
        own = [np.unique(p, return_counts=True) for p in parts]
        return cls(ids, coded.dictionary, [t for t, _ in own], [c for _, c in own])

    def weigh(self, found: dict[int, int]) -> None:
        """Take over the counts of all documents and weigh each term by its rarity."""
        self.documents, self.all_terms = found.get(DOCUMENTS, 0), found.get(ALL_TERMS, 0)
        holding = np.array([found.get(t, 0) for t in range(len(self.terms))], np.float64)
        self.weights = np.floor(1000 * np.log((2 * self.documents + 2) / (2 * holding + 1))).astype(np.int64)


def _postings(terms: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text; and term, text and occurrences of the given terms, by term."""
    found, sizes = split_terms(texts)
    which = pc.fill_null(pc.index_in(found, value_set=terms), -1).to_numpy().astype(np.int64)
    known = which >= 0
    places = which[known] * len(sizes) + np.repeat(np.arange(len(sizes)), sizes)[known]
    pairs, times = np.unique(places, return_counts=True)
    return sizes, pairs // max(len(sizes), 1), pairs % max(len(sizes), 1), times


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slice_bounds(batch.column("text"), SLICE_BYTES):
            yield batch.slice(start, stop - start)


def count_terms(terms: pa.Array, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents have any term and each of ``terms``, and how many terms there are in all."""
    holding, documents, total = np.zeros(len(terms), np.int64), 0, 0
    for part in _slices(batches):
        sizes, term, _, _ = _postings(terms, part.column("text"))
        holding += np.bincount(term, minlength=len(terms))
        documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
    held = np.flatnonzero(holding)
    yield pa.RecordBatch.from_pydict({
        "term": np.append(held, [DOCUMENTS, ALL_TERMS]), "n": np.append(holding[held], [documents, total])})


class BestDocuments:
    """The ``k`` best documents of every item among the blocks seen so far."""

    def __init__(self, items: Items, k: int):
        self.items, self.k = items, k
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items.own_terms]

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        items = self.items
        sizes, term, text, times = _postings(items.terms, texts)
        # Python integers, as the product may pass 64 bits.
        length = 25 + (sizes.astype(object) * (75 * items.documents) // max(items.all_terms, 1)).astype(np.int64)
        gain = items.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[text]))
        starts = np.searchsorted(term, np.arange(len(items.terms) + 1))
        for item in range(len(self.best)):
            self._add_to(item, ids, text, gain, starts)

    def _add_to(self, item: int, ids: np.ndarray, text: np.ndarray, gain: np.ndarray, starts: np.ndarray) -> None:
        own, counts = self.items.own_terms[item], self.items.own_counts[item]
        gains = np.zeros((len(own), len(ids)), np.int64)
        for row, (term, count) in enumerate(zip(own.tolist(), counts.tolist())):
            posting = slice(starts[term], starts[term + 1])
            gains[row, text[posting]] = gain[posting] * count
        masks = np.packbits(gains > 0, axis=0).T
        if not masks.size:
            return
        keys = np.ascontiguousarray(masks).view(f"V{masks.shape[1]}").ravel()
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        bounds = np.unpackbits(masks[first], axis=1, count=len(own)).astype(np.int64) @ gains.max(axis=1)
        by_bound = np.argsort(-bounds, kind="stable")
        members = np.argsort(group, kind="stable")
        stops = np.cumsum(np.bincount(group))
        at, width = 0, 1
        while at < len(by_bound) and bounds[by_bound[at]] >= max(self._least(item), 1):
            chosen = by_bound[at : at + width]
            rows = np.concatenate([members[(stops[g - 1] if g else 0) : stops[g]] for g in chosen.tolist()])
            self._keep(item, gains[:, rows].sum(axis=0), ids[rows])
            at, width = at + width, 2 * width

    def _least(self, item: int) -> int:
        """The score that a document must reach to enter; one more place is always free below ``k``."""
        scores = self.best[item][0]
        return int(scores[-1]) if len(scores) == self.k else 0

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.best[item][0], scores), np.append(self.best[item][1], ids)
        order = np.lexsort((ids, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.best[item] = scores[order], ids[order]

    def result(self) -> pa.RecordBatch:
        found = np.repeat(np.arange(len(self.best)), [len(s) for s, _ in self.best])
        scores, ids = (np.concatenate([b[i] for b in self.best]) for i in (0, 1))
        return pa.RecordBatch.from_pydict({
            "item": found, "item_id": self.items.ids.take(pa.array(found)),
            "doc_id": pa.array(ids, mask=ids == NO_ID), "score": scores})


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item: (item_id, rank, doc_id, score).

    ``docs`` has ``doc_id`` (whole numbers) and ``text``, ``items`` has ``item_id``
    and ``text``; other columns are ignored. A term of an item counts as often as it
    occurs there. Documents without a shared term are left out, equal scores are
    ranked by id, a null id first. Null and empty texts have no terms. Rows of
    ``docs`` that share an id are documents of their own. Equal rows of ``items``
    count once; items that share an id but not their text are ranked each for itself.
    Items are taken in blocks of about ``ITEM_BYTES`` of text, each with two passes over ``docs``.
    """
    spark, folder = docs.sparkSession, fresh_path(docs.sparkSession, "ranked")
    wanted = items.select("item_id", "text").distinct()
    n_blocks = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    for block in range(n_blocks):
        mine = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        best = _best_in_all(texts, Items.of(*(_array(mine.column(c)) for c in ("item_id", "text"))), k, kind)
        best.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def _array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _best_in_all(texts: DataFrame, items: Items, k: int, id_type: str) -> DataFrame:
    context = texts.sparkSession.sparkContext
    terms = context.broadcast(items.terms)
    counted = texts.mapInArrow(lambda batches: count_terms(terms.value, batches), "term long, n long")
    items.weigh({r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()})
    shared = context.broadcast(items)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(shared.value, k)
        for part in _slices(batches):
            best.add(part.column("doc_id").to_numpy(), part.column("text"))
        yield best.result()

    found = texts.mapInArrow(rank, f"item long, item_id {id_type}, doc_id long, score long")
    for part in ([F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))], []):
        found = _first(found, k, [F.col("item"), *part])
    return found.select("item_id", "rank", "doc_id", "score")


def _first(found: DataFrame, k: int, keys: list[Column]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
