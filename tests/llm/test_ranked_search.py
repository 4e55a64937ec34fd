"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from leaguelake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["red", "Red", "blue", "green", "é1", "日本", "x", "goal", "pass", "keeper", "wing", "half"]


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs: list, items: list, k: int) -> dict:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = {}
    for item, text in set(items):
        scored = []
        for doc, count in counted:
            m = 25 + (75 * count.total() * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 8 * m)) for t in terms(text))
            scored.append((-score, -1 if doc is None else doc, doc))
        out[item] = [(doc, -s) for s, _, doc in sorted(scored)[:k] if s < 0]
    return out


def found(rows: list) -> dict:
    out: dict = {}
    for r in sorted(rows, key=lambda r: (r.item_id, r.rank)):
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return out


def test_best_documents_match_scoring_all(spark, monkeypatch):
    choice = random.Random(5)

    def text() -> str:
        return " ".join(choice.choices(WORDS, range(len(WORDS), 0, -1), k=choice.randrange(1, 25)))

    docs = [(i, text()) for i in range(600)] + [(700 + i, "keeper half") for i in range(60)]
    docs += [(None, "wing half"), (900, None), (901, ""), (902, "... --"), (5, "goal"), (903, "pass-" * 30_000)]
    items = [(i, text()) for i in range(20)] + [(30, None), (31, ""), (32, "unseen"), (33, "keeper"), (33, "keeper")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: best for i, best in by_hand(docs, items, 10).items() if best}
    assert found(ranked_search.rank_documents(table, asked).collect()) == expected
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 300)
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 500)
    assert found(ranked_search.rank_documents(table, asked).collect()) == expected


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "red", 3), (1, "red", 4)], "doc_id long, text string, score int")
    items = spark.createDataFrame([("a", "red", 9)], "item_id string, text string, rank int")
    rows = ranked_search.rank_documents(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in rows] == [("a", 1, 1), ("a", 2, 1)]
    assert ranked_search.rank_documents(docs.limit(0), items).isEmpty()
    assert ranked_search.rank_documents(docs, items.limit(0)).isEmpty()
