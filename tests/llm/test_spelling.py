"""Spelling variants against a search through all possible edits, on made-up words."""

from __future__ import annotations

import numpy as np

from leaguelake.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + x + b[1:] for a, b in cuts if b for x in letters}
            | {a + x + b for a, b in cuts for x in letters}) - {word}


def expected(counts: dict[str, int], letters: str, ratio: int) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = edits(word, letters) & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)
    return found


def test_variants_equal_those_of_all_edits(spark, monkeypatch):
    rng = np.random.default_rng(1)
    letters = "abeiÿé"
    rows = [("".join(rng.choice(list(letters), rng.integers(2, 7))), int(5 ** rng.integers(1, 5))) for _ in range(500)]
    counts = dict(rows)
    table = spark.createDataFrame([*counts.items(), ("rareword", 1), (None, 9), ("", 9)], "word string, n long")
    truth = expected(counts, letters, 5)
    for block in (spelling.BLOCK_WORDS, 3):  # whole blocks, and blocks in many parts
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
        rows = spelling.group_variants(table, shortest=1).collect()
        assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows} == truth and len(rows) == len(truth)
        for row in rows:
            root = row.word
            while truth[root][0]:
                root = truth[root][0]
            assert row.root == root


def test_long_chains_of_forms_end_at_one_root(spark):
    chain = ["a" * n for n in range(6, 30)]
    forms = spark.createDataFrame(list(zip(chain, chain[1:])), "word string, form string")
    assert {tuple(r) for r in spelling.last_forms(forms).collect()} == {(w, chain[-1]) for w in chain[:-1]}


def test_words_of_odd_texts(spark):
    texts = [(1, "Größe GRÖßE, Éclair; éclair", "x"), (1, None, "y"), (None, "", "z"), (2, "word " * 5000 + "łongword", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, word string")
    found = {(r.doc_id, r.word): r.n for r in spelling.document_words(docs, shortest=4).collect()}
    assert found == {(1, "größe"): 1, (1, "grÖße"): 1, (1, "Éclair"): 1, (1, "éclair"): 1, (2, "word"): 5000, (2, "ongword"): 1}
    long = spark.createDataFrame([("a" * 3000, 5), ("a" * 3001, 25)], "word string, n long")
    assert {r.word[3000:]: r.n_near for r in spelling.group_variants(long).collect()} == {"": 1, "a": 1}
    assert spelling.group_variants(long.limit(0)).isEmpty()
