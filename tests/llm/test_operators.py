"""Corpus operators on small made-up rows: brute force, exact round trips and odd input."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguelake.llm import bpe, credentials, mixing, perplexity, sharding, simhash, toxicity, url_rules
from leaguelake.llm import tables, vector_search, winnowing
from leaguelake.session import fresh_path

SCHEMA = "doc_id long, text string, source string, size string"
ODD = [(1, "", "a", "x"), (2, None, None, None), (None, "one two three", "a", "x"), (3, "same words here again", "b", "x"),
       (3, "same words here again", "b", "x"), (4, "Größe ẞ Σ é 日本 " * 3000, "b", None), (5, " \n\t", "a", "y")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_bpe_equals_the_library(spark, odd, spec):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    texts = [t for _, t, _, _ in ODD] + ["aaaaaaa <|endoftext|>x", "a\x1cb I'LL", "İΣ é́ ½٣"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in bpe.encode_and_decode(docs, spec).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected and row.n_tokens == len(expected)
        assert row.decoded_text == library.decode(expected, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(odd, spec), spec).where("decoded_text is null").isEmpty()


def test_simhash_groups_match_brute_force(spark, odd):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 40)
    values = {int(b) ^ sum(1 << int(i) for i in rng.choice(62, rng.integers(0, 4), replace=False))
              for b in base for _ in range(12)}
    expected = {v: v for v in values}
    for _ in values:
        moved = {v: min(expected[w] for w in values if (v ^ w).bit_count() <= 4) for v in values}
        if moved == expected:
            break
        expected = moved
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long").checkpoint()
    for crowd in (None, 1):  # in pairs, and through midpoints
        links = simhash.close_pairs(table, 4, 3, crowd).checkpoint()
        labels = simhash.connected_components(table.select(F.col("fingerprint").alias("node")), links)
        assert {r.node: r.label for r in labels.collect()} == expected
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 4
    assert simhash.near_duplicate_groups(odd.limit(0)).count() == 0


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(n), "abc"[i % 3], None) for i, n in enumerate(rng.integers(1, 300, 300))]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs)
    totals = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("t"),
                                         F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.t) < 5 and r.most <= 2 for r in totals)
    assert sorted(map(tuple, mixed.select("doc_id", "copies").collect())) == sorted(
        map(tuple, mixing.mix_sources(docs).select("doc_id", "copies").collect()))


def test_secrets_in_code_points_and_weak_parts_only_together(spark):
    # Credentials made up for this test.
    key, blob = "AKIA" + "Q7" * 8, "Zx9+" * 10
    texts = [f"é password: abc token='abcdef' {'0a' * 12}", f"{key} then {blob} at https://store.example/x", blob,
             "https://store.example/x", None, "token = short"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(credentials.KINDS[s.kind], (r.text or "")[s.start : s.end]) for s in r.secret_spans]
             for r in credentials.find_secrets(docs).collect()}
    assert found[0] == [("assign", "token='abcdef"), ("hex", "0a" * 12)]
    assert found[1] == [("access", key), ("blob", blob), ("endpoint", "https://store.example/x")]
    assert not any(found[i] for i in (2, 3, 4, 5))
    clean = {r.doc_id: r.text for r in credentials.redact_secrets(docs).collect()}
    assert clean[0] == "é password: abc [REDACTED]' [REDACTED]" and clean[3] == texts[3] and clean[4] is None


def test_assigned_secrets_may_start_with_any_sign(spark):
    # Credentials made up for this test; each is the only secret of its text.
    texts = [f"the password={sign}abcdef" for sign in "a7+/_.=-"] + ["api_key==abcdef", "secret: /run/keys/db"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: [(credentials.KINDS[s.kind], s.start, s.end) for s in r.secret_spans]
             for r in credentials.find_secrets(docs).collect()}
    assert found == {t: [("assign", 4 if t.startswith("the ") else 0, len(t))] for t in texts}
    assert {r.text for r in credentials.redact_secrets(docs).collect()} == {"the [REDACTED]", "[REDACTED]"}


def test_weak_parts_count_by_the_gap_to_their_complements(spark):
    # Credentials made up for this test.
    long = "token=" + "Zx9" * 200
    texts = [f"{long}\nlogin: someone\nhttps://store.example/x", f"https://store.example/{'x' * 900} login: someone {long}"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: [credentials.KINDS[s.kind] for s in r.secret_spans] for r in credentials.find_secrets(docs).collect()}
    assert found == {texts[0]: ["assign", "login", "endpoint"], texts[1]: ["endpoint", "login", "assign"]}

    rng = np.random.default_rng(5)
    parts = []
    for text in range(60):
        for kind in range(len(credentials.KINDS)):
            at = int(rng.integers(0, 60))
            for _ in range(rng.integers(0, 4)):
                size = int(rng.integers(1, 40))
                parts.append((str(text), kind, at, at + size))
                at += size + int(rng.integers(0, 60))

    def complete(part):
        key, kind, start, end = part
        near = {credentials.ROLES[credentials.KINDS[k]] for t, k, s, e in parts if t == key and max(s - end, start - e) <= 10}
        return near >= set(credentials.NEEDS.get(credentials.KINDS[kind], []))

    table = spark.createDataFrame(parts, "text_key string, kind int, start long, end long")
    assert sorted(map(tuple, credentials.link_parts(table, 10).collect())) == sorted(filter(complete, parts))


def test_shards_hold_every_row_once(odd):
    for bucket_bytes in (50, 1 << 20):
        rows = sharding.shuffle_rows(odd, 3, bucket_bytes=bucket_bytes).collect()
        assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0), (2, 1)]
    assert sharding.shuffle_rows(odd.limit(0)).count() == 0


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y/", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://A.com/xy?q": "block", "s://b.a.com/x/y/z": "allow", "http://ba.com/x": "allow", "a.com/x": "allow", None: "allow"}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    assert {r.url: r.verdict for r in url_rules.judge_urls(pages, rules).collect()} == urls


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-2, 3, 6).tolist() for i in range(80)}
    table = spark.createDataFrame([*vectors.items(), (None, [1]), (99, None)], "vec_id long, vector array<long>")
    found = vector_search.top_k(table.where("vec_id < 9"), table, 4).collect()
    expected = {(q, n + 1, c, -s) for q in range(9) for n, (s, c) in enumerate(
        sorted((-int(np.dot(vectors[q], v)), c) for c, v in vectors.items() if c != q)[:4])}
    assert {tuple(r) for r in found} == expected


def test_top_k_finds_the_best_of_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 16)
    table = spark.createDataFrame([(i, [i]) for i in range(1, 81)] + [(80, [90])], "vec_id long, vector array<long>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = vector_search.top_k(table.where("vec_id <= 20"), table, 3).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in found} == {
        (q, n, c, q * x) for q in range(1, 21) for n, c, x in ((1, 80, 90), (2, 80, 80), (3, 79, 79))}


def test_winnowing_keeps_the_rightmost_minimum_of_each_window():
    rng = np.random.default_rng(3)
    for length in (0, 1, 5, 9, 30, 200):
        text = "".join(rng.choice(list("ab"), length))
        hashes, kept = winnowing.winnow_text(text, 4, 8)
        every = [int(winnowing.winnow_text(text[i : i + 4], 4, 8)[0].view(np.uint64)[0]) for i in range(max(length - 3, min(length, 1)))]
        windows = [range(i, min(i + 8, len(every))) for i in range(max(1, len(every) - 7))] if every else []
        assert kept.tolist() == sorted({min(w, key=lambda i: (every[i], -i)) for w in windows})


def test_short_texts_share_a_fingerprint_with_their_edited_copies(spark):
    rng = np.random.default_rng(6)
    halves = [["".join(rng.choice(list("abcdefgh "), n)) for _ in range(3)] for n in range(23, 80)]
    pairs = spark.createDataFrame([(a + b, a + c) for a, b, c in halves], "text string, edited string")
    prints = winnowing.winnow(pairs, {"own": "text", "other": "edited"})
    assert prints.where(winnowing.likeness("own", "other") == 0).isEmpty()


def test_lexicon_is_learned_folded_and_excused(spark):
    # Insults and labels made up for this test.
    rows = [(i, f"word{i} " * 5 + ("you blorker and blorkish" if i % 2 else "nice day"), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.drop("text"))
    tests = [(1, "a b10rk3r, blorker"), (2, "a nice day"), (3, None), (4, "")]
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(
        spark.createDataFrame(tests, "doc_id long, text string"), lexicon).collect()}
    assert scores[1] > 0.7 > max(scores[2], scores[3], scores[4])
    plain = toxicity.Lexicon((("trash", 1.0),))
    assert toxicity.matched_weight("trash can", toxicity.Lexicon((("trash can", 1.0),))) == 0.0
    clashing = docs.limit(0).withColumn("toxic_weight", F.lit("own"))
    assert toxicity.score_toxicity(clashing, lexicon).columns == [*clashing.columns, "toxicity"]
    assert toxicity.score_toxicity(clashing, lexicon).isEmpty()
    assert toxicity.score_toxicity(docs.withColumn("toxic_weight", F.lit("own")), lexicon).first().toxic_weight == "own"
    assert [toxicity.matched_weight(t, plain) for t in ("Tr4sh!", "a trash can", "eurotrash")] == [1.0, 0.0, 0.0]


def test_unseen_good_texts_are_kept_like_the_labelled_ones(spark, tmp_path):
    rng = np.random.default_rng(7)
    docs = [(i, "".join(rng.choice(list("abcdefghijklmnop "), 80)), "en") for i in range(400)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(300).selectExpr("id as doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert tables.document_quality(spark, str(tmp_path)).where("doc_id >= 300 and keep").count() >= 90


def test_lexicon_matches_inside_exceptions_like_a_search_of_all_pairs():
    lexicon = toxicity.Lexicon((("trash", 1.0), ("clown", 2.0), ("can of", 4.0)))
    rng = np.random.default_rng(2)
    for _ in range(200):
        text = " ".join(rng.choice(["trash", "can", "clown", "fish", "of", "class", "x"], rng.integers(1, 15)))
        folded = toxicity.fold(text)

        def places(phrase):
            return [m.start() for m in re.finditer(rf"(?<![^\W_])(?={re.escape(toxicity.fold(phrase))})", folded)]

        excused = [(at, at + len(p)) for p in lexicon.exceptions for at in places(p)]
        expected = sum(w for entry, w in lexicon.entries for at in places(entry)
                       if not any(a <= at and at + len(entry) <= b for a, b in excused))
        assert toxicity.matched_weight(text, lexicon) == expected


def test_perplexity_is_lower_for_familiar_text(spark, odd):
    good = spark.createDataFrame([(i, "the cat sat on the mat and the dog sat there") for i in range(10, 19)],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([(1, "the dog sat on the cat"), (2, "zq xv jjk wpq"), (3, None), (3, None)],
                                  "doc_id long, text string")
    for block_bytes in (10, 1 << 20):
        rows = perplexity.score_perplexity(tests.union(good), good, block_bytes=block_bytes).collect()
        found = {r.doc_id: r.perplexity for r in rows}
        assert found[1] < found[2] and found[3] is None and len(rows) == 13
    with_fewer_buckets = perplexity.score_perplexity(tests.union(good), good, block_bytes=10, max_buckets=1).collect()
    assert sorted(with_fewer_buckets, key=str) == sorted(rows, key=str)
    clashing = odd.withColumns({"perplexity": F.lit("old"), "block": F.lit(0)})
    scored = perplexity.score_perplexity(clashing, odd)
    assert scored.columns == ["doc_id", "source", "size", "block", "perplexity"] and scored.count() == len(ODD)
    assert perplexity.score_perplexity(clashing.limit(0), good).count() == 0
    blocks = perplexity.pack_blocks(good, fresh_path(spark, "blocks-of-one-test"))
    counts = perplexity.gram_counts(blocks, good).checkpoint()
    codes = [(ord("t") << 48) + (ord("h") << 32) + (ord("e") << 16) + c for c in range(1 << 16)]
    asked = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "gram long")
    total = perplexity.log_probabilities(counts, asked).agg(F.sum(F.exp("log_p"))).first()[0]
    assert total == pytest.approx(1.0, abs=1e-6)
