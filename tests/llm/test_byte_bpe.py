"""Byte-level encoding against the tiktoken library, on made-up texts."""

from __future__ import annotations

import random
import subprocess
import sys

import tiktoken

from leaguelake.llm import byte_bpe, tables

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["a", "b", "the", "ing", "'s", "'re", "'", "'S", " ", "  ", "\n", "\t", "1", "22", "é", "日本", "!?", "=", "\x85", "½"]


# Encodes made-up words that are all different, in slices, and prints by how many MB the process grew at most.
NEW_WORDS = """
import re
import pyarrow as pa
from leaguelake.llm import byte_bpe, columns, tables

def peak():
    return int(re.search(r"VmHWM:\\s+(\\d+)", open("/proc/self/status").read())[1]) >> 10

before = peak()
coder = byte_bpe.encoder(tables.rank_file())
texts = pa.array([" ".join(f"{n * 7919 % 10**7:x}q" for n in range(at, at + 200)) for at in range(0, 600_000, 200)])
for start, stop in columns.slice_bounds(texts, byte_bpe.SLICE_BYTES):
    coder.decode(coder.encode(texts.slice(start, stop - start).to_pylist()))
print(peak() - before)
"""


def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(tables.rank_file()), special_tokens={})


def test_ids_and_bytes_equal_the_library(spark):
    choice = random.Random(3)
    texts = ["".join(choice.choices(PIECES, k=choice.randrange(30))) for _ in range(2000)]
    texts += [None, "", "<|endoftext|>", "a" * 20_000, " " * 9_999 + "x", "=" * 3000 + "ab" * 2000, "\U0001f600" * 50]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3)
    coder = library()
    rows = byte_bpe.encode_and_decode(docs, tables.rank_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = coder.encode_ordinary(row.text or "")
        assert row.token_ids == expected and row.n_tokens == len(expected)
        assert bytes(row.decoded_bytes) == (row.text or "").encode()


def test_words_longer_than_one_query_of_merging(monkeypatch):
    monkeypatch.setattr(byte_bpe, "QUERY_ROWS", 50)
    texts = ["x" + "ab" * 400 + " tail", "one two three " * 20, ""]
    coder = byte_bpe.encoder(tables.rank_file())
    coder.known = {}
    coded = coder.encode(texts)
    assert coded.to_pylist() == [library().encode_ordinary(t) for t in texts]
    assert [b.decode() for b in coder.decode(coded)] == texts


def test_a_worker_stays_small_when_all_words_are_new():
    run = subprocess.run([sys.executable, "-c", NEW_WORDS], capture_output=True, text=True, check=True)
    assert int(run.stdout) < 320


def test_columns_are_kept_and_replaced(spark):
    docs = spark.createDataFrame([(1, "two words", "own", 7)], "doc_id long, text string, TOKEN_IDS string, place int")
    coded = byte_bpe.encode_and_decode(docs, tables.rank_file())
    row = coded.first()
    assert row.place == 7 and row.n_tokens == len(row[2]) == 2
    assert byte_bpe.encode_and_decode(docs.limit(0), tables.rank_file()).collect() == []
