"""Byte-pair encoding of whole texts, and decoding back from the ids.

The tokenizer is given as the JSON text of a ``tokenizers`` file. Merging works
on all new words of a batch at once through a pair occurrence index: every
mergeable pair is mapped to all its positions, active ranks are applied in
ascending order, and each merge updates only the lists of the pairs beside it.
Results equal the library's own encoding and decoding.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.llm.columns import text_or_empty, text_slices

# Words kept per worker with their ids. Only saves time; full, it starts afresh.
REMEMBERED_WORDS = 200_000
WORD_END, MERGED_AWAY = -1, -2


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PairIndexEncoder:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file.

    The file must describe lower-casing byte-level BPE with an end-of-word mark
    and no decoder: texts are brought to NFC and lower case, split by the file's
    pattern, and tokens are joined by blanks when decoding.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        model = config["model"]
        kinds = [n["type"] for n in config["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"] or config["decoder"]:
            raise ValueError("only lower-casing BPE with an end-of-word mark and no decoder is supported")
        vocab: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.word = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.tokens = {i: t for t, i in (vocab | special).items()}
        self.inside = np.array([vocab[s] for s in byte_symbols()], np.int64)
        self.last = np.array([vocab[s + model["end_of_word_suffix"]] for s in byte_symbols()], np.int64)
        merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        self.merges, self.size = merges, len(vocab)
        pairs = merges[:, 0] * self.size + merges[:, 1]
        self.pair_rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_rank]
        # Merges whose result can go on merging at a smaller rank; those go place by place.
        first_use = np.full(self.size, len(merges))
        np.minimum.at(first_use, merges[:, 0], np.arange(len(merges)))
        np.minimum.at(first_use, merges[:, 1], np.arange(len(merges)))
        self.one_by_one = first_use[merges[:, 2]] < np.arange(len(merges))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.special)
        new = {w for words in split for w in words}.difference(self.known).difference(self.special)
        if new:
            words = list(new)
            self.known.update(zip(words, self.merge(words)))
        self.known.update(self.special)
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def _words(self, text: str) -> list[str]:
        if "<|" in text and len(parts := self.special_split.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.special else self._words(p))]
        # Capital sigma has two small forms; the tokenizer always takes the first.
        return self.word.findall(normalize("NFC", text).replace("\u03a3", "\u03c3").lower())

    def merge(self, words: list[str]) -> list[bytes]:
        """Merge all words together, by ascending rank over the pair occurrence index."""
        raw = np.frombuffer("\n".join(["", *words, ""]).encode(), np.uint8)
        bounds = np.flatnonzero(raw == 10)
        ends = bounds[1:]
        ids = self.inside[raw]
        ids[ends - 1] = self.last[raw[ends - 1]]
        ids[bounds] = WORD_END
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        where: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        self._list_pairs(where, np.arange(len(ids) - 1), ids[:-1], ids[1:])
        active = list(where)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, new = self.merges[rank]
            at = np.concatenate(where.pop(rank))
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right or self.one_by_one[rank]:
                at = _without_overlaps(np.unique(at), after)
            if self.one_by_one[rank] and len(at) > 1:
                where[rank].append(at[1:])
                heappush(active, rank)
                at = at[:1]
            gone = after[at]
            follower = after[gone]
            ids[at], ids[gone] = new, MERGED_AWAY
            after[at], before[follower] = follower, at
            previous = before[at]
            starts = np.concatenate([previous, at])
            for beside in self._list_pairs(where, starts, ids[starts], ids[after[starts]]):
                heappush(active, beside)
        kept = ids != MERGED_AWAY
        packed = ids[kept].astype("<u4").tobytes()
        stops = (np.cumsum(kept)[ends] - 1) * 4
        return [packed[a:b] for a, b in zip([4, *(stops[:-1] + 4).tolist()], stops.tolist())]

    def _list_pairs(self, where: dict, starts: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[int]:
        """Enter each mergeable pair's place under its rank; returns the ranks that became active."""
        pairs = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        slot = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        found = self.pairs[slot] == pairs
        if not found.any():
            return []
        ranks, starts = self.pair_rank[slot[found]], starts[found]
        order = np.argsort(ranks, kind="stable")
        ranks, starts = ranks[order], starts[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        fresh = []
        for rank, places in zip(ranks[np.r_[0, cuts]].tolist(), np.split(starts, cuts)):
            if rank not in where:
                fresh.append(rank)
            where[rank].append(places)
        return fresh


def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that share a symbol (as in "aaa"), the leftmost ones."""
    keep, taken = [], -1
    for place, follower in zip(at.tolist(), after[at].tolist()):
        if place != taken:
            keep.append(place)
            taken = follower
    return np.array(keep, np.int64)


@lru_cache(maxsize=2)
def encoder(spec: str) -> PairIndexEncoder:
    return PairIndexEncoder(spec)


def encode(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (ids packed as little-endian unsigned 32-bit integers) and ``n_tokens``.

    A null text counts as empty; an empty text has no tokens and packs to zero
    bytes. Special tokens written in a text are encoded as such, none is added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        coder = encoder(shared.value)
        return pa.array((ids for part in text_slices(texts) for ids in coder.encode(part)), pa.binary())

    coded = docs.withColumn("token_ids", ids(text_or_empty(text)))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def encode_and_decode(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """Add the columns of ``encode`` and of ``decode`` in one pass, so that each task needs one Python worker."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("token_ids binary, decoded_text string")
    def both(texts: pa.Array) -> pa.Array:
        coder, ids, back = encoder(shared.value), [], []
        for part in text_slices(texts):
            packed = coder.encode(part)
            ids.append(pa.array(packed, pa.binary()))
            back.append(pa.array(map(coder.decode, packed), pa.string()))
        columns = [pa.chunked_array(ids, pa.binary()), pa.chunked_array(back, pa.string())]
        return pa.StructArray.from_arrays([c.combine_chunks() for c in columns], ["token_ids", "decoded_text"])

    coded = docs.withColumn("token_ids", both(text_or_empty(text)))
    return coded.withColumns({
        "token_ids": F.col("token_ids.token_ids"), "decoded_text": F.col("token_ids.decoded_text"),
        "n_tokens": (F.octet_length("token_ids.token_ids") / 4).cast("long")})


def decode(coded: DataFrame, spec: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``: the ids turned back into text; null ids give an empty text."""
    shared = coded.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        coder = encoder(shared.value)
        return pa.array((coder.decode(ids) for part in text_slices(packed) for ids in part), pa.string())

    return coded.withColumn("decoded_text", texts(F.coalesce(token_ids, F.lit(b""))))
