"""Byte-level byte-pair encoding of whole texts, and decoding, by DuckDB queries inside Spark's tasks.

The vocabulary is given as ranks: the bytes of every token with its id, which is also
the order of merging. A task splits its texts into words. All words that it has not
met before become rows of (word, place, token), and one recursive query merges them:
in each round the rows are joined with the merge table, and every word has its pair
of least rank contracted, from the left, until no pair is left. Decoding joins ids
with the vocabulary and puts their bytes together in order.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.llm.columns import slice_bounds, text_or_empty

# Words kept per worker with their ids. Only saves time; full, it starts afresh.
REMEMBERED_WORDS = 500_000
# Texts encoded at a time; their arrays take many times as much memory.
SLICE_BYTES = 1 << 20
# Rows of symbols or tokens in one query, unless a single word has more. DuckDB keeps
# the memory of its largest query, and each worker of an executor has its own.
QUERY_ROWS = 1 << 18
# Rounds of merging in one query, which keeps the rows of all its rounds in memory.
ROUNDS = 64
PAIR = 1 << 32
LETTER, NUMBER, SPACE, OTHER, TEXT_END = range(5)
# Stands between the texts of a slice; no text can hold it.
DIVIDER = "\ud800"
# What may follow an apostrophe to make one word with it.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

MERGE = f"""
WITH RECURSIVE state AS (
    SELECT 0 AS round, word, place, token, false AS done FROM symbols
    UNION ALL
    (WITH pairs AS (
        SELECT word, place, row_number() OVER w AS nth, lead(place) OVER w AS next,
               CASE WHEN lead(word) OVER w = word THEN token * {PAIR} + lead(token) OVER w END AS pair
        FROM state WHERE NOT done AND round < {ROUNDS} WINDOW w AS (ORDER BY place)),
    ranked AS MATERIALIZED (SELECT word, place, next, nth, rank FROM pairs JOIN merges USING (pair)),
    least AS MATERIALIZED (SELECT word, min(rank) AS rank FROM ranked GROUP BY word),
    -- Pairs that overlap, as in "aaa", form a run; every second one of a run is merged.
    runs AS (
        SELECT place, next, rank, nth - row_number() OVER (ORDER BY place) AS run
        FROM ranked JOIN least USING (word, rank)),
    merged AS MATERIALIZED (
        SELECT place, next, rank FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY place) % 2 = 1),
    changes AS (SELECT place, rank AS token FROM merged UNION ALL SELECT next, -1 FROM merged)
    SELECT round + 1, word, place, coalesce(changes.token, state.token), least.rank IS NULL
    FROM state LEFT JOIN least USING (word) LEFT JOIN changes USING (place)
    WHERE NOT done AND round < {ROUNDS} AND changes.token IS DISTINCT FROM -1))
SELECT word, place, token, done FROM state WHERE done OR round = {ROUNDS} ORDER BY place
"""
DECODE = "SELECT text, list(bytes ORDER BY place) AS parts FROM coded JOIN vocabulary USING (token) GROUP BY text"


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from a file's content: a base64 token and its rank on every line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point, as tiktoken's own patterns see them."""
    import tiktoken

    blocks = [range(at, at + 0x800) for at in range(0, 0x110000, 0x800) if at != 0xD800]
    single_bytes = {bytes([b]): b for b in range(256)}
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = tiktoken.Encoding("kind", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        for block in blocks:
            kinds[_code_points(bytes(found.encode_ordinary("".join(map(chr, block)))).decode())] = kind
    kinds[ord(DIVIDER)] = TEXT_END
    return kinds


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def word_starts(points: np.ndarray) -> np.ndarray:
    """Whether a word starts at each code point.

    Words are runs of letters, of numbers or of other signs, each with one blank
    before it; white space that is left over; and contractions such as 's.
    """
    kinds = np.append(character_kinds()[points], TEXT_END)
    starts = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == TEXT_END)
    last_space = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != TEXT_END))
    starts[last_space] = True
    starts[last_space[points[last_space] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(starts[:-1] & (points == ord("'")))
    for ending in CONTRACTIONS:
        fits = apostrophes[apostrophes + len(ending) < len(points)]
        for i, letter in enumerate(ending, 1):
            fits = fits[points[fits + i] == ord(letter)]
        starts[fits + 1], starts[fits + len(ending) + 1] = False, True
    return starts[:-1]


class RecursiveEncoder:
    """Encodes and decodes with one vocabulary, in a DuckDB database that only this process sees.

    Every token must itself encode to that one token, as in any trained vocabulary.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.byte_token = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Bytes that no token holds side by side are never merged, so words fall apart there.
        self.beside = np.zeros((256, 256), bool)
        merges = []
        for token, rank in ranks.items():
            self.beside[list(token[:-1]), list(token[1:])] = True
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges.append((left * PAIR + right, rank))
        self.base = duckdb.connect(config={"threads": 1})
        pairs, results = zip(*merges) if merges else ((), ())
        self._store("merges", {"pair": pa.array(pairs, pa.int64()), "rank": pa.array(results, pa.int64())})
        self._store("vocabulary", {"token": pa.array(ranks.values(), pa.int64()), "bytes": pa.array(ranks, pa.binary())})
        self.known: dict[bytes, bytes] = {}

    def _store(self, name: str, columns: dict) -> None:
        self.base.register("given", pa.table(columns))
        self.base.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        joined = "".join(t + DIVIDER for t in texts)
        points = _code_points(joined)
        starts = np.flatnonzero(word_starts(points))
        widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        offsets = np.append(0, np.cumsum(widths))[np.append(starts, len(points))].astype(np.int32)
        data = joined.encode("utf-8", "surrogatepass")
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        ids = self._ids_of(coded.dictionary.to_pylist())
        counts = np.array([len(i) // 4 for i in ids], np.int64)
        flat, first = np.frombuffer(b"".join(ids), "<i4"), np.cumsum(counts) - counts
        which = coded.indices.to_numpy()
        each = counts[which]
        ends = np.cumsum(each)
        tokens = flat[np.repeat(first[which] - (ends - each), each) + np.arange(each.sum())]
        text_ends = ends[points[starts] == ord(DIVIDER)]
        return pa.ListArray.from_arrays(np.append(0, text_ends).astype(np.int32), pa.array(tokens, pa.int32()))

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        self.known[DIVIDER.encode("utf-8", "surrogatepass")] = b""
        new = [w for w in words if w not in self.known]
        ends = np.cumsum([len(w) for w in new])
        at = 0
        while at < len(new):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + QUERY_ROWS, side="right")))
            self.known.update(zip(new[at:stop], self.merge(new[at:stop])))
            at = stop
        return [self.known[w] for w in words]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, packed as little-endian 32-bit integers."""
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        apart = np.append(True, ~self.beside[raw[:-1], raw[1:]])
        apart[ends[:-1]] = True
        rows = pa.table({"word": np.cumsum(apart), "place": np.arange(len(raw)), "token": self.byte_token[raw]})
        finished = []
        while len(rows):
            self.base.register("symbols", rows)
            rows = self.base.sql(MERGE).to_arrow_table()
            finished.append(rows.filter(rows["done"]))
            rows = rows.filter(pc.invert(rows["done"])).drop_columns("done")
        merged = pa.concat_tables(finished).sort_by("place")
        packed = merged["token"].to_numpy().astype("<i4").tobytes()
        stops = (4 * np.searchsorted(merged["place"].to_numpy(), ends)).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def decode(self, coded: pa.ListArray) -> list[bytes]:
        """The bytes of each text from its ids."""
        tokens, texts = coded.flatten(), pc.list_parent_indices(coded)
        parts: list[list[bytes]] = [[] for _ in range(len(coded))]
        for at in range(0, len(tokens), QUERY_ROWS):
            self.base.register("coded", pa.table({
                "text": texts[at : at + QUERY_ROWS], "token": tokens[at : at + QUERY_ROWS],
                "place": np.arange(min(QUERY_ROWS, len(tokens) - at))}))
            found = self.base.sql(DECODE).to_arrow_table()
            joined = pc.binary_join(found["parts"], b"")
            for text, part in zip(found["text"].to_pylist(), joined.to_pylist()):
                parts[text].append(part)
        return [b"".join(p) for p in parts]


@lru_cache(maxsize=2)
def encoder(content: bytes) -> RecursiveEncoder:
    return RecursiveEncoder(read_ranks(content))


def encode_and_decode(docs: DataFrame, content: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array<int>), ``n_tokens`` and ``decoded_bytes``, the bytes these ids stand for.

    ``content`` is that of a rank file. A null text counts as empty; an empty text
    has no tokens. Special tokens written in a text are ordinary text. Columns of
    these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    @F.arrow_udf("token_ids array<int>, decoded_bytes binary")
    def both(texts: pa.Array) -> pa.Array:
        coder, ids, back = encoder(shared.value), [], []
        for start, stop in slice_bounds(texts, SLICE_BYTES):
            coded = coder.encode(texts.slice(start, stop - start).to_pylist())
            ids.append(coded)
            back.append(pa.array(coder.decode(coded), pa.binary()))
        columns = [pa.chunked_array(ids, pa.list_(pa.int32())), pa.chunked_array(back, pa.binary())]
        return pa.StructArray.from_arrays([c.combine_chunks() for c in columns], ["token_ids", "decoded_bytes"])

    coded = docs.withColumn("token_ids", both(text_or_empty(text)))
    return coded.withColumns({
        "token_ids": F.col("token_ids.token_ids"), "decoded_bytes": F.col("token_ids.decoded_bytes"),
        "n_tokens": F.size("token_ids.token_ids").cast("long")})
