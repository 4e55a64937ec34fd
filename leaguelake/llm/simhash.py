"""SimHash near-duplicates: fingerprints of whole texts and the groups they link into.

Fingerprints within a maximum bit distance are found by the general pigeonhole
principle. Correlated bits are grouped into parts; each part gets its own
threshold, chosen by dynamic programming on estimated candidate counts, so that
two close fingerprints agree within the threshold in at least one part. Each
fingerprint probes the parts' values within their thresholds, and the full
distance is verified in the join itself.

Equal fingerprints count once. Where so many fingerprints share a part's value
that comparing them in pairs would cost more than ``midpoints`` rows each, they
are linked through common midpoints instead: two fingerprints are close exactly
if some 64-bit value lies within half the distance of each. That keeps large
groups of near copies linear, and loses no link.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.llm.columns import spare_name, text_or_empty, text_slices
from leaguelake.operators.graph import connected_components
from leaguelake.session import shared_dir

BITS = 64


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text whose words are separated by white space."""
    from xxhash import xxh64_digest, xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, 42)
    starts = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    hashes = b"".join([xxh64_digest(line[a : b - 1], 42) for a, b in zip(starts, starts[shingle:])])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = sum(
        np.unpackbits(rows[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(rows), 65536)
    )
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (64 bits as a signed long); texts without words, null ones too, have 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [simhash(t.encode(), shingle) for part in text_slices(texts) for t in part]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of(text_or_empty(text)))


def near_duplicate_groups(
    docs: DataFrame, distance: int = 4, shingle: int = 4, parts: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id, group_key) of every row.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits. ``text_key`` is a hash of the text, which tells
    rows apart that share an id. Rows without an id are grouped like others but
    never name a group that has ids; ``group_key`` names every group.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle, text).select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), "fingerprint"
    ).checkpoint()
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = close_pairs(first.select("fingerprint"), distance, parts).checkpoint()
    labels = connected_components(links.select(F.col("src").alias("node")), links)
    member = first.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    )
    named = member.groupBy("label").agg(F.min("first_id").alias("component_id"))
    group_of = member.join(named, "label").select("fingerprint", "component_id", F.col("label").alias("group_key"))
    return rows.join(group_of, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "group_key")


def drop_near_duplicates(docs: DataFrame, distance: int = 4, shingle: int = 4) -> DataFrame:
    """Keep one row of each group: the smallest id; among equal ids the smallest text hash.

    Of rows equal in id and text one stays, and ids come before null ids.
    """
    keys = near_duplicate_groups(docs, distance, shingle)
    chosen = keys.groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("kept")
    ).select("kept.doc_id", "kept.text_key")
    own_id, own_key = spare_name(docs, "kept_id"), spare_name(docs, "kept_text")
    chosen = chosen.select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key)).distinct()
    found = docs.join(
        chosen, docs["doc_id"].eqNullSafe(chosen[own_id]) & (F.xxhash64(docs["text"]) == chosen[own_key])
    )
    return found.dropDuplicates([own_id, own_key]).select(*[docs[c] for c in docs.columns])


def close_pairs(values: DataFrame, distance: int, parts: int, midpoints: int | None = None) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Pairs are listed once; in crowded parts they are replaced by links to a
    common neighbour that connect the same values. ``midpoints`` is the crowd
    from which on that happens; by default where it is the cheaper way.
    """
    near = distance // 2
    far = distance - near
    crowd = midpoints or 2 * len(_flips((1 << BITS) - 1, far))
    masks = bit_parts(values, parts)
    probed = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.lit(_signed(m)).alias("mask"))
                                 for i, m in enumerate(masks)])).alias("at")
    index = values.select("fingerprint", probed).select(
        F.col("at.part").alias("part"), F.col("fingerprint").bitwiseAND(F.col("at.mask")).alias("value"), "fingerprint"
    )
    crowds = index.groupBy("part", "value").agg(F.count("*").alias("members")).checkpoint()
    seen = {r.part: r for r in crowds.groupBy("part").agg(
        F.sum(F.col("members").cast("double") ** 2).alias("meetings"), F.sum("members").alias("values"),
        F.max("members").alias("largest")).collect()}
    if not seen:
        return values.select(F.col("fingerprint").alias("src"), F.col("fingerprint").alias("dst"))
    widths = [m.bit_count() for m in masks]
    thresholds = allot_thresholds(distance, widths, [seen[i].meetings for i in range(parts)], seen[0]["values"])
    flips = [(i, _signed(m), _signed(f)) for i, (m, t) in enumerate(zip(masks, thresholds)) for f in _flips(m, t)]
    variants = F.explode(F.lit([list(x) for x in flips])).alias("at")
    probes = values.select(F.col("fingerprint").alias("src"), variants).select(
        "src", F.col("at")[0].cast("int").alias("part"),
        F.col("src").bitwiseAND(F.col("at")[1]).bitwiseXOR(F.col("at")[2]).alias("value"),
    )
    if max(r.largest for r in seen.values()) <= crowd:
        return _verified(probes, index, distance)
    crowded = crowds.where(F.col("members") > crowd).select("part", "value")
    links = _verified(probes.join(crowded, ["part", "value"], "left_anti"), index, distance)
    dense = probes.join(crowded, ["part", "value"], "left_semi").select("src").distinct()
    return links.unionByName(_through_midpoints(dense, near, far))


def _verified(probes: DataFrame, index: DataFrame, distance: int) -> DataFrame:
    differing = F.bit_count(F.col("src").bitwiseXOR(F.col("fingerprint")))
    pairs = probes.join(index, (probes["part"] == index["part"]) & (probes["value"] == index["value"])
                        & (F.col("src") < F.col("fingerprint")) & (differing <= distance))
    return pairs.select("src", F.col("fingerprint").alias("dst"))


def _through_midpoints(values: DataFrame, near: int, far: int) -> DataFrame:
    """Link each value to the smallest one that shares a midpoint with it."""
    everything = (1 << BITS) - 1
    flips = F.explode(F.lit([_signed(f) for f in _flips(everything, far)])).alias("flip")
    around = values.select("src", flips).select(
        "src", F.col("src").bitwiseXOR(F.col("flip")).alias("midpoint"), (F.bit_count("flip") <= near).alias("is_near")
    )
    hubs = around.where("is_near").groupBy("midpoint").agg(F.min("src").alias("dst"))
    return around.join(hubs, "midpoint").where("src != dst").select("src", "dst").distinct()


def bit_parts(values: DataFrame, parts: int) -> list[int]:
    """Masks of ``parts`` groups of bits, correlated bits together, as even in size as can be."""

    def together(batches):
        total = np.zeros((BITS, BITS), np.int64)
        rows = 0
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            for at in range(0, len(raw), 8192):
                bits = np.unpackbits(raw[at : at + 8192], axis=1, bitorder="little").astype(np.float32)
                total += (bits.T @ bits).astype(np.int64)
            rows += len(raw)
        flat = np.append(total.reshape(-1), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "ones"])

    cells = values.select("fingerprint").mapInArrow(together, "cell long, ones long")
    counts = np.zeros(BITS * BITS + 1)
    for r in cells.groupBy("cell").agg(F.sum("ones").alias("ones")).collect():  # always 4,097 cells
        counts[r.cell] = r.ones
    both = counts[:-1].reshape(BITS, BITS) / max(counts[-1], 1)
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(both - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, masks = set(range(BITS)), []
    for part in range(parts):
        pool = sorted(left)
        group = [max(pool, key=lambda b: related[b, pool].sum())]
        while len(group) < (BITS + part) // parts and len(group) < len(left):
            rest = [b for b in pool if b not in group]
            group.append(max(rest, key=lambda b: related[b, group].sum()))
        left -= set(group)
        masks.append(sum(1 << b for b in group))
    masks[-1] |= sum(1 << b for b in left)
    return masks


def allot_thresholds(distance: int, widths: list[int], meetings: list[float], values: int) -> list[int]:
    """Thresholds that sum to ``distance - parts + 1`` at the least estimated cost; -1 leaves a part out.

    The cost of a part is its probes plus its candidates. Candidates follow from
    how often values meet in the part exactly: that gives the chance that one of
    its bits agrees, and so the chance of agreement but for a few bits.
    """

    def cost(part: int, threshold: int) -> float:
        if threshold < 0:
            return 0.0
        width = widths[part]
        agree = min(1.0, meetings[part] / values**2) ** (1 / width)
        chance = sum(comb(width, k) * agree ** (width - k) * (1 - agree) ** k for k in range(threshold + 1))
        return values * sum(comb(width, k) for k in range(threshold + 1)) + chance * values**2 / 2

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in range(len(widths)):
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for threshold in range(-1, distance + 1):
                option = (so_far + cost(part, threshold), [*chosen, threshold])
                if used + threshold not in step or option < step[used + threshold]:
                    step[used + threshold] = option
        best = step
    return best[distance - len(widths) + 1][1]


def _flips(mask: int, most: int) -> list[int]:
    """All sets of up to ``most`` bits of the mask, as numbers; none if ``most`` is negative."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [sum(c) for k in range(most + 1) for c in combinations(bits, k)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
