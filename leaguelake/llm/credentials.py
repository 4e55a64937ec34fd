"""Secrets in texts, found with DataFrame functions alone.

Strong secrets (assigned passwords and tokens, access identifiers, long hex
keys) are reported wherever they stand. Weak candidates (logins, 40-character
blobs, endpoints) say little alone: an interval join links the parts of a text
with at most one scope between them, and a weak candidate is reported only
when the parts that complement it are there.

A text's parts depend on the text alone, so copies of a text are worked on once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.llm.columns import spare_name, text_or_empty
from leaguelake.session import shared_dir

ASSIGN, ACCESS, HEX, LOGIN, BLOB, ENDPOINT = KINDS = ("assign", "access", "hex", "login", "blob", "endpoint")
VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = "[A-Za-z0-9+/_.=-]"
PATTERNS = {
    ASSIGN: rf"(?i:password|passwd|secret|token|api_?key){VALUE}({ASSIGNED}+)",
    ACCESS: r"(AKIA[A-Z0-9]{16,})",
    HEX: r"([0-9a-f]{24,})",
    LOGIN: rf"(?i:\buser(?:name)?|\blogin|\bclient_?id|\baccount){VALUE}([A-Za-z0-9@._-]+)",
    BLOB: r"(?<![A-Za-z0-9+/=])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])",
    ENDPOINT: r"""((?i:https?|jdbc:[a-z0-9]+|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+)""",
}
SHORTEST_ASSIGNED = 6
ANY_PART = "|".join([r"(?i:password|passwd|secret|token|api_?key|user|login|client_?id|account)" + VALUE + ASSIGNED,
                     "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}", PATTERNS[BLOB], PATTERNS[ENDPOINT]])
ROLES = {ASSIGN: "secret", HEX: "secret", BLOB: "secret", ACCESS: "identifier", LOGIN: "identifier", ENDPOINT: "endpoint"}
# What must stand within the scope of a weak candidate.
NEEDS = {LOGIN: ["secret"], BLOB: ["identifier"], ENDPOINT: ["identifier", "secret"]}
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def has_parts(text: str = "text") -> Column:
    return text_or_empty(text).rlike(ANY_PART)


def text_key(text: str = "text") -> Column:
    return F.md5(text_or_empty(text))


def find_parts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every part of every distinct text: (text_key, kind, start, end), in code points, end exclusive.

    Matches of a kind are the leftmost ones that do not overlap. Their places
    follow from the lengths of the matches and of the text between them.
    """
    found = [
        F.struct(F.lit(i).alias("kind"), F.arrays_zip(
            F.transform(F.regexp_extract_all("text", F.lit(p), F.lit(0)), F.length).alias("taken"),
            F.transform(F.regexp_extract_all("text", F.lit(p), F.lit(1)), F.length).alias("value"),
            F.transform(F.split("text", p, -1), F.length).alias("before"),
        ).alias("matches"))
        for i, p in enumerate(PATTERNS.values())
    ]
    pieces = docs.where(has_parts(text)).select(F.col(text).alias("text"), text_key(text).alias("text_key")).select(
        "text_key", F.explode(F.array(*found)).alias("found")
    ).select("text_key", "found.kind", F.posexplode("found.matches")).select(
        "text_key", "kind", "pos", "col.taken", "col.value", "col.before"
    ).where("taken is not null").distinct()
    so_far = Window.partitionBy("text_key", "kind").orderBy("pos")
    end = F.sum(F.col("before") + F.col("taken")).over(so_far)
    return pieces.withColumn("end", end).where(
        (F.col("kind") != KINDS.index(ASSIGN)) | (F.col("value") >= SHORTEST_ASSIGNED)
    ).select("text_key", "kind", (F.col("end") - F.col("taken")).alias("start"), "end")


def link_parts(parts: DataFrame, scope: int = 200) -> DataFrame:
    """The parts to report: all strong ones, and weak ones with no more than ``scope`` between them and their complements.

    Each text is cut into stretches as long as a scope, and a part stands in every
    stretch that it covers. Per stretch and role only the first start and the last
    end count, and a candidate meets the stretches it covers and one on either
    side, so the join stays linear however many parts a text has.
    """

    def stretches_of(before: int, after: int) -> Column:
        first, last = (F.floor(F.col(c) / scope) for c in ("start", "end"))
        return F.explode(F.sequence(first - before, last + after)).alias("stretch")

    role = F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (i, ROLES[k])]), F.col("kind"))
    stretches = parts.select("text_key", "start", "end", role.alias("found_role"), stretches_of(0, 0)).groupBy(
        "text_key", "stretch", "found_role").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    weak = F.col("kind").isin([KINDS.index(k) for k in NEEDS])
    candidates = parts.where(weak).select("text_key", "kind", "start", "end", stretches_of(1, 1))
    within = (F.col("last") >= F.col("start") - scope) & (F.col("first") <= F.col("end") + scope)
    roles = candidates.join(stretches, ["text_key", "stretch"]).where(within).groupBy(
        "text_key", "kind", "start", "end").agg(F.collect_set("found_role").alias("roles"))
    complete = F.lit(False)
    for kind, needed in NEEDS.items():
        there = [F.array_contains("roles", r) for r in needed]
        complete = complete | ((F.col("kind") == KINDS.index(kind)) & (there[0] if len(there) == 1 else there[0] & there[1]))
    return parts.where(~weak).unionByName(roles.where(complete).select(*parts.columns))


def find_secrets(docs: DataFrame, text: str = "text", scope: int = 200) -> DataFrame:
    """Add ``secret_spans``: (start, kind, end) of all reported parts, by start and kind.

    ``kind`` is the place in ``KINDS``. Null and empty texts have no spans.
    """
    shared_dir(docs.sparkSession)
    parts = find_parts(docs, text).checkpoint()  # read for the strong parts, the weak ones and their surroundings
    spans = link_parts(parts, scope).groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    key, own, got = (spare_name(docs, c) for c in ("own_text_key", "span_text_key", "found_spans"))
    spans = spans.select(F.col("text_key").alias(own), F.col("spans").alias(got))
    rows = docs.withColumn(key, text_key(text))
    return rows.join(spans, F.col(key) == F.col(own), "left").withColumn(
        "secret_spans", F.coalesce(F.col(got), F.array().cast(SPANS))
    ).drop(key, own, got)


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]", text: str = "text", scope: int = 200) -> DataFrame:
    """``docs`` with every reported span of the text replaced by ``mask``; overlapping spans share one mask.

    Only texts that have parts move between machines.
    """
    spans = spare_name(docs, "secret_spans")
    shared_dir(docs.sparkSession)
    suspects = docs.where(has_parts(text)).checkpoint()
    own = suspects.select(text_key(text).alias("own_key"), F.col(text).alias("text")).distinct()
    keyed = find_secrets(own, "text", scope).select("own_key", F.col("secret_spans").alias(spans))
    found = suspects.join(keyed, text_key(text) == F.col("own_key"))
    state = "struct<out:string,upto:bigint>"

    def cover(done: Column, span: Column) -> Column:
        between = F.substring(F.col(text), (done["upto"] + 1).cast("int"), (span["start"] - done["upto"]).cast("int"))
        fresh = F.struct(F.concat(done["out"], between, F.lit(mask)).alias("out"), span["end"].alias("upto"))
        longer = F.struct(done["out"].alias("out"), F.greatest(done["upto"], span["end"]).alias("upto"))
        return F.when((span["start"] < done["upto"]), longer).otherwise(fresh).cast(state)

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("upto")).cast(state)
    covered = F.aggregate(F.col(spans), start, cover, lambda done: F.concat(
        done["out"], F.substring(F.col(text), (done["upto"] + 1).cast("int"), F.length(text))))
    clean = found.withColumn(text, covered).select(*docs.columns)
    return docs.where(~has_parts(text)).unionByName(clean)
