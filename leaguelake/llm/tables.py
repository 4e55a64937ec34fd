"""Jobs over a folder of corpus tables, each taking (spark, root).

``root`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic, quality), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and
``benchmark`` (item_id, text) as ``<name>.parquet``. The production parameters of
every operator are set here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.llm import (
    bpe, byte_bpe, credentials, mixing, perplexity, ranked_search, sharding, simhash, toxicity, url_rules, vector_search,
)
from leaguelake.llm.columns import text_or_empty
from leaguelake.session import fresh_path
from leaguelake.sources.raw import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.7
# Host, path and verdict of each rule; subdomains follow their domain's rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_spec(folder: str | None = None) -> str:
    """The tokenizer file's text, from a folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str = "doc_id"):
    """Whether a document's labels are kept for testing: crc32 of its id modulo 3 is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_lexicon(spark: SparkSession, root: str) -> toxicity.Lexicon:
    """The lexicon learned from all labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.learn_lexicon(read_table(spark, root, "documents"), labels)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_lexicon(spark, root))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_spec())
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def rank_file(folder: str | None = None) -> bytes:
    """The byte-level vocabulary's content, from a folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def byte_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level token count of every document, with digests of its ids and of the bytes decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.encode_and_decode(docs, rank_file()).select(
        "doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded_bytes", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts, a digest of the strong ones' places, and all places."""
    found = credentials.find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    names = F.array(*map(F.lit, credentials.KINDS))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    strong = F.filter("secret_spans", lambda s: s["kind"] <= credentials.KINDS.index(credentials.HEX))
    kinds = F.transform("secret_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(credentials.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(places(strong), 256).alias("base_sha256"),
                        places(F.col("secret_spans")).alias("spans"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it links to."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good, and whether it is kept.

    Texts score better under a model that has counted them. So the thresholds come
    from two tenths of the good texts, which the model leaves out; one more tenth
    serves neither and is there for testing. Too few good texts for that serve both.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id").distinct()
    tenth = F.crc32(F.col("doc_id").cast("string")) % 10
    counted, judges = good.where(tenth > 2), good.where(tenth < 2)
    if counted.isEmpty() or judges.isEmpty():
        counted = judges = good
    scored = perplexity.score_perplexity(docs, counted)
    marked = scored.join(judges.withColumn("trusted", F.lit(True)), "doc_id", "left").fillna(False, "trusted")
    return perplexity.judge_quality(marked).select("doc_id", "lang", "perplexity", "threshold", "keep")


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to eight shuffled shards; shard and slot of every document as written."""
    written = sharding.write_shards(read_table(spark, root, "documents"), fresh_path(spark, "shards"))
    text = text_or_empty()
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by exact inner product, of every fiftieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", vector_search.scaled_components(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rare terms."""
    return ranked_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), 10)
