"""A training corpus from raw documents, stage by stage.

``STAGES`` lists (name, function); each function takes the session, the documents
that its predecessor kept and the folder of corpus tables. All but the last
return the columns of ``documents``. ``run`` writes every stage's result to the
shared folder and reads it back for the next one, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.llm import bpe, credentials, mixing, simhash, tables, toxicity
from leaguelake.session import fresh_path
from leaguelake.sources.raw import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the limit."""
    labels = read_table(spark, sf_dir, "labels").where(~tables.held_out()).select("doc_id", "toxic")
    lexicon = toxicity.learn_lexicon(docs, labels)
    return toxicity.score_toxicity(docs, lexicon).where(F.col("toxicity") < tables.TOXIC_FROM).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets masked and ``n_chars`` brought up to date."""
    return credentials.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the source weights ask for."""
    return mixing.repeat_rows(mixing.mix_sources(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in the mix."""
    return bpe.encode(docs, tables.tokenizer_spec()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's result as written."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
