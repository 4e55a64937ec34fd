"""URL allow and block rules, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into every combination of a suffix of its host and a
leading folder of its path. The expressions meet the rules in an equi-join on a
short prefix of their SHA-256 digests; full digests and the rest of the rule's
path then confirm the match, and of the rules that fit the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelake.llm.columns import spare_name

PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """From the first ``://`` up to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the deciding rule, else null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest rule wins,
    then the longer host, then ``block``. URLs that no rule fits, null ones too,
    get the default verdict. Rules with a null host or path fit nothing.
    """
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 1)
    table = rules.where("host is not null and path is not null").select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.size(F.split("host", r"\.")).alias("labels"), F.size(F.split(folder, "/")).alias("folders"),
        F.sha2(F.concat("host", F.lit(" "), folder), 256).alias("rule_digest"),
    )
    deepest = table.agg(F.max("labels").alias("labels"), F.max("folders").alias("folders")).first()
    parts = pages.select(F.col(url).alias("url")).where("url is not null").distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    # No rule has more labels or folders than the deepest one, so longer expressions fit none.
    labels = F.least(F.size(F.split("host", r"\.")), F.lit(deepest.labels or 1))
    folders = F.least(F.size(F.split("path", "/")), F.lit(deepest.folders or 1))
    expressions = parts.select(
        "*", F.explode(F.sequence(F.lit(1), labels)).alias("label_count"), folders.alias("most")
    ).select("*", F.explode(F.sequence(F.lit(1), F.col("most"))).alias("folder_count")).select(
        "url", "path", F.sha2(F.concat(
            F.expr("substring_index(host, '.', -label_count)"), F.lit(" "),
            F.expr("if(folder_count = 1, '', concat(substring_index(path, '/', folder_count - 1), '/'))"),
        ), 256).alias("digest"),
    )
    short = F.substring("digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS)
    fitting = expressions.join(table, short).where(
        (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    )
    best = fitting.groupBy("url").agg(F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"),
    )).alias("best"))
    judged_url, won = spare_name(pages, "judged_url"), spare_name(pages, "best_rule")
    best = best.select(F.col("url").alias(judged_url), F.col("best").alias(won))
    return pages.join(best, pages[url] == best[judged_url], "left").withColumns({
        "host": url_host(pages[url]), "path": url_path(pages[url]), "rule": F.col(f"{won}.rule"),
        "verdict": F.coalesce(F.col(f"{won}.verdict"), F.lit(default)),
    }).drop(judged_url, won)
